"""SQL (DuckDB dialect) stating what the Silver queries return.

Tables are views named as in the tables folder (``bronze_landed`` ...).
The statements state the rules directly, in one global window where the
library uses balanced blocks, so tests can compare the distributed plans
with a plain single-node reading of the same rules.
"""

# Text forms accepted for components: decimal or exponent notation, or special values.
_COMPONENT = r"^[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|(?i:nan|inf|infinity))$"

# Silver rows before features: parse, type, validate, deduplicate.
SILVER_ROWS_CTE = r"""
WITH parsed AS (
  SELECT
    CASE WHEN json_valid(value) THEN value END AS j,
    _kafka_partition, _kafka_offset, _ingested_at
  FROM bronze_landed
),
flat AS (
  SELECT
    j->>'$.Time' AS "Time",
    j->>'$.V1' AS V1, j->>'$.V2' AS V2, j->>'$.V3' AS V3, j->>'$.V4' AS V4,
    j->>'$.V5' AS V5, j->>'$.V6' AS V6, j->>'$.V7' AS V7, j->>'$.V8' AS V8,
    j->>'$.V9' AS V9, j->>'$.V10' AS V10, j->>'$.V11' AS V11, j->>'$.V12' AS V12,
    j->>'$.V13' AS V13, j->>'$.V14' AS V14, j->>'$.V15' AS V15, j->>'$.V16' AS V16,
    j->>'$.V17' AS V17, j->>'$.V18' AS V18, j->>'$.V19' AS V19, j->>'$.V20' AS V20,
    j->>'$.V21' AS V21, j->>'$.V22' AS V22, j->>'$.V23' AS V23, j->>'$.V24' AS V24,
    j->>'$.V25' AS V25, j->>'$.V26' AS V26, j->>'$.V27' AS V27, j->>'$.V28' AS V28,
    j->>'$.Amount' AS Amount, j->>'$.Class' AS Class,
    j->>'$.event_id' AS event_id, j->>'$.event_timestamp' AS event_timestamp,
    _kafka_partition, _kafka_offset, _ingested_at
  FROM parsed
),
typed AS (
  SELECT
    "Time",
""" + "".join(
    f"""    CASE WHEN regexp_matches(trim(V{i}), '{_COMPONENT}')
      THEN TRY_CAST(trim(V{i}) AS DOUBLE) END AS V{i},
""" for i in range(1, 29)) + r"""    CASE WHEN regexp_matches(trim(Amount), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$')
      THEN TRY_CAST(trim(Amount) AS DECIMAL(18,2)) END AS Amount,
    CASE WHEN regexp_matches(trim(Class), '^([+-]?[0-9]+)(\.[0-9]*)?$')
      THEN TRY_CAST(regexp_extract(trim(Class), '^([+-]?[0-9]+)(\.[0-9]*)?$', 1) AS INTEGER) END AS Class,
    event_id, event_timestamp, _kafka_partition, _kafka_offset, _ingested_at
  FROM flat
),
valid AS (
  SELECT * FROM typed
  WHERE """ + " AND ".join(f"V{i} IS NOT NULL AND NOT isnan(V{i})" for i in range(1, 29)) + r"""
    AND Amount IS NOT NULL AND Class IS NOT NULL
),
silver_rows AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY event_id ORDER BY _kafka_partition, _kafka_offset) AS rn
    FROM valid
  ) WHERE rn = 1
)
"""

# Parsed event instants as naive UTC timestamps, plus features and statistics.
SILVER_CTE = SILVER_ROWS_CTE + r""",
ts_parts AS (
  SELECT *,
    regexp_matches(event_timestamp,
      '^([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[T ]([0-9]{2}:[0-9]{2}:[0-9]{2})(?:\.([0-9]{1,6}))?)?(Z|[+-][0-9]{2}:[0-9]{2})?$') AS ts_ok,
    regexp_extract(event_timestamp,
      '^([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[T ]([0-9]{2}:[0-9]{2}:[0-9]{2})(?:\.([0-9]{1,6}))?)?(Z|[+-][0-9]{2}:[0-9]{2})?$',
      ['d', 'c', 'f', 'z']) AS p
  FROM silver_rows
),
with_ts AS (
  SELECT * EXCLUDE (ts_ok, p),
    CASE WHEN ts_ok THEN
      try_strptime(p.d || ' ' || CASE WHEN p.c = '' THEN '00:00:00' ELSE p.c END
                   || '.' || rpad(p.f, 6, '0'), '%Y-%m-%d %H:%M:%S.%f')
      - CASE WHEN p.z IN ('', 'Z') THEN INTERVAL 0 MINUTE
             ELSE (CASE WHEN substr(p.z, 1, 1) = '-' THEN -1 ELSE 1 END)
                  * (CAST(substr(p.z, 2, 2) AS INTEGER) * 60 + CAST(substr(p.z, 5, 2) AS INTEGER))
                  * INTERVAL 1 MINUTE END
    END AS event_ts
  FROM ts_parts
),
stats AS (
  SELECT count(*) AS n, avg(CAST(Amount AS DOUBLE)) AS mu, stddev_samp(CAST(Amount AS DOUBLE)) AS sigma
  FROM silver_rows
),
silver AS (
  SELECT
    w.* EXCLUDE (event_ts),
    CAST(hour(event_ts) AS INTEGER) AS transaction_hour,
    CAST(dayofweek(event_ts) + 1 AS INTEGER) AS transaction_day_of_week,
    sin(hour(event_ts) * (2 * pi() / 24)) AS hour_sin,
    cos(hour(event_ts) * (2 * pi() / 24)) AS hour_cos,
    CASE WHEN Amount IS NULL THEN NULL WHEN Amount < 10 THEN 'low' WHEN Amount < 100 THEN 'medium'
         WHEN Amount < 1000 THEN 'high' ELSE 'very_high' END AS amount_bin,
    avg(CAST(Amount AS DOUBLE)) OVER (
      ORDER BY event_timestamp ASC NULLS FIRST, event_id ASC NULLS FIRST
      ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS avg_amount_last_5,
    CASE WHEN s.sigma IS NULL OR s.sigma = 0 THEN NULL
         ELSE (CAST(Amount AS DOUBLE) - s.mu) / s.sigma END AS amount_zscore,
    CASE WHEN s.sigma IS NULL OR s.sigma = 0 THEN NULL
         ELSE (CAST(Amount AS DOUBLE) - s.mu) / s.sigma > 2.0 END AS is_high_amount
  FROM with_ts w, stats s
)
"""

SILVER_COLUMN_LIST = (
    '"Time", ' + ", ".join(f"V{i}" for i in range(1, 29))
    + ", Amount, Class, event_id, event_timestamp, _kafka_partition, _kafka_offset, _ingested_at,"
    " transaction_hour, transaction_day_of_week, hour_sin, hour_cos, amount_bin,"
    " avg_amount_last_5, amount_zscore, is_high_amount"
)

TYPED_CASTS_SQL = SILVER_ROWS_CTE + "SELECT * FROM typed"
DROP_INVALID_SQL = SILVER_ROWS_CTE + "SELECT * FROM valid"
DEDUP_BY_EVENT_ID_SQL = SILVER_ROWS_CTE + "SELECT * FROM silver_rows"
PAYLOAD_FLATTEN_SQL = SILVER_ROWS_CTE + "SELECT * FROM flat"
AMOUNT_STATS_SQL = SILVER_CTE + (
    "SELECT n AS rows, mu AS mean_amount, sigma AS stddev_amount FROM stats"
)
AMOUNT_ZSCORE_SQL = SILVER_CTE + "SELECT event_id, Amount, amount_zscore FROM silver"
HIGH_AMOUNT_FLAG_SQL = SILVER_CTE + "SELECT event_id, is_high_amount FROM silver"
HIGH_AMOUNT_TRANSACTIONS_SQL = SILVER_CTE + (
    "SELECT event_id, Amount, amount_zscore, event_timestamp FROM silver WHERE is_high_amount"
)
AMOUNT_BIN_SQL = SILVER_CTE + "SELECT event_id, Amount, amount_bin FROM silver"
TIMESTAMP_PARSE_SQL = SILVER_CTE + "SELECT event_id, event_timestamp, event_ts FROM with_ts"
CALENDAR_FEATURES_SQL = SILVER_CTE + (
    "SELECT event_id, transaction_hour, transaction_day_of_week FROM silver"
)
CYCLIC_HOUR_SQL = SILVER_CTE + "SELECT event_id, hour_sin, hour_cos FROM silver"
ROLLING_AVG_AMOUNT_SQL = SILVER_CTE + "SELECT event_id, avg_amount_last_5 FROM silver"
SILVER_JOB_SQL = SILVER_CTE + f"SELECT {SILVER_COLUMN_LIST} FROM silver"
