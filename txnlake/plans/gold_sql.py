"""SQL (DuckDB dialect) stating what the Gold, score, metric,
check and dashboard queries return, over views named like the tables."""

from txnlake.plans.silver_sql import SILVER_COLUMN_LIST, SILVER_CTE

DEFAULT_VERSION = "rf-2026.03.1"

LATEST_SCORES_SQL = """
SELECT event_id, model_version, fraud_probability, fraud_label, scored_at FROM (
  SELECT *, row_number() OVER (PARTITION BY event_id, model_version
    ORDER BY scored_at DESC, fraud_probability DESC NULLS LAST) AS rn
  FROM score_records) WHERE rn = 1
"""

# Silver joined to the default version's latest scores.
SCORED_CTE = SILVER_CTE + f""",
latest AS (
  SELECT * FROM ({LATEST_SCORES_SQL}) WHERE model_version = '{DEFAULT_VERSION}'
),
scored AS (
  SELECT s.*, l.fraud_probability, l.fraud_label, l.model_version
  FROM silver s JOIN latest l ON s.event_id = l.event_id
)
"""

GOLD_FRAUD_SCORES_SQL = SCORED_CTE + (
    f"SELECT {SILVER_COLUMN_LIST}, fraud_probability, fraud_label, model_version FROM scored"
)


def _key(cols: tuple[str, str, str]) -> str:
    parts = ", ".join(
        f"CASE WHEN isinf({c}) THEN NULL ELSE CAST(CAST(round({c} * 1000000.0) AS DECIMAL(38,0)) AS VARCHAR) END"
        for c in cols
    )
    nulls = " OR ".join(f"isinf({c})" for c in cols)
    return f"CASE WHEN {nulls} THEN NULL ELSE ('0x' || substr(md5(concat_ws('|', {parts})), 1, 15))::BIGINT END"


KEYED_CTE = SILVER_CTE + f""",
keyed AS (
  SELECT *, {_key(("V1", "V2", "V3"))} AS customer_id, {_key(("V4", "V5", "V6"))} AS merchant_id
  FROM silver
)
"""

SURROGATE_KEYS_SQL = KEYED_CTE + "SELECT event_id, customer_id, merchant_id FROM keyed"


def _totals(key: str) -> str:
    return KEYED_CTE + f"""
SELECT {key}, CAST(count(*) AS BIGINT) AS txn_count, CAST(sum(Amount) AS DECIMAL(28,2)) AS total_amount,
  avg(CAST(Amount AS DOUBLE)) AS avg_amount,
  CAST(sum(CASE WHEN Class = 1 THEN 1 ELSE 0 END) AS BIGINT) AS fraud_count,
  sum(CASE WHEN Class = 1 THEN 1 ELSE 0 END) / count(*) AS fraud_rate
FROM keyed GROUP BY {key}
"""


GOLD_BY_CUSTOMER_SQL = _totals("customer_id")
GOLD_BY_MERCHANT_SQL = _totals("merchant_id")

HOURLY_SELECT = """
SELECT transaction_hour, CAST(count(*) AS BIGINT) AS txn_count,
  CAST(sum(Amount) AS DECIMAL(28,2)) AS total_amount,
  CAST(sum(CASE WHEN Class = 1 THEN 1 ELSE 0 END) AS BIGINT) AS fraud_count,
  sum(CASE WHEN Class = 1 THEN 1 ELSE 0 END) / count(*) AS fraud_rate,
  quantile_cont(CAST(Amount AS DOUBLE), 0.95) AS p95_amount
FROM silver GROUP BY transaction_hour
"""
GOLD_BY_HOUR_SQL = SILVER_CTE + HOURLY_SELECT

TRANSACTION_FEED_SQL = SILVER_CTE + """
SELECT CAST(row_number() OVER (ORDER BY w.event_ts DESC NULLS LAST, s.event_id ASC NULLS FIRST) AS INTEGER) AS rank,
  s.event_id, w.event_ts, s.Amount, s.amount_bin, s.is_high_amount, s.Class
FROM silver s JOIN with_ts w ON s.event_id IS NOT DISTINCT FROM w.event_id
ORDER BY rank LIMIT 50
"""

FRAUD_DISTRIBUTION_SQL = SCORED_CTE + """
SELECT CAST(CASE WHEN fraud_probability IS NULL OR isnan(fraud_probability) THEN NULL
            ELSE least(greatest(floor(fraud_probability * 10), 0), 9) END AS INTEGER) AS decile,
  CASE WHEN Class = 1 THEN 1 ELSE 0 END AS label, CAST(count(*) AS BIGINT) AS txn_count
FROM scored GROUP BY 1, 2
"""

FRAUD_ALERTS_SQL = SCORED_CTE + """
SELECT event_id, event_timestamp, Amount, fraud_probability, model_version
FROM scored WHERE fraud_probability >= 0.5
"""

CONFUSION_METRICS_SQL = SCORED_CTE + f"""
, c AS (
  SELECT
    CAST(count(*) FILTER (WHERE Class = 1 AND fraud_label = 1) AS BIGINT) AS tp,
    CAST(count(*) FILTER (WHERE Class <> 1 AND fraud_label = 1) AS BIGINT) AS fp,
    CAST(count(*) FILTER (WHERE Class <> 1 AND fraud_label <> 1) AS BIGINT) AS tn,
    CAST(count(*) FILTER (WHERE Class = 1 AND fraud_label <> 1) AS BIGINT) AS fn
  FROM scored WHERE fraud_label IS NOT NULL
), pr AS (
  SELECT *, CASE WHEN tp + fp = 0 THEN NULL ELSE tp / (tp + fp) END AS "precision",
            CASE WHEN tp + fn = 0 THEN NULL ELSE tp / (tp + fn) END AS recall
  FROM c
)
SELECT '{DEFAULT_VERSION}' AS model_version, tp, fp, tn, fn, "precision", recall,
  CASE WHEN "precision" + recall = 0 THEN NULL ELSE 2 * "precision" * recall / ("precision" + recall) END AS f1
FROM pr
"""

ROC_AUC_SQL = SCORED_CTE + f"""
, r AS (
  SELECT CASE WHEN Class = 1 THEN 1 ELSE 0 END AS pos,
    rank() OVER (ORDER BY fraud_probability) + (count(*) OVER (PARTITION BY fraud_probability) - 1) / 2.0 AS avg_rank
  FROM scored WHERE fraud_probability IS NOT NULL
), t AS (
  SELECT CAST(coalesce(sum(pos), 0) AS BIGINT) AS positives,
    CAST(count(*) - coalesce(sum(pos), 0) AS BIGINT) AS negatives,
    sum(CASE WHEN pos = 1 THEN avg_rank END) AS rs
  FROM r
)
SELECT '{DEFAULT_VERSION}' AS model_version, positives, negatives,
  CASE WHEN positives = 0 OR negatives = 0 THEN NULL
       ELSE (rs - positives * (positives + 1) / 2.0) / (positives * negatives) END AS roc_auc
FROM t
"""

BRONZE_LAYER_CHECKS_SQL = """
SELECT CAST(count(*) AS BIGINT) AS rows,
  CAST(count(DISTINCT (topic, _kafka_partition, _kafka_offset)) AS BIGINT) AS distinct_records,
  CAST(count(*) - count(DISTINCT (topic, _kafka_partition, _kafka_offset)) AS BIGINT) AS repeated_rows,
  CAST(count(*) FILTER (WHERE value IS NULL) AS BIGINT) AS null_values,
  CAST(count(DISTINCT _kafka_partition) AS BIGINT) AS partitions,
  min(kafka_timestamp) AS first_kafka_timestamp, max(kafka_timestamp) AS last_kafka_timestamp,
  CAST(NULL AS BOOLEAN) AS count_matches
FROM bronze_landed
"""

SILVER_LAYER_CHECKS_SQL = SILVER_CTE + """
SELECT CAST(count(*) AS BIGINT) AS rows,
  CAST(count(DISTINCT event_id) + max(CASE WHEN event_id IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS distinct_ids,
  count(*) = count(DISTINCT event_id) + max(CASE WHEN event_id IS NULL THEN 1 ELSE 0 END) AS ids_unique,
  0 AS missing_columns,
  CAST(count(*) FILTER (WHERE transaction_hour IS NULL OR transaction_day_of_week IS NULL
    OR hour_sin IS NULL OR hour_cos IS NULL OR amount_bin IS NULL OR avg_amount_last_5 IS NULL
    OR amount_zscore IS NULL OR is_high_amount IS NULL) AS BIGINT) AS null_feature_rows,
  CAST(count(*) FILTER (WHERE Class = 1) AS BIGINT) AS fraud_rows,
  CASE WHEN count(*) = 0 THEN NULL ELSE count(*) FILTER (WHERE Class = 1) / count(*) END AS fraud_rate
FROM silver
"""

GOLD_LAYER_CHECKS_SQL = SCORED_CTE + f""",
hourly AS ({HOURLY_SELECT})
SELECT CAST(count(*) AS BIGINT) AS scored_rows,
  CAST(count(*) FILTER (WHERE fraud_probability IS NULL OR isnan(fraud_probability)
    OR fraud_probability < 0 OR fraud_probability > 1) AS BIGINT) AS bad_probability_rows,
  (SELECT CAST(count(*) AS BIGINT) FROM hourly) AS hourly_rows,
  (SELECT count(DISTINCT transaction_hour) FILTER (WHERE transaction_hour BETWEEN 0 AND 23) FROM hourly) = 24 AS all_hours,
  CASE WHEN count(*) = 0 THEN NULL ELSE count(*) FILTER (WHERE Class = 1) / count(*) END AS fraud_rate
FROM scored
"""

REDELIVERED_EVENTS_SQL = """
SELECT event_id, CAST(count(*) AS BIGINT) AS copies, CAST(count(DISTINCT value) AS BIGINT) AS distinct_payloads,
  min(kafka_timestamp) AS first_kafka_timestamp, max(kafka_timestamp) AS last_kafka_timestamp
FROM (SELECT CASE WHEN json_valid(value) THEN value->>'$.event_id' END AS event_id, value, kafka_timestamp
      FROM bronze_landed)
WHERE event_id IS NOT NULL GROUP BY event_id HAVING count(*) > 1
"""

_REQUIRED = ["V" + str(i) for i in range(1, 29)] + ["Amount", "Class"]

DROPPED_ROW_COUNTS_SQL = SILVER_CTE + """,
guarded AS (
  SELECT value, CASE WHEN json_valid(value) THEN value END AS j FROM bronze_landed
),
tagged AS (
  SELECT
    CASE WHEN value IS NULL OR trim(value) = '' OR j IS NULL THEN true
         ELSE json_type(j) <> 'OBJECT' OR NOT ends_with(trim(value), '}') END AS malformed,
    """ + " OR ".join(f"(j->>'$.{c}') IS NULL" for c in _REQUIRED) + """ AS missing
  FROM guarded
),
counts AS (
  SELECT
    count(*) FILTER (WHERE malformed) AS malformed,
    count(*) FILTER (WHERE NOT malformed AND missing) AS missing,
    count(*) FILTER (WHERE NOT malformed AND NOT missing) AS present,
    (SELECT count(*) FROM valid) AS valid,
    (SELECT count(*) FROM silver_rows) AS kept
  FROM tagged
)
SELECT reason, CAST(rows AS BIGINT) AS rows FROM (
  SELECT 'malformed' AS reason, malformed AS rows FROM counts
  UNION ALL SELECT 'missing', missing FROM counts
  UNION ALL SELECT 'bad_value', present - valid FROM counts
  UNION ALL SELECT 'duplicate', valid - kept FROM counts
  UNION ALL SELECT 'kept', kept FROM counts
)
"""

SELECT_BEST_MODEL_SQL = """
SELECT run_id, model_type, model_version, params, f1, roc_auc, started_at
FROM (SELECT DISTINCT ON (run_id) * FROM model_runs)
WHERE experiment = 'card-fraud-detection' AND status = 'FINISHED' AND f1 IS NOT NULL AND NOT isnan(f1)
ORDER BY f1 DESC, CASE WHEN isnan(roc_auc) THEN NULL ELSE roc_auc END DESC NULLS LAST, started_at, run_id
LIMIT 1
"""

MODEL_METRICS_PANEL_SQL = f"""
WITH best AS ({SELECT_BEST_MODEL_SQL})
SELECT run_id, model_type, model_version, started_at, "precision", recall, f1, roc_auc,
  coalesce(run_id = (SELECT max(run_id) FROM best), false) AS is_best
FROM (SELECT DISTINCT ON (run_id) * FROM model_runs) WHERE status = 'FINISHED'
"""

_ISO = (
    r"^([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[T ]([0-9]{2}:[0-9]{2}:[0-9]{2})(?:\.([0-9]{1,6}))?)?"
    r"(Z|[+-][0-9]{2}:[0-9]{2})?$"
)


def _event_ts(text: str) -> str:
    """SQL for the UTC instant (a naive timestamp) of ISO-8601 ``text``."""
    def part(i: int) -> str:
        return f"regexp_extract({text}, '{_ISO}', {i})"

    zone = part(4)
    offset = (
        f"CASE WHEN {zone} IN ('', 'Z') THEN INTERVAL 0 MINUTE ELSE "
        f"(CASE WHEN substr({zone}, 1, 1) = '-' THEN -1 ELSE 1 END) * "
        f"(CAST(substr({zone}, 2, 2) AS INTEGER) * 60 + CAST(substr({zone}, 5, 2) AS INTEGER)) * INTERVAL 1 MINUTE END"
    )
    clock = f"CASE WHEN {part(2)} = '' THEN '00:00:00' ELSE {part(2)} END"
    naive = f"try_strptime({part(1)} || ' ' || {clock} || '.' || rpad({part(3)}, 6, '0'), '%Y-%m-%d %H:%M:%S.%f')"
    return f"CASE WHEN regexp_matches({text}, '{_ISO}') THEN {naive} - {offset} END"


LATE_ARRIVALS_SQL = f"""
WITH t AS (
  SELECT _kafka_partition, kafka_timestamp,
    {_event_ts("(CASE WHEN json_valid(value) THEN value->>'$.event_timestamp' END)")} AS event_ts
  FROM bronze_landed
), l AS (
  SELECT _kafka_partition, (epoch_us(kafka_timestamp) - epoch_us(event_ts)) / 1000000.0 AS lag_seconds FROM t
)
SELECT _kafka_partition,
  CASE WHEN lag_seconds IS NULL THEN 'unparsed' WHEN lag_seconds < 0 THEN 'ahead'
       WHEN lag_seconds < 60 THEN 'under_1m' WHEN lag_seconds < 600 THEN '1m_10m'
       WHEN lag_seconds < 3600 THEN '10m_1h' WHEN lag_seconds < 21600 THEN '1h_6h'
       WHEN lag_seconds < 129600 THEN '6h_36h' ELSE 'over_36h' END AS lag_band,
  CAST(count(*) AS BIGINT) AS rows, max(lag_seconds) AS max_lag_seconds
FROM l GROUP BY 1, 2
"""

INGEST_BATCHES_SQL = """
SELECT _ingested_at, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(DISTINCT (topic, _kafka_partition, _kafka_offset)) AS BIGINT) AS distinct_records,
  min(kafka_timestamp) AS first_kafka_timestamp, max(kafka_timestamp) AS last_kafka_timestamp,
  max((epoch_us(_ingested_at) - epoch_us(kafka_timestamp)) / 1000000.0) AS max_wait_seconds
FROM bronze_landed GROUP BY _ingested_at
"""

MODEL_VERSION_COMPARISON_SQL = SILVER_CTE + f""",
scored AS (
  SELECT s.event_id, s.Class, l.model_version, l.fraud_probability, l.fraud_label
  FROM silver_rows s JOIN ({LATEST_SCORES_SQL}) l ON s.event_id = l.event_id
), c AS (
  SELECT model_version,
    CAST(count(*) FILTER (WHERE Class = 1 AND fraud_label = 1) AS BIGINT) AS tp,
    CAST(count(*) FILTER (WHERE Class <> 1 AND fraud_label = 1) AS BIGINT) AS fp,
    CAST(count(*) FILTER (WHERE Class <> 1 AND fraud_label <> 1) AS BIGINT) AS tn,
    CAST(count(*) FILTER (WHERE Class = 1 AND fraud_label <> 1) AS BIGINT) AS fn
  FROM scored WHERE fraud_label IS NOT NULL GROUP BY model_version
), pr AS (
  SELECT *, CASE WHEN tp + fp = 0 THEN NULL ELSE tp / (tp + fp) END AS "precision",
            CASE WHEN tp + fn = 0 THEN NULL ELSE tp / (tp + fn) END AS recall FROM c
), r AS (
  SELECT model_version, CASE WHEN Class = 1 THEN 1 ELSE 0 END AS pos,
    rank() OVER (PARTITION BY model_version ORDER BY fraud_probability)
      + (count(*) OVER (PARTITION BY model_version, fraud_probability) - 1) / 2.0 AS avg_rank
  FROM scored WHERE fraud_probability IS NOT NULL
), a AS (
  SELECT model_version, sum(pos) AS p, count(*) - sum(pos) AS n,
    sum(CASE WHEN pos = 1 THEN avg_rank END) AS rs FROM r GROUP BY model_version
)
SELECT coalesce(pr.model_version, a.model_version) AS model_version, tp, fp, tn, fn, "precision", recall,
  CASE WHEN "precision" + recall = 0 THEN NULL ELSE 2 * "precision" * recall / ("precision" + recall) END AS f1,
  CASE WHEN p = 0 OR n = 0 THEN NULL ELSE (rs - p * (p + 1) / 2.0) / (p * n) END AS roc_auc
FROM pr FULL JOIN a ON pr.model_version = a.model_version
"""

CUSTOMER_VELOCITY_SQL = KEYED_CTE + """,
timed AS (
  SELECT k.customer_id, w.event_ts, k.Amount, k.Class
  FROM keyed k JOIN with_ts w ON k.event_id IS NOT DISTINCT FROM w.event_id
  WHERE w.event_ts IS NOT NULL
), starts AS (
  SELECT *, time_bucket(INTERVAL 15 MINUTE, event_ts, TIMESTAMP '1970-01-01') - s * INTERVAL 15 MINUTE AS window_start
  FROM timed, (SELECT unnest(range(0, 4)) AS s)
)
SELECT customer_id, window_start, window_start + INTERVAL 1 HOUR AS window_end,
  CAST(count(*) AS BIGINT) AS txn_count, CAST(sum(Amount) AS DECIMAL(28,2)) AS total_amount,
  CAST(sum(CASE WHEN Class = 1 THEN 1 ELSE 0 END) AS BIGINT) AS fraud_count
FROM starts
WHERE event_ts >= window_start AND event_ts < window_start + INTERVAL 1 HOUR
GROUP BY customer_id, window_start
"""

def _decile_shares(n: str) -> str:
    counts = ", ".join(f"count(*) FILTER (WHERE least(greatest(floor(p * 10), 0), 9) = {i}) / {n}" for i in range(10))
    return f"[{counts}]"


# All of a day's scores and its version's training scores side by side, with the shares up to each of them.
SCORE_DRIFT_SQL = f"""
WITH s AS (
  SELECT model_version, CAST(scored_at AT TIME ZONE 'UTC' AS DATE) AS scoring_day, fraud_probability AS p
  FROM (SELECT DISTINCT * FROM score_records) WHERE fraud_probability IS NOT NULL AND NOT isnan(fraud_probability)
), t AS (
  SELECT model_version, fraud_probability AS p FROM training_scores
  WHERE fraud_probability IS NOT NULL AND NOT isnan(fraud_probability)
), days AS (
  SELECT model_version, scoring_day, count(*) AS scored, {_decile_shares("count(*)")} AS scored_shares FROM s GROUP BY ALL
), versions AS (
  SELECT model_version, count(*) AS trained, {_decile_shares("count(*)")} AS training_shares FROM t GROUP BY ALL
), both_sets AS (
  SELECT *, 1 AS is_scored FROM s
  UNION ALL SELECT model_version, scoring_day, p, 0 FROM t JOIN days USING (model_version)
), apart AS (
  SELECT model_version, scoring_day,
    abs(sum(is_scored) OVER upto / sum(is_scored) OVER whole - sum(1 - is_scored) OVER upto / sum(1 - is_scored) OVER whole) AS d
  FROM both_sets JOIN versions USING (model_version)
  WINDOW upto AS (PARTITION BY model_version, scoring_day ORDER BY p RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
    whole AS (PARTITION BY model_version, scoring_day)
), drifts AS (SELECT model_version, scoring_day, max(d) AS drift FROM apart GROUP BY ALL)
SELECT model_version, scoring_day, scored, coalesce(trained, 0) AS trained, scored_shares, training_shares, drift,
  drift > 1.63 * sqrt((scored + trained) / (scored * trained)) AS shifted
FROM days LEFT JOIN versions USING (model_version) LEFT JOIN drifts USING (model_version, scoring_day)
"""

CUSTOMER_VELOCITY_FEATURES_SQL = KEYED_CTE + f""",
timed AS (
  SELECT k.*, w.event_ts, time_bucket(INTERVAL 15 MINUTE, w.event_ts, TIMESTAMP '1970-01-01') AS ended
  FROM keyed k JOIN with_ts w ON k.event_id IS NOT DISTINCT FROM w.event_id
), before AS (
  SELECT t.event_id, count(r.customer_id) AS n, coalesce(sum(r.Amount), 0) AS amount, count(*) FILTER (WHERE r.Class = 1) AS frauds
  FROM timed t LEFT JOIN timed r
    ON r.customer_id = t.customer_id AND r.event_ts >= t.ended - INTERVAL 1 HOUR AND r.event_ts < t.ended
  GROUP BY t.event_id
)
SELECT {", ".join(f"t.{c.strip()}" for c in SILVER_COLUMN_LIST.split(","))}, customer_id,
  CASE WHEN event_ts IS NOT NULL AND customer_id IS NOT NULL THEN n END AS velocity_txn_count,
  CASE WHEN event_ts IS NOT NULL AND customer_id IS NOT NULL THEN CAST(b.amount AS DECIMAL(28,2)) END AS velocity_amount,
  CASE WHEN event_ts IS NOT NULL AND customer_id IS NOT NULL THEN frauds END AS velocity_fraud_count
FROM timed t JOIN before b ON t.event_id IS NOT DISTINCT FROM b.event_id
"""
