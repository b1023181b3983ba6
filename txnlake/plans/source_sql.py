"""SQL (DuckDB dialect) stating the expected rows of the export and topic queries."""

from txnlake.schema import EXPORT_FIELDS

_TEXT = ", ".join(f"nullif(\"{c}\", '') AS \"{c}\"" for c in EXPORT_FIELDS)

# The export read as text: empty fields are null, line order is line_no.
CSV_SCAN_SQL = f"SELECT line_no, {_TEXT} FROM source_rows"
SOURCE_LIMIT_SQL = CSV_SCAN_SQL
EVENT_PUBLISH_SQL = "SELECT CAST(count(*) AS BIGINT) AS events_sent FROM source_rows"
EVENT_STREAM_SOURCE_SQL = (
    'SELECT key, value, topic, "partition", "offset", "timestamp", timestampType FROM topic_records'
)
CHECKPOINT_RESUME_SQL = """
SELECT topic, "partition" AS _kafka_partition, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(DISTINCT "offset") AS BIGINT) AS distinct_offsets,
  min("offset") AS min_offset, max("offset") AS max_offset
FROM topic_records GROUP BY topic, "partition"
"""
