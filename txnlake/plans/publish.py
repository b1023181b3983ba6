"""The publish job: replay the source export as JSON events onto the topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txnlake.sources.events import encode_events, event_enrich
from txnlake.sources.export import csv_scan, source_limit
from txnlake.sources.topic import Topic, publish


def export_events(
    spark: SparkSession, csv_path: str, limit: int = 0, line_no_column: str | None = None
) -> DataFrame:
    """The first ``limit`` export lines (all when <= 0) as encoded events."""
    lines = source_limit(csv_scan(spark, csv_path, line_no_column), limit)
    return encode_events(event_enrich(lines))


def publish_job(
    spark: SparkSession, csv_path: str, topic: Topic, limit: int = 0,
    line_no_column: str | None = None,
) -> int:
    """Read the export as text, take the first N lines, give each a fresh id
    and publish time, write them with full acknowledgement; return the count."""
    return publish(export_events(spark, csv_path, limit, line_no_column), topic)
