"""Named queries over the ``topic_records`` table, which holds the records
of the message topic as a stream source yields them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txnlake.plans.silver_queries import silver_rows
from txnlake.plans.training import train_fraud_model
from txnlake.schema import DEFAULT_TOPIC, TOPIC_SCHEMA
from txnlake.session import work_path
from txnlake.sources.tables import is_folder, table_path
from txnlake.sources.topic import Topic, read_topic_stream
from txnlake.streaming.bronze import BronzeTarget, bronze_envelope, bronze_job, drain_to_table
from txnlake.streaming.scores import LiveTables, score_available

TOPIC_TABLE = "topic_records"


def topic_of(spark: SparkSession, tables: str, name: str = DEFAULT_TOPIC) -> Topic:
    """The topic whose records are stored in the record table of ``tables``, one file or a folder of files."""
    records = table_path(tables, TOPIC_TABLE)
    if is_folder(spark, records):
        return Topic(name=name, location=records)
    return Topic(name=name, location=tables, files=table_path("", TOPIC_TABLE).lstrip("/"))


def event_stream_source_query(spark: SparkSession, tables: str) -> DataFrame:
    """Subscribe from the earliest offset; every record of the whole stream once."""
    stream = read_topic_stream(spark, topic_of(spark, tables))
    root = work_path(spark, "topic-drain")
    return drain_to_table(stream, f"{root}/records", f"{root}/_checkpoint").select(
        *TOPIC_SCHEMA.fieldNames()
    )


def bronze_envelope_query(spark: SparkSession, tables: str) -> DataFrame:
    """Topic records as Bronze rows, one batch."""
    return bronze_envelope(spark.read.schema(TOPIC_SCHEMA).parquet(table_path(tables, TOPIC_TABLE)))


def bronze_job_query(spark: SparkSession, tables: str) -> DataFrame:
    """Land the whole topic in a fresh Bronze table, bounded run; return the table."""
    root = work_path(spark, "bronze")
    target = BronzeTarget(f"{root}/table", f"{root}/_checkpoint")
    return bronze_job(spark, topic_of(spark, tables), target)


def live_fraud_scores_query(spark: SparkSession, tables: str) -> DataFrame:
    """Train on the landed events, then score each event on the topic once as it arrives."""
    root = work_path(spark, "live-scores")
    train_fraud_model(spark, silver_rows(spark, tables), f"{root}/registry")
    return score_available(spark, topic_of(spark, tables), LiveTables.under(root), f"{root}/registry")
