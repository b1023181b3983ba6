"""Topic records to the Bronze table, exactly once, with Structured Streaming.

The query is stateless: each micro-batch of records is projected to the
Bronze layout and appended.  Progress lives in the checkpoint; the sink
commits each batch all or nothing (the file sink's commit log, or Delta's),
so a stopped and restarted query resumes from committed offsets with
nothing lost or landed twice.  Late and redelivered events land as they
come; Silver sorts them out on its next full rebuild.
"""

from __future__ import annotations

from dataclasses import dataclass
from threading import Event

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from txnlake.sources.tables import DEFAULT_FORMAT, bronze_scan, holds_foreign_rows
from txnlake.sources.topic import Topic, read_topic_stream
from txnlake.streaming.running import run_until


def bronze_envelope(records: DataFrame) -> DataFrame:
    """Records to Bronze rows: key and value as UTF-8 text, renamed transport
    fields, and ``_ingested_at``, the processing time of the micro-batch."""
    return records.select(
        F.col("key").cast("string").alias("kafka_key"),
        F.col("value").cast("string").alias("value"),
        F.col("topic"),
        F.col("partition").alias("_kafka_partition"),
        F.col("offset").alias("_kafka_offset"),
        F.col("timestamp").alias("kafka_timestamp"),
        F.col("timestampType").alias("kafka_timestamp_type"),
        F.current_timestamp().alias("_ingested_at"),
    )


@dataclass(frozen=True)
class BronzeTarget:
    """Where Bronze rows land.  ``earlier`` names a folder of rows that other
    means landed before; reads add it, and the ingest leaves it alone."""

    table: str
    checkpoint: str
    fmt: str = DEFAULT_FORMAT
    earlier: str | None = None

    def read(self, spark: SparkSession) -> DataFrame:
        """The whole Bronze table, earlier rows included."""
        return bronze_scan(spark, self.table, self.fmt, self.earlier)


def start_bronze_stream(
    spark: SparkSession,
    topic: Topic,
    target: BronzeTarget,
    available_now: bool = True,
    processing_time: str | None = None,
    max_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start the Bronze ingest: read the topic, append each micro-batch.

    ``available_now`` processes what is on the topic and stops; otherwise
    the query runs until stopped, on ``processing_time`` if given.  A file
    table that already holds rows of another writer is refused: its readers
    would see only what the stream's commit log lists.
    """
    if target.fmt != "delta" and holds_foreign_rows(spark, target.table):
        raise ValueError(f"{target.table} holds rows from outside the stream; name it as earlier rows of a new table")
    rows = bronze_envelope(read_topic_stream(spark, topic, max_per_trigger))
    writer = (
        rows.writeStream.format(target.fmt)
        .outputMode("append")
        .option("checkpointLocation", target.checkpoint)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start(target.table)


def keep_ingesting(
    spark: SparkSession, topic: Topic, target: BronzeTarget, stop: Event, processing_time: str | None = None
) -> None:
    """Land records as they arrive until ``stop`` is set, and not before."""
    run_until(stop, start_bronze_stream(spark, topic, target, False, processing_time))


def run_bronze_ingest(
    spark: SparkSession,
    topic: Topic,
    target: BronzeTarget,
    max_per_trigger: int | None = None,
    stop_after_batches: int | None = None,
) -> int:
    """A bounded run: ingest until caught up, or stop after some micro-batches.

    Returns the number of micro-batches that ran.  However long the backlog
    takes, nothing but ``stop_after_batches`` ends the run before its end.
    """
    query = start_bronze_stream(spark, topic, target, True, None, max_per_trigger)
    first, batches = None, 0
    try:
        while True:
            ended = query.awaitTermination(1.0 if stop_after_batches is None else 0.05)
            progress = query.recentProgress
            if progress:
                first = progress[0]["batchId"] if first is None else first
                batches = progress[-1]["batchId"] - first + 1
            if ended or (stop_after_batches is not None and batches >= stop_after_batches):
                return batches
    finally:
        if query.isActive:
            query.stop()


def bronze_job(
    spark: SparkSession, topic: Topic, target: BronzeTarget, max_per_trigger: int | None = None
) -> DataFrame:
    """Land every record on the topic once, then return the Bronze table."""
    run_bronze_ingest(spark, topic, target, max_per_trigger)
    return target.read(spark)


def offset_coverage(bronze: DataFrame) -> DataFrame:
    """Per (topic, partition): rows, distinct offsets and the offset range.

    After an exactly-once ingest, rows equal distinct offsets and both equal
    the records in that partition of the topic.
    """
    return bronze.groupBy("topic", "_kafka_partition").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("_kafka_offset").alias("distinct_offsets"),
        F.min("_kafka_offset").alias("min_offset"),
        F.max("_kafka_offset").alias("max_offset"),
    )


def drain_to_table(stream: DataFrame, table: str, checkpoint: str, fmt: str = DEFAULT_FORMAT) -> DataFrame:
    """Run a streaming DataFrame over everything available into ``table`` and
    return the table as a batch."""
    query = (
        stream.writeStream.format(fmt)
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start(table)
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return stream.sparkSession.read.format(fmt).load(table)
