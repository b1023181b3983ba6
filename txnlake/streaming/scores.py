"""Fraud scores for transactions as they arrive on the topic.

Two queries run side by side.  The first parses, types and checks each record
as the Silver job does, keeps the first valid copy of an event, scores it with a
registered model and appends it to the scores table.  The second reads that
table as a stream and appends its frauds to the alerts table.  Each has a
checkpoint and a sink that commits a micro-batch whole, so neither table misses
or repeats a row after a restart, wherever the job stopped.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from txnlake.models import registry, training
from txnlake.operators.cleaning import drop_invalid, payload_flatten, typed_casts
from txnlake.schema import AMOUNT_TYPE, AUDIT_COLUMNS
from txnlake.sources.tables import make_folder
from txnlake.sources.topic import Topic, read_topic_stream
from txnlake.streaming.bronze import bronze_envelope

LIVE_SCHEMA = (
    f"event_id string, event_timestamp string, Amount {AMOUNT_TYPE.simpleString()},"
    " fraud_probability double, fraud_label int, model_version string"
)

# State on the executors' disks; what a micro-batch changes goes to the checkpoint.
STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class LiveTables:
    """Folders of the scores and of the alerts, and one for both queries' checkpoints."""

    scores: str
    alerts: str
    checkpoint: str

    @classmethod
    def under(cls, root: str) -> "LiveTables":
        return cls(f"{root}/scores", f"{root}/alerts", f"{root}/_checkpoints")


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Queries started inside keep their state in RocksDB, not in the memory of executors."""
    before = {key: spark.conf.get(key, None) for key in STATE_STORE}
    for key, value in STATE_STORE.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def live_scores(
    records: DataFrame, model: PipelineModel, version: str, redelivered_within: str | None = None, threshold: float = 0.5
) -> DataFrame:
    """Topic ``records`` as a stream to one scored row for each event id.

    Ids compare exactly, and all null ones are one event.  By default an id is
    remembered for good, so a redelivery is never scored again.  With
    ``redelivered_within``, such as "7 days", an id is forgotten when the
    topic's time has moved on by as much, which bounds the state.
    """
    landed = payload_flatten(bronze_envelope(records), (*AUDIT_COLUMNS, "kafka_timestamp"))
    events = drop_invalid(typed_casts(landed))
    if redelivered_within is None:
        events = events.dropDuplicates(["event_id"])
    else:
        events = events.withWatermark("kafka_timestamp", redelivered_within).dropDuplicatesWithinWatermark(["event_id"])
    return training.score(model, events, ("event_id", "event_timestamp", "Amount"), threshold).select(
        "event_id", "event_timestamp", "Amount", "fraud_probability",
        F.col("prediction").alias("fraud_label"), F.lit(version).alias("model_version"),
    )


def _append(stream: DataFrame, table: str, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = stream.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start(table)


def start_scoring(
    spark: SparkSession,
    topic: Topic,
    tables: LiveTables,
    registry_root: str,
    version: str | None = None,
    available_now: bool = False,
    max_per_trigger: int | None = None,
    redelivered_within: str | None = None,
) -> StreamingQuery:
    """Score the topic's records from where the last run stopped, with a registered version (default: the latest).

    With ``available_now`` the query ends when it has caught up.
    """
    chosen = version or registry.latest_version(spark, registry_root)
    if chosen is None:
        raise RuntimeError(f"no registered model under {registry_root}")
    records = read_topic_stream(spark, topic, max_per_trigger)
    scores = live_scores(records, registry.load(registry_root, chosen), chosen, redelivered_within)
    with state_on_disk(spark):
        return _append(scores, tables.scores, f"{tables.checkpoint}/scores", available_now)


def start_alerting(spark: SparkSession, tables: LiveTables, available_now: bool = False) -> StreamingQuery:
    """Copy the frauds of the scores table to the alerts table as they appear there."""
    make_folder(spark, tables.scores)  # the first scores may not be there yet
    frauds = spark.readStream.schema(LIVE_SCHEMA).parquet(tables.scores).where("fraud_label = 1")
    return _append(frauds, tables.alerts, f"{tables.checkpoint}/alerts", available_now)


def score_available(spark: SparkSession, topic: Topic, tables: LiveTables, registry_root: str, **options) -> DataFrame:
    """Score and alert on what the topic holds, then return the scores table."""
    start_scoring(spark, topic, tables, registry_root, available_now=True, **options).awaitTermination()
    start_alerting(spark, tables, available_now=True).awaitTermination()
    return spark.read.schema(LIVE_SCHEMA).parquet(tables.scores)
