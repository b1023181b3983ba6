"""The message topic: publish events and read records back, batch or stream.

With bootstrap servers configured this is Apache Kafka through Spark's
``kafka`` source and sink (``kafka.acks=all``).  Without them the topic is a
folder of Parquet record files with the Kafka source's seven columns, an
offline stand-in used for local runs and tests: each publish appends one
batch of files, and offsets continue per partition from the folder's current
maximum.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from txnlake.operators.ordering import with_global_index
from txnlake.schema import DEFAULT_TOPIC, TOPIC_SCHEMA
from txnlake.session import reliable_checkpoint

DEFAULT_PARTITIONS = 3


@dataclass(frozen=True)
class Topic:
    """Where a topic lives: Kafka servers, or an offline folder of records."""

    name: str = DEFAULT_TOPIC
    servers: str | None = None
    location: str | None = None
    partitions: int = DEFAULT_PARTITIONS
    # Offline only: a glob on file names, to read some record files of a folder.
    files: str | None = None

    def __post_init__(self) -> None:
        if not self.servers and not self.location:
            raise ValueError("a topic needs Kafka bootstrap servers or an offline location")


def _existing_offsets(spark: SparkSession, topic: Topic) -> DataFrame:
    schema = "partition int, _next bigint"
    try:
        log = read_topic(spark, topic)
    except Exception as err:  # no record file yet
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return spark.createDataFrame([], schema)
        raise
    return (
        log.filter(F.col("topic") == topic.name)
        .groupBy("partition")
        .agg((F.max("offset") + 1).alias("_next"))
    )


def publish(values: DataFrame, topic: Topic) -> int:
    """Write each row's ``value`` text as one record with a null key; return
    the number of records written.

    Kafka: the events are materialised once, then written with full
    acknowledgement and counted.  Offline: records get partitions and offsets from one
    materialisation of the rows, which also fixes their random ids and times.
    """
    records = values.select(F.col("value").cast("string").alias("value"))
    if topic.servers:
        records = reliable_checkpoint(records)
        (
            records.write.format("kafka")
            .option("kafka.bootstrap.servers", topic.servers)
            .option("topic", topic.name)
            .option("kafka.acks", "all")
            .save()
        )
        return records.count()
    placed, sent = _offline_records(records, topic)
    placed.write.mode("append").parquet(topic.location)
    return sent


def _offline_records(records: DataFrame, topic: Topic) -> tuple[DataFrame, int]:
    """Offline publish: spread records over partitions and give them offsets.

    Partitions come from a hash of the payload; offsets are exact positions
    within each partition, continuing after the records already there.
    """
    spark = records.sparkSession
    keyed = records.withColumn("_row", F.monotonically_increasing_id()).withColumn(
        "partition", F.pmod(F.xxhash64("value", "_row"), F.lit(topic.partitions)).cast("int")
    )
    indexed = with_global_index(keyed, [F.col("partition").asc(), F.col("_row").asc()], "_seq")
    starts = indexed.groupBy("partition").agg(F.min("_seq").alias("_first"), F.count(F.lit(1)).alias("_n"))
    sent = starts.agg(F.sum("_n")).first()[0] or 0
    nxt = _existing_offsets(spark, topic)
    placed = (
        indexed.join(F.broadcast(starts), "partition")  # one row for each partition
        .join(F.broadcast(nxt), "partition", "left")
        .withColumn("offset", F.coalesce("_next", F.lit(0)) + F.col("_seq") - F.col("_first"))
    )
    out = placed.select(
        F.lit(None).cast("binary").alias("key"),
        F.encode("value", "UTF-8").alias("value"),
        F.lit(topic.name).alias("topic"),
        "partition",
        F.col("offset").cast("bigint"),
        F.current_timestamp().alias("timestamp"),
        F.lit(0).alias("timestampType"),
    )
    return out, int(sent)


def _reader(spark: SparkSession, topic: Topic, stream: bool, max_per_trigger: int | None):
    if topic.servers:
        reader = (spark.readStream if stream else spark.read).format("kafka")
        reader = (
            reader.option("kafka.bootstrap.servers", topic.servers)
            .option("subscribe", topic.name)
            .option("startingOffsets", "earliest")
        )
        if stream and max_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", max_per_trigger)
        return reader.load()
    reader = (spark.readStream if stream else spark.read).schema(TOPIC_SCHEMA)
    if topic.files:
        reader = reader.option("pathGlobFilter", topic.files)
    if stream and max_per_trigger and isinstance(reader, DataStreamReader):
        reader = reader.option("maxFilesPerTrigger", max_per_trigger)
    return reader.parquet(topic.location).filter(F.col("topic") == topic.name)


def read_topic_stream(spark: SparkSession, topic: Topic, max_per_trigger: int | None = None) -> DataFrame:
    """Subscribe to the topic from its earliest offset as a streaming DataFrame."""
    return _reader(spark, topic, True, max_per_trigger)


def read_topic(spark: SparkSession, topic: Topic) -> DataFrame:
    """Every record currently on the topic, as a batch."""
    return _reader(spark, topic, False, None)
