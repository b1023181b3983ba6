"""Pipeline monitoring: late arrivals, ingest batches, model versions side by side."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnlake.functions.timestamps import parse_event_timestamp
from txnlake.models.evaluation import confusion_metrics, roc_auc
from txnlake.operators.aggregates import with_surrogate_keys
from txnlake.operators.cleaning import parse_payload

# Upper bounds, in seconds, of the arrival-lag bands, with their labels.
LAG_BANDS = (
    (60, "under_1m"),
    (600, "1m_10m"),
    (3600, "10m_1h"),
    (6 * 3600, "1h_6h"),
    (36 * 3600, "6h_36h"),
)
OVER_LAST_BAND = "over_36h"


def _lag_band(lag_seconds: Column) -> Column:
    band = F.when(lag_seconds.isNull(), F.lit("unparsed")).when(lag_seconds < 0, F.lit("ahead"))
    for bound, label in LAG_BANDS:
        band = band.when(lag_seconds < bound, F.lit(label))
    return band.otherwise(F.lit(OVER_LAST_BAND))


def late_arrivals(bronze: DataFrame) -> DataFrame:
    """Bronze rows by partition and arrival-lag band (broker time minus event time).

    Rows whose payload has no parseable event time form the ``unparsed``
    band; events stamped after the broker time form ``ahead``.
    """
    event_ts = parse_event_timestamp(parse_payload("value").getField("event_timestamp"))
    lag = (F.unix_micros("kafka_timestamp") - F.unix_micros(event_ts)) / 1_000_000
    rows = bronze.select("_kafka_partition", lag.alias("lag_seconds"))
    return rows.groupBy("_kafka_partition", _lag_band(F.col("lag_seconds")).alias("lag_band")).agg(
        F.count(F.lit(1)).alias("rows"), F.max("lag_seconds").alias("max_lag_seconds")
    )


def ingest_batches(bronze: DataFrame) -> DataFrame:
    """Per ingest batch (``_ingested_at``): rows, distinct records, broker-time
    span and the largest wait between broker time and landing."""
    record = F.struct("topic", "_kafka_partition", "_kafka_offset")
    wait = (F.unix_micros("_ingested_at") - F.unix_micros("kafka_timestamp")) / 1_000_000
    return bronze.groupBy("_ingested_at").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(record).alias("distinct_records"),
        F.min("kafka_timestamp").alias("first_kafka_timestamp"),
        F.max("kafka_timestamp").alias("last_kafka_timestamp"),
        F.max(wait).alias("max_wait_seconds"),
    )


def model_version_comparison(scored: DataFrame) -> DataFrame:
    """Per model version: confusion counts, precision, recall, F1 and AUC on
    the Silver events it scored (latest score per event)."""
    labelled = scored.filter(F.col("fraud_label").isNotNull())
    actual = F.when(F.col("Class") == 1, 1).otherwise(0)
    conf = confusion_metrics(labelled, actual, F.col("fraud_label"), "model_version")
    rated = scored.filter(F.col("fraud_probability").isNotNull())
    aucs = roc_auc(rated, F.col("Class"), F.col("fraud_probability"), "model_version")
    return conf.join(aucs.select("model_version", "roc_auc"), "model_version", "full")


def customer_velocity(rows: DataFrame, width: str = "1 hour", slide: str = "15 minutes") -> DataFrame:
    """Per surrogate customer and sliding event-time window: transactions,
    amount and frauds.  Windows are aligned to the epoch in UTC; rows with no
    parseable event time are left out.  Aggregated with map-side combining,
    so a customer with a large share of events is pre-aggregated per task.
    """
    keyed = with_surrogate_keys(rows).withColumn("event_ts", parse_event_timestamp("event_timestamp"))
    timed = keyed.filter(F.col("event_ts").isNotNull())
    win = F.window("event_ts", width, slide)
    out = timed.groupBy("customer_id", win.alias("w")).agg(
        F.count(F.lit(1)).alias("txn_count"),
        F.sum("Amount").alias("total_amount"),
        F.sum(F.when(F.col("Class") == 1, 1).otherwise(0)).cast("bigint").alias("fraud_count"),
    )
    return out.select(
        "customer_id",
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        "txn_count",
        "total_amount",
        "fraud_count",
    )
