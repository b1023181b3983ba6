"""Layer health checks: one aggregation pass per table, one row of results."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnlake.schema import FEATURE_COLUMNS, SILVER_COLUMNS


def bronze_checks(bronze: DataFrame, expected: int | None = None) -> DataFrame:
    """Row and record counts, repeats, tombstones, partitions and broker time range.

    One shuffle: rows are grouped by record (topic, partition, offset),
    combining exact repeats map-side, and the grouped rows are aggregated
    again.  ``count_matches`` compares distinct records with the number of
    events sent, when that number is given.
    """
    per_record = bronze.groupBy("topic", "_kafka_partition", "_kafka_offset").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.sum(F.when(F.col("value").isNull(), 1).otherwise(0)).alias("_nulls"),
        F.min("kafka_timestamp").alias("_first"),
        F.max("kafka_timestamp").alias("_last"),
    )
    out = per_record.agg(
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("distinct_records"),
        F.coalesce(F.sum("_nulls"), F.lit(0)).cast("bigint").alias("null_values"),
        F.count_distinct("_kafka_partition").alias("partitions"),
        F.min("_first").alias("first_kafka_timestamp"),
        F.max("_last").alias("last_kafka_timestamp"),
    )
    matches = F.lit(None).cast("boolean") if expected is None else F.col("distinct_records") == F.lit(expected)
    return out.select(
        "rows",
        "distinct_records",
        (F.col("rows") - F.col("distinct_records")).alias("repeated_rows"),
        "null_values",
        "partitions",
        "first_kafka_timestamp",
        "last_kafka_timestamp",
        matches.alias("count_matches"),
    )


def silver_checks(silver: DataFrame) -> DataFrame:
    """Unique ids, complete columns, non-null features and the fraud rate."""
    missing = sum(1 for c in SILVER_COLUMNS if c not in silver.columns)
    any_null = F.lit(False)
    for c in FEATURE_COLUMNS:
        any_null = any_null | (F.col(c).isNull() if c in silver.columns else F.lit(True))
    # Null ids count as one more distinct value.
    distinct_ids = F.count_distinct("event_id") + F.max(F.when(F.col("event_id").isNull(), 1).otherwise(0))
    out = silver.agg(
        F.count(F.lit(1)).alias("rows"),
        F.coalesce(distinct_ids, F.lit(0)).cast("bigint").alias("distinct_ids"),
        F.sum(F.when(any_null, 1).otherwise(0)).cast("bigint").alias("null_feature_rows"),
        F.sum(F.when(F.col("Class") == 1, 1).otherwise(0)).cast("bigint").alias("fraud_rows"),
    )
    return out.select(
        "rows",
        "distinct_ids",
        (F.col("rows") == F.col("distinct_ids")).alias("ids_unique"),
        F.lit(missing).cast("int").alias("missing_columns"),
        F.coalesce("null_feature_rows", F.lit(0)).cast("bigint").alias("null_feature_rows"),
        F.coalesce("fraud_rows", F.lit(0)).cast("bigint").alias("fraud_rows"),
        F.try_divide(F.col("fraud_rows"), F.nullif(F.col("rows"), F.lit(0))).cast("double").alias("fraud_rate"),
    )


def gold_checks(scored: DataFrame, hourly: DataFrame) -> DataFrame:
    """Probabilities within [0, 1], all 24 hours present, fraud rate of scored rows.

    Of ``hourly``, a row for each hour, only ``transaction_hour`` is read.
    """
    p = F.col("fraud_probability")
    bad = p.isNull() | F.isnan(p) | (p < 0) | (p > 1)
    s = scored.agg(
        F.count(F.lit(1)).alias("scored_rows"),
        F.sum(F.when(bad, 1).otherwise(0)).cast("bigint").alias("bad_probability_rows"),
        F.sum(F.when(F.col("Class") == 1, 1).otherwise(0)).cast("bigint").alias("_fraud"),
    )
    hour = F.col("transaction_hour")
    hours = hourly.agg(
        F.struct(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct(F.when(hour.between(0, 23), hour)).alias("valid"),
        )
    ).scalar()
    s = s.withColumn("_hours", hours)
    return s.select(
        "scored_rows",
        F.coalesce("bad_probability_rows", F.lit(0)).cast("bigint").alias("bad_probability_rows"),
        F.col("_hours.rows").alias("hourly_rows"),
        (F.col("_hours.valid") == 24).alias("all_hours"),
        F.try_divide(F.col("_fraud").cast("double"), F.nullif(F.col("scored_rows"), F.lit(0))).alias("fraud_rate"),
    )


def table_totals(silver: DataFrame, stage: str) -> DataFrame:
    """One row that tells Silver tables apart: rows, total amount and frauds, under the name of a ``stage``."""
    return silver.agg(
        F.lit(stage).alias("stage"),
        F.count(F.lit(1)).alias("row_count"),
        F.sum("Amount").cast("decimal(28,2)").alias("total_amount"),
        F.count_if(F.col("Class") == 1).alias("fraud_count"),
    )
