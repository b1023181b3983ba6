"""Silver features: calendar, cyclic hour, amount bin, rolling mean, z-score."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnlake.functions.amounts import amount_bin, high_amount_flag, zscore
from txnlake.functions.timestamps import cyclic_hour, parse_event_timestamp, utc_day_of_week, utc_hour
from txnlake.operators.ordering import BLOCK_ROWS, rolling_mean
from txnlake.schema import HIGH_AMOUNT_ZSCORE_THRESHOLD, ROLLING_WINDOW_ROWS


def with_event_ts(df: DataFrame, output_col: str = "event_ts") -> DataFrame:
    """Parse ``event_timestamp`` text to an instant; bad text gives null, the row stays."""
    return df.withColumn(output_col, parse_event_timestamp("event_timestamp"))


def temporal_features(df: DataFrame) -> DataFrame:
    """Hour, weekday (1 = Sunday) and cyclic hour, all in UTC.

    The parsed instant feeds the features but is not kept.
    """
    ts = parse_event_timestamp("event_timestamp")
    with_hour = df.withColumns(
        {"transaction_hour": utc_hour(ts), "transaction_day_of_week": utc_day_of_week(ts)}
    )
    sin, cos = cyclic_hour("transaction_hour")
    return with_hour.withColumns({"hour_sin": sin, "hour_cos": cos})


def amount_features(df: DataFrame) -> DataFrame:
    """Fixed-bound amount bin."""
    return df.withColumn("amount_bin", amount_bin("Amount"))


def amount_stats(df: DataFrame) -> DataFrame:
    """One row: row count, mean and sample standard deviation of Amount as double."""
    a = F.col("Amount").cast("double")
    return df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(a).alias("mean_amount"),
        F.stddev_samp(a).alias("stddev_amount"),
    )


def rolling_avg_amount(
    df: DataFrame, frame_rows: int = ROLLING_WINDOW_ROWS, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Mean Amount over each row and the rows just before it in one global
    sequence: event_timestamp text ascending, then event_id, nulls first."""
    order = [F.col("event_timestamp").asc_nulls_first(), F.col("event_id").asc_nulls_first()]
    return rolling_mean(
        df, F.col("Amount").cast("double"), order, "avg_amount_last_5", frame_rows, block_rows
    )


def outlier_features(
    df: DataFrame, stats_source: DataFrame | None = None,
    threshold: float = HIGH_AMOUNT_ZSCORE_THRESHOLD,
) -> DataFrame:
    """z-score of Amount against statistics over ``stats_source`` (default: ``df``)
    and the high-amount flag.

    The statistics are one scalar subquery: Spark computes them in one
    aggregation and hands each row two numbers, with no join and no driver
    round trip.
    """
    stats = amount_stats(stats_source if stats_source is not None else df)
    both = stats.select(F.struct("mean_amount", "stddev_amount")).scalar()
    with_stats = df.withColumn("_stats", both)
    score = zscore("Amount", F.col("_stats.mean_amount"), F.col("_stats.stddev_amount"))
    scored = with_stats.withColumn("amount_zscore", score).drop("_stats")
    return scored.withColumn("is_high_amount", high_amount_flag("amount_zscore", threshold))


def silver_features(rows: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """All eight Silver features over deduplicated rows."""
    return (
        rows.transform(temporal_features)
        .transform(amount_features)
        .transform(lambda d: rolling_avg_amount(d, block_rows=block_rows))
        .transform(outlier_features)
    )
