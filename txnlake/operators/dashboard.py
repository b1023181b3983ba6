"""Data for the dashboard panels: latest transactions, score histogram, alerts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def transaction_feed(silver_with_ts: DataFrame, k: int = 50) -> DataFrame:
    """The k latest transactions by event time, latest first, ties by event id.

    Rows with no event time come last.  Planned as a distributed top-k
    (each task keeps its own k best, then one merge of k rows per task).
    """
    order = [F.col("event_ts").desc_nulls_last(), F.col("event_id").asc_nulls_first()]
    top = silver_with_ts.orderBy(*order).limit(k)
    # The window runs over at most k rows.
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    return ranked.select(
        "rank", "event_id", "event_ts", "Amount", "amount_bin", "is_high_amount", "Class"
    )


def decile(p: Column) -> Column:
    """0 to 9 for a probability, those outside [0, 1] counting with the nearest; null for null and NaN."""
    return F.when(p.isNotNull() & ~F.isnan(p), F.least(F.greatest(F.floor(p * 10), F.lit(0)), F.lit(9))).cast("int")


def fraud_distribution(scored: DataFrame) -> DataFrame:
    """Scored events counted by probability decile (0 to 9) and true label."""
    label = F.when(F.col("Class") == 1, 1).otherwise(0)
    return scored.groupBy(decile(F.col("fraud_probability")).alias("decile"), label.alias("label")).agg(
        F.count(F.lit(1)).alias("txn_count")
    )


def fraud_alerts(scored: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Scored events whose probability reaches the threshold; null never alerts."""
    return scored.filter(F.col("fraud_probability") >= threshold).select(
        "event_id", "event_timestamp", "Amount", "fraud_probability", "model_version"
    )
