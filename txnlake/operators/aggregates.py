"""Gold aggregates: totals and fraud rates per customer, merchant and hour."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnlake.functions.keys import DEFAULT_KEY_PRECISION, surrogate_key
from txnlake.operators.ordering import with_global_index

CUSTOMER_COMPONENTS = ("V1", "V2", "V3")
MERCHANT_COMPONENTS = ("V4", "V5", "V6")


def with_surrogate_keys(df: DataFrame, precision: int = DEFAULT_KEY_PRECISION) -> DataFrame:
    """Add ``customer_id`` from V1..V3 and ``merchant_id`` from V4..V6."""
    return df.withColumns(
        {
            "customer_id": surrogate_key(CUSTOMER_COMPONENTS, precision),
            "merchant_id": surrogate_key(MERCHANT_COMPONENTS, precision),
        }
    )


def _is_fraud(label: str) -> Column:
    return F.when(F.col(label) == 1, 1).otherwise(0)


def _total_columns(label: str, with_avg: bool = True) -> list[Column]:
    cols = [F.count(F.lit(1)).alias("txn_count"), F.sum("Amount").alias("total_amount")]
    if with_avg:
        cols.append(F.avg(F.col("Amount").cast("double")).alias("avg_amount"))
    cols.append(F.sum(_is_fraud(label)).cast("bigint").alias("fraud_count"))
    return cols


def totals(df: DataFrame, key: str, label: str = "Class") -> DataFrame:
    """Per key: txn_count, total_amount, avg_amount, fraud_count, fraud_rate.

    A null key is one more group.  Hash aggregation with partial
    (map-side) aggregation, so a key holding a large share of rows is
    combined before the shuffle.
    """
    return (
        df.groupBy(key)
        .agg(*_total_columns(label))
        .withColumn("fraud_rate", F.col("fraud_count") / F.col("txn_count"))
    )


def exact_quantile(
    df: DataFrame, group: str, value: str, q: float, tie_breaker: str, output_col: str
) -> DataFrame:
    """Continuous quantile of ``value`` per ``group``, exact and distributed.

    With a group's n values sorted ascending, the answer is the value at
    position q × (n − 1), interpolated between neighbours.  Rather than
    gathering each group's values in one task, the narrow (group, value)
    rows get exact global positions from a range-partitioned sort; each
    group then needs only its two neighbouring rows.  ``tie_breaker`` makes
    the sort keys unique so even one very large group spreads over many
    ranges.  ``group`` must have few values: one row for each is broadcast.
    """
    v = F.col(value).cast("double")
    narrow = df.select(F.col(group), v.alias("_v"), F.col(tie_breaker).alias("_tie"))
    order = [
        F.col(group).asc_nulls_first(),
        F.col("_v").asc_nulls_first(),
        F.col("_tie").asc_nulls_first(),
    ]
    indexed = with_global_index(narrow, order, "_seq")
    bounds = indexed.groupBy(group).agg(
        F.min("_seq").alias("_start"), F.count(F.lit(1)).alias("_n")
    )
    pos = F.lit(q) * (F.col("_n") - 1)
    bounds = bounds.withColumns({"_lo": F.floor(pos), "_hi": F.ceil(pos), "_frac": pos - F.floor(pos)})
    joined = indexed.join(F.broadcast(bounds), indexed[group].eqNullSafe(bounds[group])).drop(bounds[group])
    rel = F.col("_seq") - F.col("_start")
    picked = joined.filter((rel == F.col("_lo")) | (rel == F.col("_hi")))
    return picked.groupBy(group).agg(
        (
            F.min(F.when(rel == F.col("_lo"), F.col("_v")))
            + F.first("_frac")
            * (F.max(F.when(rel == F.col("_hi"), F.col("_v"))) - F.min(F.when(rel == F.col("_lo"), F.col("_v"))))
        ).alias(output_col)
    )


def hourly_totals(
    df: DataFrame, exact: bool = True, q: float = 0.95, label: str = "Class",
    accuracy: int = 10_000,
) -> DataFrame:
    """Per transaction_hour: totals, fraud rate and the q-quantile amount.

    ``exact`` uses :func:`exact_quantile`; otherwise ``percentile_approx``
    with the given accuracy (rank error about n / accuracy) in the same
    aggregation pass.
    """
    key = "transaction_hour"
    aggs = _total_columns(label, with_avg=False)
    if exact:
        base = df.groupBy(key).agg(*aggs)
        p95 = exact_quantile(df, key, "Amount", q, "event_id", "p95_amount")
        out = base.join(p95, base[key].eqNullSafe(p95[key]), "left").drop(p95[key])
    else:
        approx = F.percentile_approx(F.col("Amount").cast("double"), q, accuracy)
        out = df.groupBy(key).agg(*aggs, approx.alias("p95_amount"))
    out = out.withColumn("fraud_rate", F.col("fraud_count") / F.col("txn_count"))
    return out.select(key, "txn_count", "total_amount", "fraud_count", "fraud_rate", "p95_amount")
