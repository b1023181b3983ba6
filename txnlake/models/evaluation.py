"""Classifier metrics as DataFrame aggregations.

Both metrics are exact and distributed: confusion counts are one
aggregation pass, and the area under the ROC curve is the tie-aware
rank-sum statistic with ranks taken from a range-partitioned sort.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnlake.operators.ordering import with_global_index


def _ratio(num: Column, den: Column) -> Column:
    return F.try_divide(num.cast("double"), F.nullif(den, F.lit(0)).cast("double"))


def confusion_metrics(df: DataFrame, actual: Column, predicted: Column, *by: str) -> DataFrame:
    """tp, fp, tn, fn, precision, recall and F1 for the positive class 1, over all rows or for each value of ``by``.

    Each ratio is null when its divisor is zero.
    """
    a, p = actual, predicted

    def count(cond: Column) -> Column:
        return F.coalesce(F.sum(F.when(cond, 1).otherwise(0)), F.lit(0)).cast("bigint")

    counts = df.groupBy(*by).agg(
        count((a == 1) & (p == 1)).alias("tp"),
        count((a != 1) & (p == 1)).alias("fp"),
        count((a != 1) & (p != 1)).alias("tn"),
        count((a == 1) & (p != 1)).alias("fn"),
    )
    precision = _ratio(F.col("tp"), F.col("tp") + F.col("fp"))
    recall = _ratio(F.col("tp"), F.col("tp") + F.col("fn"))
    with_pr = counts.withColumns({"precision": precision, "recall": recall})
    f1 = F.try_divide(
        2 * F.col("precision") * F.col("recall"),
        F.nullif(F.col("precision") + F.col("recall"), F.lit(0.0)),
    )
    return with_pr.withColumn("f1", f1)


def roc_auc(df: DataFrame, actual: Column, score: Column, *by: str) -> DataFrame:
    """positives, negatives and the area under the ROC curve, over all rows or for each value of ``by``.

    AUC = (sum of positive ranks − P(P+1)/2) / (P·N), with tied scores
    sharing their average rank, so a tie counts one half.  Null when either
    class is absent.  A group's ranks are its positions in one global order
    less those before its first, so groups of any size share one sort.
    """
    rows = df.select(*by, score.cast("double").alias("_score"), F.when(actual == 1, 1).otherwise(0).alias("_pos"))
    # A unique tie-breaker keeps ranges balanced when many rows share a score.
    rows = rows.withColumn("_row", F.monotonically_increasing_id())
    indexed = with_global_index(rows, [*map(F.col, by), F.col("_score").asc(), F.col("_row").asc()], "_seq")
    per_score = indexed.groupBy(*by, "_score").agg(
        F.min("_seq").alias("_first"),
        F.max("_seq").alias("_last"),
        F.sum("_pos").alias("_p"),
        F.count(F.lit(1)).alias("_n"),
    )
    # Average 1-based rank of the tied block is (first + last) / 2 + 1 - start.
    sums = per_score.groupBy(*by).agg(
        F.sum(F.col("_p") * ((F.col("_first") + F.col("_last")) / 2.0 + 1.0)).alias("_rank_sum"),
        F.min("_first").alias("_start"),
        F.coalesce(F.sum("_p"), F.lit(0)).cast("bigint").alias("positives"),
        F.coalesce(F.sum(F.col("_n") - F.col("_p")), F.lit(0)).cast("bigint").alias("negatives"),
    )
    pos, neg = F.col("positives").cast("double"), F.col("negatives").cast("double")
    auc = F.when(
        (F.col("positives") > 0) & (F.col("negatives") > 0),
        (F.col("_rank_sum") - pos * F.col("_start") - pos * (pos + 1) / 2.0) / (pos * neg),
    )
    return sums.select(*by, "positives", "negatives", auc.alias("roc_auc"))
