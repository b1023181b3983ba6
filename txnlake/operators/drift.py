"""Drift of a model's scores: each day's fraud probabilities against those at its training."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnlake.operators.dashboard import decile
from txnlake.operators.ordering import with_running_total
from txnlake.session import stored

DECILES = 10
# A distance beyond this factor times sqrt(1/n + 1/m) comes about by chance about once in 100 times.
CRITICAL_FACTOR = 1.63

_DAY_MICROS = 86_400_000_000


def _shares(total: str) -> Column:
    """The share of each decile among rows (p, n) that number ``total``."""
    counts = [F.sum(F.when(decile(F.col("p")) == i, F.col("n")).otherwise(0)) for i in range(DECILES)]
    return F.transform(F.array(*counts), lambda count: count / F.sum("n")).alias(total)


def score_drift(scores: DataFrame, training: DataFrame) -> DataFrame:
    """Per model version and UTC day of ``scores``: how far its probabilities lie from the training ones.

    ``drift`` is the greatest difference, over all x, between the shares of both
    sets that are at most x (the Kolmogorov-Smirnov distance), and ``shifted``
    tells whether chance hardly explains it.  ``scored_shares`` and
    ``training_shares`` list the shares by decile.  Repeated score records count
    once; null and NaN probabilities don't count.  A version without training
    probabilities has null shares, drift and flag.

    Between two scored values only the training share grows, so the difference
    is greatest at a scored value or just before one.  The shares there come from
    running totals over all rows in a distributed order, so that no version's or
    day's rows have to meet in one task.
    """
    p = F.col("fraud_probability")
    valid = p.isNotNull() & ~F.isnan(p)
    day = F.date_from_unix_date(F.floor(F.unix_micros("scored_at") / _DAY_MICROS).cast("int"))
    scored = scores.distinct().where(valid).groupBy("model_version", day.alias("scoring_day"), p.alias("p"))
    scored = stored(scored.agg(F.count("*").alias("n")), "scored-values")
    trained = stored(training.where(valid).groupBy("model_version", p.alias("p")).agg(F.count("*").alias("n")), "trained-values")

    same = trained.withColumnRenamed("n", "tied")  # training rows at the very value
    points = scored.join(same, ["model_version", "p"], "left").fillna(0, ["tied"])
    points = with_running_total(points, [F.col("model_version"), F.col("scoring_day"), F.col("p")], "n", "scored_to")
    points = points.withColumn("trained", F.lit(0).cast("long")).unionByName(
        trained.select("model_version", "p", F.col("n").alias("trained")), allowMissingColumns=True
    )
    order = [F.col("model_version"), F.col("p"), F.col("scoring_day").asc_nulls_first()]
    points = stored(with_running_total(points, order, "trained", "trained_to"), "running-shares")

    # A row for each version and day, and for each version: what precedes them in the running totals.
    days = points.where("scoring_day is not null").groupBy("model_version", "scoring_day").agg(
        F.sum("n").alias("scored"), F.min(F.expr("scored_to - n")).alias("scored_before"), _shares("scored_shares")
    )
    versions = points.groupBy("model_version").agg(
        F.sum("trained").alias("trained_total"), F.min(F.expr("trained_to - trained")).alias("trained_before")
    )
    shares = trained.groupBy("model_version").agg(_shares("training_shares"))
    groups = stored(days.join(versions, "model_version").join(shares, "model_version", "left"), "drift-groups")

    apart = F.expr(
        "greatest(abs((scored_to - scored_before) / scored - (trained_to - trained_before) / trained_total),"
        " abs((scored_to - n - scored_before) / scored - (trained_to - tied - trained_before) / trained_total))"
    )
    of_group = points.join(groups.where("trained_total > 0"), ["model_version", "scoring_day"])
    drift = of_group.groupBy("model_version", "scoring_day").agg(F.max(apart).alias("drift"))
    chance = F.lit(CRITICAL_FACTOR) * F.expr("sqrt((scored + trained_total) / (scored * trained_total))")
    return groups.join(drift, ["model_version", "scoring_day"], "left").select(
        "model_version", "scoring_day", "scored", F.col("trained_total").alias("trained"), "scored_shares", "training_shares",
        "drift", F.when(F.col("drift").isNotNull(), F.col("drift") > chance).alias("shifted"),
    )
