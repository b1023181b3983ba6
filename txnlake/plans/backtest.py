"""How the fraud model would have done in use: trained on the past, judged on the week after it."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnlake.functions.timestamps import parse_event_timestamp
from txnlake.models import evaluation, training
from txnlake.session import stored

_DAY_MICROS = 86_400_000_000
_METRICS = "precision double, recall double, f1 double, roc_auc double"


def week_of(ts: Column) -> Column:
    """The Monday, in UTC, of a timestamp's week."""
    day = F.floor(F.unix_micros(ts) / _DAY_MICROS)
    return F.date_from_unix_date((day - F.pmod(day + 3, F.lit(7))).cast("int"))  # day 0 was a Thursday


def weekly_backtest(silver: DataFrame, seed: int = training.DEFAULT_SEED) -> DataFrame:
    """For each week with rows but the first: a random forest trained on all earlier weeks scores it.

    Returns week_start, rows and frauds of the training weeks and of the week,
    and precision, recall and F1 at 0.5 and the AUC, null where undefined or
    where the training rows hold one label only.  A week's result depends on it
    and earlier weeks alone.  Rows without an event time are left out.
    """
    spark = silver.sparkSession
    weekly = silver.withColumns({"week_start": week_of(parse_event_timestamp("event_timestamp")), training.LABEL: training.label_of()})
    weekly = stored(weekly.where("week_start is not null").select("week_start", "event_id", *training.FEATURES, training.LABEL), "weekly-rows")
    counts = weekly.groupBy("week_start").agg(F.count(F.lit(1)).alias("rows"), F.sum(training.LABEL).alias("frauds")).orderBy("week_start").collect()
    weeks, scored = [], []
    rows = frauds = 0
    for week in counts:
        if rows:
            weeks.append((week.week_start, rows, frauds, week.rows, week.frauds))
        if 0 < frauds < rows:
            scored.append(_scores(weekly, week.week_start, seed))
        rows, frauds = rows + week.rows, frauds + week.frauds
    table = spark.createDataFrame(weeks, "week_start date, train_rows bigint, train_frauds bigint, test_rows bigint, test_frauds bigint")
    if not scored:
        return table.select("*", *(F.lit(None).cast(kind).alias(name) for name, kind in map(str.split, _METRICS.split(", "))))
    scores = reduce(DataFrame.unionByName, scored)
    label, by = F.col(training.LABEL), "week_start"
    confusion = evaluation.confusion_metrics(scores, label, F.col("prediction"), by).select(by, "precision", "recall", "f1")
    auc = evaluation.roc_auc(scores, label, F.col("fraud_probability"), by).select(by, "roc_auc")
    return table.join(confusion, by, "left").join(auc, by, "left")


def _scores(weekly: DataFrame, week_start, seed: int) -> DataFrame:
    """The week's rows as scored by a forest of all earlier ones."""
    earlier = weekly.where(F.col("week_start") < F.lit(week_start))
    model = training.train_model(training.with_weights(earlier, training.class_weights(earlier)), "random_forest", seed)
    week = weekly.where(F.col("week_start") == F.lit(week_start))
    return stored(training.score(model, week, ("week_start", training.LABEL)), "weekly-scores")
