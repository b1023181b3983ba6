"""Fraud scores from deployed models, and their join with Silver."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnlake.operators.cleaning import keep_first

SCORE_COLUMNS = ("fraud_probability", "fraud_label", "model_version")


def latest_scores(scores: DataFrame, model_version: str | None = None) -> DataFrame:
    """One row per (event_id, model_version): the latest scoring.

    Ties on ``scored_at`` go to the higher probability, nulls last.  Ids are
    compared exactly.  With ``model_version`` given, only that version is
    kept and the rows are grouped by event id alone, so a join on event id
    can reuse the same shuffle.
    """
    order = [F.col("scored_at").desc_nulls_last(), F.col("fraud_probability").desc_nulls_last()]
    if model_version is None:
        keys = ["event_id", "model_version"]
    else:
        scores = scores.filter(F.col("model_version") == model_version)
        keys = ["event_id"]
    return keep_first(scores, keys, order).select(
        "event_id", "model_version", "fraud_probability", "fraud_label", "scored_at"
    )


def fraud_scores(silver: DataFrame, latest: DataFrame) -> DataFrame:
    """Silver rows joined to one version's latest scores on exactly equal event id.

    Events without a score and scores without an event are left out.
    """
    chosen = latest.select("event_id", *SCORE_COLUMNS)
    return silver.join(chosen, "event_id", "inner").select(*silver.columns, *SCORE_COLUMNS)
