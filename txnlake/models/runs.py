"""The training-run log: picking the best run and the metrics panel."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnlake.schema import DEFAULT_EXPERIMENT


def distinct_runs(runs: DataFrame) -> DataFrame:
    """One row per run id; a run logged more than once counts once."""
    return runs.dropDuplicates(["run_id"])


def _finished(runs: DataFrame, experiment: str | None) -> DataFrame:
    out = distinct_runs(runs).filter(F.col("status") == "FINISHED")
    if experiment is not None:
        out = out.filter(F.col("experiment") == experiment)
    return out


def best_run_order():
    """Highest f1, then highest roc_auc (null or NaN last), earliest start, smallest id."""
    auc = F.nanvl(F.col("roc_auc"), F.lit(None).cast("double"))
    return [F.col("f1").desc(), auc.desc_nulls_last(), F.col("started_at").asc(), F.col("run_id").asc()]


def select_best_model(runs: DataFrame, experiment: str = DEFAULT_EXPERIMENT) -> DataFrame:
    """The single best finished run by F1; no candidate gives no row."""
    candidates = _finished(runs, experiment).filter(F.col("f1").isNotNull() & ~F.isnan("f1"))
    return (
        candidates.orderBy(*best_run_order())
        .limit(1)
        .select("run_id", "model_type", "model_version", "params", "f1", "roc_auc", "started_at")
    )


def model_metrics_panel(runs: DataFrame, experiment: str = DEFAULT_EXPERIMENT) -> DataFrame:
    """Metrics of every finished run, with the run :func:`select_best_model` picks marked."""
    best = select_best_model(runs, experiment).select("run_id")
    best_id = best.agg(F.max("run_id")).scalar()
    finished = _finished(runs, None)
    return finished.select(
        "run_id", "model_type", "model_version", "started_at",
        "precision", "recall", "f1", "roc_auc",
        F.coalesce(F.col("run_id") == best_id, F.lit(False)).alias("is_best"),
    )
