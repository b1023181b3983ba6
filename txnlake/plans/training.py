"""The training job and batch scoring.

train_fraud_model: Silver → training set → 80/20 split per label → balanced
weights → a weighted random forest and a weighted boosted-tree model, each
measured on the test rows, saved, and logged in the runs table; the best by
F1 (then AUC, then model type) is registered as a new version, reloaded and
checked to score exactly as before.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txnlake.models import evaluation, registry, training
from txnlake.session import stored
from txnlake.sources.tables import DEFAULT_FORMAT, load_table, overwrite_table

MODEL_TYPES = ("random_forest", "gbt")
EXPERIMENT = "card-fraud-detection"

PARAMS_TYPE = T.ArrayType(
    T.StructType([T.StructField("name", T.StringType()), T.StructField("value", T.StringType())])
)
RUN_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("experiment", T.StringType()),
        T.StructField("model_type", T.StringType()),
        T.StructField("model_version", T.StringType()),
        T.StructField("model_path", T.StringType()),
        T.StructField("params", PARAMS_TYPE),
        T.StructField("train_rows", T.LongType()),
        T.StructField("test_rows", T.LongType()),
        T.StructField("precision", T.DoubleType()),
        T.StructField("recall", T.DoubleType()),
        T.StructField("f1", T.DoubleType()),
        T.StructField("roc_auc", T.DoubleType()),
        T.StructField("status", T.StringType()),
        T.StructField("started_at", T.TimestampType()),
        T.StructField("ended_at", T.TimestampType()),
        T.StructField("is_best", T.BooleanType()),
    ]
)


@dataclass(frozen=True)
class TrainingSet:
    """Labelled Silver rows with their split and, for train rows, a weight."""

    train: DataFrame
    test: DataFrame

    @classmethod
    def from_silver(cls, silver: DataFrame) -> "TrainingSet":
        labelled = silver.withColumn(training.LABEL, training.label_of())
        split = training.stratified_split(labelled)
        train = split.filter(F.col("split") == "train")
        weights = training.class_weights(train)
        return cls(training.with_weights(train, weights), split.filter(F.col("split") == "test"))


def evaluate(scored: DataFrame) -> dict:
    """Precision, recall and F1 for label 1 at the scored threshold, and AUC."""
    conf = evaluation.confusion_metrics(scored, F.col(training.LABEL), F.col("prediction"))
    auc = evaluation.roc_auc(scored, F.col(training.LABEL), F.col("fraud_probability"))
    row = conf.select("precision", "recall", "f1").first()
    return {**row.asDict(), "roc_auc": auc.select("roc_auc").first()[0]}


def run_id(kind: str, seed: int, rows: int) -> str:
    """32 hex digits that tell a run by its parameters and a fingerprint of its training rows."""
    return hashlib.md5(repr((kind, training.model_params(kind, seed), rows)).encode()).hexdigest()


def train_fraud_model(
    spark: SparkSession,
    silver: DataFrame,
    registry_root: str,
    seed: int = training.DEFAULT_SEED,
    model_types: tuple[str, ...] = MODEL_TYPES,
) -> DataFrame:
    """Train, measure, save and log each model type; register the best."""
    data = TrainingSet.from_silver(silver)
    columns = ["event_id", *training.FEATURES, training.LABEL]
    train_rows, fingerprint = data.train.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*columns) % 2**31)).first()
    test_rows = data.test.count()
    runs = []
    models = {}
    for kind in model_types:
        started = datetime.now(timezone.utc)
        model = training.train_model(data.train, kind, seed)
        model_path = registry.new_run_model_path(registry_root)
        model.save(model_path)
        scored = stored(training.score(model, data.test, keep=("event_id", training.LABEL)), "test-scores")
        metrics = evaluate(scored)
        models[kind] = (model, scored)
        runs.append(
            {
                "run_id": run_id(kind, seed, fingerprint), "experiment": EXPERIMENT, "model_type": kind,
                "model_version": None, "model_path": model_path,
                "params": [{"name": k, "value": v} for k, v in training.model_params(kind, seed)],
                "train_rows": train_rows, "test_rows": test_rows, **metrics,
                "status": "FINISHED", "started_at": started, "ended_at": datetime.now(timezone.utc),
            }
        )

    def rank(run: dict) -> tuple:
        f1 = run["f1"] if run["f1"] is not None else -1.0
        auc = run["roc_auc"] if run["roc_auc"] is not None else -1.0
        return (-f1, -auc, run["model_type"])

    best = min(runs, key=rank)
    best_model, before = models[best["model_type"]]
    version = registry.register(spark, best_model, registry_root)
    reloaded = registry.load(registry_root, version)
    after = training.score(reloaded, data.test, keep=("event_id",))
    changed = before.join(after, "event_id").filter(
        (before["fraud_probability"] != after["fraud_probability"]) | (before["prediction"] != after["prediction"])
    ).count()
    if changed:
        raise RuntimeError(f"registered model version {version} scores {changed} test rows differently")
    for run in runs:
        run["is_best"] = run is best
        run["model_version"] = version if run is best else None
    table = spark.createDataFrame(runs, RUN_SCHEMA)
    registry.record_runs(table, registry_root)
    return table.select(
        "run_id", "model_type", "params", "train_rows", "test_rows",
        "precision", "recall", "f1", "roc_auc", "is_best",
    )


def batch_score(
    spark: SparkSession,
    silver: DataFrame,
    registry_root: str,
    predictions_path: str,
    version: str | None = None,
    threshold: float = 0.5,
    fmt: str = DEFAULT_FORMAT,
) -> DataFrame:
    """Score Silver with a registered version (default: the latest) and
    overwrite the predictions table; return it as read back."""
    chosen = version or registry.latest_version(spark, registry_root)
    if chosen is None:
        raise RuntimeError(f"no registered model under {registry_root}")
    model = registry.load(registry_root, chosen)
    scored = training.score(model, silver, keep=("event_id",), threshold=threshold)
    predictions = scored.select(
        "event_id",
        "fraud_probability",
        F.col("prediction").alias("fraud_label"),
        F.lit(chosen).alias("model_version"),
    )
    overwrite_table(predictions, predictions_path, fmt)
    return load_table(spark, predictions_path, fmt)
