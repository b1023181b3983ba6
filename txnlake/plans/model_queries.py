"""Named model queries over a folder holding ``bronze_landed``.

Each trains on the Silver rows computed from Bronze and keeps its models
and tables in a fresh folder under the session's checkpoint folder.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txnlake.models import training
from txnlake.plans.backtest import weekly_backtest
from txnlake.plans.refresh import Refresh
from txnlake.plans.settings import Settings
from txnlake.plans.silver_queries import BRONZE, silver_rows
from txnlake.plans.training import TrainingSet, batch_score, train_fraud_model
from txnlake.session import work_path
from txnlake.sources.tables import table_path


def training_features_query(spark: SparkSession, tables: str) -> DataFrame:
    """Each Silver row as event id, 29 feature values and a 0/1 fraud label."""
    return training.training_features(silver_rows(spark, tables))


def stratified_split_query(spark: SparkSession, tables: str) -> DataFrame:
    """The 80/20 train/test split within each label, by MD5 of the event id."""
    return training.stratified_split(training_features_query(spark, tables)).select(
        "event_id", training.LABEL, "split"
    )


def class_weights_query(spark: SparkSession, tables: str) -> DataFrame:
    """Balanced weights of the labels among the train rows."""
    split = training.stratified_split(training_features_query(spark, tables))
    return training.class_weights(split.filter(F.col("split") == "train"))


def _train_and_score(spark: SparkSession, tables: str, kind: str, seed: int) -> DataFrame:
    data = TrainingSet.from_silver(silver_rows(spark, tables))
    model = training.train_model(data.train, kind, seed)
    model.save(work_path(spark, f"model-{kind}"))
    return training.score(model, data.test, keep=("event_id", training.LABEL))


def train_random_forest_query(spark: SparkSession, tables: str, seed: int = training.DEFAULT_SEED) -> DataFrame:
    """Weighted random forest trained on the train rows; its test-row scores."""
    return _train_and_score(spark, tables, "random_forest", seed)


def train_boosted_trees_query(spark: SparkSession, tables: str, seed: int = training.DEFAULT_SEED) -> DataFrame:
    """Weighted gradient-boosted trees trained on the train rows; test-row scores."""
    return _train_and_score(spark, tables, "gbt", seed)


def feature_importance_query(spark: SparkSession, tables: str, seed: int = training.DEFAULT_SEED) -> DataFrame:
    """Each feature's share of the random forest's impurity decrease, ranked."""
    data = TrainingSet.from_silver(silver_rows(spark, tables))
    model = training.train_model(data.train, "random_forest", seed)
    # 29 (feature, importance) pairs read from the fitted model.
    pairs = spark.createDataFrame(training.feature_importance(model), "feature string, importance double")
    # The window orders 29 rows.
    order = Window.orderBy(F.col("importance").desc(), F.col("feature").asc())
    return pairs.withColumn("rank", F.row_number().over(order))


def train_fraud_model_query(spark: SparkSession, tables: str) -> DataFrame:
    """Train both model types, log their runs and register the best."""
    return train_fraud_model(spark, silver_rows(spark, tables), work_path(spark, "registry"))


def batch_score_query(spark: SparkSession, tables: str) -> DataFrame:
    """Train and register a model, then score every Silver row with it."""
    root = work_path(spark, "registry")
    rows = silver_rows(spark, tables)
    train_fraud_model(spark, rows, root)
    return batch_score(spark, rows, root, f"{root}/predictions")


def hourly_refresh_query(spark: SparkSession, tables: str) -> DataFrame:
    """Refresh Silver, predictions and Gold in a fresh folder from the folder's Bronze table."""
    root = work_path(spark, "refresh")
    settings = replace(
        Settings.from_env(), bronze_path=table_path(tables, BRONZE), bronze_earlier=None, silver_path=f"{root}/silver",
        gold_root=f"{root}/gold", model_root=f"{root}/registry", predictions_path=f"{root}/predictions", table_format="parquet",
    )
    return Refresh(spark, settings).run()


def weekly_backtest_query(spark: SparkSession, tables: str) -> DataFrame:
    """For each week, how a forest trained on all earlier ones scores it."""
    return weekly_backtest(silver_rows(spark, tables))
