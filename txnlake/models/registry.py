"""A model registry on shared storage: numbered versions of saved pipelines,
and a runs table of parameters and metrics.

Layout under the registry root::

    runs/                      Parquet table, one row per training run
    runs_models/<model_id>/    the model each run trained; a run that is repeated trains another
    models/<name>/<version>/   registered versions, 1, 2, ...
"""

from __future__ import annotations

import uuid

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DEFAULT_MODEL_NAME = "card-fraud"


def new_run_model_path(root: str) -> str:
    return f"{root.rstrip('/')}/runs_models/{uuid.uuid4().hex}"


def runs_path(root: str) -> str:
    return f"{root.rstrip('/')}/runs"


def _versions_root(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/models/{name}"


def _list_versions(spark: SparkSession, root: str, name: str) -> list[int]:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(_versions_root(root, name))
    fs = path.getFileSystem(conf)
    if not fs.exists(path):
        return []
    names = [status.getPath().getName() for status in fs.listStatus(path)]
    return sorted(int(n) for n in names if n.isdigit())


def latest_version(spark: SparkSession, root: str, name: str = DEFAULT_MODEL_NAME) -> str | None:
    versions = _list_versions(spark, root, name)
    return str(versions[-1]) if versions else None


def register(spark: SparkSession, model: PipelineModel, root: str, name: str = DEFAULT_MODEL_NAME) -> str:
    """Save ``model`` as the next numbered version; return the version."""
    versions = _list_versions(spark, root, name)
    version = str((versions[-1] if versions else 0) + 1)
    model.save(f"{_versions_root(root, name)}/{version}")
    return version


def load(root: str, version: str, name: str = DEFAULT_MODEL_NAME) -> PipelineModel:
    return PipelineModel.load(f"{_versions_root(root, name)}/{version}")


def record_runs(runs: DataFrame, root: str) -> None:
    runs.write.mode("append").parquet(runs_path(root))


def read_runs(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.option("mergeSchema", True).parquet(runs_path(root)).orderBy(F.col("started_at"))
