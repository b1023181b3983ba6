"""The hourly refresh: everything behind the dashboard, from one state of Bronze.

Tasks run in order and each needs the one before it, so a failed task stops
the rest.  Tables are replaced whole, hence a failure leaves readers the last
refresh's tables.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnlake.models import registry
from txnlake.plans.gold import write_gold
from txnlake.plans.settings import Settings
from txnlake.plans.silver import silver_job
from txnlake.plans.training import batch_score, train_fraud_model
from txnlake.sources.tables import bronze_scan

log = logging.getLogger("txnlake")

Report = list[tuple[str, str, int]]  # task, table and its rows


class TaskFailed(RuntimeError):
    """A task of a run failed; ``done`` reports the tables written before."""

    def __init__(self, task: str, done: Report):
        super().__init__(f"{task} failed; written before it: {', '.join(table for _, table, _ in done) or 'nothing'}")
        self.task, self.done = task, done


def run_in_order(tasks: list[tuple[str, Callable[[], dict[str, int]]]]) -> Report:
    """Run named tasks one after another; each returns the rows of the tables it wrote."""
    report: Report = []
    for name, task in tasks:
        log.info("%s begins", name)
        try:
            written = task()
        except Exception as error:
            raise TaskFailed(name, report) from error
        report += [(name, table, rows) for table, rows in written.items()]
    return report


class Refresh:
    """One refresh.  Silver is read from Bronze once, and what follows reads that version of Silver."""

    def __init__(self, spark: SparkSession, settings: Settings):
        self.spark, self.settings = spark, settings
        self.silver: DataFrame | None = None
        self.predictions: DataFrame | None = None

    def check_bronze(self) -> dict[str, int]:
        s = self.settings
        if bronze_scan(self.spark, s.bronze_path, s.table_format, s.bronze_earlier).isEmpty():
            raise ValueError(f"{s.bronze_path} has no rows")
        return {}

    def run_silver(self) -> dict[str, int]:
        s = self.settings
        self.silver = silver_job(self.spark, s.bronze_path, s.silver_path, s.table_format, s.bronze_earlier)
        return {"silver": self.silver.count()}

    def run_inference(self) -> dict[str, int]:
        """Score Silver with the latest registered model; without one, train it first."""
        s = self.settings
        if registry.latest_version(self.spark, s.model_root) is None:
            train_fraud_model(self.spark, self.silver, s.model_root)
        path = s.predictions_path or f"{s.model_root}/predictions"
        self.predictions = batch_score(self.spark, self.silver, s.model_root, path, fmt=s.table_format)
        return {"predictions": self.predictions.count()}

    def run_gold(self) -> dict[str, int]:
        version = self.predictions.select("model_version").first()
        scores = self.predictions.withColumn("scored_at", F.current_timestamp())
        counts = write_gold(self.spark, self.silver, scores, self.settings.gold_root, version and version[0], self.settings.table_format)
        return {row.table_name: row.row_count for row in counts.collect()}

    def run(self) -> DataFrame:
        """Run all tasks; return and log a row for each table written: task, table_name and row_count."""
        tasks = [self.check_bronze, self.run_silver, self.run_inference, self.run_gold]
        report = run_in_order([(task.__name__, task) for task in tasks])
        for task, table, rows in report:
            log.info("%s wrote %s: %d rows", task, table, rows)
        return self.spark.createDataFrame(report, "task string, table_name string, row_count bigint")
