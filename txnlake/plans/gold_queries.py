"""Named queries over a folder holding ``bronze_landed``, ``score_records``
and ``model_runs``: Gold tables, scores, metrics, health checks and
dashboard data.  Each takes ``(spark, tables)`` and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnlake.models import evaluation, runs
from txnlake.operators import aggregates, checks, dashboard, diagnostics, drift, features, monitoring, scores, velocity
from txnlake.plans import gold
from txnlake.plans.silver_queries import bronze, silver, silver_rows, stored_rows
from txnlake.schema import DEFAULT_EXPERIMENT, DEFAULT_MODEL_VERSION
from txnlake.session import stored, work_path
from txnlake.sources.tables import read_table


def score_records(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "score_records")


def model_runs(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "model_runs")


def latest_scores_query(spark: SparkSession, tables: str) -> DataFrame:
    """The most recent score of each event by each model version."""
    return scores.latest_scores(score_records(spark, tables))


def _latest(spark: SparkSession, tables: str, model_version: str) -> DataFrame:
    return scores.latest_scores(score_records(spark, tables), model_version)


def gold_fraud_scores_query(
    spark: SparkSession, tables: str, model_version: str = DEFAULT_MODEL_VERSION
) -> DataFrame:
    """Silver rows with one model version's latest probability, label and version."""
    return scores.fraud_scores(silver(spark, tables), _latest(spark, tables, model_version))


def _scored_rows(spark: SparkSession, tables: str, model_version: str) -> DataFrame:
    """Silver rows before features joined to the version's latest scores.

    Enough for metrics and panels that need no rolling or z-score feature.
    """
    rows = features.amount_features(silver_rows(spark, tables))
    return scores.fraud_scores(rows, _latest(spark, tables, model_version))


def surrogate_keys_query(spark: SparkSession, tables: str) -> DataFrame:
    """Customer and merchant ids hashed from V1..V3 and V4..V6 of each Silver row."""
    return aggregates.with_surrogate_keys(silver_rows(spark, tables)).select(
        "event_id", "customer_id", "merchant_id"
    )


def gold_by_customer_query(spark: SparkSession, tables: str) -> DataFrame:
    """Totals and fraud rate per customer."""
    return gold.gold_by_customer(silver_rows(spark, tables))


def gold_by_merchant_query(spark: SparkSession, tables: str) -> DataFrame:
    """Totals and fraud rate per merchant."""
    return gold.gold_by_merchant(silver_rows(spark, tables))


def gold_by_hour_query(spark: SparkSession, tables: str) -> DataFrame:
    """Totals, fraud rate and exact 95th-percentile amount per UTC hour."""
    rows = features.temporal_features(silver_rows(spark, tables))
    return aggregates.hourly_totals(rows, exact=True)


def gold_by_hour_approx_query(spark: SparkSession, tables: str) -> DataFrame:
    """Hourly totals with an approximate 95th-percentile amount, one aggregation pass."""
    rows = features.temporal_features(silver_rows(spark, tables))
    return aggregates.hourly_totals(rows, exact=False)


def transaction_feed_query(spark: SparkSession, tables: str, k: int = 50) -> DataFrame:
    """The k latest Silver transactions by event time.

    The feed shows no rolling mean, so it is built from the Silver rows with
    the bin and outlier features only.
    """
    cleaned = stored_rows(spark, tables, "event_id", "event_timestamp", "Amount", "Class")
    rows = features.outlier_features(features.amount_features(cleaned))
    return dashboard.transaction_feed(features.with_event_ts(rows), k)


def fraud_distribution_query(
    spark: SparkSession, tables: str, model_version: str = DEFAULT_MODEL_VERSION
) -> DataFrame:
    """Scored events by probability decile and true label."""
    return dashboard.fraud_distribution(_scored_rows(spark, tables, model_version))


def fraud_alerts_query(
    spark: SparkSession, tables: str, model_version: str = DEFAULT_MODEL_VERSION,
    threshold: float = 0.5,
) -> DataFrame:
    """Scored events whose fraud probability reaches the threshold."""
    return dashboard.fraud_alerts(_scored_rows(spark, tables, model_version), threshold)


def confusion_metrics_query(
    spark: SparkSession, tables: str, model_version: str = DEFAULT_MODEL_VERSION
) -> DataFrame:
    """Confusion counts, precision, recall and F1 of a version's labels against Class."""
    scored = _scored_rows(spark, tables, model_version).filter(F.col("fraud_label").isNotNull())
    out = evaluation.confusion_metrics(
        scored, F.when(F.col("Class") == 1, 1).otherwise(0), F.col("fraud_label")
    )
    return out.select(F.lit(model_version).alias("model_version"), "*")


def roc_auc_query(
    spark: SparkSession, tables: str, model_version: str = DEFAULT_MODEL_VERSION
) -> DataFrame:
    """Area under the ROC curve of a version's probabilities against Class."""
    scored = _scored_rows(spark, tables, model_version).filter(
        F.col("fraud_probability").isNotNull()
    )
    out = evaluation.roc_auc(scored, F.col("Class"), F.col("fraud_probability"))
    return out.select(F.lit(model_version).alias("model_version"), "*")


def bronze_layer_checks_query(spark: SparkSession, tables: str, expected: int | None = None) -> DataFrame:
    """Bronze health in one row."""
    return checks.bronze_checks(bronze(spark, tables), expected)


def silver_layer_checks_query(spark: SparkSession, tables: str) -> DataFrame:
    """Silver health in one row."""
    return checks.silver_checks(silver(spark, tables))


def gold_layer_checks_query(
    spark: SparkSession, tables: str, model_version: str = DEFAULT_MODEL_VERSION
) -> DataFrame:
    """Gold health in one row: probability range, hour coverage, fraud rate."""
    rows = stored_rows(spark, tables, "event_id", "event_timestamp", "Class")
    hours = features.temporal_features(rows).select("transaction_hour").distinct()
    return checks.gold_checks(scores.fraud_scores(rows, _latest(spark, tables, model_version)), hours)


def dropped_row_counts_query(spark: SparkSession, tables: str) -> DataFrame:
    """Bronze rows by why Silver drops or keeps them."""
    return diagnostics.dropped_row_counts(bronze(spark, tables))


def redelivered_events_query(spark: SparkSession, tables: str) -> DataFrame:
    """Event ids that reach Bronze more than once."""
    return diagnostics.redelivered_events(bronze(spark, tables))


def select_best_model_query(
    spark: SparkSession, tables: str, experiment: str = DEFAULT_EXPERIMENT
) -> DataFrame:
    """The best finished training run by F1."""
    return runs.select_best_model(model_runs(spark, tables), experiment)


def model_metrics_panel_query(spark: SparkSession, tables: str) -> DataFrame:
    """Metrics of every finished run, with the best run marked."""
    return runs.model_metrics_panel(model_runs(spark, tables))


def gold_job_query(
    spark: SparkSession, tables: str, model_version: str = DEFAULT_MODEL_VERSION
) -> DataFrame:
    """Write the four Gold tables into a fresh folder; report their row counts."""
    root = work_path(spark, "gold")
    return gold.build_gold(
        spark, silver(spark, tables), score_records(spark, tables), root, model_version
    )


def late_arrivals_query(spark: SparkSession, tables: str) -> DataFrame:
    """Bronze rows by partition and how long after their event time they reached the topic."""
    return monitoring.late_arrivals(bronze(spark, tables))


def ingest_batches_query(spark: SparkSession, tables: str) -> DataFrame:
    """Rows, records and waits per Bronze ingest batch."""
    return monitoring.ingest_batches(bronze(spark, tables))


def model_version_comparison_query(spark: SparkSession, tables: str) -> DataFrame:
    """Every model version's confusion metrics and AUC on the Silver events it scored."""
    rows = silver_rows(spark, tables)
    latest = scores.latest_scores(score_records(spark, tables))
    scored = rows.join(latest.select("event_id", "model_version", "fraud_probability", "fraud_label"), "event_id")
    return monitoring.model_version_comparison(scored)


def customer_velocity_query(spark: SparkSession, tables: str) -> DataFrame:
    """Transactions, amount and frauds per customer in sliding one-hour windows."""
    return monitoring.customer_velocity(silver_rows(spark, tables))


def score_drift_query(spark: SparkSession, tables: str) -> DataFrame:
    """How far each model version's daily probabilities lie from those at its training."""
    return drift.score_drift(score_records(spark, tables), read_table(spark, tables, "training_scores"))


def customer_velocity_features_query(spark: SparkSession, tables: str) -> DataFrame:
    """Each Silver row with its customer's transactions, amount and frauds in the hour before."""
    return velocity.customer_velocity_features(stored(silver(spark, tables), "silver"))
