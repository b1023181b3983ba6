"""The Gold job: fraud scores and per-customer, per-merchant and hourly
aggregates, all four from one materialised Silver snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnlake.operators import aggregates, scores
from txnlake.schema import DEFAULT_MODEL_VERSION
from txnlake.sources.tables import DEFAULT_FORMAT, load_table, overwrite_table

GOLD_TABLES = ("gold_fraud_scores", "gold_by_customer", "gold_by_merchant", "gold_by_hour")


def gold_by_customer(silver: DataFrame) -> DataFrame:
    keyed = aggregates.with_surrogate_keys(silver)
    return aggregates.totals(keyed, "customer_id")


def gold_by_merchant(silver: DataFrame) -> DataFrame:
    keyed = aggregates.with_surrogate_keys(silver)
    return aggregates.totals(keyed, "merchant_id")


def gold_tables(
    silver: DataFrame, score_records: DataFrame, model_version: str = DEFAULT_MODEL_VERSION
) -> dict[str, DataFrame]:
    """The four Gold tables, lazily, over one Silver DataFrame."""
    latest = scores.latest_scores(score_records, model_version)
    return {
        "gold_fraud_scores": scores.fraud_scores(silver, latest),
        "gold_by_customer": gold_by_customer(silver),
        "gold_by_merchant": gold_by_merchant(silver),
        "gold_by_hour": aggregates.hourly_totals(silver, exact=True),
    }


def build_gold(
    spark: SparkSession,
    silver: DataFrame,
    score_records: DataFrame,
    root: str,
    model_version: str = DEFAULT_MODEL_VERSION,
    fmt: str = DEFAULT_FORMAT,
) -> DataFrame:
    """Write the four Gold tables under ``root`` from one Silver snapshot.

    The snapshot is written once under ``root`` and read back, so all four
    tables see the same rows even if Bronze changes meanwhile.  Each write
    replaces the table's data and schema.  Returns each table's name and
    the row count read back.
    """
    snapshot = f"{root.rstrip('/')}/_silver_snapshot"
    overwrite_table(silver, snapshot, fmt)
    return write_gold(spark, load_table(spark, snapshot, fmt), score_records, root, model_version, fmt)


def write_gold(
    spark: SparkSession,
    silver: DataFrame,
    score_records: DataFrame,
    root: str,
    model_version: str = DEFAULT_MODEL_VERSION,
    fmt: str = DEFAULT_FORMAT,
) -> DataFrame:
    """Like :func:`build_gold` for Silver rows that are stored already, such as a version of the Silver table."""
    counts = []
    for name, table in gold_tables(silver, score_records, model_version).items():
        path = f"{root.rstrip('/')}/{name}"
        overwrite_table(table, path, fmt)
        counts.append((name, load_table(spark, path, fmt).count()))
    return spark.createDataFrame(counts, "table_name string, row_count bigint").select(
        "table_name", F.col("row_count").cast("bigint")
    )
