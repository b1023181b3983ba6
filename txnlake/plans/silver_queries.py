"""Named queries over a folder of tables that holds ``bronze_landed``.

Each function takes ``(spark, tables)``, where ``tables`` is the folder, and
returns a lazy DataFrame (functions that read their rows more than once, or order
them globally, write them to the work folder first).  They expose each step of the Silver build on its own, so
a data team can inspect the rows any one rule keeps, drops or changes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnlake.operators import cleaning, features
from txnlake.plans.increment import update_silver
from txnlake.plans.silver import build_silver, silver_job
from txnlake.session import stored, work_path
from txnlake.sources.tables import bronze_scan, load_table, overwrite_table, table_path

BRONZE = "bronze_landed"


def bronze(spark: SparkSession, tables: str) -> DataFrame:
    return bronze_scan(spark, table_path(tables, BRONZE))


def silver_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Typed, valid, deduplicated rows, before features."""
    return cleaning.clean_events(bronze(spark, tables))


def stored_rows(spark: SparkSession, tables: str, *columns: str) -> DataFrame:
    """Columns of the rows before features, written once for queries that read them twice."""
    return stored(silver_rows(spark, tables).select(*columns), "silver-rows")


def silver(spark: SparkSession, tables: str) -> DataFrame:
    """The full 44-column Silver table, computed from Bronze."""
    return build_silver(bronze(spark, tables))


def bronze_scan_query(spark: SparkSession, tables: str) -> DataFrame:
    """Every Bronze row and column as stored."""
    return bronze(spark, tables)


def payload_flatten_query(spark: SparkSession, tables: str) -> DataFrame:
    """The 33 payload fields as text plus three audit columns, one row per Bronze row."""
    return cleaning.payload_flatten(bronze(spark, tables))


def typed_casts_query(spark: SparkSession, tables: str) -> DataFrame:
    """Flattened rows with components, Amount and Class typed; bad text is null."""
    return cleaning.typed_casts(payload_flatten_query(spark, tables))


def drop_invalid_query(spark: SparkSession, tables: str) -> DataFrame:
    """Typed rows whose components, Amount and Class are all present and not NaN."""
    return cleaning.drop_invalid(typed_casts_query(spark, tables))


def dedup_by_event_id_query(spark: SparkSession, tables: str) -> DataFrame:
    """One valid row per event id: the lowest partition, then offset."""
    return silver_rows(spark, tables)


def timestamp_parse_query(spark: SparkSession, tables: str) -> DataFrame:
    """Each Silver row's event_timestamp text and its parsed UTC instant."""
    return features.with_event_ts(silver_rows(spark, tables)).select(
        "event_id", "event_timestamp", "event_ts"
    )


def calendar_features_query(spark: SparkSession, tables: str) -> DataFrame:
    """UTC hour and weekday (1 = Sunday) of each Silver row."""
    return features.temporal_features(silver_rows(spark, tables)).select(
        "event_id", "transaction_hour", "transaction_day_of_week"
    )


def cyclic_hour_query(spark: SparkSession, tables: str) -> DataFrame:
    """Sine and cosine of each Silver row's hour on a 24-hour circle."""
    return features.temporal_features(silver_rows(spark, tables)).select(
        "event_id", "hour_sin", "hour_cos"
    )


def amount_bin_query(spark: SparkSession, tables: str) -> DataFrame:
    """Each Silver amount with its low / medium / high / very_high bin."""
    return features.amount_features(silver_rows(spark, tables)).select(
        "event_id", "Amount", "amount_bin"
    )


def rolling_avg_amount_query(spark: SparkSession, tables: str) -> DataFrame:
    """Mean amount of each row and the four before it in the global timestamp order."""
    return features.rolling_avg_amount(silver_rows(spark, tables)).select(
        "event_id", "avg_amount_last_5"
    )


def amount_stats_query(spark: SparkSession, tables: str) -> DataFrame:
    """Row count, mean and sample standard deviation of Silver amounts."""
    return features.amount_stats(silver_rows(spark, tables))


def amount_zscore_query(spark: SparkSession, tables: str) -> DataFrame:
    """Standard score of each Silver amount against all Silver rows."""
    return features.outlier_features(stored_rows(spark, tables, "event_id", "Amount")).select(
        "event_id", "Amount", "amount_zscore"
    )


def high_amount_flag_query(spark: SparkSession, tables: str) -> DataFrame:
    """Whether each Silver amount's standard score is above 2."""
    return features.outlier_features(stored_rows(spark, tables, "event_id", "Amount")).select(
        "event_id", "is_high_amount"
    )


def high_amount_transactions(spark: SparkSession, tables: str) -> DataFrame:
    """The unusually large transactions: Silver rows flagged as high amounts."""
    return (
        features.outlier_features(stored_rows(spark, tables, "event_id", "Amount", "event_timestamp"))
        .filter(F.col("is_high_amount"))
        .select("event_id", "Amount", "amount_zscore", "event_timestamp")
    )


def silver_job_query(spark: SparkSession, tables: str) -> DataFrame:
    """Run the Silver job from the folder's Bronze table into a fresh Silver table."""
    target = work_path(spark, "silver")
    return silver_job(spark, table_path(tables, BRONZE), target)


def silver_overwrite_sink_query(spark: SparkSession, tables: str) -> DataFrame:
    """Overwrite a table of another schema with Silver; read back the result."""
    target = work_path(spark, "silver-overwrite")
    stale = bronze(spark, tables).select(
        F.col("value").alias("payload"), F.col("_kafka_offset").cast("string").alias("Amount")
    )
    overwrite_table(stale, target)
    overwrite_table(silver(spark, tables), target)
    return load_table(spark, target)


def incremental_silver_query(
    spark: SparkSession, tables: str, cuts: Sequence[str] = ("2026-03-15", "2026-03-20", "2026-03-25")
) -> DataFrame:
    """Silver built from the Bronze rows landed before the first cut (UTC), then updated from those up to each next one."""
    target = work_path(spark, "incremental-silver")
    times = [F.lit(f"{cut} 00:00:00+00:00").cast("timestamp") for cut in cuts]
    for since, until in zip([None, *times], [*times, None]):
        landed = bronze(spark, tables)
        if since is not None:
            landed = landed.where(F.col("_ingested_at") >= since)
        if until is not None:
            landed = landed.where(F.col("_ingested_at") < until)
        update_silver(spark, landed, target)
    return load_table(spark, target)
