"""The Silver job: rebuild the typed, deduplicated, featured table from Bronze.

Plan shape: one scan of the Bronze columns the job needs; one JSON parse per
row; casts and the validity filter in the same stage; deduplication by event
id with a partial per-key limit before its shuffle; the rolling mean over
one global order computed in balanced blocks; global amount statistics as
scalar subqueries.  Silver is always rebuilt in full: a late event shifts
later rolling frames and every z-score.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txnlake.operators.ordering import BLOCK_ROWS
from txnlake.operators.cleaning import clean_events
from txnlake.operators.features import silver_features
from txnlake.schema import SILVER_COLUMNS
from txnlake.sources.tables import DEFAULT_FORMAT, bronze_scan, load_table, overwrite_table


def build_silver(bronze: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Bronze rows to the 44-column Silver table."""
    rows = clean_events(bronze)
    return silver_features(rows, block_rows=block_rows).select(*SILVER_COLUMNS)


def silver_job(
    spark: SparkSession,
    bronze_path: str,
    silver_path: str,
    fmt: str = DEFAULT_FORMAT,
    earlier: str | None = None,
) -> DataFrame:
    """Read the whole Bronze table, rebuild Silver and overwrite it, schema included.

    ``earlier`` names the folder of rows landed before the Bronze table began,
    if there is one.  Returns the Silver table as read back from ``silver_path``.
    """
    silver = build_silver(bronze_scan(spark, bronze_path, fmt, earlier))
    overwrite_table(silver, silver_path, fmt)
    return load_table(spark, silver_path, fmt)
