"""The source export: a headered UTF-8 CSV read with every field as text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txnlake.operators.ordering import with_global_index
from txnlake.schema import EXPORT_FIELDS


def csv_scan(
    spark: SparkSession,
    path: str,
    line_no_column: str | None = None,
    multi_line: bool = False,
) -> DataFrame:
    """Read the export with a fixed all-text schema, never inferred.

    Header names are checked against the schema, case included.  Empty and
    missing trailing fields read as null; quotes follow RFC 4180 (a quote
    inside a field is doubled).  When the export carries a line-number
    column it becomes ``line_no``; otherwise ``line_no`` is the position among
    all lines, by file path and then by place in the file.  ``multi_line`` allows
    newlines inside quoted fields at the cost of reading each file in one task.
    """
    fields = ([line_no_column] if line_no_column else []) + list(EXPORT_FIELDS)
    schema = T.StructType([T.StructField(name, T.StringType()) for name in fields])
    raw = (
        spark.read.schema(schema)
        .option("header", True)
        .option("enforceSchema", False)
        .option("escape", '"')
        .option("mode", "PERMISSIVE")
        .option("multiLine", multi_line)
        .option("encoding", "UTF-8")
        .csv(path)
    )
    if not line_no_column:
        place = ["_metadata.file_path", "_metadata.file_block_start"]
        numbered = raw.select("*", *(F.col(c).alias(f"_{i}") for i, c in enumerate(place)))
        numbered = numbered.withColumn("_2", F.monotonically_increasing_id())
        raw = with_global_index(numbered, ["_0", "_1", "_2"], "_line_no")
    texts = {name: F.nullif(F.col(name), F.lit("")) for name in EXPORT_FIELDS}
    line_no = F.col(line_no_column).try_cast("bigint") if line_no_column else F.col("_line_no")
    return raw.withColumns(texts).select(line_no.alias("line_no"), *EXPORT_FIELDS)


def source_limit(df: DataFrame, n: int = 0) -> DataFrame:
    """The n lines with the smallest ``line_no``, in that order; n <= 0 means every line.

    Independent of how the file was split: lines are cut at their exact
    position in the global order, whatever n is.
    """
    if n <= 0:
        return df
    indexed = with_global_index(df, [F.col("line_no").asc_nulls_last()], "_seq")
    return indexed.filter(F.col("_seq") < n).orderBy("_seq").drop("_seq")
