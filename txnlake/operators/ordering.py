"""Exact global order without funnelling rows into one partition.

Spark runs a window with ``orderBy`` and no ``partitionBy`` in a single task.
These helpers give every row its exact 0-based position in a global order
while all work stays partitioned:

1. range-partition on the order keys (Spark samples the keys to choose
   balanced ranges) and sort within each range;
2. tag each row with ``monotonically_increasing_id``, which encodes the range
   number and the row's position inside it;
3. write the result to the shared work folder, so the per-range row counts
   and the rows themselves come from one fixed table even if executors are
   lost, and each later pass reads only its own columns;
4. count rows per range (one small row per range), turn the counts into
   starting offsets, and broadcast them; the offsets table has exactly one
   row per range, so its size is bounded by the partition count.

Order keys should be unique (add a tie-breaker such as the event id); then
the ranges are balanced even when one key value is very common, and the
positions are deterministic.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnlake.session import shuffle_partitions, stored

# monotonically_increasing_id puts the partition id in the upper 31 bits and
# the record number within the partition in the lower 33 bits.
_LOCAL_BITS = 33
_LOCAL_MASK = (1 << _LOCAL_BITS) - 1

# Rows per block of the rolling window.
BLOCK_ROWS = 100_000


def _stored_ranges(df: DataFrame, order: Sequence[Column], partitions: int | None = None) -> DataFrame:
    """The rows sorted and stored once, with their range's number and their place in it."""
    n = partitions or shuffle_partitions(df.sparkSession)
    ranged = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_mid", F.monotonically_increasing_id())
    )
    ranged = stored(ranged, "ordered-rows")
    return ranged.select(
        "*", F.shiftright("_mid", _LOCAL_BITS).cast("int").alias("_range"), F.col("_mid").bitwiseAND(F.lit(_LOCAL_MASK)).alias("_local")
    ).drop("_mid")


def with_global_index(
    df: DataFrame,
    order: Sequence[Column],
    index_col: str = "_seq",
    partitions: int | None = None,
) -> DataFrame:
    """Add ``index_col``: each row's 0-based position in the global ``order``.

    Writes the range-sorted rows once.
    """
    tagged = _stored_ranges(df, order, partitions)
    counts = tagged.groupBy("_range").agg(F.count(F.lit(1)).alias("_rows"))
    # One row per range: a window over this tiny table is cheap.
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "_range", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start")
    )
    return (
        tagged.join(F.broadcast(offsets), "_range")
        .withColumn(index_col, F.col("_start") + F.col("_local"))
        .drop("_range", "_local", "_start")
    )


def with_running_total(df: DataFrame, order: Sequence[Column], value: str, output_col: str) -> DataFrame:
    """Add ``output_col``: the sum of the column ``value`` over each row and all before it in the global ``order``.

    Each range sums its own rows; what came before it is one broadcast row a range.
    """
    tagged = _stored_ranges(df, order)
    sums = tagged.groupBy("_range").agg(F.sum(value).alias("_sum"))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)  # a row for each range
    offsets = sums.select("_range", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_before"))
    inside = Window.partitionBy("_range").orderBy("_local").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    summed = tagged.withColumn("_inside", F.sum(value).over(inside)).join(F.broadcast(offsets), "_range")
    return summed.withColumn(output_col, F.col("_before") + F.col("_inside")).drop("_range", "_local", "_before", "_inside")


def rolling_mean(
    df: DataFrame,
    value: Column,
    order: Sequence[Column],
    output_col: str,
    frame_rows: int,
    block_rows: int = BLOCK_ROWS,
    partitions: int | None = None,
) -> DataFrame:
    """Mean of ``value`` over each row and the ``frame_rows - 1`` rows before it
    in one global ``order``; the first rows use shorter frames.

    Rows are cut into fixed blocks of ``block_rows`` consecutive positions.
    The last ``frame_rows - 1`` rows of each block are copied into the next
    block as context, so a window partitioned by block gives exactly the
    global answer while every block is the same size.
    """
    context = frame_rows - 1
    if block_rows < max(context, 1):
        raise ValueError("block_rows must be at least frame_rows - 1")
    indexed = with_global_index(df.withColumn("_value", value), order, "_seq", partitions)
    block = F.floor(F.col("_seq") / block_rows)
    tail = F.pmod(F.col("_seq"), F.lit(block_rows)) >= block_rows - context
    own = indexed.withColumns({"_block": block, "_copy": F.lit(False)})
    copies = (
        indexed.filter(tail)
        .select("_seq", "_value")
        .withColumns({"_block": block + 1, "_copy": F.lit(True)})
    )
    frame = (
        Window.partitionBy("_block").orderBy("_seq").rowsBetween(-context, Window.currentRow)
    )
    stacked = own.unionByName(copies, allowMissingColumns=True)
    return (
        stacked.withColumn(output_col, F.avg("_value").over(frame))
        .filter(~F.col("_copy"))
        .drop("_value", "_block", "_copy", "_seq")
    )
