"""Silver kept up to date from newly landed Bronze rows alone.

An update types and deduplicates its own rows, and settles each event that Silver
has too by the usual rule.  Rolling averages change only for the rows just behind
one that came or went, so only the days with such rows are put in order again.
z-scores change for every row, as they follow the statistics of all; that takes
no sort and no join.  The result equals a rebuild from the whole of Bronze.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txnlake.operators.cleaning import clean_events
from txnlake.operators.features import amount_features, outlier_features, rolling_avg_amount, temporal_features
from txnlake.plans.silver import build_silver
from txnlake.schema import ROLLING_WINDOW_ROWS, SILVER_COLUMNS
from txnlake.session import stored
from txnlake.sources.tables import DEFAULT_FORMAT, load_table, overwrite_table, table_exists

# Leading characters of event_timestamp, its date, that put rows in groups which follow one another in Silver's order.
_DAY_CHARS = 10


def _day() -> Column:
    return F.coalesce(F.substring("event_timestamp", 1, _DAY_CHARS), F.lit(""))


def _place() -> Column:
    """Compares copies of an event: the lower partition, then offset, is kept."""
    partition, offset = F.col("_kafka_partition"), F.col("_kafka_offset")
    return F.struct(partition.isNull(), partition, offset.isNull(), offset)


def _without(rows: DataFrame, events: DataFrame) -> DataFrame:
    """``rows`` but those of the given ``events`` (column ``other_id``); a null id is an id."""
    return rows.join(events, F.expr("event_id <=> other_id"), "left_anti")


def update_silver(spark: SparkSession, landed: DataFrame, silver_path: str, fmt: str = DEFAULT_FORMAT) -> DataFrame:
    """Bring the Silver table up to date with ``landed`` Bronze rows; return it as read back.

    Without a table yet, the first is built from these rows.  Rows that Silver
    has seen before change nothing, so an update that failed, or wasn't known
    to have succeeded, can be run again.  The table is replaced whole.
    """
    if not table_exists(spark, silver_path, fmt):
        overwrite_table(build_silver(landed), silver_path, fmt)
        return load_table(spark, silver_path, fmt)
    old = load_table(spark, silver_path, fmt)
    new = stored(clean_events(landed), "new-events")
    ids = new.select(F.col("event_id").alias("other_id"), _place().alias("_new"))
    both = old.select("event_id", _day().alias("_day"), _place().alias("_old")).join(ids, F.expr("event_id <=> other_id"))
    both = stored(both.select("other_id", "_day", F.expr("_new < _old").alias("replaced")), "known-events")
    leaving = both.where("replaced")
    entering = _without(new, both.where("not replaced"))
    if entering.isEmpty():
        return old

    fresh = amount_features(temporal_features(entering))
    rows = _without(old, leaving).unionByName(fresh, allowMissingColumns=True).withColumn("_day", _day())
    days = _shifted_days(rows, leaving.select("_day").unionByName(entering.select(_day().alias("_day"))))
    ordered = rolling_avg_amount(rows.drop("avg_amount_last_5").join(days, "_day")).where("shifted").drop("shifted")
    same = rows.join(days.where("shifted"), "_day", "left_anti")
    updated = outlier_features(same.unionByName(ordered), stats_source=rows)
    overwrite_table(updated.select(*SILVER_COLUMNS), silver_path, fmt)
    return load_table(spark, silver_path, fmt)


def _shifted_days(rows: DataFrame, changed: DataFrame) -> DataFrame:
    """The days with rows whose frame may have changed (``shifted``), and those just before them that their frames reach into."""
    reach = ROLLING_WINDOW_ROWS - 1
    counts = rows.groupBy("_day").agg(F.count(F.lit(1)).alias("n"), F.lit(False).alias("changed"))
    counts = counts.unionByName(changed.select("_day", F.lit(0).cast("long").alias("n"), F.lit(True).alias("changed")))
    days = counts.groupBy("_day").agg(F.sum("n").alias("n"), F.bool_or("changed").alias("changed"))
    # These windows run over a row for each day.
    upto = Window.orderBy("_day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    after = Window.orderBy("_day").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    days = days.withColumn("end", F.sum("n").over(upto)).withColumn("start", F.col("end") - F.col("n"))
    last_change = F.max(F.when(F.col("changed"), F.col("end"))).over(upto)
    days = days.withColumn("shifted", F.coalesce(F.col("changed") | (F.col("start") - last_change < reach), F.lit(False)))
    next_shift = F.min(F.when(F.col("shifted"), F.col("start"))).over(after)
    return stored(days.where("n > 0").withColumn("near", next_shift - F.col("end") < reach).where("shifted or near").select("_day", "shifted"), "shifted-days")


def follow_bronze(spark: SparkSession, bronze_path: str, silver_path: str, checkpoint: str, fmt: str = DEFAULT_FORMAT) -> None:
    """Update Silver from the Bronze rows that landed since the last run on this ``checkpoint``."""
    landed = spark.readStream.format(fmt).schema(spark.read.format(fmt).load(bronze_path).schema).load(bronze_path)
    writer = landed.writeStream.foreachBatch(lambda rows, _: update_silver(spark, rows, silver_path, fmt) and None)
    writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination()
