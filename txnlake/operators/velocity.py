"""Recent activity of each transaction's customer, as model inputs, in batch or as a stream.

Activity is counted in windows of one hour that begin on every quarter hour.  A
transaction gets the figures of the last window that had ended by its event time,
so it never sees itself or anything later, and both forms give the same figures.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnlake.functions.keys import surrogate_key
from txnlake.functions.timestamps import parse_event_timestamp
from txnlake.operators.aggregates import CUSTOMER_COMPONENTS

WINDOW = "1 hour"
STEP = "15 minutes"
_STEP_MICROS = 15 * 60 * 1_000_000

FIGURES = {"velocity_txn_count": "bigint", "velocity_amount": "decimal(28,2)", "velocity_fraud_count": "bigint"}


def _timed(silver: DataFrame) -> DataFrame:
    """Silver rows with their customer, event time and the end of the last whole window before it."""
    timed = silver.withColumns({"customer_id": surrogate_key(CUSTOMER_COMPONENTS), "_event_ts": parse_event_timestamp("event_timestamp")})
    ended = F.floor(F.unix_micros("_event_ts") / _STEP_MICROS) * _STEP_MICROS
    return timed.withColumn("_ended", F.timestamp_micros(ended))


def _activity(timed: DataFrame) -> DataFrame:
    """Transactions, amount and frauds per customer and window."""
    activity = timed.groupBy(F.col("customer_id").alias("_customer"), F.window("_event_ts", WINDOW, STEP).alias("_window")).agg(
        F.count(F.lit(1)).alias("velocity_txn_count"),
        F.sum("Amount").cast("decimal(28,2)").alias("velocity_amount"),
        F.count_if(F.col("Class") == 1).alias("velocity_fraud_count"),
    )
    return activity.select("_customer", F.col("_window.end").alias("_window_end"), *FIGURES)


def _with_figures(rows: DataFrame, silver: DataFrame) -> DataFrame:
    """Silver's columns, the customer and the figures, 0 where the window held nothing."""
    known = F.col("_event_ts").isNotNull() & F.col("customer_id").isNotNull()
    figures = [F.when(known, F.coalesce(name, F.lit(0))).cast(kind).alias(name) for name, kind in FIGURES.items()]
    return rows.select(*silver.columns, "customer_id", *figures)


def customer_velocity_features(silver: DataFrame) -> DataFrame:
    """Each Silver row with its customer's transactions, amount and frauds in the hour before.

    A row without an event time or a customer gets nulls and counts for none.
    """
    timed = _timed(silver)
    activity = _activity(timed.where("_event_ts is not null and customer_id is not null"))
    same = "customer_id = _customer and _ended = _window_end"
    return _with_figures(timed.join(activity, F.expr(same), "left"), silver)


def stream_velocity_features(silver: DataFrame, again: DataFrame, late_by: str) -> DataFrame:
    """:func:`customer_velocity_features` for Silver read as a stream, twice: ``silver`` and ``again``.

    Rows may come up to ``late_by`` behind the latest event time so far; ones
    later than that are lost.  A row comes out when time has moved on so far that
    nothing can be added to its window, and its window's state is dropped then.
    """
    timed = _timed(silver)
    usable = "_event_ts is not null and customer_id is not null"
    rows = timed.where(usable).withWatermark("_ended", late_by)
    activity = _activity(_timed(again).where(usable).withWatermark("_event_ts", late_by))
    same = "customer_id = _customer and _ended = _window_end"
    found = _with_figures(rows.join(activity, F.expr(same), "left_outer"), silver)
    return found.unionByName(_with_figures(timed.where(f"not ({usable})").withColumns({n: F.lit(None) for n in FIGURES}), silver))
