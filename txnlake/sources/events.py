"""Source lines to transaction events: ids, publish times and JSON text."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnlake.functions.timestamps import format_utc_timestamp
from txnlake.schema import EXPORT_FIELDS, PAYLOAD_FIELDS


def event_enrich(df: DataFrame, id_expr: Column | None = None, ts_expr: Column | None = None) -> DataFrame:
    """Add ``event_id`` and ``event_timestamp``, replacing same-named fields.

    By default the id is a random version-4 UUID and the timestamp is the
    enrichment time in UTC with six fraction digits and ``+00:00``.  Give
    ``id_expr`` and ``ts_expr`` (a timestamp column, such as a fixed base
    time plus ``Time`` seconds) for repeatable loads.
    """
    event_id = id_expr if id_expr is not None else F.expr("uuid()")
    ts = ts_expr if ts_expr is not None else F.current_timestamp()
    return df.withColumns({"event_id": event_id, "event_timestamp": format_utc_timestamp(ts)})


def replay_time(base: str = "2026-03-01 00:00:00", seconds: str = "Time") -> Column:
    """A repeatable publish time: a fixed UTC base plus the source's seconds."""
    secs = F.col(seconds).try_cast("double")
    micros = F.unix_micros(F.to_timestamp(F.lit(base + "+00:00"), "yyyy-MM-dd HH:mm:ssXXX"))
    return F.timestamp_micros(micros + F.coalesce(F.round(secs * 1_000_000), F.lit(0)).cast("bigint"))


def json_encode(df: DataFrame, fields: Sequence[str] = EXPORT_FIELDS, keep: Sequence[str] = ("line_no",)) -> DataFrame:
    """One JSON object text per row with ``fields`` as strings; nulls are written."""
    value = F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})
    return df.select(*keep, value.alias("value"))


def encode_events(df: DataFrame) -> DataFrame:
    """JSON text of the 33 payload fields of enriched rows."""
    return json_encode(df, PAYLOAD_FIELDS, keep=())
