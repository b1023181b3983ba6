"""Bronze to typed, valid, deduplicated Silver rows.

The order of the steps matters: invalid rows are removed before
deduplication, so a valid copy of an event always beats a broken one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txnlake.functions.casts import to_class, to_component, to_money
from txnlake.schema import AUDIT_COLUMNS, COMPONENTS, REQUIRED_COLUMNS, payload_schema


def parse_payload(value: Column | str = "value") -> Column:
    """The payload text, exactly one JSON object, as 33 string fields.

    Anything else, such as text behind the object, a second object or a
    truncated one, gives null.  It is read as the one element of an array,
    which unlike a bare object must end where the text ends.  Extra keys are ignored and names are
    case-sensitive, so a lower-case ``amount`` is not ``Amount``.
    """
    v = F.col(value) if isinstance(value, str) else value
    objects = F.from_json(F.concat(F.lit("["), v, F.lit("]")), T.ArrayType(payload_schema()))
    return F.get(F.filter(F.array(objects), lambda found: F.size(found) == 1), F.lit(0)).getItem(0)


def payload_flatten(bronze: DataFrame, keep: Sequence[str] = AUDIT_COLUMNS) -> DataFrame:
    """Lift the 33 payload fields to columns and keep the three audit columns, or others.

    The parse runs once per row: ``inline`` over a one-element array is a
    generator, which a later filter cannot be pushed through, so Catalyst
    does not copy ``from_json`` into every field reference.
    """
    return bronze.select(F.inline(F.array(parse_payload("value"))), *keep)


def typed_casts(df: DataFrame) -> DataFrame:
    """Components to double, Amount to decimal(18,2), Class to int; bad text to null.

    The typed row is produced by a one-row generator, for the same reason as
    the parse: the validity filter that usually follows then reads the typed
    columns instead of Catalyst copying all thirty casts into it.
    """
    casts = {name: to_component(name) for name in COMPONENTS}
    casts["Amount"] = to_money("Amount")
    casts["Class"] = to_class("Class")
    fields = [casts[c].alias(c) if c in casts else F.col(c) for c in df.columns]
    return df.select(F.inline(F.array(F.struct(*fields))))


def drop_invalid(df: DataFrame, required: Sequence[str] = REQUIRED_COLUMNS) -> DataFrame:
    """Keep rows where every required column is neither null nor NaN.

    Infinite components, zero or negative amounts and any integer class pass.
    """
    types = dict(df.dtypes)
    conditions = []
    for name in required:
        c = F.col(name)
        ok = c.isNotNull()
        if types[name] in ("double", "float"):
            ok = ok & ~F.isnan(c)
        conditions.append(ok)
    keep = conditions[0]
    for cond in conditions[1:]:
        keep = keep & cond
    return df.filter(keep)


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per key: the first in ``order``.  Null keys form one group.

    Planned as a ranked window with ``rn = 1``; Spark adds a partial group
    limit before the shuffle, so each map task sends at most one row per key
    and a very common key costs no more than a rare one.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def dedup_by_event_id(df: DataFrame) -> DataFrame:
    """One row per event id, the copy with the lowest partition, then offset."""
    return keep_first(
        df,
        ["event_id"],
        [F.col("_kafka_partition").asc_nulls_last(), F.col("_kafka_offset").asc_nulls_last()],
    )


def clean_events(bronze: DataFrame) -> DataFrame:
    """Bronze rows to Silver rows before features: parse, type, validate, dedup."""
    return (
        bronze.transform(payload_flatten)
        .transform(typed_casts)
        .transform(drop_invalid)
        .transform(dedup_by_event_id)
    )

