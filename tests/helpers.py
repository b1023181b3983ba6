"""Small typed rows for unit tests, in the typed Silver-before-features layout."""

from __future__ import annotations

from decimal import Decimal

from txnlake.schema import COMPONENTS, TYPED_SCHEMA


def typed_row(event_id, amount, ts="2024-01-01T08:30:00", cls=0, partition=0, offset=0, **components):
    values = {c: 0.0 for c in COMPONENTS}
    values.update(components)
    amt = None if amount is None else Decimal(str(amount)).quantize(Decimal("0.01"))
    return (
        ["0"] + [values[c] for c in COMPONENTS]
        + [amt, cls, event_id, ts, partition, offset, None]
    )


def typed_frame(spark, rows):
    return spark.createDataFrame([tuple(r) for r in rows], TYPED_SCHEMA)
