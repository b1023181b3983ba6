"""Surrogate keys hashed from components that repeat per profile."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Components are scaled by 10**precision and rounded before hashing.
DEFAULT_KEY_PRECISION = 6
# Hex digits of the MD5 kept for the id: 15 digits = 60 bits, a non-negative bigint.
KEY_HEX_DIGITS = 15


def surrogate_key(cols: Sequence[Column | str], precision: int = DEFAULT_KEY_PRECISION) -> Column:
    """Bigint id from ``md5`` of the '|'-joined rounded, scaled components.

    Each component times ``10**precision`` is rounded half away from zero
    and written as a plain decimal integer; an infinite or null component
    gives a null id.  Equal components always give equal ids.
    """
    scale = float(10**precision)
    parts = []
    for c in cols:
        v = F.col(c) if isinstance(c, str) else c
        scaled = F.round(v * F.lit(scale), 0)
        finite = v.isNotNull() & ~F.isnan(v) & (F.abs(v) != F.lit(float("inf")))
        # Whatever no decimal holds is a whole number already.
        huge = F.concat(F.replace(F.format_number(v.cast("double"), 0), F.lit(","), F.lit("")), F.lit("0" * precision))
        parts.append(F.when(finite, F.coalesce(scaled.try_cast("decimal(38,0)").cast("string"), huge)))
    joined = F.concat_ws("|", *parts)
    any_missing = F.greatest(*[p.isNull().cast("int") for p in parts]) == 1
    digest = F.substring(F.md5(joined), 1, KEY_HEX_DIGITS)
    return F.when(~any_missing, F.conv(digest, 16, 10).cast("bigint"))
