"""Amount bins, standard scores and the high-amount flag."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from txnlake.schema import (
    AMOUNT_BIN_HIGH_MAX,
    AMOUNT_BIN_LOW_MAX,
    AMOUNT_BIN_MEDIUM_MAX,
    HIGH_AMOUNT_ZSCORE_THRESHOLD,
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def amount_bin(
    amount: Column | str,
    low_max: int = AMOUNT_BIN_LOW_MAX,
    medium_max: int = AMOUNT_BIN_MEDIUM_MAX,
    high_max: int = AMOUNT_BIN_HIGH_MAX,
) -> Column:
    """``low`` < low_max <= ``medium`` < medium_max <= ``high`` < high_max <= ``very_high``.

    Compared on the decimal itself; negative amounts are ``low`` and a null
    amount gives a null bin.
    """
    a = _col(amount)
    return (
        F.when(a.isNull(), F.lit(None).cast("string"))
        .when(a < low_max, "low")
        .when(a < medium_max, "medium")
        .when(a < high_max, "high")
        .otherwise("very_high")
    )


def zscore(value: Column | str, mean: Column, stddev: Column) -> Column:
    """(value - mean) / stddev; null when the deviation is null or zero."""
    return F.try_divide(_col(value).cast("double") - mean, F.nullif(stddev, F.lit(0.0)))


def high_amount_flag(score: Column | str, threshold: float = HIGH_AMOUNT_ZSCORE_THRESHOLD) -> Column:
    """True when the score is strictly above the threshold; null stays null."""
    return _col(score) > F.lit(threshold)
