"""Lenient text-to-number casts.

Payload values are text and often dirty.  These casts accept only the
documented forms and turn everything else into null; they never raise,
whether or not the session runs with ``spark.sql.ansi.enabled``.  Each is a
regex check followed by ``try_cast``, all JVM-side.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from txnlake.schema import AMOUNT_TYPE

# A number whose digits are all zero, whatever its exponent.
_ZERO = r"^[+-]?(0+\.?0*|\.0+)([eE][+-]?[0-9]+)?\z"
# Decimal or exponent notation, optional sign.
_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# The same, or one of the special floating-point values accepted for components.
_COMPONENT = r"^[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|(?i:nan|inf|infinity))\z"
# A plain integer or plain decimal; group 1 is the integer part.
_PLAIN_DECIMAL = r"^([+-]?[0-9]+)(\.[0-9]*)?\z"


def _trimmed(col: Column | str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.trim(c)


def to_component(col: Column | str) -> Column:
    """Text to double: decimal or exponent notation, or NaN / Infinity / inf."""
    s = _trimmed(col)
    return F.when(s.rlike(_COMPONENT), s.try_cast("double"))


def to_money(col: Column | str) -> Column:
    """Text to decimal(18,2), rounded half away from zero.

    Accepts decimal or exponent notation; anything with more than 16 integer
    digits overflows to null, as do separators and words.
    """
    s = _trimmed(col)
    # Spark's decimal conversion overflows on a zero with a large exponent
    # (0e100), so zeros are recognised before the cast.
    zero = F.lit(0).cast(AMOUNT_TYPE)
    return F.when(s.rlike(_ZERO), zero).when(s.rlike(_NUMBER), s.try_cast(AMOUNT_TYPE))


def to_class(col: Column | str) -> Column:
    """Text to int: a plain integer, or a plain decimal with its fraction cut off.

    ``1.0`` and ``1.9`` give 1, ``-1`` gives -1; exponent forms, words and
    quoted text give null.
    """
    s = _trimmed(col)
    return F.when(s.rlike(_PLAIN_DECIMAL), F.regexp_extract(s, _PLAIN_DECIMAL, 1).try_cast("int"))
