"""Event-time parsing and calendar features, independent of the session zone.

``event_timestamp`` is ISO-8601 text.  The parser accepts ``yyyy-MM-dd``,
optionally followed by ``T`` or one space and ``HH:mm:ss`` with up to six
fraction digits, then optionally ``Z`` or an offset ``+HH:mm``/``-HH:mm``.
Text without a zone is UTC.  The parsed instant is rebuilt with an explicit
offset before ``try_to_timestamp`` sees it, and hour and weekday are derived
arithmetically from epoch microseconds, so ``spark.sql.session.timeZone``
never changes a result.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from txnlake.schema import HOURS_PER_DAY

_ISO = (
    r"^([0-9]{4}-[0-9]{2}-[0-9]{2})"
    r"(?:[T ]([0-9]{2}:[0-9]{2}:[0-9]{2})(?:\.([0-9]{1,6}))?)?"
    r"(Z|[+-][0-9]{2}:[0-9]{2})?\z"
)
_MICROS_PER_SECOND = 1_000_000
_SECONDS_PER_DAY = 86_400
_SECONDS_PER_HOUR = 3_600
# 1970-01-01 was a Thursday; with Sunday = 1 that is weekday 5.
_EPOCH_WEEKDAY_SHIFT = 4


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_event_timestamp(text: Column | str) -> Column:
    """ISO-8601 text to a timestamp; unparseable text gives null, never an error."""
    s = _col(text)
    date = F.regexp_extract(s, _ISO, 1)
    clock = F.regexp_extract(s, _ISO, 2)
    fraction = F.regexp_extract(s, _ISO, 3)
    zone = F.regexp_extract(s, _ISO, 4)
    normalized = F.concat(
        date,
        F.lit(" "),
        F.when(clock == "", F.lit("00:00:00")).otherwise(clock),
        F.lit("."),
        F.rpad(fraction, 6, "0"),
        F.when((zone == "") | (zone == "Z"), F.lit("+00:00")).otherwise(zone),
    )
    parsed = F.try_to_timestamp(normalized, F.lit("yyyy-MM-dd HH:mm:ss.SSSSSSXXX"))
    return F.when(s.rlike(_ISO), parsed)


def _epoch_seconds(ts: Column | str) -> Column:
    return F.floor(F.unix_micros(_col(ts)) / _MICROS_PER_SECOND)


def utc_hour(ts: Column | str) -> Column:
    """Hour of day in UTC, 0 to 23."""
    return F.floor(F.pmod(_epoch_seconds(ts), _SECONDS_PER_DAY) / _SECONDS_PER_HOUR).cast("int")


def utc_day_of_week(ts: Column | str) -> Column:
    """Weekday in UTC, 1 = Sunday through 7 = Saturday."""
    days = F.floor(_epoch_seconds(ts) / _SECONDS_PER_DAY)
    return (F.pmod(days + _EPOCH_WEEKDAY_SHIFT, 7) + 1).cast("int")


def cyclic_hour(hour: Column | str) -> tuple[Column, Column]:
    """Sine and cosine of the whole hour on a 24-hour circle."""
    radians = _col(hour) * (2 * math.pi / HOURS_PER_DAY)
    return F.sin(radians), F.cos(radians)


def format_utc_timestamp(ts: Column | str) -> Column:
    """A timestamp as UTC text ``yyyy-MM-ddTHH:mm:ss.ffffff+00:00``."""
    second = F.pmod(_epoch_seconds(ts), _SECONDS_PER_DAY)
    day = F.date_from_unix_date(F.floor(_epoch_seconds(ts) / _SECONDS_PER_DAY).cast("int"))
    parts = [F.floor(second / 3600), F.floor(F.pmod(second, 3600) / 60), F.pmod(second, 60)]
    micros = F.pmod(F.unix_micros(_col(ts)), _MICROS_PER_SECOND)
    return F.concat(day.cast("string"), F.format_string("T%02d:%02d:%02d.%06d+00:00", *parts, micros))
