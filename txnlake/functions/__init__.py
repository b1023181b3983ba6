"""Column expressions: lenient casts, timestamp parsing, amount bins, keys.

Each function takes and returns ``pyspark.sql.Column`` objects built from
built-in Spark functions only, so they stay inside whole-stage codegen and
behave the same whatever the session's ANSI and time-zone settings are.
"""

from txnlake.functions.amounts import amount_bin, high_amount_flag, zscore
from txnlake.functions.casts import to_class, to_component, to_money
from txnlake.functions.keys import surrogate_key
from txnlake.functions.timestamps import (
    cyclic_hour,
    format_utc_timestamp,
    parse_event_timestamp,
    utc_day_of_week,
    utc_hour,
)

__all__ = [
    "amount_bin",
    "cyclic_hour",
    "format_utc_timestamp",
    "high_amount_flag",
    "parse_event_timestamp",
    "surrogate_key",
    "to_class",
    "to_component",
    "to_money",
    "utc_day_of_week",
    "utc_hour",
    "zscore",
]
