"""Column names, schemas and the constants that fix the pipeline's meaning."""

from __future__ import annotations

from pyspark.sql import types as T

# The anonymised numeric components of a transaction, V1 to V28.
COMPONENTS: tuple[str, ...] = tuple(f"V{i}" for i in range(1, 29))

# The fields of one line of the source export, in header order.
EXPORT_FIELDS: tuple[str, ...] = ("Time", *COMPONENTS, "Amount", "Class")

# The fields of a transaction event payload: the export fields plus the id
# and publish time added when the event is published.
PAYLOAD_FIELDS: tuple[str, ...] = (*EXPORT_FIELDS, "event_id", "event_timestamp")

# Transport columns that Silver keeps for auditing.
AUDIT_COLUMNS: tuple[str, ...] = ("_kafka_partition", "_kafka_offset", "_ingested_at")

# Typed columns that must all be present for a row to reach Silver.
REQUIRED_COLUMNS: tuple[str, ...] = (*COMPONENTS, "Amount", "Class")

# Money type of Amount.
AMOUNT_PRECISION = 18
AMOUNT_SCALE = 2
AMOUNT_TYPE = T.DecimalType(AMOUNT_PRECISION, AMOUNT_SCALE)

# Amount bins: low < 10 <= medium < 100 <= high < 1000 <= very_high.
AMOUNT_BIN_LOW_MAX = 10
AMOUNT_BIN_MEDIUM_MAX = 100
AMOUNT_BIN_HIGH_MAX = 1000

# Rolling-average frame: the row itself and the four rows before it.
ROLLING_WINDOW_ROWS = 5

# A standard score strictly above this flags a high amount.
HIGH_AMOUNT_ZSCORE_THRESHOLD = 2.0

HOURS_PER_DAY = 24

DEFAULT_TOPIC = "card-transactions"
DEFAULT_MODEL_VERSION = "rf-2026.03.1"
DEFAULT_EXPERIMENT = "card-fraud-detection"

TIME_FEATURES: tuple[str, ...] = (
    "transaction_hour",
    "transaction_day_of_week",
    "hour_sin",
    "hour_cos",
)
AMOUNT_FEATURES: tuple[str, ...] = (
    "amount_bin",
    "avg_amount_last_5",
    "amount_zscore",
    "is_high_amount",
)
FEATURE_COLUMNS: tuple[str, ...] = (*TIME_FEATURES, *AMOUNT_FEATURES)


def payload_schema() -> T.StructType:
    """All 33 payload fields as nullable strings; casting happens later."""
    return T.StructType([T.StructField(name, T.StringType()) for name in PAYLOAD_FIELDS])


def export_schema() -> T.StructType:
    """The 31 export fields as nullable strings, never inferred."""
    return T.StructType([T.StructField(name, T.StringType()) for name in EXPORT_FIELDS])


# Records as the message topic yields them.
TOPIC_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

# The Bronze landing table: unparsed payload plus transport metadata.
BRONZE_SCHEMA = T.StructType(
    [
        T.StructField("kafka_key", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("topic", T.StringType()),
        T.StructField("_kafka_partition", T.IntegerType()),
        T.StructField("_kafka_offset", T.LongType()),
        T.StructField("kafka_timestamp", T.TimestampType()),
        T.StructField("kafka_timestamp_type", T.IntegerType()),
        T.StructField("_ingested_at", T.TimestampType()),
    ]
)

# Silver rows before features: typed payload plus audit columns.
TYPED_SCHEMA = T.StructType(
    [T.StructField("Time", T.StringType())]
    + [T.StructField(name, T.DoubleType()) for name in COMPONENTS]
    + [
        T.StructField("Amount", AMOUNT_TYPE),
        T.StructField("Class", T.IntegerType()),
        T.StructField("event_id", T.StringType()),
        T.StructField("event_timestamp", T.StringType()),
        T.StructField("_kafka_partition", T.IntegerType()),
        T.StructField("_kafka_offset", T.LongType()),
        T.StructField("_ingested_at", T.TimestampType()),
    ]
)

# The Silver table: 44 columns in this order.
SILVER_SCHEMA = T.StructType(
    list(TYPED_SCHEMA.fields)
    + [
        T.StructField("transaction_hour", T.IntegerType()),
        T.StructField("transaction_day_of_week", T.IntegerType()),
        T.StructField("hour_sin", T.DoubleType()),
        T.StructField("hour_cos", T.DoubleType()),
        T.StructField("amount_bin", T.StringType()),
        T.StructField("avg_amount_last_5", T.DoubleType()),
        T.StructField("amount_zscore", T.DoubleType()),
        T.StructField("is_high_amount", T.BooleanType()),
    ]
)

SILVER_COLUMNS: tuple[str, ...] = tuple(SILVER_SCHEMA.fieldNames())
