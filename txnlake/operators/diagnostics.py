"""Why Bronze rows do or do not reach Silver, and which events were redelivered."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnlake.operators.cleaning import parse_payload, typed_casts
from txnlake.schema import PAYLOAD_FIELDS, REQUIRED_COLUMNS

DROP_REASONS = ("malformed", "missing", "bad_value", "duplicate", "kept")


def dropped_row_counts(bronze: DataFrame) -> DataFrame:
    """Bronze rows counted by the first reason that applies.

    ``malformed``: not exactly one JSON object; ``missing``: a required field is
    absent or JSON null; ``bad_value``: a required field does not survive the
    casts; ``duplicate``: valid, but another copy of the event id is kept;
    ``kept``: a Silver row.  One pass of aggregation, no per-key ranking: the
    kept rows are exactly one per distinct valid event id (null ids share
    one), so duplicates are valid rows minus distinct valid ids.
    """
    payload = F.struct(parse_payload("value").alias("_payload"))
    flat = bronze.select(F.inline(F.array(payload))).select(
        *(F.col(f"_payload.{name}") for name in PAYLOAD_FIELDS), F.col("_payload").isNull().alias("_malformed")
    )
    missing = F.lit(False)
    for c in REQUIRED_COLUMNS:
        missing = missing | F.col(c).isNull()
    typed = typed_casts(flat.withColumn("_missing", ~F.col("_malformed") & missing))
    bad = F.lit(False)
    for c in REQUIRED_COLUMNS:
        cond = F.col(c).isNull()
        if c not in ("Amount", "Class"):
            cond = cond | F.isnan(c)
        bad = bad | cond
    reason = (
        F.when(F.col("_malformed"), "malformed")
        .when(F.col("_missing"), "missing")
        .when(bad, "bad_value")
        .otherwise("valid")
    )
    tagged = typed.select(reason.alias("reason"), "event_id")
    valid_id = F.when(F.col("reason") == "valid", F.col("event_id"))
    counts = tagged.agg(
        *[F.sum(F.when(F.col("reason") == r, 1).otherwise(0)).alias(r) for r in ("malformed", "missing", "bad_value", "valid")],
        F.count_distinct(valid_id).alias("_ids"),
        F.max(F.when((F.col("reason") == "valid") & F.col("event_id").isNull(), 1).otherwise(0)).alias("_null_id"),
    )
    kept = F.coalesce(F.col("_ids") + F.col("_null_id"), F.lit(0))
    wide = counts.select(
        F.coalesce("malformed", F.lit(0)).alias("malformed"),
        F.coalesce("missing", F.lit(0)).alias("missing"),
        F.coalesce("bad_value", F.lit(0)).alias("bad_value"),
        (F.coalesce("valid", F.lit(0)) - kept).alias("duplicate"),
        kept.alias("kept"),
    )
    stacked = F.expr(
        "stack(5, " + ", ".join(f"'{r}', CAST({r} AS BIGINT)" for r in DROP_REASONS) + ") AS (reason, rows)"
    )
    return wide.select(stacked)


def redelivered_events(bronze: DataFrame) -> DataFrame:
    """Event ids found in more than one Bronze row, with copy counts, distinct
    payloads and first and last broker times.  Validity plays no part.

    Payloads are compared by their SHA-256 digest, so the distinct count
    shuffles 32 bytes per copy instead of the payload text.
    """
    parsed = bronze.select(
        parse_payload("value").getField("event_id").alias("event_id"), "value", "kafka_timestamp"
    ).filter(F.col("event_id").isNotNull())
    return (
        parsed.groupBy("event_id")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.count_distinct(F.sha2("value", 256)).alias("distinct_payloads"),
            F.min("kafka_timestamp").alias("first_kafka_timestamp"),
            F.max("kafka_timestamp").alias("last_kafka_timestamp"),
        )
        .filter(F.col("copies") > 1)
    )
