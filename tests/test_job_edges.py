"""Edges of the jobs: earlier Bronze rows, plain exports, strict JSON, repeatable training, replaced tables."""

import datetime
import json
import os

import pytest
from pyspark.sql import functions as F

from txnlake.functions.casts import to_class, to_component, to_money
from txnlake.functions.timestamps import format_utc_timestamp, parse_event_timestamp
from txnlake.models.training import feature_importance, train_model
from txnlake.operators.cleaning import clean_events
from txnlake.operators.diagnostics import dropped_row_counts
from txnlake.plans.cli import main
from txnlake.plans.publish import publish_job
from txnlake.schema import AUDIT_COLUMNS, BRONZE_SCHEMA, COMPONENTS, EXPORT_FIELDS, TOPIC_SCHEMA
from txnlake.sources.tables import load_table, overwrite_table
from txnlake.sources.topic import Topic, read_topic
from txnlake.streaming.bronze import BronzeTarget, run_bronze_ingest, start_bronze_stream

RECORD = ("card-transactions", 0)


def _records(spark, folder, offsets):
    for offset in offsets:
        rows = [(None, b"{}", *RECORD, offset, datetime.datetime(2026, 3, 1), 0)]
        spark.createDataFrame(rows, TOPIC_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def test_every_earlier_bronze_row_stays(spark, scratch):
    at = datetime.datetime(2026, 3, 1, 12)
    old = [(None, "{}", *RECORD, 1, at, 0, at)] * 2 + [(None, None, *RECORD, 2, at, 0, at)]
    earlier, topic = os.path.join(scratch, "earlier"), Topic(location=os.path.join(scratch, "topic"))
    spark.createDataFrame(old, BRONZE_SCHEMA).write.parquet(earlier)
    _records(spark, topic.location, [3, 4])
    with pytest.raises(ValueError, match="outside the stream"):
        start_bronze_stream(spark, topic, BronzeTarget(earlier, os.path.join(scratch, "refused")))
    target = BronzeTarget(os.path.join(scratch, "bronze"), os.path.join(scratch, "ckpt"), earlier=earlier)
    run_bronze_ingest(spark, topic, target)
    rows = [tuple(r) for r in target.read(spark).collect()]
    assert len(rows) == 5 and sorted(map(str, (r for r in rows if r[4] < 3))) == sorted(map(str, old))


def test_many_small_batches_all_land(spark, scratch):
    topic = Topic(location=os.path.join(scratch, "topic"))
    target = BronzeTarget(os.path.join(scratch, "bronze"), os.path.join(scratch, "ckpt"))
    _records(spark, topic.location, range(12))
    assert run_bronze_ingest(spark, topic, target, max_per_trigger=1, stop_after_batches=2) >= 2
    run_bronze_ingest(spark, topic, target, max_per_trigger=1)
    assert sorted(r._kafka_offset for r in target.read(spark).collect()) == list(range(12))


@pytest.mark.parametrize("limit", [0, 3])
def test_publishes_a_plain_export_in_file_order(spark, scratch, limit):
    folder = os.path.join(scratch, "export")
    os.mkdir(folder)
    for name, times in (("b.csv", [3, 4]), ("a.csv", [1, 2])):
        with open(os.path.join(folder, name), "w") as out:
            out.write(",".join(EXPORT_FIELDS) + "\n")
            out.writelines(",".join([str(t)] + ["0"] * (len(EXPORT_FIELDS) - 1)) + "\n" for t in times)
    topic = Topic(location=os.path.join(scratch, "topic"))
    assert publish_job(spark, folder, topic, limit) == (limit or 4)
    times = [json.loads(r.value)["Time"] for r in read_topic(spark, topic).collect()]
    assert sorted(times) == ["1", "2", "3", "4"][: limit or 4]


def _payload(i, **changes):
    """A made-up transaction."""
    fields = {"Time": "1.0", **{c: str(i) for c in COMPONENTS}, "Amount": "5.00", "Class": "0"}
    return fields | {"event_id": f"e{i}", "event_timestamp": "2026-03-04T12:00:00Z"} | changes


@pytest.mark.parametrize(
    ("text", "kept"),
    [
        ("{}", 1), ("{} text", 0), ("{}{}", 0), ("{},{}", 0), ("[]", 0), ("null", 0), ("", 0), ("[{}]", 0), (" {} ", 1),
    ],
)
def test_silver_and_drop_counts_share_one_json_rule(spark, text, kept):
    value = text.replace("{}", json.dumps(_payload(1)))
    bronze = spark.createDataFrame([(value, 0, 1, datetime.datetime(2026, 3, 4))], "value string, _kafka_partition int, _kafka_offset bigint, _ingested_at timestamp")
    assert set(AUDIT_COLUMNS) <= set(bronze.columns)
    counts = {r.reason: r.rows for r in dropped_row_counts(bronze).collect()}
    assert clean_events(bronze).count() == counts["kept"] == kept
    assert counts["malformed"] == 1 - kept


def test_truncated_json_is_malformed(spark):
    value = json.dumps(_payload(1))[:-1]
    bronze = spark.createDataFrame([(value, 0, 1, None)], "value string, _kafka_partition int, _kafka_offset bigint, _ingested_at timestamp")
    counts = {r.reason: r.rows for r in dropped_row_counts(bronze).collect()}
    assert counts["malformed"] == 1 and clean_events(bronze).count() == 0


def test_a_trailing_newline_is_not_a_number_or_time(spark):
    row = spark.range(1).select(
        to_component(F.lit("5\n")), to_money(F.lit("5\n")), to_class(F.lit("1\n")), parse_event_timestamp(F.lit("2026-03-04\n"))
    ).first()
    assert tuple(row) == (None,) * 4


def test_utc_text_in_a_repeated_local_hour(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        micros = [1793511000000000 + 3600 * 1000000 * h for h in range(3)]  # 2026-11-01, from 05:30 UTC
        rows = spark.createDataFrame([(m,) for m in micros], "m long").select(format_utc_timestamp(F.timestamp_micros("m")))
        assert [r[0][11:16] for r in rows.collect()] == ["05:30", "06:30", "07:30"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


@pytest.mark.parametrize("kind", ["random_forest", "gbt"])
def test_models_do_not_depend_on_how_rows_are_dealt(spark, kind):
    rows = spark.range(600).select(
        F.col("id").cast("string").alias("event_id"), *(F.sin(F.col("id") * (i + 1)).alias(c) for i, c in enumerate(COMPONENTS)),
        F.pmod("id", F.lit(97)).cast("double").alias("Amount"), (F.pmod("id", F.lit(7)) == 0).cast("int").alias("label"), F.lit(1.0).alias("weight"),
    )
    params = {"numTrees": 3} if kind == "random_forest" else {"maxIter": 2}
    models = [train_model(rows.repartition(n), kind, 1, params, partitions=4).stages[-1] for n in (2, 5)]
    assert models[0].toDebugString.split("\n", 1)[1] == models[1].toDebugString.split("\n", 1)[1]


def test_importances_cover_the_features(spark):
    rows = spark.range(200).select(
        F.col("id").cast("string").alias("event_id"), *(F.rand(i).alias(c) for i, c in enumerate(COMPONENTS)),
        F.rand(99).alias("Amount"), (F.pmod("id", F.lit(2)) == 0).cast("int").alias("label"), F.lit(1.0).alias("weight"),
    )
    found = feature_importance(train_model(rows, "random_forest", 1, {"numTrees": 2}, partitions=2))
    assert len(found) == 29 and abs(sum(share for _, share in found) - 1) < 1e-9


def test_overwriting_replaces_rows_and_schema(spark, scratch):
    path = os.path.join(scratch, "table")
    overwrite_table(spark.range(5).withColumn("old", F.lit(1)), path)
    overwrite_table(spark.range(2).withColumn("new", F.lit("x")), path)
    table = load_table(spark, path)
    assert table.columns == ["id", "new"] and table.count() == 2


def test_a_failed_replacement_leaves_the_old_table(spark, scratch):
    path = os.path.join(scratch, "table")
    spark.range(3).write.parquet(path)  # a plain table, as another writer left it
    assert load_table(spark, path).count() == 3
    overwrite_table(spark.range(5), path)
    reading = load_table(spark, path)
    broken = spark.range(0, 100, 1, 50).select(F.expr("if(id = 99, raise_error('made-up fault'), id)").cast("long").alias("id"))
    with pytest.raises(Exception, match="made-up fault"):
        overwrite_table(broken, path)
    assert load_table(spark, path).count() == 5
    overwrite_table(load_table(spark, path).where("id > 2").withColumn("more", F.lit(1)), path)  # reads what it replaces
    assert sorted(map(tuple, load_table(spark, path).collect())) == [(3, 1), (4, 1)]
    assert reading.count() == 5  # a reader keeps the version that it began with


def test_the_silver_job_reads_earlier_bronze_rows(spark, scratch, monkeypatch):
    at = datetime.datetime(2026, 3, 4)
    tables = {name: os.path.join(scratch, name) for name in ("bronze", "earlier")}
    for offset, path in enumerate(tables.values()):
        rows = [(None, json.dumps(_payload(offset)), *RECORD, offset, at, 0, at)]
        spark.createDataFrame(rows, BRONZE_SCHEMA).write.parquet(path)
    silver = os.path.join(scratch, "silver")
    for name, value in {"BRONZE_OUTPUT_PATH": tables["bronze"], "BRONZE_EARLIER_PATH": tables["earlier"], "SILVER_OUTPUT_PATH": silver}.items():
        monkeypatch.setenv(name, value)
    assert main(["silver"]) == 0
    assert sorted(r.event_id for r in load_table(spark, silver).collect()) == ["e0", "e1"]
