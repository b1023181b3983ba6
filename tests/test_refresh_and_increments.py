"""Jobs that build on one another or on earlier results: the refresh, the backtest and incremental Silver."""

import json
import random
from dataclasses import replace
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from txnlake.models import registry
from txnlake.plans.backtest import weekly_backtest
from txnlake.plans.increment import follow_bronze, update_silver
from txnlake.plans.refresh import Refresh, TaskFailed, run_in_order
from txnlake.plans.settings import Settings
from txnlake.plans.silver import build_silver
from txnlake.schema import BRONZE_SCHEMA, COMPONENTS, TOPIC_SCHEMA
from txnlake.sources.tables import load_table
from txnlake.sources.topic import Topic
from txnlake.streaming.bronze import BronzeTarget, run_bronze_ingest

START = datetime(2026, 3, 2)


def _bronze(spark, events):
    """Bronze rows of made-up transactions (event id, time text, amount, class, partition, offset)."""
    rows = []
    for event_id, ts, amount, label, partition, offset in events:
        fields = {"Time": "1.0", **{c: str(label) for c in COMPONENTS}, "Amount": str(amount), "Class": str(label)}
        value = json.dumps(fields | {"event_id": event_id, "event_timestamp": ts})
        rows.append((None, value, "card-transactions", partition, offset, START, 0, START))
    return spark.createDataFrame(rows, BRONZE_SCHEMA)


def _events(draw, n, first=0):
    out = []
    for i in range(first, first + n):
        ts = (START + timedelta(hours=draw.choice([0, 1, 30, 55, 56, 200]), minutes=draw.randrange(60))).isoformat()
        ts = draw.choice([ts] * 12 + [None, "", "junk"])
        event_id = draw.choice([f"e{i}"] * 8 + [f"e{draw.randrange(first + n)}", None])
        out.append((event_id, ts, draw.randrange(1, 500), int(draw.random() < 0.1), draw.randrange(3), i))
    return out


def _rows(table):
    """Rows with their floats rounded, as sums over partitions differ in the last digits."""
    return sorted(str([round(v, 9) if isinstance(v, float) else v for v in row]) for row in table.collect())


def test_updates_equal_a_rebuild(spark, scratch):
    draw = random.Random(1)
    path, so_far = f"{scratch}/silver", []
    for size in (0, 40, 3, 60):
        batch = _events(draw, size, len(so_far))
        so_far += batch
        landed = _bronze(spark, batch)
        table = update_silver(spark, landed, path)
        assert _rows(table) == _rows(build_silver(_bronze(spark, so_far)))
    assert _rows(update_silver(spark, landed, path)) == _rows(table)  # nothing is new


def test_a_failed_update_can_be_run_again(spark, scratch):
    draw = random.Random(5)
    first, second = _events(draw, 20), _events(draw, 20, 20)
    before = _rows(update_silver(spark, _bronze(spark, first), f"{scratch}/silver"))
    broken = _bronze(spark, second).withColumn("value", F.expr("if(_kafka_offset = 39, raise_error('made-up fault'), value)"))
    with pytest.raises(Exception, match="made-up fault"):
        update_silver(spark, broken, f"{scratch}/silver")
    assert _rows(load_table(spark, f"{scratch}/silver")) == before
    table = update_silver(spark, _bronze(spark, second), f"{scratch}/silver")
    assert _rows(table) == _rows(build_silver(_bronze(spark, first + second)))


def test_silver_follows_the_rows_that_land(spark, scratch):
    draw, events = random.Random(8), []
    topic, bronze = Topic(location=f"{scratch}/topic"), BronzeTarget(f"{scratch}/bronze", f"{scratch}/landing")
    for run in range(3):
        batch = _events(draw, 15, len(events))
        events += batch
        records = _bronze(spark, batch).select(
            F.lit(None).cast("binary").alias("key"), F.encode("value", "UTF-8").alias("value"), "topic", F.col("_kafka_partition").alias("partition"),
            F.col("_kafka_offset").alias("offset"), F.col("kafka_timestamp").alias("timestamp"), F.lit(0).alias("timestampType"),
        )
        records.select(*TOPIC_SCHEMA.fieldNames()).write.mode("append").parquet(topic.location)
        run_bronze_ingest(spark, topic, bronze)
        follow_bronze(spark, bronze.table, f"{scratch}/silver", f"{scratch}/following")
        found = load_table(spark, f"{scratch}/silver").drop("_ingested_at")
        assert _rows(found) == _rows(build_silver(_bronze(spark, events)).drop("_ingested_at"))


def test_a_failed_task_stops_the_later_ones():
    ran = []

    def fail():
        raise ValueError("made-up fault")

    tasks = [("one", lambda: {"a": 3, "b": 0}), ("two", fail), ("three", lambda: ran.append(3) or {})]
    with pytest.raises(TaskFailed, match="two failed; written before it: a, b") as failure:
        run_in_order(tasks)
    assert failure.value.done == [("one", "a", 3), ("one", "b", 0)] and not ran


def test_refresh_builds_every_table_or_leaves_the_old_ones(spark, scratch):
    settings = replace(
        Settings.from_env(), bronze_path=f"{scratch}/bronze", bronze_earlier=None, silver_path=f"{scratch}/silver", table_format="parquet",
        gold_root=f"{scratch}/gold", model_root=f"{scratch}/models", predictions_path=None,
    )
    events = [(f"e{i}", (START + timedelta(hours=i)).isoformat(), i + 1, int(i % 10 == 0), 0, i) for i in range(60)] + [(None, "", 5, 0, 0, 99)]
    empty = replace(settings, bronze_path=f"{scratch}/empty")
    _bronze(spark, []).write.parquet(empty.bronze_path)
    _bronze(spark, events).write.mode("overwrite").parquet(f"{scratch}/landed")
    settings = replace(settings, bronze_path=f"{scratch}/landed")
    reports = [sorted(map(tuple, Refresh(spark, settings).run().collect())) for _ in range(2)]
    assert reports[0] == reports[1] and registry.latest_version(spark, settings.model_root) == "1"
    counts = {table: rows for _, table, rows in reports[0]}
    assert counts["silver"] == counts["predictions"] == 61 and counts["gold_fraud_scores"] == 60 and len(counts) == 6
    assert sum(r.txn_count for r in load_table(spark, f"{settings.gold_root}/gold_by_hour").collect()) == 61
    with pytest.raises(TaskFailed, match="check_bronze failed; written before it: nothing"):
        Refresh(spark, empty).run()
    assert load_table(spark, settings.silver_path).count() == 61


def test_later_weeks_do_not_change_earlier_results(spark):
    events = [(f"e{i}", (START + timedelta(hours=9 * i)).isoformat(), 5, int(i % 8 == 0), 0, i) for i in range(60)]
    events.append(("x", "junk", 5, 1, 0, 99))
    silver = build_silver(_bronze(spark, events))
    whole = {r.week_start: r for r in weekly_backtest(silver).collect()}
    assert [d.day for d in sorted(whole)] == [9, 16, 23] and all(d.weekday() == 0 for d in whole)
    part = {r.week_start: r for r in weekly_backtest(silver.where("event_timestamp < '2026-03-16'")).collect()}
    assert part == {d: r for d, r in whole.items() if d.day == 9}
    first = whole[min(whole)]
    assert (first.train_rows, first.train_frauds, first.test_rows, first.test_frauds) == (19, 3, 19, 2) and first.roc_auc == 1.0
    one_label = weekly_backtest(silver.where("Class = 0")).collect()
    assert len(one_label) == 3 and all(r.roc_auc is None and r.f1 is None for r in one_label)
    assert weekly_backtest(silver.limit(0)).count() == 0
