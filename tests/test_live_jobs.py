"""Jobs that run while records arrive: scores, alerts and Bronze rows across stops and restarts."""

import json
import os
import random
import signal
import threading
import time
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from helpers import typed_frame, typed_row
from txnlake.models import registry, training
from txnlake.operators.cleaning import clean_events
from txnlake.operators.velocity import customer_velocity_features, stream_velocity_features
from txnlake.schema import COMPONENTS, TOPIC_SCHEMA
from txnlake.sources.topic import Topic, read_topic
from txnlake.streaming.bronze import BronzeTarget, bronze_envelope, drain_to_table, keep_ingesting
from txnlake.streaming.running import run_until, stop_on_signals
from txnlake.streaming.scores import LiveTables, live_scores, score_available, start_alerting, start_scoring

START = datetime(2026, 3, 1)


def _event(event_id, v1, **changes):
    """A made-up transaction; V1 tells frauds."""
    fields = {"Time": "1.0", **{c: "0" for c in COMPONENTS}, "V1": str(v1), "Amount": "5.00", "Class": "0"}
    return json.dumps(fields | {"event_id": event_id, "event_timestamp": "2026-03-04T12:00:00Z"} | changes).encode()


def _deliver(spark, folder, values, offset, days=0):
    rows = [(None, v, "card-transactions", 0, offset + i, START + timedelta(days=days, seconds=i), 0) for i, v in enumerate(values)]
    spark.createDataFrame(rows, TOPIC_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


@pytest.fixture(scope="module")
def model_root(spark, tmp_path_factory):
    rows = spark.range(200).select(
        F.col("id").cast("string").alias("event_id"), (F.col("id") % 10).cast("double").alias("V1"),
        *(F.lit(0.0).alias(c) for c in COMPONENTS[1:]), F.lit(5).cast("decimal(18,2)").alias("Amount"),
        (F.col("id") % 10 > 7).cast("int").alias("label"), F.lit(1.0).alias("weight"),
    )
    root = str(tmp_path_factory.mktemp("registry"))
    registry.register(spark, training.train_model(rows, "random_forest", 1, {"numTrees": 5, "featureSubsetStrategy": "all"}, partitions=2), root)
    return root


def test_each_event_is_scored_once_across_restarts(spark, scratch, model_root):
    topic, tables = Topic(location=f"{scratch}/topic"), LiveTables.under(scratch)
    _deliver(spark, topic.location, [_event("a", 9), _event("b", 1), _event("a", 9), b"junk", None, _event("c", "x")], 0)
    assert score_available(spark, topic, tables, model_root).count() == 2
    _deliver(spark, topic.location, [_event("a", 9), _event("c", 8), _event(None, 1), _event("A", 0)], 10)
    _deliver(spark, topic.location, [_event(None, 2), _event("b", 1), _event("d", 9)], 20, days=300)
    stop = threading.Event()
    queries = start_scoring(spark, topic, tables, model_root, max_per_trigger=1), start_alerting(spark, tables)
    job = threading.Thread(target=run_until, args=(stop, *queries))
    job.start()
    while job.is_alive() and not queries[0].recentProgress:
        time.sleep(0.1)
    stop.set()  # wherever both are
    job.join()
    found = score_available(spark, topic, tables, model_root)
    expected = clean_events(bronze_envelope(read_topic(spark, topic)))
    of_batch = training.score(registry.load(model_root, "1"), expected, ("event_id", "V1")).collect()
    assert sorted((str(r.event_id), r.fraud_label, r.model_version) for r in found.collect()) == sorted(
        (str(r.event_id), r.prediction, "1") for r in of_batch
    )
    scores = {r.event_id: r.fraud_probability for r in found.collect()}
    assert all(scores[r.event_id] == r.fraud_probability for r in of_batch if r.event_id)
    alerts = spark.read.parquet(tables.alerts)
    assert sorted(r.event_id for r in alerts.collect()) == ["a", "c", "d"] and alerts.columns == found.columns


def test_ids_can_be_forgotten_to_bound_the_state(spark, scratch, model_root):
    topic, tables = Topic(location=f"{scratch}/topic"), LiveTables.under(scratch)
    for days, offset in ((0, 0), (1, 10), (30, 20), (60, 30), (61, 40)):
        _deliver(spark, topic.location, [_event("a", 1), _event(f"day{days}", 1)], offset, days)
        found = score_available(spark, topic, tables, model_root, redelivered_within="7 days")
    # Redelivered after a day it is known; after a month or two it may be an event of its own.
    assert found.where("event_id like 'day%'").count() == 5 and 2 <= found.where("event_id = 'a'").count() <= 3


def test_scoring_needs_a_registered_model(spark, scratch):
    with pytest.raises(RuntimeError, match="no registered model"):
        start_scoring(spark, Topic(location=scratch), LiveTables.under(scratch), scratch)


def test_ingest_runs_until_told_to_stop(spark, scratch):
    topic, target = Topic(location=f"{scratch}/topic"), BronzeTarget(f"{scratch}/bronze", f"{scratch}/checkpoint")
    landed = 0
    for run in range(2):
        _deliver(spark, topic.location, [b"1", b"2"], 100 * run)
        stop = threading.Event()
        job = threading.Thread(target=keep_ingesting, args=(spark, topic, target, stop))
        job.start()
        landed += 2
        for more in range(2):
            while job.is_alive() and (not os.path.exists(f"{target.table}/_spark_metadata/0") or target.read(spark).count() < landed):
                time.sleep(0.2)
            if more == 0:
                time.sleep(1.5)  # nothing arrives
                _deliver(spark, topic.location, [b"3"], 100 * run + 50)
                landed += 1
        assert job.is_alive()
        stop.set()
        job.join()
    offsets = [r._kafka_offset for r in target.read(spark).collect()]
    assert sorted(offsets) == [0, 1, 50, 100, 101, 150]


def test_a_failed_query_ends_the_job_and_shows(spark, scratch):
    _deliver(spark, f"{scratch}/topic", [b"1"], 0)
    stream = spark.readStream.schema(TOPIC_SCHEMA).parquet(f"{scratch}/topic").select(F.raise_error(F.lit("made-up fault")).cast("string").alias("x"))
    query = stream.writeStream.format("parquet").option("checkpointLocation", f"{scratch}/c").start(f"{scratch}/t")
    with pytest.raises(Exception, match="made-up fault"):
        run_until(threading.Event(), query, poll_seconds=0.1)


def test_signals_ask_to_stop():
    before = signal.getsignal(signal.SIGTERM)
    with stop_on_signals() as stop:
        signal.raise_signal(signal.SIGTERM)
        assert stop.wait(1)
    assert signal.getsignal(signal.SIGTERM) is before


def test_velocity_features_of_a_stream_equal_those_of_the_table(spark, scratch):
    draw = random.Random(3)
    times = [(START + timedelta(minutes=15 * draw.randrange(40), seconds=draw.choice([0, 0, 1, 899]))).isoformat() for _ in range(150)]
    rows = [typed_row(f"e{i}", i, ts, int(i % 3 == 0), V1=draw.choice([1.0, 1.0, 2.0, float("inf")])) for i, ts in enumerate([*times, "junk", None])]
    silver = typed_frame(spark, rows).repartition(4)
    silver.write.parquet(f"{scratch}/silver")

    def so_far():
        table = [spark.readStream.schema(silver.schema).option("maxFilesPerTrigger", 1).parquet(f"{scratch}/silver") for _ in range(2)]
        stream = stream_velocity_features(*table, late_by="1 day")
        return drain_to_table(stream, f"{scratch}/features", f"{scratch}/checkpoint")

    assert so_far().count() < len(rows)  # windows that may still change are held back
    typed_frame(spark, [typed_row("last", 1, "2026-06-01T00:00:00")]).write.mode("append").parquet(f"{scratch}/silver")
    found = {r.event_id: r for r in so_far().where("event_id <> 'last'").collect()}
    assert found == {r.event_id: r for r in customer_velocity_features(silver).collect()} and len(found) == len(rows)
    plain = {i: [j for j in range(150) if rows[j][1] == rows[i][1] and 0 < _quarter(times[i]) - _seconds(times[j]) <= 3600] for i in range(150)}
    for i, before in plain.items():
        if rows[i][1] < 3:
            assert found[f"e{i}"].velocity_txn_count == len(before) and found[f"e{i}"].velocity_amount == sum(before)
            assert found[f"e{i}"].velocity_fraud_count == sum(j % 3 == 0 for j in before)
        else:
            assert found[f"e{i}"].velocity_txn_count is None
    assert found["e150"].velocity_amount is None and found["e151"].velocity_amount is None


def _seconds(text):
    return (datetime.fromisoformat(text) - START).total_seconds()


def _quarter(text):
    return _seconds(text) // 900 * 900
