"""Bronze ingest: exactly once across stops and restarts, on a topic built here."""

import os

from pyspark.sql import functions as F

from txnlake.plans.stream_queries import bronze_job_query, event_stream_source_query
from txnlake.schema import BRONZE_SCHEMA, TOPIC_SCHEMA
from txnlake.sources.tables import bronze_scan
from txnlake.sources.topic import Topic
from txnlake.streaming.bronze import BronzeTarget, bronze_envelope, offset_coverage, run_bronze_ingest


def _write_records(spark, folder, partition, offsets, value=b"{}"):
    rows = [(None, value, "card-transactions", partition, o, None, 0) for o in offsets]
    spark.createDataFrame(rows, TOPIC_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def test_envelope_renames_and_decodes(spark):
    rows = [(b"k", b'{"a": "\xc3\xa9"}', "card-transactions", 2, 7, None, 0), (None, None, "card-transactions", 0, 1, None, 0)]
    out = bronze_envelope(spark.createDataFrame(rows, TOPIC_SCHEMA))
    assert out.schema.fieldNames() == BRONZE_SCHEMA.fieldNames()
    got = sorted(out.collect(), key=lambda r: r._kafka_offset)
    assert got[0].kafka_key is None and got[0].value is None
    assert got[1].kafka_key == "k" and got[1].value == '{"a": "é"}' and got[1]._kafka_partition == 2
    assert len({r._ingested_at for r in got}) == 1


def test_stop_and_restart_lands_each_offset_once(spark, scratch):
    topic = Topic(location=os.path.join(scratch, "topic"))
    target = BronzeTarget(os.path.join(scratch, "bronze"), os.path.join(scratch, "ckpt"))
    for part, start in ((0, 0), (1, 0), (0, 50), (2, 0)):
        _write_records(spark, topic.location, part, range(start, start + 50))
    run_bronze_ingest(spark, topic, target, max_per_trigger=1, stop_after_batches=1)
    first = bronze_scan(spark, target.table).count()
    assert 0 < first < 200
    run_bronze_ingest(spark, topic, target, max_per_trigger=1)
    assert bronze_scan(spark, target.table).count() == 200
    run_bronze_ingest(spark, topic, target, max_per_trigger=1)
    assert bronze_scan(spark, target.table).count() == 200
    _write_records(spark, topic.location, 1, range(50, 60))
    run_bronze_ingest(spark, topic, target)
    cov = {r._kafka_partition: r for r in offset_coverage(bronze_scan(spark, target.table)).collect()}
    assert {p: (r.rows, r.distinct_offsets, r.min_offset, r.max_offset) for p, r in cov.items()} == {
        0: (100, 100, 0, 99), 1: (60, 60, 0, 59), 2: (50, 50, 0, 49)
    }
    batches = bronze_scan(spark, target.table).groupBy("_ingested_at").count().count()
    assert batches >= 2


def test_ingest_keeps_tombstones_and_repeats(spark, scratch):
    topic = Topic(location=os.path.join(scratch, "topic"))
    target = BronzeTarget(os.path.join(scratch, "bronze"), os.path.join(scratch, "ckpt"))
    _write_records(spark, topic.location, 0, [1, 2], value=None)
    _write_records(spark, topic.location, 0, [3, 4], value=b"not json")
    run_bronze_ingest(spark, topic, target)
    rows = bronze_scan(spark, target.table)
    assert rows.count() == 4 and rows.filter(F.col("value").isNull()).count() == 2


def test_topic_table_of_several_files_lands_whole(spark, scratch):
    for part in range(3):
        _write_records(spark, os.path.join(scratch, "topic_records.parquet"), part, range(20))
    rows = bronze_job_query(spark, scratch)
    assert sorted(map(tuple, rows.select("_kafka_partition", "_kafka_offset").collect())) == [
        (part, offset) for part in range(3) for offset in range(20)
    ]


def test_topic_table_of_several_files_streams_unchanged(spark, scratch):
    table = os.path.join(scratch, "topic_records.parquet")
    for part, value in enumerate((b"{}", None, b"not json")):
        _write_records(spark, table, part, range(20), value)
    rows = event_stream_source_query(spark, scratch)
    assert rows.columns == TOPIC_SCHEMA.fieldNames()
    assert sorted(map(str, rows.collect())) == sorted(map(str, spark.read.parquet(table).collect()))
