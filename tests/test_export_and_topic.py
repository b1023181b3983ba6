"""Export reading, event encoding and the offline topic, on files built here."""

import json
import os

from pyspark.sql import functions as F

from txnlake.schema import EXPORT_FIELDS, PAYLOAD_FIELDS
from txnlake.sources.events import encode_events, event_enrich, json_encode, replay_time
from txnlake.sources.export import csv_scan, source_limit
from txnlake.sources.topic import Topic, publish, read_topic


def _write_export(folder, lines, with_line_no=True):
    header = (["line_no"] if with_line_no else []) + list(EXPORT_FIELDS)
    path = os.path.join(folder, "export.csv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(",".join(header) + "\n")
        for line in lines:
            fh.write(line + "\n")
    return path


def _line(n, amount="12.50", cls="0", time="406", comps=None):
    comps = comps or ["0.5"] * 28
    return ",".join([str(n), time, *comps, amount, cls])


def test_csv_scan_keeps_text_exactly(spark, scratch):
    lines = [
        _line(3, amount=" 12.50 "),
        _line(10, amount='"1,234.50"', cls='"""0"""'),
        _line(11, time="406.0", comps=["Müller 東京"] + ["1e3"] * 27),
        _line(12, amount=""),
        "20,1,0.1,0.2",  # a short line: trailing fields missing
        _line(30, comps=["x" * 5000] + ["NaN"] * 27),
    ]
    path = _write_export(scratch, lines)
    rows = {r.line_no: r for r in csv_scan(spark, path, "line_no").collect()}
    assert sorted(rows) == [3, 10, 11, 12, 20, 30]
    assert rows[3].Amount == " 12.50 "
    assert rows[10].Amount == "1,234.50" and rows[10].Class == '"0"'
    assert rows[11].V1 == "Müller 東京" and rows[11].Time == "406.0"
    assert rows[12].Amount is None
    assert rows[20].V2 == "0.2" and rows[20].V3 is None and rows[20].Class is None
    assert rows[30].V1 == "x" * 5000


def test_source_limit_takes_smallest_line_numbers(spark, scratch):
    path = _write_export(scratch, [_line(n) for n in (9, 2, 40, 7, 15)])
    df = csv_scan(spark, path, "line_no")
    assert [r.line_no for r in source_limit(df, 3).collect()] == [2, 7, 9]
    assert source_limit(df, 0).count() == 5
    assert source_limit(df, -1).count() == 5
    assert source_limit(df, 99).count() == 5


def test_json_encode_round_trips_fields_and_nulls(spark, scratch):
    path = _write_export(scratch, [_line(1, amount='"a\\b"'), "2,5"])
    df = csv_scan(spark, path, "line_no")
    encoded = json_encode(df).collect()
    for row, original in zip(sorted(encoded), sorted(df.collect())):
        parsed = json.loads(row.value)
        assert list(parsed) == list(EXPORT_FIELDS)
        assert parsed == {f: original[f] for f in EXPORT_FIELDS}


def test_enrich_gives_distinct_uuids_and_utc_times(spark, scratch):
    path = _write_export(scratch, [_line(1), _line(2), _line(3)])
    df = event_enrich(csv_scan(spark, path, "line_no")).collect()
    ids = [r.event_id for r in df]
    assert len(set(ids)) == 3 and all(len(i) == 36 and i == i.lower() and i[14] == "4" for i in ids)
    assert all(r.event_timestamp.endswith("+00:00") and len(r.event_timestamp) == 32 for r in df)


def test_repeatable_enrich_from_expressions(spark, scratch):
    path = _write_export(scratch, [_line(1, time="60.5")])
    df = event_enrich(csv_scan(spark, path, "line_no"), F.concat(F.lit("evt-"), F.col("line_no")), replay_time()).first()
    assert df.event_id == "evt-1"
    assert df.event_timestamp == "2026-03-01T00:01:00.500000+00:00"


def test_offline_topic_assigns_offsets_per_partition(spark, scratch):
    path = _write_export(scratch, [_line(n) for n in range(1, 41)] + [_line(5)])
    topic = Topic(location=os.path.join(scratch, "topic"))

    def events():
        return encode_events(event_enrich(csv_scan(spark, path, "line_no")))

    assert publish(events(), topic) == 41
    # A second replay of the same export makes new events with new ids.
    assert publish(events(), topic) == 41
    records = read_topic(spark, topic)
    assert records.count() == 82
    per = records.groupBy("partition").agg(F.count("*").alias("n"), F.countDistinct("offset").alias("d"),
                                           F.min("offset").alias("lo"), F.max("offset").alias("hi")).collect()
    for r in per:
        assert r.n == r.d and r.lo == 0 and r.hi == r.n - 1
    payloads = [json.loads(r.value) for r in records.select(F.col("value").cast("string").alias("value")).collect()]
    assert all(list(p) == list(PAYLOAD_FIELDS) for p in payloads)
    assert len({p["event_id"] for p in payloads}) == 82


def test_enriched_ids_are_stable_when_recomputed(spark, scratch):
    path = _write_export(scratch, [_line(n) for n in range(1, 30)])
    df = event_enrich(csv_scan(spark, path, "line_no"))
    first = sorted(r.event_id for r in df.collect())
    assert sorted(r.event_id for r in df.collect()) == first
