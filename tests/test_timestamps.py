import datetime as dt

import pytest

from txnlake.functions.timestamps import cyclic_hour, parse_event_timestamp, utc_day_of_week, utc_hour

UTC = dt.timezone.utc


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kolkata"])
def test_parse_forms_independent_of_session_zone(spark, zone):
    spark.conf.set("spark.sql.session.timeZone", zone)
    texts = [
        "2026-03-04T12:34:56.123456+00:00",
        "2026-03-04 12:34:56.123456+00:00",
        "2026-03-04T12:34:56Z",
        "2026-03-04T12:34:56",
        "2026-03-04T12:34:56.1-05:00",
        "2026-03-04T12:34:56+05:30",
        "2026-03-04",
        "junk",
        "",
        None,
        "2026-02-30T00:00:00",
    ]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = df.select(parse_event_timestamp("t").alias("ts")).selectExpr("unix_micros(ts)").collect()
    micros = [r[0] for r in got]
    base = int(dt.datetime(2026, 3, 4, 12, 34, 56, tzinfo=UTC).timestamp()) * 1_000_000
    assert micros[0] == base + 123456
    assert micros[1] == base + 123456
    assert micros[2] == base
    assert micros[3] == base
    assert micros[4] == base + 100000 + 5 * 3600 * 1_000_000
    assert micros[5] == base - (5 * 3600 + 1800) * 1_000_000
    assert micros[6] == int(dt.datetime(2026, 3, 4, tzinfo=UTC).timestamp()) * 1_000_000
    assert micros[7:] == [None, None, None, None]
    spark.conf.set("spark.sql.session.timeZone", "UTC")


@pytest.mark.parametrize("zone", ["UTC", "Pacific/Auckland"])
def test_calendar_features_in_utc(spark, zone):
    spark.conf.set("spark.sql.session.timeZone", zone)
    texts = ["2024-01-01T23:45:00-05:00", "2024-01-01T00:15:00", "2024-01-06T12:00:00Z", "bad"]
    df = spark.createDataFrame([(t,) for t in texts], "t string").select(parse_event_timestamp("t").alias("ts"))
    rows = df.select(utc_hour("ts").alias("h"), utc_day_of_week("ts").alias("d")).collect()
    assert [(r.h, r.d) for r in rows] == [(4, 3), (0, 2), (12, 7), (None, None)]
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_cyclic_hour_values(spark):
    df = spark.createDataFrame([(0,), (6,), (12,), (18,), (None,)], "h int")
    sin, cos = cyclic_hour("h")
    rows = df.select(sin.alias("s"), cos.alias("c")).collect()
    expect = [(0, 1), (1, 0), (0, -1), (-1, 0)]
    for r, (s, c) in zip(rows, expect):
        assert abs(r.s - s) < 1e-12 and abs(r.c - c) < 1e-12
    assert rows[-1].s is None and rows[-1].c is None
