"""Silver steps on rows built in the test, with exact expected values."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from helpers import typed_frame, typed_row
from txnlake.operators import cleaning, features
from txnlake.plans.silver import build_silver
from txnlake.schema import BRONZE_SCHEMA, SILVER_COLUMNS


def test_dedup_keeps_lowest_partition_then_offset(spark):
    rows = [
        typed_row("a", 10.00, partition=1, offset=5),
        typed_row("a", 11.00, partition=0, offset=9),
        typed_row("a", 12.00, partition=0, offset=3),
        typed_row("b", 20.00),
        typed_row(None, 1.00, offset=2),
        typed_row(None, 2.00, offset=1),
    ]
    got = cleaning.dedup_by_event_id(typed_frame(spark, rows)).select("event_id", "Amount").collect()
    assert sorted(got, key=lambda r: str(r.event_id)) == sorted(
        [("a", Decimal("12.00")), ("b", Decimal("20.00")), (None, Decimal("2.00"))], key=lambda r: str(r[0])
    )


def test_drop_invalid_removes_null_and_nan_but_keeps_infinity(spark):
    rows = [
        typed_row("ok", 10.00),
        typed_row("no_amount", None),
        typed_row("no_v1", 5.00, V1=None),
        typed_row("nan_v2", 5.00, V2=float("nan")),
        typed_row("inf_v3", 5.00, V3=float("inf")),
        typed_row("neg", -5.00, cls=7),
    ]
    got = {r.event_id for r in cleaning.drop_invalid(typed_frame(spark, rows)).collect()}
    assert got == {"ok", "inf_v3", "neg"}


def test_amount_bins_at_the_bounds(spark):
    amounts = [5.00, 9.99, 10.00, 99.99, 100.00, 999.99, 1000.00, 5000.00, -5.00, None]
    rows = [typed_row(f"t{i}", a) for i, a in enumerate(amounts)]
    got = features.amount_features(typed_frame(spark, rows)).orderBy(F.col("event_id")).collect()
    by_id = {r.event_id: r.amount_bin for r in got}
    assert [by_id[f"t{i}"] for i in range(len(amounts))] == [
        "low", "low", "medium", "medium", "high", "high", "very_high", "very_high", "low", None,
    ]


def test_feature_chain_exact_values(spark):
    rows = [
        typed_row("t1", 10.00, ts="2024-01-01T00:15:00"),
        typed_row("t2", 250.00, ts="2024-01-01T23:45:00"),
        typed_row("t3", 5000.00, ts="2024-01-02T12:00:00"),
    ]
    out = {r.event_id: r for r in features.silver_features(typed_frame(spark, rows)).collect()}
    expect = {
        "t1": (0, 2, 0.0, 1.0, "medium", 10.0, -0.619465, False),
        "t2": (23, 2, -0.258819, 0.965926, "high", 130.0, -0.534185, False),
        "t3": (12, 3, 0.0, -1.0, "very_high", 1753.333333, 1.153650, False),
    }
    for key, (h, d, s, c, b, avg, z, flag) in expect.items():
        r = out[key]
        assert (r.transaction_hour, r.transaction_day_of_week, r.amount_bin, r.is_high_amount) == (h, d, b, flag)
        assert r.hour_sin == pytest.approx(s, abs=1e-6) and r.hour_cos == pytest.approx(c, abs=1e-6)
        assert r.avg_amount_last_5 == pytest.approx(avg, abs=1e-6)
        assert r.amount_zscore == pytest.approx(z, abs=1e-6)


def test_high_amount_needs_six_rows(spark):
    rows = [typed_row(f"t{i}", 10.00, ts=f"2024-01-01T0{i}:00:00") for i in range(5)]
    rows.append(typed_row("big", 1000.00, ts="2024-01-01T09:00:00"))
    out = {r.event_id: r.is_high_amount for r in features.outlier_features(typed_frame(spark, rows)).collect()}
    assert out["big"] is True and not any(v for k, v in out.items() if k != "big")


def test_statistics_edge_cases_never_fail(spark):
    empty = typed_frame(spark, [])
    assert features.outlier_features(empty).count() == 0
    stats = features.amount_stats(empty).first()
    assert (stats.rows, stats.mean_amount, stats.stddev_amount) == (0, None, None)
    one = features.outlier_features(typed_frame(spark, [typed_row("x", 3.00)])).first()
    assert one.amount_zscore is None and one.is_high_amount is None
    same = features.outlier_features(typed_frame(spark, [typed_row(f"c{i}", 4.00) for i in range(4)])).collect()
    assert all(r.amount_zscore is None and r.is_high_amount is None for r in same)


def _bronze(spark, payloads):
    rows = [(None, p, "card-transactions", 0, i, None, 0, None) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, BRONZE_SCHEMA)


def _payload(event_id, amount='"12.50"', extra=""):
    comps = ", ".join(f'"V{i}": "0.1"' for i in range(1, 29))
    return (
        f'{{"Time": "1", {comps}, "Amount": {amount}, "Class": "0", "event_id": "{event_id}", '
        f'"event_timestamp": "2024-01-01T10:00:00+00:00"{extra}}}'
    )


def test_silver_from_dirty_bronze(spark):
    # Payloads made up for the test: valid, broken and duplicated events.
    payloads = [
        _payload("e1"),
        _payload("e1"),
        _payload("e2", amount="null"),
        _payload("e3", amount='"n/a"'),
        _payload("e4", extra=', "merchant_note": "caf\\u00e9 \\"x\\""'),
        _payload("e5", amount="7.5"),
        "{bad",
        "",
        None,
        "[]",
        _payload("e6").replace('"Amount"', '"amount"'),
    ]
    silver = build_silver(_bronze(spark, payloads))
    assert silver.columns == list(SILVER_COLUMNS)
    got = {r.event_id: r.Amount for r in silver.collect()}
    assert got == {"e1": Decimal("12.50"), "e4": Decimal("12.50"), "e5": Decimal("7.50")}


def test_silver_of_empty_and_single_row_bronze(spark):
    assert build_silver(_bronze(spark, [])).count() == 0
    one = build_silver(_bronze(spark, [_payload("only")])).first()
    assert one.amount_zscore is None and one.is_high_amount is None and one.avg_amount_last_5 == 12.5


def test_valid_copy_beats_invalid_copy(spark):
    payloads = [_payload("dup", amount='"abc"'), _payload("dup", amount='"3.00"')]
    rows = build_silver(_bronze(spark, payloads)).collect()
    assert [(r.event_id, r.Amount) for r in rows] == [("dup", Decimal("3.00"))]
