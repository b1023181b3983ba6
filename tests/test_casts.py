from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from txnlake.functions.casts import to_class, to_component, to_money


@pytest.mark.parametrize("ansi", ["false", "true"])
def test_money_rounds_half_away_and_rejects_bad_text(spark, ansi):
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    texts = ["1.005", "9.995", "1e2", "-5", "-0.00", " 12.50 ", "abc", "", "1e17", "1,234.50", "n/a", "NULL", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(to_money("t")).collect()]
    assert got == [
        Decimal("1.01"), Decimal("10.00"), Decimal("100.00"), Decimal("-5.00"), Decimal("0.00"),
        Decimal("12.50"), None, None, None, None, None, None, None,
    ]
    spark.conf.set("spark.sql.ansi.enabled", "false")


@pytest.mark.parametrize("ansi", ["false", "true"])
def test_class_truncates_plain_decimals_only(spark, ansi):
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    texts = ["1", "0", "1.0", "1.9", "7", "-1", " 1", "1e0", "0e0", "true", '"0"', "", None, "1.00"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(to_class("t")).collect()]
    assert got == [1, 0, 1, 1, 7, -1, 1, None, None, None, None, None, None, 1]
    spark.conf.set("spark.sql.ansi.enabled", "false")


def test_components_accept_numbers_and_special_values(spark):
    texts = ["1.5", "-3.2e-05", ".5", "NaN", "Infinity", "-Infinity", "inf", " 2 ", "12,00", "1.5d", "0x10", "", "x" * 5000]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(to_component("t")).collect()]
    assert got[:3] == [1.5, -3.2e-05, 0.5]
    assert got[3] != got[3]  # NaN
    assert got[4:7] == [float("inf"), float("-inf"), float("inf")]
    assert got[7] == 2.0
    assert got[8:] == [None] * 5


def test_casts_never_raise_with_ansi_on(spark):
    spark.conf.set("spark.sql.ansi.enabled", "true")
    df = spark.createDataFrame([("junk",), ("99999999999999999999",)], "t string")
    rows = df.select(to_money("t"), to_class("t"), to_component("t")).collect()
    assert rows[0][0] is None and rows[0][1] is None and rows[0][2] is None
    assert rows[1][1] is None
    spark.conf.set("spark.sql.ansi.enabled", "false")
    assert df.select(F.lit(1)).count() == 2
