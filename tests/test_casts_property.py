"""The lenient casts against a plain-Python statement of the same rules, on
generated number-like and junk text."""

import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from txnlake.functions.casts import to_class, to_component, to_money

NUMBER = re.compile(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\Z")
SPECIAL = re.compile(r"^[+-]?(nan|inf|infinity)\Z", re.IGNORECASE)
PLAIN = re.compile(r"^([+-]?[0-9]+)(\.[0-9]*)?\Z")


def money(text):
    if text is None or not NUMBER.match(text.strip(" ")):
        return None
    try:
        value = Decimal(text.strip(" ")).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None
    return value if abs(value) < Decimal(10) ** 16 else None


def klass(text):
    if text is None:
        return None
    m = PLAIN.match(text.strip(" "))
    if not m:
        return None
    value = int(m.group(1))
    return value if -(2**31) <= value < 2**31 else None


def component(text):
    if text is None:
        return None
    s = text.strip(" ")
    return float(s) if NUMBER.match(s) or SPECIAL.match(s) else None


digits = st.text(alphabet="0123456789", min_size=1, max_size=20)
number_like = st.builds(
    lambda sign, a, dot, b, exp, pad: f"{pad}{sign}{a}{dot}{b}{exp}{pad}",
    st.sampled_from(["", "-", "+"]),
    digits,
    st.sampled_from(["", "."]),
    st.one_of(st.just(""), digits),
    st.one_of(st.just(""), st.builds(lambda e, d: f"e{e}{d}", st.sampled_from(["", "-", "+"]), st.text("0123", min_size=1, max_size=3))),
    st.sampled_from(["", " ", "  "]),
)
texts = st.lists(
    st.one_of(
        number_like,
        st.sampled_from(["NaN", "inf", "-Infinity", "INF", "n/a", "NULL", "true", "1,5", "0x10", "1.5d", '"1"', "", "\t5", "5\n"]),
        st.text(max_size=12),
        st.none(),
    ),
    min_size=40,
    max_size=120,
)


@pytest.mark.parametrize("ansi", ["false", "true"])
@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=texts)
def test_casts_follow_the_rules(spark, ansi, values):
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        df = spark.createDataFrame([(v,) for v in values], "t string")
        rows = df.select("t", to_money("t").alias("m"), to_class("t").alias("c"), to_component("t").alias("v")).collect()
    finally:
        spark.conf.set("spark.sql.ansi.enabled", "false")
    for r in rows:
        assert r.m == money(r.t), r.t
        assert r.c == klass(r.t), r.t
        expected = component(r.t)
        if expected is None or r.v is None:
            assert r.v is None and expected is None, r.t
        elif expected != expected:
            assert r.v != r.v, r.t
        else:
            assert r.v == expected, r.t
