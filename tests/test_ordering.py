"""Global order helpers against brute force on built rows with odd values."""

import random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from txnlake.models.evaluation import roc_auc
from txnlake.operators.aggregates import exact_quantile
from txnlake.operators.ordering import rolling_mean, with_global_index


def _rows(n, seed=7):
    rng = random.Random(seed)
    out = []
    for i in range(n):
        ts = None if i % 17 == 0 else f"2024-01-0{rng.randint(1, 3)}T{rng.randint(0, 23):02d}:00:00"
        key = None if i == 5 else f"id{i:04d}"
        out.append((ts, key, float(rng.randint(-5, 500))))
    return out


@pytest.mark.parametrize("partitions", [1, 3, 8])
def test_global_index_is_exact(spark, partitions):
    df = spark.createDataFrame(_rows(300), "ts string, id string, v double")
    order = [F.col("ts").asc_nulls_first(), F.col("id").asc_nulls_first()]
    got = with_global_index(df, order, "seq", partitions).select("ts", "id", "seq").collect()
    expect = sorted(_rows(300), key=lambda r: ((r[0] is not None, r[0] or ""), (r[1] is not None, r[1] or "")))
    by_seq = sorted(got, key=lambda r: r.seq)
    assert [r.seq for r in by_seq] == list(range(300))
    assert [(r.ts, r.id) for r in by_seq] == [(e[0], e[1]) for e in expect]


@pytest.mark.parametrize("block_rows,partitions", [(4, 8), (7, 3), (1000, 2)])
def test_rolling_mean_matches_one_global_window(spark, block_rows, partitions):
    df = spark.createDataFrame(_rows(250), "ts string, id string, v double")
    order = [F.col("ts").asc_nulls_first(), F.col("id").asc_nulls_first()]
    got = rolling_mean(df, F.col("v"), order, "avg5", 5, block_rows, partitions)
    brute = df.withColumn("avg5", F.avg("v").over(Window.orderBy(*order).rowsBetween(-4, 0)))
    a = {r.id: r.avg5 for r in got.collect()}
    b = {r.id: r.avg5 for r in brute.collect()}
    assert a.keys() == b.keys()
    assert all(a[k] == pytest.approx(b[k]) for k in a)


def test_rolling_mean_of_tiny_inputs(spark):
    order = [F.col("id").asc()]
    empty = spark.createDataFrame([], "id string, v double")
    assert rolling_mean(empty, F.col("v"), order, "m", 5, 4).count() == 0
    one = spark.createDataFrame([("a", 2.0)], "id string, v double")
    assert rolling_mean(one, F.col("v"), order, "m", 5, 4).first().m == 2.0


def test_exact_quantile_matches_numpy(spark):
    rng = random.Random(3)
    rows = [(rng.choice([None, 1, 2, 3]), float(rng.randint(0, 50)), f"e{i}") for i in range(400)]
    rows += [(9, 5.0, "solo")]
    df = spark.createDataFrame(rows, "g int, v double, id string")
    got = {r.g: r.p for r in exact_quantile(df, "g", "v", 0.95, "id", "p").collect()}
    for g in {r[0] for r in rows}:
        vals = [r[1] for r in rows if r[0] == g]
        assert got[g] == pytest.approx(float(np.quantile(vals, 0.95)))


def test_roc_auc_matches_pairwise_count(spark):
    rng = random.Random(11)
    rows = [(rng.choice([0, 1, 1, 0, 0]), round(rng.random(), 1)) for _ in range(300)]
    df = spark.createDataFrame(rows, "label int, p double")
    got = roc_auc(df, F.col("label"), F.col("p")).first()
    pos = [p for l, p in rows if l == 1]
    neg = [p for l, p in rows if l != 1]
    wins = sum(1.0 if a > b else 0.5 if a == b else 0.0 for a in pos for b in neg)
    assert (got.positives, got.negatives) == (len(pos), len(neg))
    assert got.roc_auc == pytest.approx(wins / (len(pos) * len(neg)))


def test_roc_auc_undefined_without_both_classes(spark):
    df = spark.createDataFrame([(0, 0.2), (0, 0.4)], "label int, p double")
    assert roc_auc(df, F.col("label"), F.col("p")).first().roc_auc is None
