"""Training set, split and weights exactly; models by held-out accuracy."""

import os

import pytest
from pyspark.sql import functions as F

from txnlake.models import evaluation, registry, training
from txnlake.plans.silver_queries import silver_rows
from txnlake.plans.training import TrainingSet, batch_score, train_fraud_model


def test_split_is_exact_per_label_and_repeatable(spark):
    rows = [(f"id{i}", 1 if i % 9 == 0 else 0) for i in range(500)] + [(None, 0)]
    df = spark.createDataFrame(rows, "event_id string, label int")
    a = training.stratified_split(df)
    counts = {(r.label, r.split): r["count"] for r in a.groupBy("label", "split").count().collect()}
    n1 = sum(1 for r in rows if r[1] == 1)
    n0 = len(rows) - n1
    assert counts[(1, "train")] == (n1 * 4) // 5 and counts[(0, "train")] == (n0 * 4) // 5
    b = training.stratified_split(df.repartition(7))
    assert sorted(map(tuple, a.select("event_id", "split").collect()), key=str) == sorted(
        map(tuple, b.select("event_id", "split").collect()), key=str
    )
    import hashlib
    zeros = sorted((hashlib.md5(r[0].encode()).hexdigest() if r[0] else "", r[0]) for r in rows if r[1] == 0)
    expect_train = {k for _, k in zeros[: (n0 * 4) // 5]}
    got_train = {r.event_id for r in a.filter("label = 0 AND split = 'train'").collect()}
    assert got_train == expect_train


def test_class_weights_balance_labels(spark):
    df = spark.createDataFrame([(1,)] * 3 + [(0,)] * 12, "label int")
    w = {r.label: (r.rows, r.weight) for r in training.class_weights(df).collect()}
    assert w[1] == (3, pytest.approx(15 / (2 * 3))) and w[0] == (12, pytest.approx(15 / (2 * 12)))
    assert w[1][0] * w[1][1] == pytest.approx(w[0][0] * w[0][1])


def test_training_features_layout(spark, data_dir):
    rows = silver_rows(spark, os.path.join(data_dir, "sf0.001"))
    tf = training.training_features(rows)
    assert tf.columns == ["event_id", "features", "label"]
    first = tf.first()
    assert len(first.features) == 29
    assert tf.count() == rows.count()


@pytest.fixture(scope="module")
def trained(spark, data_dir):
    root = "/tmp/txnlake-test-registry-" + os.urandom(4).hex()
    rows = silver_rows(spark, os.path.join(data_dir, "sf0.1"))
    runs = train_fraud_model(spark, rows, root)
    return root, rows, runs.collect()


def test_training_runs_are_logged_and_accurate(trained):
    _, _, runs = trained
    assert sorted(r.model_type for r in runs) == ["gbt", "random_forest"]
    assert sum(1 for r in runs if r.is_best) == 1
    for r in runs:
        assert 0.9 <= r.roc_auc <= 1.0
        assert r.train_rows > 4 * r.test_rows * 0.9


def test_registered_model_scores_every_silver_row(spark, trained):
    root, rows, _ = trained
    version = registry.latest_version(spark, root)
    assert version == "1"
    preds = batch_score(spark, rows, root, os.path.join(root, "predictions"))
    assert preds.columns == ["event_id", "fraud_probability", "fraud_label", "model_version"]
    assert preds.count() == rows.count()
    bad = preds.filter((F.col("fraud_probability") < 0) | (F.col("fraud_probability") > 1)).count()
    assert bad == 0
    joined = preds.join(rows.select("event_id", "Class"), "event_id")
    auc = evaluation.roc_auc(joined, F.col("Class"), F.col("fraud_probability")).first().roc_auc
    assert auc >= 0.9


def test_training_set_weights_balance(spark, data_dir):
    data = TrainingSet.from_silver(silver_rows(spark, os.path.join(data_dir, "sf0.01")))
    sums = {r.label: r.total for r in data.train.groupBy("label").agg(F.sum("weight").alias("total")).collect()}
    assert sums[0] == pytest.approx(sums[1])
