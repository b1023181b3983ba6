"""Training sets, a repeatable stratified split, balanced weights and the
weighted tree classifiers, all with MLlib on distributed DataFrames."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier, RandomForestClassifier
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnlake.operators.ordering import with_global_index
from txnlake.schema import COMPONENTS
from txnlake.session import reliable_checkpoint

FEATURES: tuple[str, ...] = (*COMPONENTS, "Amount")
LABEL = "label"
WEIGHT = "weight"

# Default hyperparameters of the two model types.
RANDOM_FOREST_PARAMS = {"numTrees": 40, "maxDepth": 8, "featureSubsetStrategy": "sqrt"}
GBT_PARAMS = {"maxIter": 20, "maxDepth": 4, "stepSize": 0.1}
DEFAULT_SEED = 42
# Partitions of the training rows: at least so many, and more for so many rows each.
# Another number gives slightly other trees, so it depends on the rows alone.
TRAINING_PARTITIONS = 16
ROWS_PER_PARTITION = 500_000


def label_of(class_col: str = "Class"):
    """1 for fraud (Class = 1), 0 for every other class value."""
    return F.when(F.col(class_col) == 1, 1).otherwise(0).cast("int")


def training_features(silver: DataFrame) -> DataFrame:
    """event_id, the 29 feature values (V1..V28, then Amount) and the label."""
    values = [F.col(c).cast("double") for c in FEATURES]
    return silver.select("event_id", F.array(*values).alias("features"), label_of().alias(LABEL))


def stratified_split(
    df: DataFrame, key: str = "event_id", label: str = LABEL, train_parts: int = 4, total_parts: int = 5
) -> DataFrame:
    """Add ``split``: ``train`` for the first train_parts/total_parts of each
    label by MD5 of the key, else ``test``.

    Rows are ranked within their label by the hex MD5 of the key (a null key
    first, ties by the key); a row trains when rank × total ≤ count × train.
    Ranks are exact global positions from a range-partitioned sort, so a
    label holding nearly all rows is still spread over every task, and the
    result is independent of partitioning, row order and seeds.
    """
    hashed = df.withColumn("_hash", F.md5(F.col(key).cast("string")))
    order = [F.col(label).asc_nulls_first(), F.col("_hash").asc_nulls_first(), F.col(key).asc_nulls_first()]
    indexed = with_global_index(hashed, order, "_seq")
    per_label = indexed.groupBy(label).agg(
        F.min("_seq").alias("_start"), F.count(F.lit(1)).alias("_count")
    )
    rank = F.col("_seq") - F.col("_start") + 1
    train = rank * total_parts <= F.col("_count") * train_parts
    return (
        indexed.join(F.broadcast(per_label), label)  # one row for each label
        .withColumn("split", F.when(train, "train").otherwise("test"))
        .drop("_hash", "_seq", "_start", "_count")
    )


def class_weights(train: DataFrame, label: str = LABEL) -> DataFrame:
    """Per label present: its row count and the balanced weight n / (k × rows)."""
    counts = train.groupBy(label).agg(F.count(F.lit(1)).alias("rows"))
    n = counts.agg(F.sum("rows")).scalar()
    k = counts.agg(F.count(F.lit(1))).scalar()
    return counts.select(label, "rows", (n / (k * F.col("rows"))).cast("double").alias(WEIGHT))


def with_weights(train: DataFrame, weights: DataFrame, label: str = LABEL) -> DataFrame:
    """Each row carries its label's weight; one row per label, so broadcast."""
    return train.join(F.broadcast(weights.select(label, WEIGHT)), label)


# Trees only compare values with finite thresholds, so clamping an infinite
# value to the largest finite double sends it down the same branches.
_FINITE = "CASE WHEN {c} = double('Infinity') THEN 1.7976931348623157E308 " \
    "WHEN {c} = double('-Infinity') THEN -1.7976931348623157E308 ELSE {c} END"


def _feature_inputs() -> SQLTransformer:
    cols = [f"{_FINITE.format(c=f'CAST(`{c}` AS DOUBLE)')} AS `_f_{c}`" for c in FEATURES]
    return SQLTransformer(statement=f"SELECT *, {', '.join(cols)} FROM __THIS__")


def model_pipeline(kind: str, seed: int = DEFAULT_SEED, params: dict | None = None) -> Pipeline:
    """The 29 features as finite doubles, assembled, then a weighted classifier."""
    inputs = _feature_inputs()
    assembler = VectorAssembler(
        inputCols=[f"_f_{c}" for c in FEATURES], outputCol="_features", handleInvalid="keep"
    )
    if kind == "random_forest":
        chosen = {**RANDOM_FOREST_PARAMS, **(params or {})}
        clf = RandomForestClassifier(featuresCol="_features", labelCol=LABEL, weightCol=WEIGHT, seed=seed, **chosen)
    elif kind == "gbt":
        chosen = {**GBT_PARAMS, **(params or {})}
        clf = GBTClassifier(featuresCol="_features", labelCol=LABEL, weightCol=WEIGHT, seed=seed, **chosen)
    else:
        raise ValueError(f"unknown model type {kind!r}")
    return Pipeline(stages=[inputs, assembler, clf])


def model_params(kind: str, seed: int, params: dict | None = None) -> list[tuple[str, str]]:
    base = RANDOM_FOREST_PARAMS if kind == "random_forest" else GBT_PARAMS
    chosen = {**base, **(params or {}), "seed": seed, "class_weight": "balanced"}
    return [(k, str(v)) for k, v in chosen.items()]


def train_model(train: DataFrame, kind: str, seed: int = DEFAULT_SEED, params: dict | None = None,
                partitions: int | None = None) -> PipelineModel:
    """Fit the weighted pipeline on rows with the Silver columns, label and weight.

    Trees depend on the order of rows and on how they are dealt over
    partitions.  Both are fixed first, by event id, so the same rows and seed
    give the same model.
    """
    partitions = partitions or max(TRAINING_PARTITIONS, -(-train.count() // ROWS_PER_PARTITION))
    dealt = train.repartition(partitions, "event_id").sortWithinPartitions("event_id", *FEATURES, LABEL)
    return model_pipeline(kind, seed, params).fit(reliable_checkpoint(dealt))


def score(model: PipelineModel, rows: DataFrame, keep: Sequence[str] = ("event_id",), threshold: float = 0.5) -> DataFrame:
    """Probability of fraud (label 1) and the 0/1 prediction at ``threshold``."""
    out = model.transform(rows)
    p = vector_to_array(F.col("probability")).getItem(1)
    return out.select(
        *keep,
        p.alias("fraud_probability"),
        (p >= threshold).cast("int").alias("prediction"),
    )


def feature_importance(model: PipelineModel) -> list[tuple[str, float]]:
    """Importances of the 29 features (share of impurity decrease, sums to 1)."""
    tree = model.stages[-1]
    values = tree.featureImportances.toArray().tolist()
    return list(zip(FEATURES, values))
