"""From raw documents to packed training sequences, in four stages.

Every stage takes the session, the documents its predecessor kept, and the
folder of tables.  All but the last return documents with their columns as
they came; the last returns the pieces of training sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnlake.llm.host_rules import judged, measured
from txnlake.llm.near_dedup import near_duplicates
from txnlake.llm.packing import pack_documents
from txnlake.llm.queries import END_ID, tokenizer_file
from txnlake.llm.substring_dedup import remove_repeated_passages
from txnlake.session import stored


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules and whose source does."""
    own = {name: f"column_{i}" for i, name in enumerate(docs.columns)}  # so that no measure takes a column's name
    measures = stored(measured(docs.withColumnsRenamed(own), own["text"]), "measured-documents")
    kept = judged(measures, own["source"]).where("kept")
    return kept.select(*(F.col(number).alias(name) for name, number in own.items()))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares four in five of its runs of five words.

    Rows that repeat a doc_id and its text become one.
    """
    groups = stored(near_duplicates(docs).select("doc_id", "text_key", "kept"), "near-duplicates")
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("id"), F.xxhash64("text").alias("text_key"))
    gone = groups.where("not kept").select(F.col("doc_id").alias("id"), "text_key").distinct()
    return rows.join(gone, ["id", "text_key"], "left_anti").dropDuplicates(["id", "text_key"]).select("row.*")


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of earlier ones; those that held nothing else go."""
    own = {name: f"column_{i}" for i, name in enumerate(docs.columns) if name not in ("doc_id", "text")}  # n_removed may be one
    cleaned = remove_repeated_passages(docs.withColumnsRenamed(own)).where("n_removed = 0 or text rlike '[^ \\\\t-\\\\r]'")
    if "n_chars" in own:
        chars = F.when(F.col("n_removed") > 0, F.length("text")).otherwise(F.col(own["n_chars"]))
        cleaned = cleaned.withColumn(own["n_chars"], chars.cast(docs.schema["n_chars"].dataType))
    return cleaned.select(*(F.col(own.get(name, name)).alias(name) for name in docs.columns))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of training sequences of 1024 tokens."""
    return pack_documents(docs, tokenizer_file("byte_bpe_50k.json"), END_ID)


STAGES = [
    ("quality", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("passages", drop_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents``, each starting from what the one before it wrote."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name)
    return STAGES[-1][1](spark, docs, sf_dir)
