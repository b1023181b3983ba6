"""The corpus operators applied to whole tables of a folder, with production settings.

Each function takes the session and a folder of Parquet tables, and returns
a row for each row, or piece of one, of its table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnlake.llm.byte_bpe import bpe_decode, bpe_encode
from txnlake.llm.centroid_clusters import cluster_vectors
from txnlake.llm.filter_audit import filter_audit
from txnlake.llm.host_rules import judged, measured
from txnlake.llm.lattice import score_documents
from txnlake.llm.near_dedup import near_duplicates
from txnlake.llm.packing import Capacities, cut_documents, pack_pieces
from txnlake.llm.projection_forest import nearest_neighbours
from txnlake.llm.substring_dedup import remove_repeated_passages
from txnlake.llm.token_counts import token_count
from txnlake.llm.token_store import read_token_store, write_token_store
from txnlake.llm.url_filter import judge_urls
from txnlake.llm.vector_dedup import near_vectors
from txnlake.session import stored, work_path

URL_RULES = [
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
]
END_ID = 2
SEQUENCE_TOKENS = 1024
MAX_TOKENS = 2048


def tokenizer_file(name: str) -> str:
    """A file of the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def documents(spark: SparkSession, tables: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/documents.parquet")


def embeddings(spark: SparkSession, tables: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/embeddings.parquet")


def passage_dedup(spark: SparkSession, tables: str) -> DataFrame:
    """Every document without the passages that an earlier one holds."""
    return remove_repeated_passages(documents(spark, tables))


def packed_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """Every piece of every document with its place in a training sequence of 1024 tokens."""
    pieces = cut_documents(documents(spark, tables), tokenizer_file("byte_bpe_50k.json"), END_ID, SEQUENCE_TOKENS)
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), Capacities(SEQUENCE_TOKENS))


def url_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Whether to keep each page, from its URL alone."""
    return judge_urls(spark.read.parquet(f"{tables}/pages.parquet").select("page_id", "url"), URL_RULES)


def vector_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of almost parallel embeddings within each label."""
    return near_vectors(embeddings(spark, tables))


def stored_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's place in a binary token store, with a checksum of the ids read back from it."""
    folder = work_path(spark, "token-store")
    write_token_store(documents(spark, tables), folder, tokenizer_file("word_bpe_49k.json"), END_ID)
    return read_token_store(spark, folder).withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def token_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 2048 tokens."""
    docs = documents(spark, tables)
    counted = docs.select(
        "doc_id",
        F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes"),
        token_count(docs.text, tokenizer_file("word_bpe_49k.json")).alias("n_tokens"),
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > MAX_TOKENS)


def lattice_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's log-probability under a model of the documents that aren't held out."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    docs = documents(spark, tables).withColumn("held_out", held_out)
    return score_documents(docs, tokenizer_file("byte_bpe_multi_50k.tiktoken"))


def bpe_round_trip(spark: SparkSession, tables: str) -> DataFrame:
    """Digests of every document's token ids and of the bytes that they decode to."""
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    encoded = documents(spark, tables).select("doc_id", bpe_encode(F.col("text"), ranks).alias("ids"))
    decoded = encoded.withColumn("decoded", bpe_decode(F.col("ids"), ranks))
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicate_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of documents that share four in five of their word pairs."""
    return near_duplicates(documents(spark, tables), shingle_words=2)


def quality_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Quality measures of every document, and whether it and its source pass."""
    measures = stored(measured(documents(spark, tables)).drop("text"), "quality-measures")
    columns = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return judged(measures).select(*columns, "source", "n_lines")


def nearest_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """The five nearest embeddings found for every fiftieth vec_id."""
    return nearest_neighbours(embeddings(spark, tables), "vec_id % 50 = 0")


def filter_interactions(spark: SparkSession, tables: str) -> DataFrame:
    """What five document filters remove in every language, order and step."""
    return filter_audit(documents(spark, tables), spark.read.parquet(f"{tables}/labels.parquet"))


def vector_clusters(spark: SparkSession, tables: str) -> DataFrame:
    """Every embedding's cluster among 16, after three rounds."""
    return cluster_vectors(embeddings(spark, tables))
