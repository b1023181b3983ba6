"""A corpus as token ids in binary files, with document boundaries in near-minimal space.

A store is a folder.  Each shard is a pair of files: ``NAME.ids`` holds the
ids of its documents one after another, as little-endian integers of 16 bits
or, for larger vocabularies, 32; ``NAME.index`` holds two Elias-Fano
sequences, the places where documents end and the document ids.  The Parquet
table ``shards`` lists the shards in order.  Only listed files count, so what
a failed task leaves behind does no harm.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txnlake.llm import elias_fano
from txnlake.llm.elias_fano import EliasFano
from txnlake.llm.word_tokens import groups, library_encoder

SHARD = "shard int, name string, width int, documents long, without_id long, tokens long"
DOCUMENT = "doc_id long, start long, n_tokens long, ids binary"


def write_token_store(docs: DataFrame, folder: str, tokenizer_path: str, end_id: int) -> None:
    """Encode ``docs`` (doc_id, text) and write them to ``folder`` in ascending order of doc_id.

    An id takes two bytes, or four if the vocabulary needs them.  Each document
    ends with ``end_id``; a null text is an empty one.  Documents without an id
    come first, and those that share one are ordered by a hash of their texts.
    """

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, name = library_encoder(tokenizer_path), f"{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}"
        width = 2 if max(encoder.vocabulary_size - 1, end_id) < 1 << 16 else 4
        files, root = _files(folder)
        lengths, doc_ids = [], []
        end = np.array([end_id], f"<u{width}").tobytes()
        with files.open_output_stream(f"{root}/{name}.ids") as out:
            for batch in batches:
                doc_ids += batch.column(0).to_pylist()
                for group in groups(batch.column(1)):
                    for ids in encoder.encode(group):
                        lengths.append(len(ids) // 4 + 1)
                        out.write(np.frombuffer(ids, "<u4").astype(f"<u{width}").tobytes() + end)
        known = [i for i in doc_ids if i is not None]
        ends = np.cumsum(lengths, dtype=np.int64)
        with files.open_output_stream(f"{root}/{name}.index") as out:
            out.write(elias_fano.encode(ends) + elias_fano.encode(np.array(known, np.int64)))
        row = [TaskContext.get().partitionId(), name, width, len(doc_ids), len(doc_ids) - len(known), sum(lengths)]
        yield pa.RecordBatch.from_arrays(
            [pa.array([x], t) for x, t in zip(row, [pa.int32(), pa.string(), pa.int32(), *[pa.int64()] * 3])],
            names=["shard", "name", "width", "documents", "without_id", "tokens"],
        )

    files, root = _files(folder)
    files.create_dir(root, recursive=True)
    order = ["doc_id", F.xxhash64("text")]
    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange(*order).sortWithinPartitions(*order)
    ordered.mapInArrow(write, SHARD).write.parquet(f"{folder}/shards")


def read_token_store(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of a store: id, tokens before it in the whole store, its length and its ids.

    The ids come back as little-endian 32-bit integers whatever the files hold.
    """

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                yield from _documents(Shard(folder, row["name"], row["width"]), row["before"], row["without_id"])

    shards = spark.read.parquet(f"{folder}/shards")
    before = F.sum("tokens").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1))
    placed = shards.withColumn("before", F.coalesce(before, F.lit(0)))  # a row for each shard
    return placed.repartition(max(1, shards.count())).mapInArrow(read, DOCUMENT)


class Shard:
    """Random access to the documents of one shard."""

    def __init__(self, folder: str, name: str, width: int):
        files, root = _files(folder)
        with files.open_input_file(f"{root}/{name}.index") as file:
            index = file.read()
        self.ends = EliasFano(index)
        self.doc_ids = EliasFano(index, self.ends.end)
        self.width, self.ids = width, files.open_input_file(f"{root}/{name}.ids")

    def document(self, i: int) -> np.ndarray:
        start = self.ends[i - 1] if i else 0
        return self.tokens(start, self.ends[i] - start)

    def tokens(self, start: int, count: int) -> np.ndarray:
        self.ids.seek(start * self.width)
        return np.frombuffer(self.ids.read(count * self.width), f"<u{self.width}")


def _documents(shard: Shard, before: int, without_id: int) -> Iterator[pa.RecordBatch]:
    ends = shard.ends.all()
    starts = np.concatenate([[0], ends[:-1]]).astype(np.int64)
    doc_ids = [None] * without_id + shard.doc_ids.all().tolist()
    at = 0
    while at < len(ends):
        to = max(at + 1, int(np.searchsorted(ends, starts[at] + 4_000_000)))
        ids = shard.tokens(int(starts[at]), int(ends[to - 1] - starts[at])).astype("<u4").tobytes()
        bounds = (np.append(starts[at:to], ends[to - 1]) - starts[at]) * 4
        blobs = [ids[a:b] for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())]
        columns = [pa.array(doc_ids[at:to], pa.int64()), pa.array(starts[at:to] + before)]
        columns += [pa.array(ends[at:to] - starts[at:to]), pa.array(blobs, pa.binary())]
        yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "start", "n_tokens", "ids"])
        at = to


def _files(folder: str) -> tuple[fs.FileSystem, str]:
    """Arrow's file system for a Hadoop path, which may lack the slashes of a local one and names S3 by its client."""
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", re.sub("^file:/(?!/)", "file:///", folder)))
