"""Packing token sequences into training sequences of limited size.

A training sequence has three capacities: tokens, documents, and attention
cost (the sum of the squared lengths of its documents, which is what
attention within documents costs).  Pieces are placed longest first, each in
the open sequence that suits it best under all three.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from txnlake.llm.word_tokens import groups, library_encoder

#: Pieces that are packed together.  With a mix of lengths, only a block's last sequences stay part empty.
BLOCK_PIECES = 8_192


@dataclass(frozen=True)
class Capacities:
    """Limits of one training sequence, and what each weighs when one is chosen.

    ``rule``: "norm" takes the sequence with the least weighted norm of what
    would remain free; "dot" the one whose free capacity points most in the
    direction of the piece's needs.
    """

    tokens: int = 1024
    documents: int | None = None
    attention: int | None = None
    weights: tuple[float, float, float] = (1.0, 0.01, 0.01)
    rule: str = "norm"

    def limits(self) -> np.ndarray:
        """Without a limit of their own, documents and attention are bound by the tokens."""
        return np.array([self.tokens, self.documents or self.tokens, self.attention or self.tokens**2], float)


def best_fit(lengths: np.ndarray, capacities: Capacities) -> tuple[np.ndarray, np.ndarray]:
    """The sequence of each piece, numbered from 0, and the piece's offset in it.

    A piece that alone exceeds the attention limit gets a sequence to itself.
    """
    limits, weights = capacities.limits(), np.array(capacities.weights)
    needs = np.stack([lengths, np.ones(len(lengths)), lengths.astype(float) ** 2], 1) / limits
    free, ids = np.empty((len(lengths), 3)), np.empty(len(lengths), np.int64)
    bins, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    filled = np.zeros(len(lengths), np.int64)
    opened = used = 0
    order = np.argsort(-lengths, kind="stable")
    least = needs[order[-1], 0] if len(order) else 0
    for piece in order:
        need = needs[piece]
        rest = free[:used] - need
        fits = (rest >= -1e-12).all(1)
        if capacities.rule == "dot":
            score = -(free[:used] @ (weights * need))
        else:
            score = (rest * rest) @ weights
        at = int(np.where(fits, score, np.inf).argmin()) if used else 0
        if not used or not fits[at]:
            at, used = used, used + 1
            free[at], ids[at], opened = 1.0, opened, opened + 1
        free[at] -= need
        bins[piece], offsets[piece] = ids[at], filled[ids[at]]
        filled[ids[at]] += lengths[piece]
        if free[at, 0] < least - 1e-12:  # nothing fits any more
            used -= 1
            free[at], ids[at] = free[used], ids[used]
    return bins, offsets


def cut(n_tokens: int, size: int) -> list[tuple[int, int]]:
    """Start and length of each piece; only the first may be shorter than ``size``."""
    first = n_tokens % size or min(n_tokens, size)
    return [(0, first), *((start, size) for start in range(first, n_tokens, size))]


PIECE = "doc_id long, piece int, start long, length long, ids binary"
PIECE_ARROW = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary())])


def cut_documents(docs: DataFrame, tokenizer_path: str, end_id: int, size: int) -> DataFrame:
    """The tokens of ``docs`` (doc_id, text) in pieces of at most ``size``.

    Each document ends with ``end_id``; a null text is an empty one.  Longer
    documents are cut into pieces of the full size, of which only the first
    may be shorter.  Returns doc_id, the piece's number, its start in the
    document, its length and its little-endian 32-bit ids.
    """

    def tokenize(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = library_encoder(tokenizer_path)
        end = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            doc_ids = iter(batch.column(0).to_pylist())
            for group in groups(batch.column(1)):
                rows = []
                for ids in encoder.encode(group):
                    doc_id, ids = next(doc_ids), ids + end
                    for number, (start, length) in enumerate(cut(len(ids) // 4, size)):
                        rows.append((doc_id, number, start, length, ids[4 * start : 4 * (start + length)]))
                arrays = [pa.array(values, field.type) for values, field in zip(zip(*rows), PIECE_ARROW)]
                yield pa.RecordBatch.from_arrays(arrays, schema=PIECE_ARROW)
        encoder.forget()  # the process stays for later tasks of any kind
        pa.default_memory_pool().release_unused()

    return docs.select(docs.doc_id.cast("long"), "text").mapInArrow(tokenize, PIECE)


def pack_pieces(pieces: DataFrame, capacities: Capacities = Capacities()) -> DataFrame:
    """``pieces`` (length and any other columns) with their sequence_id and offset there.

    A hash deals the pieces over tasks and orders them there, so that each of
    the blocks of bounded size has the whole mix of lengths, whatever the order was.  A
    sequence's pieces come out next to each other.
    """

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence = TaskContext.get().partitionId() << 36
        block: list[pa.RecordBatch] = []
        for batch in batches:
            for at in range(0, len(batch), BLOCK_PIECES):
                block.append(batch.slice(at, BLOCK_PIECES))
                if sum(map(len, block)) >= BLOCK_PIECES:
                    packed, sequence = _packed(block, sequence, capacities)
                    yield from packed
                    block = []
        if block:
            yield from _packed(block, sequence, capacities)[0]

    place = F.xxhash64(*(name for name in pieces.columns if name != "ids"))
    dealt = pieces.repartition(place).sortWithinPartitions(place)
    schema = StructType([*pieces.schema, StructField("sequence_id", LongType()), StructField("offset", LongType())])
    return dealt.mapInArrow(pack, schema)


def pack_documents(docs: DataFrame, tokenizer_path: str, end_id: int, capacities: Capacities = Capacities()) -> DataFrame:
    """Tokenize ``docs`` (doc_id, text) and place every piece in a training sequence.

    Returns the columns of :func:`cut_documents` and :func:`pack_pieces`.  Ids
    of documents may repeat or be null, since only rows are counted.
    """
    return pack_pieces(cut_documents(docs, tokenizer_path, end_id, capacities.tokens), capacities)


def _packed(block: list[pa.RecordBatch], sequence: int, capacities: Capacities) -> tuple[list[pa.RecordBatch], int]:
    """The block's rows in the order of their sequences, and the next free sequence number."""
    rows = pa.Table.from_batches(block)
    bins, offsets = best_fit(rows["length"].to_numpy(), capacities)
    order = np.lexsort([offsets, bins])
    rows = rows.take(pa.array(order)).append_column("sequence_id", pa.array(bins[order] + sequence))
    rows = rows.append_column("offset", pa.array(offsets[order])).combine_chunks()
    return rows.to_batches(), sequence + int(bins.max()) + 1
