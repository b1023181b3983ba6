"""Scoring texts by all their segmentations into the pieces of an existing vocabulary.

A word's probability is the sum over every way of cutting it into pieces,
computed by the forward recursion over the lattice of pieces, in logarithms.
Pieces don't cross from one word into the next, so a text's log-probability is
the sum of its words', and each distinct word of the corpus is worked out once.

The vocabulary's merge ranks give the first scores of its pieces; passes of
expectation-maximisation over the distinct words of the training texts fit
them to the corpus.  A word that training texts hold is also a piece of its
own, with its frequency there; the share of distinct words among all tells how
often a word is spelled from smaller pieces instead (Witten-Bell smoothing).

A word's first piece holds the blank before it, and no other piece does.  So
first pieces have one distribution, and later pieces and the word's end another:
together the probabilities of all words come to 1.
"""

from __future__ import annotations

import functools
import zlib
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnlake.llm.byte_bpe import vocabulary
from txnlake.llm.shingles import LOWER, mixed
from txnlake.session import stored

PASSES = 2
#: Characters of text whose words share one dictionary.
CHUNK_CHARS = 16_000_000
#: Cells of one matrix of words.
CELLS = 400_000

STEP = np.uint64(0x9E3779B97F4A7C15)
FILTER_BITS = 22


class Lattice:
    """The pieces of a vocabulary, found in many words of one length at once.

    All single bytes are pieces, so every text has a score.
    """

    def __init__(self, ranks_path: str):
        tokens = vocabulary(ranks_path).tokens
        fits = [i for i, token in enumerate(tokens) if len(token) == 1 or self._usable(token)]
        self.pieces = [tokens[i] for i in fits]
        self.sizes = sorted({len(piece) for piece in self.pieces})
        self.opening = np.array([piece[:1] == b" " for piece in self.pieces])
        self.first_scores = self.log_shares(1 / (np.array(fits) + 100.0), 0.0)[0]
        hashes = np.zeros(len(fits), np.uint64)
        for i, piece in enumerate(self.pieces):
            hashes[i] = functools.reduce(lambda h, byte: (h * int(STEP) + byte + 1) % 2**64, piece, 0)
        self.order = np.argsort(hashes)
        self.hashes = hashes[self.order]
        self.filter = np.zeros(1 << FILTER_BITS, bool)
        self.filter[self._slot(hashes)] = True

    @staticmethod
    def _usable(token: bytes) -> bool:
        """Whether a lower-cased word behind one blank can hold the token."""
        return token == token.translate(LOWER) and len(token.split()) == 1 and not token[1:].count(b" ") and not token[-1:].isspace()

    def log_shares(self, times: np.ndarray, n_words: float) -> tuple[np.ndarray, float]:
        """Log-probabilities of the pieces, from how often each occurs in ``n_words`` words, and of a word's end.

        The end's allows for the blank alone, which is a piece but no word.
        """
        later = times[~self.opening].sum() + n_words
        scores = np.log(times / np.where(self.opening, times[self.opening].sum(), later))
        end = n_words / later
        return scores, float(np.log(end / (1 - end * np.exp(scores[self.pieces.index(b" ")])))) if end else 0.0

    @staticmethod
    def _slot(hashes: np.ndarray) -> np.ndarray:
        return (mixed(hashes) >> np.uint64(64 - FILTER_BITS)).astype(np.int64)

    def matches(self, words: np.ndarray) -> dict[tuple[int, int], tuple[np.ndarray, np.ndarray]]:
        """For each start and end, the rows whose bytes there are a piece, and which."""
        found = {}
        for start in range(words.shape[1]):
            hashes = np.zeros(len(words), np.uint64)
            for end in range(start + 1, min(start + self.sizes[-1], words.shape[1]) + 1):
                hashes = hashes * STEP + words[:, end - 1] + np.uint64(1)
                if end - start not in self.sizes:
                    continue
                rows = np.flatnonzero(self.filter[self._slot(hashes)])
                at = np.minimum(np.searchsorted(self.hashes, hashes[rows]), len(self.hashes) - 1)
                real = self.hashes[at] == hashes[rows]
                if real.any():
                    found[start, end] = rows[real], self.order[at[real]]
        return found

    def forward(self, words: np.ndarray, matches: dict, scores: np.ndarray, backward: bool = False) -> np.ndarray:
        """Log-probability of each prefix of each word; or, backward, of each suffix."""
        n, length = words.shape
        sums = np.full((length + 1, n), -np.inf)
        sums[length if backward else 0] = 0.0
        for at in range(length - 1, -1, -1) if backward else range(1, length + 1):
            spans = [(at, at + size) if backward else (at - size, at) for size in self.sizes]
            spans = [span for span in spans if span in matches]
            parts = np.full((len(spans), n), -np.inf)
            for part, (start, end) in zip(parts, spans):
                rows, pieces = matches[start, end]
                part[rows] = sums[end if backward else start, rows] + scores[pieces]
            most = parts.max(0)
            sums[at] = most + np.log(np.exp(parts - most).sum(0))
        return sums

    def score(self, words: list[bytes], scores: np.ndarray) -> np.ndarray:
        """The marginal log-probability of each word."""
        out = np.zeros(len(words))
        for rows, matrix in by_length(words):
            out[rows] = self.forward(matrix, self.matches(matrix), scores)[-1]
        return out

    def expected(self, words: list[bytes], scores: np.ndarray) -> np.ndarray:
        """How often each piece is expected in the words."""
        total = np.zeros(len(self.pieces))
        for _, matrix in by_length(words):
            matches = self.matches(matrix)
            before, after = self.forward(matrix, matches, scores), self.forward(matrix, matches, scores, backward=True)
            for (start, end), (some, pieces) in matches.items():
                share = np.exp(before[start, some] + scores[pieces] + after[end, some] - before[-1, some])
                total += np.bincount(pieces, share, len(total))
        return total


def by_length(words: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows of equally long words, each with its matrix of bytes behind a blank."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    order = np.argsort(lengths, kind="stable")
    for same in np.split(order, np.flatnonzero(np.diff(lengths[order])) + 1) if len(words) else []:
        length = int(lengths[same[0]])
        for rows in np.array_split(same, -(-len(same) * (length + 1) // CELLS)):
            if len(rows):
                matrix = np.full((len(rows), length + 1), ord(" "), np.uint8)
                matrix[:, 1:] = np.frombuffer(b"".join(words[i] for i in rows), np.uint8).reshape(len(rows), length)
                yield rows, matrix


def joined(batches: Iterable[pa.RecordBatch], rows: int = 100_000) -> Iterator[pa.RecordBatch]:
    """Larger batches, so that more words are equally long."""
    some: list[pa.RecordBatch] = []
    for batch in batches:
        some.append(batch)
        if sum(map(len, some)) >= rows:
            yield pa.concat_batches(some)
            some = []
    if some:
        yield pa.concat_batches(some)


@functools.lru_cache(maxsize=1)
def lattice(ranks_path: str) -> Lattice:
    return Lattice(ranks_path)


CHUNKS = (
    "chunk long, words array<binary>, counts array<long>, doc_ids array<long>, held_out array<boolean>, lengths array<long>, tokens binary"
)
SCORES = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"


def score_documents(docs: DataFrame, ranks_path: str, passes: int = PASSES) -> DataFrame:
    """Score every text of ``docs`` (doc_id, text, held_out), learning from those not held out.

    Tokens are the words, A-Z lower-cased, and one end for each document; a
    null text has no words, and a null ``held_out`` counts as false.  Returns
    n_tokens, n_known (tokens that training texts hold), train_tokens (all of
    theirs), base_score (log10 probability with each token's add-one
    frequency) and score (that of the lattice model), a row for each input
    row, whatever ids repeat.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text", F.coalesce("held_out", F.lit(False)).alias("held_out"))
    chunks = stored(docs.mapInArrow(_chunks, CHUNKS), "text-chunks")
    words = chunks.select("chunk", F.posexplode(F.arrays_zip("words", "counts")).alias("place", "word"))
    words = words.select("chunk", "place", F.col("word.words").alias("word"), F.col("word.counts").alias("count"))
    counts = stored(words.groupBy("word").agg(F.sum("count").alias("count")), "word-counts")

    ends = chunks.select(F.sum(F.size(F.filter("held_out", lambda out: ~out)))).first()[0] or 0
    used, distinct = counts.agg(F.sum("count"), F.count_if(F.col("count") > 0)).first()
    total, distinct = (used or 0) + ends, distinct + (ends > 0)

    scores, stop = _fitted(counts, ranks_path, passes)
    events = total + distinct + 1.0
    shared = docs.sparkSession.sparkContext.broadcast(scores)

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in joined(batches):
            spelled = lattice(ranks_path).score(batch.column(0).to_pylist(), shared.value) + stop
            with np.errstate(divide="ignore"):
                known = np.log(batch.column(1).to_numpy())
            found = (np.logaddexp(known, spelled + np.log(distinct + 0.5)) - np.log(events)) / np.log(10)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found)], names=["word", "count", "score"])

    scored = stored(counts.mapInArrow(score, "word binary, count long, score double"), "word-scores")
    of_words = words.select("chunk", "place", "word").join(scored, "word").select(F.col("chunk").alias("of_chunk"), "place", "count", "score")

    def documents(chunk: pa.Table, of_words: pa.Table) -> pa.Table:
        return _scored(chunk, of_words, ends, total, distinct)

    texts = chunks.select("chunk", "doc_ids", "held_out", "lengths", "tokens")
    return texts.groupBy("chunk").cogroup(of_words.groupBy("of_chunk")).applyInArrow(documents, SCORES)


def _chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts as numbers of words, with a dictionary for each bounded chunk of them."""
    number = TaskContext.get().partitionId() << 32
    texts: list[np.ndarray] = []
    doc_ids, held_out, chars = [], [], 0
    index = defaultdict(int)
    index.default_factory = index.__len__

    def chunk() -> pa.RecordBatch:
        lengths, tokens = np.fromiter(map(len, texts), np.int64, len(texts)), np.concatenate(texts)
        counts = np.bincount(tokens[np.repeat(~np.array(held_out), lengths)], minlength=len(index))
        row = [number, list(index), counts, doc_ids, held_out, lengths, zlib.compress(tokens.tobytes(), 1)]
        types = [pa.int64(), pa.list_(pa.binary()), *[pa.list_(pa.int64())] * 2, pa.list_(pa.bool_()), pa.list_(pa.int64()), pa.binary()]
        names = [part.split()[0] for part in CHUNKS.split(", ")]
        return pa.RecordBatch.from_arrays([pa.array([x], t) for x, t in zip(row, types)], names=names)

    for batch in batches:
        for doc_id, text, out in zip(*batch.columns):
            words = (text.as_py() or "").encode("utf-8", "replace").translate(LOWER).split()
            texts.append(np.fromiter(map(index.__getitem__, words), np.int32, len(words)))
            doc_ids.append(doc_id.as_py())
            held_out.append(out.as_py())
            chars += len(text.as_py() or "")
            if chars >= CHUNK_CHARS:
                yield chunk()
                texts, doc_ids, held_out, chars, number = [], [], [], 0, number + 1
                index.clear()
    if texts:
        yield chunk()


def _fitted(counts: DataFrame, ranks_path: str, passes: int) -> tuple[np.ndarray, float]:
    """Log-probabilities of the pieces (one for each of the vocabulary's), and of a word's end.

    They are fitted to distinct words, each counted once, since they are there
    for words that come anew.
    """
    scores, stop = lattice(ranks_path).first_scores, 0.0
    words = counts.where("count > 0").select("word")
    n_words = words.count()
    for _ in range(passes):
        shared = counts.sparkSession.sparkContext.broadcast(scores)

        def expect(batches: Iterable[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            total = 0.0
            for batch in joined(batches):
                total += lattice(ranks_path).expected(batch.column(0).to_pylist(), shared.value)
            some = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(np.atleast_1d(total)[some])], names=["piece", "times"])

        times = np.full(len(scores), 0.1)
        found = words.mapInArrow(expect, "piece long, times double").groupBy("piece").agg(F.sum("times"))
        for piece, expected in found.collect():
            times[piece] += expected
        scores, stop = lattice(ranks_path).log_shares(times, n_words + 0.1)
    return scores, stop


def _scored(chunk: pa.Table, of_words: pa.Table, ends: int, total: int, distinct: int) -> pa.Table:
    """The documents of one chunk, from the counts and scores of its words."""
    row = chunk.to_pylist()[0]
    place = of_words["place"].to_numpy()
    counts, scores = np.zeros(len(place), np.int64), np.zeros(len(place))
    counts[place], scores[place] = of_words["count"].to_numpy(), of_words["score"].to_numpy()
    tokens, lengths = np.frombuffer(zlib.decompress(row["tokens"]), np.int32), np.array(row["lengths"])

    def summed(of_word: np.ndarray) -> np.ndarray:
        return np.bincount(np.repeat(np.arange(len(lengths)), lengths), of_word[tokens], len(lengths))

    bottom = np.log10(total + distinct + 1)
    base = summed(np.log10(counts + 1.0)) + np.log10(ends + 1.0) - bottom * (lengths + 1)
    known = summed((counts > 0).astype(float)).astype(np.int64) + (ends > 0)
    end_score = np.log10((ends + 0.5) / (total + distinct + 1))
    columns = [row["doc_ids"], row["held_out"], lengths + 1, known, np.full(len(lengths), total), base, summed(scores) + end_score]
    types = [pa.int64(), pa.bool_(), *[pa.int64()] * 3, *[pa.float64()] * 2]
    names = [part.split()[0] for part in SCORES.split(", ")]
    return pa.table([pa.array(values, kind) for values, kind in zip(columns, types)], names=names)
