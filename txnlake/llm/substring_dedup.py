"""Removing passages that repeat across documents, found as runs of sentences.

A sentence ends at a full stop, question or exclamation mark before a blank, or
at a line's end.  Sentences of LONGEST words or more are cut further, at places
that their words alone decide: in every LONGEST words in a row, before the one
whose hash together with its predecessor's is smallest.  So a passage gives the
same sentences wherever it stands, but for some words at its ends.

From each sentence on, the fewest sentences that hold WORDS words make a run.
Where a run occurs again, its sentences go; its first occurrence stays.  White
space doesn't count, and in scripts that don't put any between words, each
character counts as one.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnlake.llm.shingles import BASE, mixed, run_hashes
from txnlake.session import stored

WORDS = 20
LONGEST = 16

BLANK, JOINED, ALONE = range(3)
#: Thai to Tibetan, Burmese, Khmer, Chinese and Japanese with their punctuation and wide forms.
UNSPACED = [(0xE00, 0x109F), (0x1780, 0x17FF), (0x3001, 0x30FF), (0x31F0, 0x31FF), (0x3400, 0x9FFF), (0xF900, 0xFAFF), (0xFF01, 0xFF9F), (0x20000, 0x3FFFF)]
KINDS = np.full(0x110000, JOINED, np.uint8)
for low, high in UNSPACED:
    KINDS[low : high + 1] = ALONE
KINDS[[code for code in range(0x3001) if chr(code).isspace()]] = BLANK
VALUES = np.where(KINDS == BLANK, np.uint64(0), mixed(np.arange(1, 0x110001, dtype=np.uint64) * np.uint64(BASE)))
STOPS = np.zeros(0x110000, bool)
STOPS[[ord(stop) for stop in ".!?。！？｡"]] = True


def word_starts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The characters of ``text``, and where its words start."""
    chars = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    kinds = KINDS[chars]
    starts = kinds != BLANK
    starts[1:] &= (kinds[:-1] != JOINED) | (kinds[1:] == ALONE)
    return chars, np.flatnonzero(starts)


def sentences(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """The words' hashes, and the numbers of the words that begin a sentence, with the number of words last."""
    chars, starts = word_starts(text or "")
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(1, np.int64)
    words = run_hashes(VALUES[chars], starts, np.append(starts[1:], len(chars)))
    last = np.maximum.accumulate(np.where(KINDS[chars] != BLANK, np.arange(len(chars)), 0))
    lines = np.cumsum(chars == ord("\n"))
    begins = np.ones(len(words), bool)
    begins[1:] = STOPS[chars[last[starts[1:] - 1]]] | (lines[starts[1:]] > lines[starts[:-1]])

    n_windows = len(words) - LONGEST + 1
    if n_windows > 0:
        keys = mixed(words + np.append(np.uint64(0), mixed(words[:-1])))
        keys[begins] = np.iinfo(np.uint64).max
        least, places = keys[:n_windows].copy(), np.arange(n_windows)
        for k in range(1, LONGEST):
            less = keys[k : k + n_windows] < least
            np.copyto(least, keys[k : k + n_windows], where=less)
            np.copyto(places, np.arange(k, k + n_windows), where=less)
        sentence = np.cumsum(begins)
        begins[places[sentence[LONGEST - 1 :] == sentence[:n_windows]]] = True
    return words, np.append(np.flatnonzero(begins), len(words))


def runs(borders: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first word of each run of sentences, and the one behind it; the text's last sentences make one too."""
    if borders[-1] < WORDS:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    starts = borders[: np.searchsorted(borders, borders[-1] - WORDS, "right")]
    ends = borders[np.searchsorted(borders, starts + WORDS)]
    if ends[-1] < borders[-1]:
        starts, ends = np.append(starts, starts[-1]), np.append(ends, borders[-1])
    return starts, ends


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text, any other columns) without the passages found earlier.

    "Earlier" is a smaller doc_id, or an earlier place in the same document;
    a null doc_id is the smallest.  What remains of a text is unchanged, and
    a text that only repeats becomes empty.  Texts without repeats, those of
    fewer than WORDS words, empty and null ones stay as they are.  Rows that
    repeat a doc_id and its text count as one document.  Adds n_removed, the
    number of words removed.
    """
    doc = F.struct(F.col("doc_id").cast("long").alias("id"), F.hash("text").alias("text_key"))
    found = stored(docs.select(doc["id"].alias("id"), doc["text_key"].alias("text_key"), "text").mapInArrow(_runs, RUNS), "sentence-runs")

    place = F.struct("id", "text_key", "start")
    first = found.groupBy("run").agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    # Written first, so that both sides of the join come straight from a shuffle and a frequent run can be split.
    spans = (
        found.join(stored(first, "first-runs"), "run")
        .where(place != F.col("first"))
        .groupBy(F.struct("id", "text_key").alias("doc"))
        .agg(F.collect_set(F.shiftleft(F.col("start").cast("long"), 32) + F.col("end")).alias("spans"))
    )

    @F.arrow_udf("struct<text string, n_removed int>")
    def removed(texts: pa.Array, spans: pa.Array) -> pa.Array:
        out = [_without(text.as_py(), some.values.to_numpy() if some.is_valid else None) for text, some in zip(texts, spans)]
        return pa.array(out, pa.struct([("text", pa.string()), ("n_removed", pa.int32())]))

    joined = docs.select(F.struct("*").alias("row"), doc.alias("doc")).join(spans, "doc", "left").select("row", "spans")
    cleaned = joined.select("row", removed("row.text", "spans").alias("cleaned"))
    columns = [F.col(f"row.`{c}`") if c != "text" else F.col("cleaned.text") for c in docs.columns if c != "n_removed"]
    return cleaned.select(*columns, "cleaned.n_removed")


RUNS = "run long, id long, text_key int, start int, end int"


def _runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        each = []
        for text in batch.column(2):
            words, borders = sentences(text.as_py())
            starts, ends = runs(borders)
            each.append((run_hashes(words, starts, ends), starts, ends))
        if each:
            rows = np.repeat(np.arange(len(each)), [len(hashes) for hashes, _, _ in each])
            hashes, starts, ends = (np.concatenate(some) for some in zip(*each))
            yield pa.RecordBatch.from_arrays(
                [pa.array(hashes.view(np.int64)), batch.column(0).take(rows), batch.column(1).take(rows)]
                + [pa.array(starts, pa.int32()), pa.array(ends, pa.int32())],
                names=["run", "id", "text_key", "start", "end"],
            )


def _without(text: str | None, spans: np.ndarray | None) -> dict:
    """``text`` without its words from each span's upper 32 bits up to its lower ones."""
    if not text or spans is None:
        return {"text": text, "n_removed": 0}
    starts = word_starts(text)[1]
    steps = np.zeros(len(starts) + 1, np.int64)
    np.add.at(steps, spans >> 32, 1)
    np.add.at(steps, spans & 0xFFFFFFFF, -1)
    edges = np.flatnonzero(np.diff(np.cumsum(steps) > 0, prepend=False)).reshape(-1, 2)
    kept, done = [], 0
    for start, end in edges:
        kept.append(text[done : starts[start] if start else 0])
        done = starts[end] if end < len(starts) else len(text)
    return {"text": "".join(kept) + text[done:], "n_removed": int((edges[:, 1] - edges[:, 0]).sum())}
