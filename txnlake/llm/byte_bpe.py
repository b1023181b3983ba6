"""Byte-level BPE from a file of ranks, merging many words at once in numpy matrices."""

from __future__ import annotations

import base64
import functools
from collections.abc import Iterable
from heapq import heapify, heappop, heappush
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from txnlake.llm.word_tokens import PIECES, WordEncoder, groups

NO_MERGE = np.int32(2**31 - 1)
EMPTY = np.int64(-1)
#: Cells of one matrix.
MATRIX_CELLS = 2_000_000
#: Longer pieces merge one by one.
LONG_PIECE = 2_048


class PairTable:
    """Merged ids of token pairs, in an open-addressing hash table."""

    def __init__(self, pairs: dict[tuple[int, int], int]):
        keys = np.array([(a << 32) | b for a, b in pairs], np.int64)
        values = np.fromiter(pairs.values(), np.int32, len(pairs))
        self.bits = max(4, int(len(pairs) * 4).bit_length())
        self.keys = np.full(1 << self.bits, EMPTY)
        self.values = np.full(1 << self.bits, NO_MERGE)
        self.probes = 0
        while len(keys):
            slots = self._slots(keys, self.probes)
            _, first = np.unique(slots, return_index=True)
            first = first[self.keys[slots[first]] == EMPTY]
            self.keys[slots[first]], self.values[slots[first]] = keys[first], values[first]
            left = np.ones(len(keys), bool)
            left[first] = False
            keys, values = keys[left], values[left]
            self.probes += 1

    def _slots(self, keys: np.ndarray, probe: int) -> np.ndarray:
        spread = keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - self.bits)
        return (spread.astype(np.int64) + probe) & ((1 << self.bits) - 1)

    def merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The id each pair merges into, or NO_MERGE."""
        keys = (left.astype(np.int64) << 32) | right
        out = np.full(keys.shape, NO_MERGE)
        open_ = np.arange(keys.size)
        for probe in range(self.probes):
            slots = self._slots(keys.flat[open_], probe)
            found = self.keys[slots]
            hit = found == keys.flat[open_]
            out.flat[open_[hit]] = self.values[slots[hit]]
            open_ = open_[~hit & (found != EMPTY)]
            if not len(open_):
                break
        return out


class RankedBytes:
    """The vocabulary: tokens as bytes, each id being its merge rank."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.tokens[rank] = token
        self.padding = len(self.tokens)
        self.of_byte = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        self.pairs = PairTable(
            {
                (ranks[token[:cut]], ranks[token[cut:]]): rank
                for token, rank in ranks.items()
                for cut in range(1, len(token))
                if token[:cut] in ranks and token[cut:] in ranks
            }
        )

    def encode(self, pieces: Iterable[bytes]) -> dict[bytes, bytes]:
        """The little-endian 32-bit ids of every distinct piece."""
        out, by_width = {}, {}
        for piece in set(pieces):
            if piece in self.ranks:
                out[piece] = self.ranks[piece].to_bytes(4, "little")
            elif len(piece) > LONG_PIECE:
                out[piece] = self._merge_long(piece)
            else:
                by_width.setdefault(1 << (len(piece) - 1).bit_length(), []).append(piece)
        for width, same in by_width.items():
            rows = max(1, MATRIX_CELLS // width)
            for at in range(0, len(same), rows):
                out.update(zip(same[at : at + rows], self._merge(same[at : at + rows], width)))
        return out

    def _merge_long(self, piece: bytes) -> bytes:
        """The same merges for one long piece, whose pairs wait in a queue: a matrix would be copied once a merge."""
        ids = self.of_byte[np.frombuffer(piece, np.uint8)]
        ranks = self.pairs.merged(ids[:-1], ids[1:])
        queue = [(int(ranks[at]), at) for at in np.flatnonzero(ranks != NO_MERGE).tolist()]
        heapify(queue)
        ids, after, before = ids.tolist(), list(range(1, len(piece) + 1)), list(range(-1, len(piece) - 1))
        rank_of, token = self.ranks.get, self.tokens

        def offer(at: int) -> None:
            if at >= 0 and after[at] < len(ids) and (rank := rank_of(token[ids[at]] + token[ids[after[at]]])) is not None:
                heappush(queue, (rank, at))

        while queue:
            rank, at = heappop(queue)
            right = after[at]
            if ids[at] is None or right == len(ids) or token[ids[at]] + token[ids[right]] != token[rank]:
                continue  # one of the pair has merged with another since
            ids[at], ids[right], after[at] = rank, None, after[right]
            if after[at] < len(ids):
                before[after[at]] = at
            offer(at)
            offer(before[at])
        return np.array([i for i in ids if i is not None], "<i4").tobytes()

    def _merge(self, pieces: list[bytes], width: int) -> list[bytes]:
        """Every row merges its leftmost pair of least rank each round, and so loses one cell."""
        ids = np.full((len(pieces), width), self.padding, np.int32)
        lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
        ids[np.arange(width) < lengths[:, None]] = self.of_byte[np.frombuffer(b"".join(pieces), np.uint8)]
        ranks = self.pairs.merged(ids[:, :-1], ids[:, 1:])
        out = [b""] * len(pieces)
        rows = np.arange(len(pieces))
        while len(rows):
            at = ranks.argmin(1) if ranks.shape[1] else np.zeros(len(rows), np.int64)
            best = ranks[np.arange(len(rows)), at] if ranks.shape[1] else np.full(len(rows), NO_MERGE)
            done = best == NO_MERGE
            if done.any():
                kept = ids[done] != self.padding
                ends = np.cumsum(4 * kept.sum(1)).tolist()
                merged = ids[done][kept].astype("<i4").tobytes()
                for row, start, end in zip(rows[done].tolist(), [0, *ends], ends):
                    out[row] = merged[start:end]
                rows, ids, ranks, at, best = rows[~done], ids[~done], ranks[~done], at[~done], best[~done]
                if not len(rows):
                    break
            each = np.arange(len(rows))
            ids[each, at] = best
            ids = _without(ids, at + 1)
            ranks = _without(ranks, at)
            before, after = at > 0, at < ranks.shape[1]
            r, c = each[before], at[before]
            ranks[r, c - 1] = self.pairs.merged(ids[r, c - 1], ids[r, c])
            r, c = each[after], at[after]
            ranks[r, c] = self.pairs.merged(ids[r, c], ids[r, c + 1])
        return out


def _without(cells: np.ndarray, column: np.ndarray) -> np.ndarray:
    """``cells`` less one cell of each row."""
    keep = np.ones(cells.shape, bool)
    keep[np.arange(len(cells)), column] = False
    return cells[keep].reshape(len(cells), cells.shape[1] - 1)


@functools.lru_cache(maxsize=2)
def vocabulary(ranks_path: str) -> RankedBytes:
    """The vocabulary of a rank file: lines of a base64 token and its rank."""
    with open(ranks_path, "rb") as lines:
        return RankedBytes({base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)})


@functools.lru_cache(maxsize=2)
def rank_encoder(ranks_path: str, pattern: str) -> WordEncoder:
    import regex

    words, find = vocabulary(ranks_path), regex.compile(pattern).findall
    letters_stay = pattern == PIECES  # a blank and letters are one piece

    def encode_new(stretches: list[str]) -> list[bytes]:
        pieces = [
            [stretch.encode()] if letters_stay and stretch[1:].isalpha() and stretch[0] == " "
            else [piece.encode("utf-8", "replace") for piece in find(stretch)]
            for stretch in stretches
        ]
        ids = words.encode(chain.from_iterable(pieces))
        return [ids[some[0]] if len(some) == 1 else b"".join(map(ids.__getitem__, some)) for some in pieces]

    return WordEncoder(encode_new)


def bpe_encode(text: Column, ranks_path: str, pattern: str = PIECES) -> Column:
    """The token ids of whole texts, as an array; a null counts as empty.

    Special tokens' strings are ordinary text.
    """

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        encoder = rank_encoder(ranks_path, pattern)
        ids = [each for group in groups(texts) for each in encoder.encode(group)]
        ends = np.cumsum([0, *map(len, ids)]) // 4
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(ids), "<i4")))

    return encode(text)


def bpe_decode(ids: Column, ranks_path: str) -> Column:
    """The bytes that token ids stand for; a null array gives null, an empty one no bytes."""

    @F.arrow_udf("binary")
    def decode(ids: pa.Array) -> pa.Array:
        token = vocabulary(ranks_path).tokens.__getitem__
        return pa.array([None if each is None else b"".join(map(token, each)) for each in _lists(ids)], pa.binary())

    return decode(ids)


def _lists(ids: pa.Array) -> Iterable[list[int] | None]:
    """The arrays one by one, so that few Python integers exist at a time."""
    return (each.values.to_numpy(zero_copy_only=False).tolist() if each.is_valid else None for each in ids)
