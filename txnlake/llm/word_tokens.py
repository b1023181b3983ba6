"""Token ids of whole texts through a memo of their words.

Subword tokenizers cut a text before every blank that a visible character
follows, so the stretches between such places can be encoded apart.  Most
stretches recur; each is encoded once and its ids are kept, up to a bound.
"""

from __future__ import annotations

import functools
import json
import os
import re
from array import array
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

#: Memory for remembered words, as characters; beyond it only the words of the last texts stay.
MEMO_CHARS = 8_000_000
#: Texts are handled in groups of about so many characters, longer ones alone.
GROUP_CHARS = 1_000_000

BLANK_RUN = re.compile(r" \s")
CUT = re.compile(r" (?=\S)")

#: tiktoken's search for pieces fails on much longer white space.
LONG_BLANKS = re.compile(r"\s{500}")

#: Words and longest word that a memo keeps.
MEMO_WORDS = 400_000
LONGEST_WORD = 64
#: Letters that stay one character whatever normalisation does, and what else a stretch holds from an ASCII sign on.
PLAIN = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([\n!-/:-@\[-`{-~].*)?\Z", re.DOTALL)
#: Stands for the mark at the end of a word; no plain word holds it.
END = "\x7f"
#: The bytes that the characters of a byte-level vocabulary stand for: those without a visible character are counted on from 256.
HIDDEN = [*range(33), *range(127, 161), 173]
BYTES = {chr(byte): byte for byte in range(256) if byte not in HIDDEN} | {chr(256 + i): byte for i, byte in enumerate(HIDDEN)}
#: How byte-level BPE cuts a text into pieces that merge separately, unless its file says otherwise.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def stretches(text: str) -> list[str]:
    """``text`` cut at every blank that a visible character follows; all but the first had a blank before them."""
    return CUT.split(text) if BLANK_RUN.search(text) else text.split(" ")


class WordEncoder:
    """Encodes texts as little-endian 32-bit ids; ``encode_new`` does so for unseen stretches."""

    def __init__(self, encode_new: Callable[[list[str]], list[bytes]]):
        self.encode_new = encode_new
        self.memo: dict[str, bytes] = {}  # without the blank before them
        self.chars = 0

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each text, in order; a null counts as empty."""
        parts = [stretches(text or "") for text in texts]
        starts = self.encode_new([part.pop(0) for part in parts])
        needed = set().union(*parts)
        if self.chars > MEMO_CHARS:
            self.memo = {part: self.memo[part] for part in needed.intersection(self.memo)}
            self.chars = sum(map(len, self.memo))
        new = list(needed.difference(self.memo))
        self.memo.update(zip(new, self.encode_new([" " + part for part in new])))
        self.chars += sum(map(len, new))
        return [start + b"".join(map(self.memo.__getitem__, part)) for start, part in zip(starts, parts)]


class Memo(dict):
    """Ids of words, encoded when first asked for.  When it is full, those asked for since it was last full stay."""

    def __init__(self, encode: Callable[[str], bytes]):
        super().__init__()
        self.encode, self.older = encode, {}

    def __missing__(self, word: str) -> bytes:
        ids = self.older.get(word)
        ids = self.encode(word) if ids is None else ids
        if len(word) <= LONGEST_WORD:
            if len(self) >= MEMO_WORDS:
                self.older = dict(self)
                self.clear()
            self[word] = ids
        return ids

    def forget(self) -> None:
        self.clear()
        self.older = {}


class LibraryEncoder:
    """Encodes texts as a byte-level BPE tokenizer file of the ``tokenizers`` library does, as little-endian 32-bit ids.

    That library spends most of its time on cutting and normalising texts.
    ``tiktoken`` merges the same pairs faster, given the vocabulary as bytes
    ranked by id.  Tokenizers that mark the ends of words get their plain words
    merged so, with END in place of the mark, and remember them; those that
    cut texts by PIECES alone get whole texts encoded.  Whatever else a text
    holds, such as special tokens, goes to the library itself.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        import tiktoken
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        with open(path, encoding="utf-8") as file:
            model = json.load(file)["model"]
        mark = model["end_of_word_suffix"] or ""
        added = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        ranks = {}
        for token, rank in model["vocab"].items():
            if token not in added:
                ends = mark and token.endswith(mark) and token != mark
                ranks[bytes(map(BYTES.__getitem__, token[: -len(mark)] if ends else token)) + (END.encode() if ends else b"")] = rank
        self.whole = not mark and self.tokenizer.normalizer is None
        self.merge = tiktoken.Encoding("file", pat_str=PIECES if self.whole else r"(?s).+", mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        self.special = added
        self.vocabulary_size = 1 + max(self.tokenizer.get_vocab().values())
        self.words, self.rests = Memo(self._word), Memo(self._any)

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each text, in order; a null counts as empty."""
        return [self._text(text or "") for text in texts]

    def forget(self) -> None:
        """Free the memory of the words met so far."""
        self.words.forget()
        self.rests.forget()

    def _text(self, text: str) -> bytes:
        if not self.whole:
            first, *words = stretches(text)
            return self._any(first) + b"".join(map(self.words.__getitem__, words))
        unusual = any(token in text for token in self.special) or LONG_BLANKS.search(text)
        return self._any(text) if unusual else array("I", self.merge(text)).tobytes()

    def _any(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def _word(self, word: str) -> bytes:
        """The ids of a stretch with the blank before it."""
        plain = PLAIN.match(word)
        if not plain:
            return self._any(" " + word)
        letters, rest = plain.groups()
        ids = array("I", self.merge(letters.lower() + END)).tobytes()
        return ids + self.rests[rest] if rest else ids


class WholeTextEncoder:
    """Encodes whole texts with a sentencepiece model, which treats the start of a text apart."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_file=path)
        self.vocabulary_size = self.model.get_piece_size()

    def encode(self, texts: list[str | None]) -> list[bytes]:
        return [np.array(ids, "<u4").tobytes() for ids in self.model.encode([t or "" for t in texts], num_threads=1)]

    def forget(self) -> None:
        """Nothing is kept."""


@functools.lru_cache(maxsize=2)
def library_encoder(path: str) -> LibraryEncoder | WholeTextEncoder:
    """The encoder of a sentencepiece ``.model`` or a ``tokenizers`` JSON file, one per process."""
    return WholeTextEncoder(path) if path.endswith(".model") else LibraryEncoder(path)


def groups(texts: pa.Array) -> Iterator[list[str | None]]:
    """The texts in order, in lists of bounded size."""
    group, size = [], 0
    for text in texts:
        group.append(text.as_py())
        size += len(group[-1] or "")
        if size >= GROUP_CHARS:
            yield group
            group, size = [], 0
    if group:
        yield group
