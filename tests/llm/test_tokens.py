"""Token counts, byte-level BPE, packing and the token store, against the tokenizer libraries."""

import base64
import os
import random

import numpy as np
import pyarrow.parquet as pq
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from txnlake.llm.byte_bpe import bpe_decode, bpe_encode, rank_encoder
from txnlake.llm.elias_fano import EliasFano, encode
from txnlake.llm.packing import Capacities, best_fit, cut, pack_documents, pack_pieces
from txnlake.llm.token_counts import token_count
from txnlake.llm.token_store import Shard, read_token_store, write_token_store
from txnlake.llm.word_tokens import PIECES, library_encoder

FOLDER = os.environ["TOKENIZER_DIR"]
JSON, RANKS = os.path.join(FOLDER, "word_bpe_49k.json"), os.path.join(FOLDER, "byte_bpe_multi_50k.tiktoken")
PARTS = [" ", "  ", "\n", "\t", "\u3000", "a", "B", "Éa", "1", "'s", "<|endoftext|>", ".", "漢", "\u0308", "word", "x" * 300]


def rank_library():
    with open(RANKS, "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    return tiktoken.Encoding("own", pat_str=PIECES, mergeable_ranks=ranks, special_tokens={})


@pytest.fixture(scope="module")
def texts():
    """Made-up texts with odd white space, marks and special strings; also null, empty and long ones."""
    draw = random.Random(3)
    made = ["".join(draw.choice(PARTS) for _ in range(draw.randint(1, 25))) for _ in range(150)]
    return [None, "", " ", "plain words here", "plain words here", "long text " * 5000, *made]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(None if i == 3 else i, text, "clash") for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, ids string").repartition(3)


def test_counts_equal_the_library(docs, texts):
    library = Tokenizer.from_file(JSON)
    found = docs.where("doc_id is not null").select("doc_id", token_count(F.col("text"), JSON)).collect()
    assert {i: n for i, n in found} == {
        i: len(library.encode(text or "", add_special_tokens=False).ids) for i, text in enumerate(texts) if i != 3
    }


def test_bpe_equals_the_library_and_decodes(docs, texts):
    library = rank_library()
    encoded = docs.select("doc_id", bpe_encode(F.col("text"), RANKS).alias("tokens"))
    for row in encoded.withColumn("back", bpe_decode(F.col("tokens"), RANKS)).where("doc_id is not null").collect():
        text = texts[row.doc_id] or ""
        assert row.tokens == library.encode_ordinary(text) and bytes(row.back) == text.encode()


def test_packed_pieces_hold_every_token_once(docs, texts):
    library = Tokenizer.from_file(JSON)
    rows = pack_documents(docs, JSON, 2, Capacities(tokens=64)).collect()
    for i, text in enumerate(texts):
        pieces = sorted((r for r in rows if r.doc_id == (None if i == 3 else i)), key=lambda r: r.piece)
        ids = np.frombuffer(b"".join(r.ids for r in pieces), "<u4").tolist()
        assert ids == library.encode(text or "", add_special_tokens=False).ids + [2]
        assert [r.length for r in pieces[1:]] == [64] * (len(pieces) - 1)
    sequences = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == sequences.get(r.sequence_id, 0)
        sequences[r.sequence_id] = r.offset + r.length
    assert max(sequences.values()) <= 64


def test_pieces_in_order_of_length_fill_their_sequences(spark):
    lengths = sorted([1 + i * 7919 % 1000 for i in range(20_000)])
    pieces = spark.createDataFrame([(i, n) for i, n in enumerate(lengths)], "doc_id long, length long").repartitionByRange(8, "length")
    rows = pack_pieces(pieces, Capacities(tokens=1000)).collect()
    assert sorted(r.length for r in rows) == lengths
    assert len({r.sequence_id for r in rows}) <= 1.01 * sum(lengths) / 1000


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_faster_paths_give_the_ids_of_the_library(data_dir, name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    library, encoder = Tokenizer.from_file(path), library_encoder(path)
    texts = pq.read_table(f"{data_dir}/sf0.01/documents.parquet", columns=["text"])["text"].to_pylist()
    texts += ["", "a", " a", "  a b", "it's John's don't", "x<|endoftext|>y <|endoftext|>", "STRASSE Straße ÀÉ ÿ µm ªb", "\n\na b\n c\t d"]
    texts += ["a'sabc foo.\n\nBar,baz", "日本語 テキスト", "İstanbul ΣΑΣ ß ẞ ﬁ Ǆ", "a_b c-d 1a a1", "e\u0301te\u0301 cafe\u0301", " " * 3000 + "b", "x" * 300 + " " + "y" * 200]
    for _ in range(2):  # the second time words are remembered
        for text, ids in zip(texts, encoder.encode(texts)):
            assert np.frombuffer(ids, "<u4").tolist() == library.encode(text or "", add_special_tokens=False).ids, text


def test_long_words_merge_like_short_ones():
    draw = random.Random(1)
    library = rank_library()
    texts = ["".join(draw.choice("etaoinshr") for _ in range(5000)), "a" * 5000, "é" * 2000, "." * 2049]
    for text, ids in zip(texts, rank_encoder(RANKS, PIECES).encode(texts)):
        assert np.frombuffer(ids, "<u4").tolist() == library.encode_ordinary(text)


@pytest.mark.parametrize("rule", ["norm", "dot"])
def test_best_fit_respects_every_capacity(rule):
    lengths = np.random.default_rng(1).integers(1, 100, 500)
    bins, _ = best_fit(lengths, Capacities(tokens=100, documents=3, attention=6000, rule=rule))
    assert np.bincount(bins, lengths).max() <= 100 and np.bincount(bins).max() <= 3
    cost = np.bincount(bins, lengths.astype(float) ** 2)
    assert all(cost[b] <= 6000 or np.bincount(bins)[b] == 1 for b in set(bins))


def test_cut_leaves_only_the_first_piece_short():
    assert cut(1, 4) == [(0, 1)] and cut(8, 4) == [(0, 4), (4, 4)] and cut(9, 4) == [(0, 1), (1, 4), (5, 4)]


@pytest.mark.parametrize("values", [[], [0], [5, 5, 5], [-7, 0, 2**40], list(range(0, 9000, 3)), [2**62, 2**62 + 1]])
def test_elias_fano_round_trip(values):
    coded = EliasFano(encode(np.array(values, np.int64)))
    assert coded.all().tolist() == values and [coded[i] for i in range(len(coded))] == values


def test_token_store_round_trip(spark, docs, texts, scratch):
    library = Tokenizer.from_file(JSON)
    write_token_store(docs, scratch + "/store", JSON, 2)
    rows = sorted(read_token_store(spark, scratch + "/store").collect(), key=lambda r: r.start)
    assert [r.doc_id for r in rows] == [None, *(i for i in range(len(texts)) if i != 3)]
    at = 0
    for r in rows:
        ids = library.encode(texts[3 if r.doc_id is None else r.doc_id] or "", add_special_tokens=False).ids + [2]
        assert (r.start, r.n_tokens) == (at, len(ids)) and np.frombuffer(r.ids, "<u4").tolist() == ids
        at += len(ids)
    shard = spark.read.parquet(scratch + "/store/shards").orderBy("shard").first()
    assert Shard(scratch + "/store", shard["name"], shard["width"]).document(0).tolist()[-1] == 2


def test_empty_tables(spark, scratch):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert pack_documents(none, JSON, 2).count() == 0
    assert none.select(token_count(F.col("text"), JSON), bpe_encode(F.col("text"), RANKS)).count() == 0
    write_token_store(none, scratch + "/store", JSON, 2)
    assert read_token_store(spark, scratch + "/store").count() == 0
