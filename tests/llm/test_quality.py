"""Quality rules, URL verdicts, lattice scores and the pipeline, on rows made here."""

import base64
import itertools
import math
import os
from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from txnlake.llm.host_rules import judged, measured
from txnlake.llm.lattice import lattice, score_documents
from txnlake.llm.queries import URL_RULES
from txnlake.llm.url_filter import judge_urls

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def test_measures_and_verdicts(spark):
    good = " ".join(f"word{i}" for i in range(30))
    rows = [(1, "a b c d e x a b c d e", "s"), (2, "line\nline\n\n \nother #|", "s"), (3, None, None), (4, "", "s"), (5, "é" * 9000, "s")]
    rows += [(i, good, "good") for i in range(10, 30)] + [(i, "bad", "bad") for i in range(30, 60)] + [(60, good, "bad")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").coalesce(2)
    found = {r.doc_id: r for r in judged(measured(docs)).collect()}
    assert (found[1].n_words, found[1].n_repeat_words, found[1].word_chars) == (11, 10, 11)
    assert (found[2].n_words, found[2].n_dup_lines, found[2].n_symbols, found[2].n_lines) == (4, 1, 2, 3)
    assert found[3].n_words == found[4].n_words == 0 and found[5].word_chars == 9000
    assert found[10].kept and not found[30].kept
    assert not found[60].base_failed and not found[60].kept  # its source fails
    assert judged(measured(docs.limit(0))).count() == 0


def test_one_bad_document_does_not_condemn_its_source(spark):
    good = " ".join(f"word{i}" for i in range(30))
    symbols = good.replace(" ", "### ")
    rows = [(i, good, f"s{i}") for i in range(60)] + [(60, symbols, "single")]
    rows += [(i, symbols, "spam") for i in range(61, 100)] + [(100, good, "spam")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    kept = {r.doc_id for r in judged(measured(docs.where("doc_id < 61"))).where("kept").collect()}
    assert kept == set(range(61))  # sources of one document say nothing about how sources differ
    kept = {r.doc_id for r in judged(measured(docs)).where("kept").collect()}
    assert set(range(60)) <= kept and not kept & set(range(61, 101))


def test_urls(spark):
    urls = ["http://A.Example.com/en/1", "http://www.example.com/en/1", "https://x.net/es/?q", "com", None, "", "x://net", "http://xnet/es/a"]
    urls += [f"http://good{i}.com/news/{i}" for i in range(60)] + [f"http://spam{i}.net/fr/{i}" for i in range(60)]
    urls += ["http://good7.org/news/5", "http://spam7.org/fr/5"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = {r.page_id: r for r in judge_urls(pages, URL_RULES).collect()}
    assert [(found[i].host, found[i].rule, found[i].verdict) for i in range(3)] == [
        ("a.example.com", "example.com/en/", "block"), ("www.example.com", "www.example.com/en/", "allow"), ("x.net", "net/es/", "block"),
    ]
    assert [(found[i].host, found[i].path) for i in (3, 4, 5, 6)] == [("", "")] * 3 + [("net", "")]
    assert found[7].rule is None
    assert (found[len(urls) - 2].verdict, found[len(urls) - 1].verdict) == ("allow", "block")  # seen by no rule
    assert judge_urls(pages.limit(0), URL_RULES).count() == 0


def test_url_model_reads_whole_urls(spark):
    urls = [f"https://a{i}.com/x?good=yes{i}" for i in range(20)] + [f"https://b{i}.net/es/x?spam=zzz{i}" for i in range(20)]
    urls += ["https://c.org/x?good=yes", "https://c.org/x?spam=zzz", "c.org/good=yes", "c.org/spam=zzz"]
    found = {r.page_id: r for r in judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), URL_RULES).collect()}
    assert found[40].score > found[41].score and found[42].score > found[43].score


def test_lattice_sums_every_segmentation():
    pieces = lattice(RANKS)
    probability = dict(zip(pieces.pieces, map(math.exp, pieces.first_scores)))

    def every_way(text):
        return 1.0 if not text else sum(probability.get(text[:n], 0.0) * every_way(text[n:]) for n in range(1, len(text) + 1))

    words = [b"the", b"nation", "größe".encode(), b"\xff", b"zq9"]
    assert pieces.score(words, pieces.first_scores) == pytest.approx([math.log(every_way(b" " + word)) for word in words])


def test_lattice_holds_long_pieces():
    pieces = lattice(RANKS)
    for word in (b"international", b"infrastructure"):
        whole = pieces.first_scores[pieces.pieces.index(b" " + word)]
        assert pieces.score([word], pieces.first_scores)[0] >= whole


def test_first_and_later_pieces_share_one_each():
    pieces = lattice(RANKS)
    scores, end = pieces.log_shares(1.0 + np.arange(len(pieces.pieces)) % 5, 1000.0)
    first, later = np.exp(scores[pieces.opening]).sum(), np.exp(scores[~pieces.opening]).sum()
    empty = math.exp(scores[pieces.pieces.index(b" ")]) * (1 - later)
    assert first == pytest.approx(1) and math.exp(end) == pytest.approx((1 - later) / (1 - empty))


def test_probabilities_of_all_words_come_to_one(spark, tmp_path):
    tokens = [bytes([i]) for i in range(256)] + [b" a", b"ab", b" ab", b"ba", b"bc", b" bad"]
    ranks = tmp_path / "ranks"
    ranks.write_text("".join(f"{base64.b64encode(token).decode()} {i}\n" for i, token in enumerate(tokens)))
    words = ["".join(letters) for n in range(1, 6) for letters in itertools.product("abcde", repeat=n)]
    learned = [word for i, word in enumerate(words) if len(word) < 4 and i % 3]
    rows = [(0, " ".join(learned), False), (1, "", True)] + [(i, word, True) for i, word in enumerate(words, 2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, held_out boolean").coalesce(2)
    scores = {r.doc_id: r.score for r in score_documents(docs, str(ranks)).collect()}
    end = 10 ** scores[1]
    # Words of more than five letters or with other bytes have the rest, nearly a fifth.
    assert 0.75 < end + sum(10 ** scores[i] / end for i in range(2, len(words) + 2)) <= 1 + 1e-9


def test_scores_and_base(spark):
    texts = ["the cat sat on The mat", "the dog", None, "", "a cat and a dog", "x" * 3000, "unseen nation"]
    rows = [(i, text, i == 6) for i, text in enumerate(texts)] + [(None, "the dog", None)]
    found = score_documents(spark.createDataFrame(rows, "doc_id long, text string, held_out boolean").coalesce(2), RANKS).collect()
    counts = Counter(word for _, text, out in rows if not out for word in [*(text or "").lower().split(), None])
    total = counts.total()
    for r in found:
        words = [*((dict(enumerate(texts)).get(r.doc_id, "the dog") or "").lower().split()), None]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words), sum(w in counts for w in words), total)
        assert r.base_score == pytest.approx(sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in words))
        assert math.isfinite(r.score) and r.score < 0
    assert score_documents(spark.createDataFrame([], "doc_id long, text string, held_out boolean"), RANKS).count() == 0


def test_pipeline_keeps_clean_documents(spark, scratch):
    def prose(seed, n=12):
        return " ".join(f"Word{seed}x{i} follows some{seed * 31 + i} other{i * seed} thing{i + seed}." for i in range(n))

    rows = [(i, prose(i + 1), "en", "src", 1, "x") for i in range(12)]
    rows += [(50, prose(1), "en", "src", 1, "x"), (51, "too short", "en", "src", 1, "x"), (52, None, None, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, n_words string")
    docs.write.parquet(scratch + "/documents.parquet")
    packed = corpus_pipeline.run(spark, scratch).collect()
    assert {r.doc_id for r in packed} == set(range(12))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, scratch).schema.names == docs.columns
        assert stage(spark, docs.limit(0), scratch).count() == 0
