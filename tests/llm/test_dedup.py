"""Near duplicates, repeated passages and near vectors, against plain versions on rows made here."""

import random

import numpy as np
import pytest

from txnlake.llm.near_dedup import near_duplicates
from txnlake.llm.substring_dedup import remove_repeated_passages, sentences
from txnlake.llm.vector_dedup import near_vectors


def smallest_reachable(nodes, linked):
    """The component of each node, by comparing all pairs."""
    of = {n: n for n in nodes}
    for a in nodes:
        for b in nodes:
            if a < b and linked(a, b) and of[a] != of[b]:
                low, high = sorted((of[a], of[b]))
                of = {n: low if c == high else c for n, c in of.items()}
    return of


def shingles(text):
    words = (text or "").lower().split()
    return set(zip(words, words[1:])) if len(words) > 1 else set(map(tuple, [words] if words else []))


def test_near_duplicates_equal_all_pairs(spark):
    draw = random.Random(5)
    base = [f"w{i}" for i in range(60)]
    texts = [None, "", " \n", "one", "ONE", "one two", "x" * 5000]
    for _ in range(700):  # a group larger than one block, many of its pairs close to the threshold
        words = list(base)
        for at in draw.sample(range(60), draw.randint(0, 6)):
            words[at] = f"n{draw.randrange(10**6)}"
        texts.append(" ".join(words))
    texts += [" ".join(f"r{draw.randrange(10**6)}" for _ in range(20)) for _ in range(40)] + texts[10:30]
    rows = [(i, text, 1) for i, text in enumerate(texts)] + [(None, texts[10], 1)]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, node int").repartition(4), 2).collect()
    sets = [shingles(text) for text in texts]

    def linked(a, b):
        shared = len(sets[a] & sets[b])
        return shared and 100 * shared >= 80 * (len(sets[a]) + len(sets[b]) - shared)

    expected = smallest_reachable(range(len(texts)), linked)
    assert {r.doc_id: r.component_id for r in found if r.doc_id is not None} == expected
    assert all(r.n_shingles == len(sets[r.doc_id]) for r in found if r.doc_id is not None)
    assert all(r.kept == (r.doc_id is None or r.doc_id == r.component_id) for r in found) and len(found) == len(rows)


def test_near_duplicates_of_nothing(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def prose(draw, n, least=9, most=9):
    return " ".join(" ".join(f"w{draw.randrange(10**6)}" for _ in range(draw.randint(least, most))).capitalize() + "." for _ in range(n))


def test_repeated_passages_go_but_for_the_first(spark):
    draw = random.Random(2)
    passage = prose(draw, 7)
    own = [prose(draw, 3) for _ in range(6)]
    rows = [(i, f"{text} And{i} so.\n{passage} Then {text[::-1]}", "run") for i, text in enumerate(own)]
    rows += [(10, passage, ""), (11, None, ""), (12, "", ""), (13, prose(draw, 4), ""), (None, prose(draw, 4), "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans string")
    found = {r.doc_id: r for r in remove_repeated_passages(docs).collect()}
    assert found[0].text == rows[0][1] and found[0].n_removed == 0
    for i in range(1, 6):
        assert found[i].text == f"{own[i]} And{i} so.\nThen {own[i][::-1]}" and found[i].spans == "run" and found[i].n_removed == 63
    assert found[10].text == "" and found[11].text is None and found[12].text == ""
    assert found[13].text == rows[-2][1] and found[None].text == rows[-1][1]
    assert remove_repeated_passages(docs.limit(0)).count() == 0


def test_removed_sentences_equal_those_of_a_plain_search(spark):
    draw = random.Random(3)
    passages = [prose(draw, n, 1, 40).split() for n in (1, 2, 3, 5, 9, 30)]
    texts = []
    for _ in range(60):
        words = prose(draw, draw.randrange(9), 1, 40).split()
        for passage in draw.sample(passages, 3):
            start = draw.randrange(len(passage)) if draw.random() < 0.5 else 0
            at = draw.randint(0, len(words))
            words[at:at] = passage[start:]
        texts.append(words)
    texts += [texts[7], texts[8] + texts[8], ["same"] * 300]
    seen, expected = set(), []
    for words in texts:
        borders, gone = sentences(" ".join(words))[1].tolist(), set()
        assert (borders[0], borders[-1]) == (0, len(words))
        found = [(a, next(b for b in borders if b >= a + 20)) for a in borders if a + 20 <= len(words)]
        for a, b in dict.fromkeys(found + [(a, len(words)) for a, _ in found[-1:]]):
            if tuple(words[a:b]) in seen:
                gone.update(range(a, b))
            seen.add(tuple(words[a:b]))
        expected.append([word for at, word in enumerate(words) if at not in gone])
    assert expected[60] == [] and expected[61][len(texts[8]) :] == []
    docs = spark.createDataFrame([(i or None, " ".join(words)) for i, words in enumerate(texts)], "doc_id long, text string").repartition(5)
    found = {r.doc_id or 0: r for r in remove_repeated_passages(docs).collect()}
    assert [found[i].text.split() for i in range(len(texts))] == expected
    assert [found[i].n_removed for i in range(len(texts))] == [len(a) - len(b) for a, b in zip(texts, expected)]


def test_passages_are_found_wherever_they_start_and_end(spark):
    """Passages of 51 words without any sentence's end, inside texts that have none either."""
    draw = random.Random(6)
    rows = []
    for i in range(200):
        passage = [f"p{draw.randrange(10**6)}" for _ in range(51)]
        for copy in range(2):
            own = [f"w{draw.randrange(10**6)}" for _ in range(draw.randrange(90))]
            at = draw.randint(0, len(own))
            rows.append((2 * i + copy, " ".join(own[:at] + passage + own[at:])))
    found = {r.doc_id: r.n_removed for r in remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert not any(found[i] for i in range(0, 400, 2))
    removed = [found[i] for i in range(1, 400, 2)]
    assert max(removed) <= 51 and sum(n > 0 for n in removed) >= 198 and sum(removed) > 0.65 * 51 * 200


def test_passages_without_blanks_go(spark):
    draw = random.Random(4)
    own, passage = ["".join(chr(draw.randrange(0x4E00, 0x9FA0)) for _ in range(60)) for _ in range(2)], "".join(chr(draw.randrange(0x4E00, 0x9FA0)) for _ in range(50))
    docs = spark.createDataFrame([(i, f"{text}。{passage}。{text[::-1]}") for i, text in enumerate(own)], "doc_id long, text string")
    found = {r.doc_id: r for r in remove_repeated_passages(docs).collect()}
    assert found[0].n_removed == 0 and 30 <= found[1].n_removed <= 51
    assert found[1].text.startswith(f"{own[1]}。") and found[1].text.endswith(own[1][::-1])


def test_sentences_end_at_stops_and_lines():
    def begins(text):
        return sentences(text)[1].tolist()

    assert [begins(text) for text in (None, "", " \n ", "a", "A 1.5 b. C! d\n\n e")] == [[0], [0], [0], [0, 1], [0, 3, 4, 5, 6]]
    long = begins(" ".join(f"w{i}" for i in range(500)))
    assert max(b - a for a, b in zip(long, long[1:])) <= 16


@pytest.mark.parametrize("block, number", [(16, "double"), (2048, "float")])
def test_near_vectors_equal_all_pairs(spark, monkeypatch, block, number):
    monkeypatch.setattr("txnlake.llm.vector_dedup.BLOCK", block)
    draw = np.random.default_rng(4)
    centre = draw.normal(size=16)
    vectors = [*(centre + draw.normal(size=16) * 0.14 for _ in range(120)), *draw.normal(size=(60, 16))]
    rows = [(i, v.astype("f4").tolist(), i % 2) for i, v in enumerate(vectors)]
    rows += [(500, rows[0][1], 0), (501, rows[0][1], None), (502, None, 0), (503, [0.0] * 16, 0), (504, [float("nan")] * 16, 0)]
    rows += [(505, [None] * 16, 0), (506, [float("inf")] * 16, 0), (507, [1.0], 0), (None, rows[0][1], 0)]
    usable = {i: (np.array(v) / np.linalg.norm(v), label) for i, v, label in rows[:181]}

    def linked(a, b):
        return usable[a][1] == usable[b][1] and usable[a][0] @ usable[b][0] >= 0.98

    expected = smallest_reachable(list(usable), linked)
    found = {r.vec_id: r for r in near_vectors(spark.createDataFrame(rows, f"vec_id long, embedding array<{number}>, label int")).collect()}
    assert len(found) == len(rows)
    for i in found.keys() - {None}:
        links = sum(linked(i, j) for j in usable if j != i) if i in usable else 0
        assert (found[i].n_links, found[i].component_id) == (links, expected.get(i, i)), i
