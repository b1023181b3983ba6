"""Nearest neighbours, centroid clusters and the filter audit, against plain versions on rows made here."""

import hashlib
import math
import random
from collections import Counter
from itertools import permutations

import numpy as np

from txnlake.llm.centroid_clusters import Orchard, cluster_vectors
from txnlake.llm.filter_audit import filter_audit
from txnlake.llm.projection_forest import nearest_neighbours

VECTORS = "vec_id long, embedding array<float>, label int, node int"
ODD_VECTORS = [None, [], [0.0] * 64, [1.0] * 63 + [None], [1.0] * 63 + [math.nan], [math.inf] + [1.0] * 63]


def made_up_vectors(n, seed):
    """Random vectors, a third of them equal, some near copies, and odd ones."""
    draw = np.random.default_rng(seed)
    points = draw.normal(size=(n, 64)).astype(np.float32)
    points[::3] = points[0]
    points[1::7] = points[1] + draw.normal(size=(len(points[1::7]), 64)).astype(np.float32) * 0.05
    rows = [(i, p.tolist(), i % 3, i) for i, p in enumerate(points)]
    return rows + [(n + i, e, 1, 0) for i, e in enumerate(ODD_VECTORS)]


def usable(embedding):
    return bool(embedding) and None not in embedding and all(map(math.isfinite, embedding)) and any(embedding)


def test_nearest_neighbours_find_nearly_all(spark):
    rows = made_up_vectors(3000, 4) + [(None, [1.0] * 64, 0, 0), (3050, [2.0, 0.0], 0, 0), (3051, [1.0, 1.0], 0, 0)]
    found = {}
    for r in nearest_neighbours(spark.createDataFrame(rows, VECTORS).repartition(4), "vec_id % 50 = 0").collect():
        found.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
    held = [(i, e) for i, e, *_ in rows if i is not None and usable(e) and len(e) == 64]
    ids, points = np.array([i for i, _ in held]), np.array([e for _, e in held], float)
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    hits = total = 0
    for at in np.flatnonzero(ids % 50 == 0):
        scores = points @ points[at]
        order = [i for i in np.lexsort([ids, -scores.round(12)]) if i != at][:5]
        mine = sorted(found.pop(ids[at]))
        assert [place for place, _, _ in mine] == [1, 2, 3, 4, 5]
        assert all(abs(score - scores[np.flatnonzero(ids == i)[0]]) < 1e-12 for _, i, score in mine)
        hits += len({i for _, i, _ in mine} & set(ids[order]))
        total += 5
        if rows[at][1] == rows[0][1]:  # equal vectors come in the order of their ids
            assert [i for _, i, _ in mine] == [i for i, e, *_ in rows if e == rows[0][1] and i != at][:5]
    assert hits >= 0.9 * total
    assert [(i, round(s, 6)) for _, i, s in found.pop(3050)] == [(3051, round(math.sqrt(0.5), 6))] and not found


def test_nearest_neighbours_of_few_or_no_vectors(spark):
    few = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.0, 3.0]), (50, [2.0, 0.0])], "vec_id long, embedding array<double>")
    found = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in nearest_neighbours(few, "vec_id % 50 = 0").collect()}
    assert found == {(0, 1): (50, 1.0), (0, 2): (1, 0.0), (50, 1): (0, 1.0), (50, 2): (1, 0.0)}
    assert nearest_neighbours(few.limit(0), "vec_id % 50 = 0").count() == 0


def test_orchard_search_equals_all_distances():
    draw = np.random.default_rng(1)
    for spread in (2, 50):  # a narrow spread makes ties
        centroids, points = draw.integers(-spread, spread, (16, 6)), draw.integers(-spread, spread, (3000, 6))
        centroids[5] = centroids[3]
        distances = ((points[:, None] - centroids) ** 2).sum(2)
        best, distance = Orchard(centroids).nearest(points)
        assert (best == distances.argmin(1)).all() and (distance == distances.min(1)).all()


def plain_clusters(rows):
    points = {i: [math.floor(64 * x) for x in e] for i, e, *_ in rows if e is not None and len(e) == 64 and None not in e and all(map(math.isfinite, e))}
    start = sorted(points, key=lambda i: hashlib.sha256(f"1:{i}".encode()).hexdigest())[:16]
    centroids = [points[i] for i in start]

    def nearest(p):
        return min((sum((a - b) ** 2 for a, b in zip(p, c)), n) for n, c in enumerate(centroids))

    for _ in range(3):
        of = {i: nearest(p)[1] for i, p in points.items()}
        for n in set(of.values()):
            mine = [points[i] for i in of if of[i] == n]
            centroids[n] = [sum(column) // len(mine) for column in zip(*mine)]
    last = {i: nearest(p) for i, p in points.items()}
    sums = Counter()
    for distance, n in last.values():
        sums[n] += distance
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return {(i, n, d, sums[n], sum(sums.values()), digest[n]) for i, (d, n) in last.items()}


def test_clusters_equal_plain_version(spark):
    rows = made_up_vectors(400, 8)
    for some in (rows, rows[:5]):
        found = cluster_vectors(spark.createDataFrame(some, VECTORS).repartition(3)).collect()
        assert set(map(tuple, found)) == plain_clusters(some) and len(found) == len(plain_clusters(some))


def test_clusters_of_odd_vectors(spark):
    rows = [(None, [1e300] + [0.0] * 63), (None, [1e300] + [0.0] * 63), (1, [-1e300] * 64), (1, [0.5] * 64)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    assert cluster_vectors(vectors).count() == 4 and cluster_vectors(vectors.limit(0)).count() == 0


def plain_audit(rows, labels):
    texts = [(i, text or "", lang or "") for i, text, lang in rows]
    failed = []
    for i, text, lang in texts:
        words = text.split()
        letters = "A" * (len(words) < 100) + "B" * (100 * len(set(words)) < 80 * len(words))
        letters += "C" * (100 * sum("A" <= c <= "Z" for c in text) > 10 * len(text)) + "D" * any(c in "#$%&*|" for c in text)
        letters += "E" * any(i is not None and j is not None and j < i and text == other for j, other, _ in texts)
        failed.append((lang, set(letters), labels.get(i, (None, None))))
    out, shapley = {}, Counter()
    for part in {lang for _, _, lang in texts}:
        mine = [(f, label) for lang, f, label in failed if lang == part]
        for order in permutations("ABCDE"):
            left = mine
            for step, letter in enumerate(order, 1):
                removed = [row for row in left if letter in row[0]]
                left = [row for row in left if letter not in row[0]]
                failing = sum(letter in f for f, _ in mine)
                good, toxic = (sum(label[k] == 1 for _, label in removed) for k in (0, 1))
                only = sum(f == {letter} for f, _ in mine)
                out[part, "".join(order), step] = (len(left), len(removed), failing - len(removed), only, good, toxic)
                shapley[part, letter] += len(removed)
    return {(*key, *figures, shapley[key[0], key[1][key[2] - 1]]) for key, figures in out.items()}


def test_filter_audit_equals_plain_version(spark):
    draw = random.Random(6)
    texts = [None, "", "", "A", "é" * 9 + "B", "a\x0bb", "x " * 30_000, "$"]
    for _ in range(150):
        words = [f"w{draw.randrange(draw.choice([150, 10**6]))}" for _ in range(draw.choice([50, 130]))]
        texts.append(" ".join(words).replace("w", draw.choice("wwW")) + draw.choice(["", "", "|"]))
    rows = [(i, text, draw.choice(["en", "de", "", None])) for i, text in enumerate(texts + texts[20:60] + texts[30:31] * 2500)]
    draw.shuffle(rows)
    rows += [(None, texts[9], "en"), (None, texts[9], "en")]
    labels = {i: (draw.choice([0, 1, None]), draw.choice([0, 1])) for i in range(0, 200, 2)}
    docs = spark.createDataFrame([(*row, 1, 2) for row in rows], "doc_id long, text string, lang string, n int, failed int").repartition(5)
    marks = spark.createDataFrame([(i, *label) for i, label in labels.items()], "doc_id long, quality int, toxic int")
    found = filter_audit(docs, marks).collect()
    assert set(map(tuple, found)) == plain_audit([(i, t, lang) for i, t, lang in rows], labels)
    assert len(found) == 3 * 600 and filter_audit(docs.limit(0), marks).count() == 0
