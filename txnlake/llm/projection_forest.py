"""Approximate nearest neighbours by a forest of random-projection trees.

Every node of a tree halves its vectors at the median of their projections on a
random direction.  A query goes down all trees at once: one priority queue holds
the open nodes of the whole forest by how far the query lies beyond the cuts that
lead to them, and the cheapest is opened next, until the leaves reached hold the
wanted share of vectors.  All vectors in those leaves are compared exactly.

The trees are fitted on a bounded sample and hold every vector.  Their leaves are
joined with the queries that reach them, in blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txnlake.llm.vector_dedup import matrix, unit
from txnlake.session import stored

#: Distinct vectors that the trees are fitted on.
SAMPLE = 16_384
#: Sampled vectors in a leaf.
LEAF = 64
TREES = 8
#: Vectors in the leaves that a query searches, over all trees, as a share of the table.  It finds 0.96
#: of the nearest neighbours even among random vectors, which no cut keeps together; less does for others.
SHARE = 1.2
#: Vectors, and queries, that are compared at once.
BLOCK = 2_048

FOUND = pa.schema([("query", pa.int64()), ("node", pa.int64()), ("first_id", pa.int64()), ("score", pa.float64())])


class Forest:
    """Trees over unit vectors of one length; their leaves are numbered through."""

    def __init__(self, sample: np.ndarray, trees: int, leaf: int, seed: int = 1):
        draw = np.random.default_rng(seed)
        self.depth = max(0, int(np.ceil(np.log2(max(1, len(sample)) / leaf))))
        self.inner = (1 << self.depth) - 1  # nodes with a cut, in the order of a heap
        self.directions = draw.normal(size=(trees, self.inner, sample.shape[1]))
        self.directions /= np.linalg.norm(self.directions, axis=2, keepdims=True)
        self.cuts = np.zeros((trees, self.inner))
        for tree in range(trees):
            projected, at = sample @ self.directions[tree].T, np.zeros(len(sample), np.int64)
            for node in range(self.inner):
                inside = np.flatnonzero(at == node)
                if len(inside):
                    self.cuts[tree, node] = np.median(projected[inside, node])
                at[inside] = 2 * node + 1 + (projected[inside, node] > self.cuts[tree, node])
        self.held = np.bincount(self.leaves(sample).ravel(), minlength=trees << self.depth) / max(1, len(sample))

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector in each tree."""
        rows, found = np.arange(len(vectors)), []
        for tree, (directions, cuts) in enumerate(zip(self.directions, self.cuts)):
            above, at = vectors @ directions.T > cuts, np.zeros(len(vectors), np.int64)
            for _ in range(self.depth):
                at = 2 * at + 1 + above[rows, at]
            found.append(at - self.inner + (tree << self.depth))
        return np.stack(found, 1)

    def search(self, query: np.ndarray, share: float) -> list[int]:
        """The leaves nearest to ``query`` that together hold this share of the sample."""
        margins = (self.directions @ query - self.cuts).tolist()
        queue = [(0.0, tree, 0) for tree in range(len(margins))]
        reached, found = 0.0, []
        while queue and reached < share:
            beyond, tree, node = heappop(queue)
            while node < self.inner:
                margin = margins[tree][node]
                near = 2 * node + 1 + (margin > 0)
                heappush(queue, (beyond + margin * margin, tree, 4 * node + 3 - near))
                node = near
            found.append(node - self.inner + (tree << self.depth))
            reached += self.held[found[-1]]
        return found


def nearest_neighbours(
    vectors: DataFrame, is_query: str, k: int = 5, share: float = SHARE, trees: int = TREES, sample: int = SAMPLE
) -> DataFrame:
    """The ``k`` vectors of largest cosine found for each of the ``vectors`` (vec_id, embedding) that ``is_query`` selects.

    ``is_query`` is an SQL condition on vec_id.  Returns query_id, rank from 1,
    vec_id and score, the cosine; equal ones are ordered by vec_id.  A query's
    own vec_id isn't among its neighbours.  Vectors that are null, zero or hold a
    null or a number that isn't finite take no part, nor do those without a
    vec_id; only vectors of equal length are compared.  Repeated rows count once;
    a vec_id with several vectors counts with the nearest one.

    Equal vectors are searched once and as one, with as many of their smallest
    ids as an answer can hold.
    """
    usable = F.expr(
        "vec_id is not null and coalesce(exists(embedding, x -> x <> 0), false)"
        " and not exists(embedding, x -> x is null or isnan(x) or abs(x) = double('infinity'))"
    )
    vectors = vectors.where(usable).select(F.col("vec_id").cast("long"), "embedding", F.xxhash64("embedding").alias("node"))
    distinct = vectors.groupBy("node", "embedding").agg(F.min("vec_id").alias("first_id"), F.max(F.expr(is_query)).alias("asked"))
    answers = _searched(stored(distinct, "distinct-vectors"), k + 1, share, trees, sample)

    ids = vectors.select("node", "vec_id").distinct()
    of_node = Window.partitionBy("node").orderBy("vec_id")
    smallest = ids.withColumn("n", F.row_number().over(of_node)).where(f"n <= {k + 1}").drop("n")
    best = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    answers = answers.join(smallest, "node").withColumn("place", F.row_number().over(best)).where(f"place <= {k + 1}")
    answers = stored(answers.select("query", "vec_id", "score"), "nearest-vectors")  # so that a frequent query's rows can be split
    queries = ids.where(is_query).select(F.col("vec_id").alias("query_id"), F.col("node").alias("query"))
    found = queries.join(answers, "query").where("vec_id <> query_id").groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    ranked = found.withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")))
    return ranked.where(f"rank <= {k}").select("query_id", "rank", "vec_id", "score")


def _searched(distinct: DataFrame, k: int, share: float, trees: int, sample: int) -> DataFrame:
    """The best ``k`` nodes found for each node that is asked for: query, node and score."""
    by_size: dict[int, list] = {}
    for row in distinct.orderBy("node").limit(sample).select("embedding").collect():
        by_size.setdefault(len(row.embedding), []).append(row.embedding)
    forests = {size: Forest(unit(np.array(rows, float)), trees, LEAF) for size, rows in by_size.items()}

    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Adds the leaves that hold each vector and those that it searches, if it is asked for."""
        for batch in batches:
            asked, sizes = batch["asked"].to_pylist(), np.array([len(vector) for vector in batch["embedding"]])
            held, searched = [[0]] * len(batch), [[0] if ask else [] for ask in asked]  # for lengths that the sample lacks
            for size in forests.keys() & set(sizes.tolist()):
                rows = np.flatnonzero(sizes == size)
                vectors = unit(matrix(batch["embedding"].take(pa.array(rows))))
                for row, vector, leaves in zip(rows.tolist(), vectors, forests[size].leaves(vectors).tolist()):
                    held[row] = leaves
                    if asked[row]:
                        searched[row] = forests[size].search(vector, share)
            lists = [pa.array(leaves, pa.list_(pa.int32())) for leaves in (held, searched)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *lists], names=[*batch.schema.names, "held", "searched"])

    schema = f"node long, embedding {dict(distinct.dtypes)['embedding']}, first_id long, asked boolean, held array<int>, searched array<int>"
    placed = stored(distinct.mapInArrow(place, schema), "placed-vectors").withColumn("size", F.size("embedding"))

    leaf = ["size", "leaf"]
    held = placed.select("size", F.explode("held").alias("leaf")).groupBy(*leaf).agg(F.ceil(F.count("*") / BLOCK).alias("items"))
    searched = placed.select("size", F.explode("searched").alias("leaf")).groupBy(*leaf)
    blocks = F.broadcast(held.join(searched.agg(F.ceil(F.count("*") / BLOCK).alias("queries")), leaf))  # a row for each leaf
    block = [*leaf, "queries", "items"]

    def dealt(places: str, own: str, other: str) -> DataFrame:
        """The queries and the vectors of a leaf, which meet in a grid of blocks."""
        rows = placed.select("node", "first_id", "embedding", "size", F.explode(places).alias("leaf")).join(blocks, leaf)
        every = F.explode(F.sequence(F.lit(0).cast("long"), F.col(other) - 1)).alias(other)
        return rows.select("node", "first_id", "embedding", *leaf, F.pmod(F.xxhash64("node"), own).alias(own), every)

    def compare(queries: pa.Table, items: pa.Table) -> pa.Table:
        return _best(queries, items, k)

    queries, items = dealt("searched", "queries", "items"), dealt("held", "items", "queries")
    items = items.toDF(*items.columns)  # its own columns, though both read one table
    met = queries.groupBy(*block).cogroup(items.groupBy(*block)).applyInArrow(compare, "query long, node long, first_id long, score double")
    best = Window.partitionBy("query").orderBy(F.desc("score"), "first_id")
    found = met.dropDuplicates(["query", "node"])  # several trees may lead to one
    return found.withColumn("place", F.row_number().over(best)).where(f"place <= {k}").select("query", "node", "score")


def _best(queries: pa.Table, items: pa.Table, k: int) -> pa.Table:
    """For each query the ``k`` items of largest cosine, equal ones by their first id."""
    if not len(queries) or not len(items):
        return FOUND.empty_table()
    asked, held = (unit(matrix(some["embedding"].combine_chunks())) for some in (queries, items))
    k = min(k, len(held))
    rough = asked @ held.T
    rows, found = np.nonzero(rough >= np.partition(rough, -k, 1)[:, [-k]] - 1e-12)
    scores = np.einsum("ij,ij->i", asked[rows], held[found])  # the same for a pair whatever stands beside it
    firsts = items["first_id"].to_numpy()[found]
    order = np.lexsort([firsts, -scores, rows])
    sorted_rows = rows[order]
    order = order[np.arange(len(order)) - np.searchsorted(sorted_rows, sorted_rows) < k]
    columns = [queries["node"].to_numpy()[rows[order]], items["node"].to_numpy()[found[order]], firsts[order], scores[order]]
    return pa.table(dict(zip(FOUND.names, columns)), FOUND)
