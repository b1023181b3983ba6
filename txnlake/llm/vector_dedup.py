"""Near-duplicate vectors by an exact range join in metric space.

On unit vectors a cosine is a distance, and the join is one within a radius.
Each vector belongs to the cell of its nearest pivot.  By the triangle
inequality, whatever lies within the radius r of a cell's vector is at most
2 r further from that cell's pivot than from its own, so only such vectors
are copied into the cell, and every cell is joined on its own.  Two cells need
to meet once, so vectors are copied only into cells before their own.  A large
cell is dealt into blocks.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnlake.llm.graph import components
from txnlake.session import stored

PIVOTS = 8
BLOCK = 2048


def near_vectors(vectors: DataFrame, cosine: float = 0.98, pivots: int = PIVOTS) -> DataFrame:
    """Links between ``vectors`` (vec_id, embedding, label) of one label with at least this cosine.

    Returns vec_id, n_links (other vectors linked directly), component_id (the
    smallest vec_id reachable by links) and kept (vec_id = component_id), a
    row for each input row.  Vectors without a label or vec_id, and those that
    are null, zero, or hold a null or a number that isn't finite, are linked
    with nothing and kept.  Only vectors of equal length are compared.
    Repeated rows count as separate vectors, which their cosine of 1 links.
    """
    number = "float" if dict(vectors.dtypes)["embedding"] == "array<float>" else "double"  # as compact as they come
    vectors = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast(f"array<{number}>"), "label")
    usable = F.expr(
        "vec_id is not null and label is not null and coalesce(exists(embedding, x -> x <> 0), false)"
        " and not exists(embedding, x -> x is null or isnan(x) or abs(x) = double('infinity'))"
    )
    node = F.when(usable, F.xxhash64("label", "embedding"))
    rows = vectors.withColumn("node", node)
    distinct = stored(
        rows.where("node is not null")
        .groupBy("node", "label", "embedding")
        .agg(F.count("*").alias("copies"), F.min("vec_id").alias("vec_id")),
        "distinct-vectors",
    )
    found = stored(_joined(distinct, cosine, pivots), "vector-links")
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    roots = components(found.where("node <> root").select(F.col("node").alias("a"), F.col("root").alias("b")))
    grouped = distinct.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    smallest = grouped.groupBy("root").agg(F.min("vec_id").alias("component_id"))
    of_node = (
        grouped.join(smallest, "root").join(links, "node", "left")
        .select("node", "component_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    )
    return (
        rows.select("vec_id", "node").join(of_node, "node", "left")
        .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
        .withColumn("kept", F.coalesce(F.expr("vec_id = component_id"), F.lit(True)))
    )


def unit(rows: np.ndarray) -> np.ndarray:
    rows = rows / np.abs(rows).max(1, keepdims=True)  # very small or large numbers have no finite square
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def matrix(vectors: pa.Array) -> np.ndarray:
    """Equally long vectors, at least one, as rows in double precision."""
    return vectors.flatten().to_numpy().astype(float).reshape(len(vectors), -1)


def _joined(distinct: DataFrame, cosine: float, pivots: int) -> DataFrame:
    """For each node and block: copies of linked nodes there, and the smallest node of its component there."""
    radius = float(np.sqrt(2 - 2 * cosine)) + 1e-9
    chosen = distinct.orderBy("node").limit(pivots).select("embedding").collect()
    centres: dict[int, list] = {}
    for row in chosen:
        centres.setdefault(len(row.embedding), []).append(row.embedding)
    centres = {size: unit(np.array(rows, float)) for size, rows in centres.items()}

    def cells(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch["size"].to_numpy()
            for size in np.unique(sizes):
                same = batch.filter(pa.array(sizes == size))
                if size in centres:
                    distances = np.sqrt(np.maximum(0, 2 - 2 * unit(matrix(same["embedding"])) @ centres[size].T))
                    own = distances.argmin(1)
                    near = distances <= distances.min(1, keepdims=True) + 2 * radius
                    rows, cell = np.nonzero(near & (np.arange(distances.shape[1]) <= own[:, None]))
                    home = cell == own[rows]
                else:
                    rows, cell, home = np.arange(len(same)), np.zeros(len(same)), np.ones(len(same), bool)
                columns = [*same.take(pa.array(rows)).columns, pa.array(cell.astype(np.int32)), pa.array(home)]
                yield pa.RecordBatch.from_arrays(columns, names=[*same.schema.names, "cell", "home"])

    dealt = distinct.select("node", "label", "embedding", "copies").withColumn("size", F.size("embedding"))
    types = dict(distinct.dtypes)
    schema = f"node long, label {types['label']}, embedding {types['embedding']}, copies long, size int, cell int, home boolean"
    dealt = dealt.mapInArrow(cells, schema)
    cell = ["label", "size", "cell"]
    blocks = dealt.groupBy(*cell).agg(
        F.ceil(F.count("*") / BLOCK).alias("blocks"), F.ceil(F.count_if("home") / BLOCK).alias("home_blocks")
    )
    dealt = dealt.join(blocks.where("home_blocks > 0"), cell)
    spread = F.xxhash64("node")

    def every(n: str) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))

    # A cell's own vectors make up the rows of a grid of tasks, all its vectors the columns.
    # Where a vector's row and column cross, one copy serves as both.
    columns = ["node", "embedding", "copies", "home", *cell]
    dealt = dealt.select(*columns, "blocks", "home_blocks", F.pmod(spread, "home_blocks").alias("row"), F.pmod(spread, "blocks").alias("column"))
    homes = dealt.where("home").select(*columns, "row", "column", F.col("row").alias("i"), every("blocks").alias("j"))
    others = dealt.select(*columns, "row", "column", every("home_blocks").alias("i"), F.col("column").alias("j"))
    grid = homes.select(*columns, "i", "j", F.lit(True).alias("first"), F.expr("column = j").alias("second")).unionByName(
        others.where("not (home and i = row)").select(*columns, "i", "j", F.lit(False).alias("first"), F.lit(True).alias("second"))
    )

    def compare(block: pa.Table) -> pa.Table:
        return _block_links(block, cosine)

    return grid.groupBy(*cell, "i", "j").applyInArrow(compare, "node long, links long, root long")


def _block_links(block: pa.Table, cosine: float) -> pa.Table:
    """Links between a cell's own vectors and all of its vectors.

    A pair of its own vectors turns up both ways round; one with a vector of
    another cell only here, and so counts for both.
    """
    first, second = np.flatnonzero(block["first"]), np.flatnonzero(block["second"])
    if not len(first) or not len(second):
        return pa.table({name: pa.array([], pa.int64()) for name in ("node", "links", "root")})
    vectors = unit(matrix(block["embedding"].combine_chunks()))
    nodes, copies, home = (block[name].to_numpy() for name in ("node", "copies", "home"))
    of_home, of_other = nodes[first], nodes[second]
    linked = vectors[first] @ vectors[second].T >= cosine
    linked &= of_home[:, None] != of_other
    rows, columns = np.flatnonzero(linked.any(1)), np.flatnonzero(linked.any(0))
    near = linked[np.ix_(rows, columns)]
    links = near @ copies[second[columns]]
    other_links = np.where(home[second[columns]], 0, copies[first[rows]] @ near)
    roots, other_roots = of_home[rows], of_other[columns]
    far = np.iinfo(np.int64).max
    while len(rows):
        lower = np.minimum(roots, np.where(near, other_roots, far).min(1))
        other_roots = np.minimum(other_roots, np.where(near, lower[:, None], far).min(0))
        if (lower == roots).all() and (np.where(near, other_roots, far).min(1) >= roots).all():
            break
        roots = lower
    return pa.table(
        {
            "node": np.concatenate([of_home[rows], of_other[columns]]),
            "links": np.concatenate([links, other_links]),
            "root": np.concatenate([roots, other_roots]),
        }
    )
