"""Connected components of a large set of links, as DataFrame joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnlake.session import reliable_checkpoint


def components(links: DataFrame) -> DataFrame:
    """For links (a, b) of long ids: (node, root), the smallest id reachable.

    Roots themselves and nodes without links are absent.  Each pass hangs the
    larger neighbours of every node, then the smaller ones, on its smallest
    neighbour, until nothing moves; the number of passes grows with the
    logarithm of the longest path.
    """
    edges = reliable_checkpoint(
        links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct()
    )
    state = _fingerprint(edges)
    while True:
        edges = reliable_checkpoint(_hang_smaller(_hang_larger(edges)))
        if state == (state := _fingerprint(edges)):
            return edges


def _hang_larger(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("root").alias("node"), F.col("node").alias("root")))
    lowest = both.groupBy("node").agg(F.min("root").alias("low"))
    return (
        both.join(lowest, "node")
        .where("root > node")
        .select(F.col("root").alias("node"), F.least("node", "low").alias("root"))
        .distinct()
    )


def _hang_smaller(edges: DataFrame) -> DataFrame:
    lowest = edges.groupBy("node").agg(F.min("root").alias("low"))
    moved = edges.join(lowest, "node").select(F.col("root").alias("node"), F.col("low").alias("root"))
    return moved.where("node <> root").unionByName(lowest.withColumnRenamed("low", "root")).distinct()


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "root"))).first())
