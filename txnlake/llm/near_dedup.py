"""Near-duplicate documents: similar sets of word shingles, found through MinHash signatures.

A signature has CHUNKS chunks of CHUNK_SYMBOLS symbols of 16 bits, each from
one MinHash.  If two signatures differ in fewer than CHUNKS * (ERRORS + 1)
symbols, some chunk differs in ERRORS = 1 symbol at most.  Each chunk is
therefore indexed once for every symbol that may be wrong, by its other
symbols; such pairs always meet under a key.  At a similarity of 0.8 a pair
is missed with a chance of 3 in 100,000.

Documents that meet are compared on their full shingle sets.  A key shared by
many documents isn't expanded into pairs: everything is first compared with
the key's least and greatest member, which joins almost all of a group, and
what is still apart is compared in blocks.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnlake.llm.graph import components
from txnlake.llm.shingles import mixed, set_key, shingle_set
from txnlake.session import stored

CHUNKS = 8
CHUNK_SYMBOLS = 5
#: Documents in one block of a comparison of many with many.
BLOCK = 500

SEEDS = mixed(np.arange(1, CHUNKS * CHUNK_SYMBOLS + 1, dtype=np.uint64)) | np.uint64(1)


def signature(shingles: np.ndarray) -> np.ndarray:
    """The 16-bit symbols of a set that isn't empty, a row for each chunk."""
    least = np.array([(shingles * seed).min() for seed in SEEDS])
    return (mixed(least) & np.uint64(0xFFFF)).reshape(CHUNKS, CHUNK_SYMBOLS)


def index_keys(symbols: np.ndarray) -> list[int]:
    """For each chunk and each symbol of it that may differ, a key of the others."""
    keys = []
    for wrong in range(CHUNK_SYMBOLS):
        rest = np.zeros(CHUNKS, np.uint64)
        for k in range(CHUNK_SYMBOLS):
            if k != wrong:
                rest = (rest << np.uint64(16)) | symbols[:, k]
        place = np.arange(CHUNKS, dtype=np.uint64) * np.uint64(CHUNK_SYMBOLS) + np.uint64(wrong + 1)
        keys.append(mixed(rest ^ mixed(place)))
    return np.concatenate(keys).view(np.int64).tolist()


def similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    shared = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * shared >= percent * (len(a) + len(b) - shared)


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Groups of ``docs`` (doc_id, text) linked by 100 * shared >= percent * united shingles.

    Returns doc_id, n_shingles (distinct ones), component_id (the smallest
    doc_id reachable by links) and kept (doc_id = component_id), a row for
    each input row.  A text with fewer words than a shingle has its words as
    one shingle; a text without words, or null, is linked with nothing.  A
    row without doc_id is linked with nothing and kept, with a null
    component.  Rows that repeat a doc_id and its text are equally kept.
    Other columns of ``docs`` don't matter.  ``text_key``, a hash of the text,
    tells rows apart that share a doc_id.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("text_key"))
    rows = stored(_shingled(docs, shingle_words), "shingle-sets")
    linkable = rows.where("doc_id is not null and n_shingles > 0")
    sets = linkable.groupBy("node").agg(F.min("doc_id").alias("doc_id"), F.first("keys").alias("keys"))
    keyed = sets.select("node", F.explode("keys").alias("key"))
    shared = keyed.groupBy("key").agg(F.min("node").alias("low"), F.max("node").alias("high")).where("low < high")
    meeting = stored(keyed.join(shared, "key"), "shared-keys")

    firsts = linkable.groupBy("node").agg(F.min("doc_id").alias("doc_id"))
    needed = firsts.join(meeting.select("node").distinct(), "node", "left_semi")
    texts = stored(_texts(docs, needed, shingle_words), "compared-texts")

    links = stored(_links_to_ends(meeting, texts, shingle_words, percent), "links")
    more = stored(_links_within_keys(meeting, components(links), texts, shingle_words, percent), "more-links")
    roots = components(links.unionByName(more))

    root = F.coalesce("root", "node")
    smallest = (
        firsts.join(roots, "node", "left").groupBy(root.alias("root")).agg(F.min("doc_id").alias("component_id"))
    )
    grouped = roots.join(smallest, "root").select("node", "component_id")
    grouped = grouped.unionByName(roots.select("root").distinct().join(smallest, "root").withColumnRenamed("root", "node"))
    alone = linkable.groupBy("node").agg(F.min("doc_id").alias("first_id"))
    of_set = alone.join(grouped, "node", "left").select("node", F.coalesce("component_id", "first_id").alias("component_id"))
    return (
        rows.select("doc_id", "text_key", "n_shingles", F.when(F.expr("doc_id is not null and n_shingles > 0"), F.col("node")).alias("node"))
        .join(of_set, "node", "left")
        .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"), "text_key")
        .withColumn("kept", F.coalesce(F.expr("doc_id = component_id"), F.lit(True)))
    )


def _shingled(docs: DataFrame, size: int) -> DataFrame:
    def sets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes, counts, keys = [], [], []
            for text in batch.column(1):
                shingles = shingle_set(text.as_py(), size)
                nodes.append(set_key(shingles))
                counts.append(len(shingles))
                keys.append(index_keys(signature(shingles)) if len(shingles) else [])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), pa.array(nodes, pa.int64()), pa.array(counts, pa.int64()), pa.array(keys, pa.list_(pa.int64()))],
                names=["doc_id", "text_key", "node", "n_shingles", "keys"],
            )

    return docs.mapInArrow(sets, "doc_id long, text_key long, node long, n_shingles long, keys array<long>")


def _texts(docs: DataFrame, needed: DataFrame, size: int) -> DataFrame:
    """One text for each shingle set; an id that several texts share may bring others, which drop out."""

    @F.arrow_udf("long")
    def node_of(texts: pa.Array) -> pa.Array:
        return pa.array([set_key(shingle_set(text.as_py(), size)) for text in texts], pa.int64())

    return docs.join(needed, "doc_id").where(node_of("text") == F.col("node")).select("node", "text").dropDuplicates(["node"])


def _links_to_ends(meeting: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """Links (a, b) between the members of a key and its least and greatest one."""

    @F.arrow_udf("boolean")
    def linked(left: pa.Array, right: pa.Array) -> pa.Array:
        last, sets = None, None
        out = []
        for a, b in zip(left, right):
            b = b.as_py()
            if b != last:  # often the same again and again
                last, sets = b, shingle_set(b, size)
            out.append(similar(shingle_set(a.as_py(), size), sets, percent))
        return pa.array(out)

    pairs = meeting.select("node", F.explode(F.array("low", "high")).alias("end")).where("node <> end")
    pairs = pairs.select(F.least("node", "end").alias("a"), F.greatest("node", "end").alias("b")).distinct()
    with_a = pairs.join(texts.select(F.col("node").alias("a"), F.col("text").alias("text_a")), "a")
    with_b = with_a.join(texts.select(F.col("node").alias("b"), F.col("text").alias("text_b")), "b")
    return with_b.where(linked("text_a", "text_b")).select("a", "b")


def _links_within_keys(meeting: DataFrame, roots: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """The links still missing between documents that share a key but no component yet.

    Under each such key the members outside its largest component join that
    component's pool as queries, and are compared with the whole pool.  Pool
    and queries are dealt into blocks, every block of queries meeting every
    block of the pool in a task of its own.
    """
    sizes = roots.groupBy("root").agg((F.count("*") + 1).alias("size"))
    label = F.coalesce("root", "node")
    labels = (
        meeting.select("node").distinct().join(roots, "node", "left").select("node", label.alias("root"))
        .join(sizes, "root", "left").select("node", F.col("root").alias("label"), F.coalesce("size", F.lit(1)).alias("size"))
    )
    members = meeting.where("low <> high").select("key", "node").join(labels, "node")
    apart = (
        members.groupBy("key")
        .agg(F.min("label").alias("least"), F.max("label").alias("most"), F.max("size").alias("largest"), F.count("*").alias("n"))
        .where("least <> most and n > 3")  # of up to three members, all have been compared
    )
    main = members.join(apart, "key").where("size = largest").groupBy("key").agg(F.min("label").alias("pool"))
    queries = members.join(main, "key").where("label <> pool").select("pool", "node", "label").distinct()
    pools = queries.select("pool").distinct().join(labels.withColumn("pool", F.col("label")), "pool").select("pool", "node", "label")
    rows = queries.withColumn("query", F.lit(True)).unionByName(pools.withColumn("query", F.lit(False)))
    counts = rows.groupBy("pool").agg(
        F.ceil(F.count_if("query") / BLOCK).alias("query_blocks"), F.ceil(F.count("*") / BLOCK).alias("blocks")
    )
    rows = rows.join(counts, "pool")
    spread = F.xxhash64("node")
    as_query = rows.where("query").select(
        "pool", "node", "label", "query", F.pmod(spread, "query_blocks").alias("i"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("j")
    )
    as_member = rows.select(
        "pool", "node", "label", F.lit(False).alias("query"), F.explode(F.sequence(F.lit(0), F.col("query_blocks") - 1)).alias("i"), F.pmod(spread, "blocks").alias("j")
    )

    def compare(block: pd.DataFrame) -> pd.DataFrame:
        return _block_links(block, size, percent)

    return as_query.unionByName(as_member).join(texts, "node").groupBy("pool", "i", "j").applyInPandas(compare, "a long, b long")


def _block_links(block: pd.DataFrame, size: int, percent: int) -> pd.DataFrame:
    """Links between queries and members, as many as it takes to connect what is linked."""
    others = block[~block["query"]]
    sets = [shingle_set(text, size) for text in others["text"]]
    lengths = np.fromiter(map(len, sets), np.int64, len(sets))
    shingles, owners = np.concatenate([*sets, np.zeros(0, np.uint64)]), np.repeat(np.arange(len(sets)), lengths)
    order = np.argsort(shingles, kind="stable")
    shingles, owners = shingles[order], owners[order]
    label = dict(zip(block["label"], block["label"]))

    def top(x: int) -> int:
        while label[x] != x:
            x = label[x]
        return x

    links, nodes, of_node = [], others["node"].to_numpy(), others["label"].to_numpy()
    for node, own, text in block.loc[block["query"], ["node", "label", "text"]].itertuples(index=False):
        query = shingle_set(text, size)
        starts, ends = np.searchsorted(shingles, query), np.searchsorted(shingles, query, "right")
        counts = ends - starts
        places = np.repeat(starts - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        shared = np.bincount(owners[places], minlength=len(sets))
        hits = np.flatnonzero(100 * shared >= percent * (len(query) + lengths - shared))
        _, first = np.unique(of_node[hits], return_index=True)
        for hit in hits[first]:
            if top(of_node[hit]) != top(own):
                label[top(of_node[hit])] = top(own)
                links.append((node, nodes[hit]))
    return pd.DataFrame(links, columns=["a", "b"], dtype="int64")
