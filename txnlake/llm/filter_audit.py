"""What several document filters remove, alone and one after another in every order.

Each filter is a condition on which a document fails.  All failures of a document
make one combination of bits, and the few combinations of a corpus tell what any
order of its filters would do, without running them again.
"""

from __future__ import annotations

from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txnlake.session import stored

#: Under 100 words; words that repeat; many capitals; symbols of code and tables; a copy of another text.
FILTERS = "ABCDE"
SHORT, REPETITIVE, SHOUTING, SYMBOLS, COPY = (1 << i for i in range(len(FILTERS)))
MIN_WORDS = 100
MIN_DISTINCT_PERCENT = 80
MAX_CAPITALS_PERCENT = 10

#: Documents with one text that a task compares with the first of them.
COPIES_PER_TASK = 1_000

CAPITAL_BYTES = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
SYMBOL_BYTES = b"#$%&*|"
LATER_BYTES = bytes(range(0x80, 0xC0))  # of a character, all but the first


def failures(text: bytes) -> int:
    """The bits of the filters that a UTF-8 text fails by itself."""
    words = text.split()
    failed = SHORT * (len(words) < MIN_WORDS)
    failed |= REPETITIVE * (100 * len(set(words)) < MIN_DISTINCT_PERCENT * len(words))
    capitals = len(text) - len(text.translate(None, CAPITAL_BYTES))
    failed |= SHOUTING * (100 * capitals > MAX_CAPITALS_PERCENT * len(text.translate(None, LATER_BYTES)))
    return failed | SYMBOLS * (len(text.translate(None, SYMBOL_BYTES)) < len(text))


@F.arrow_udf(T.IntegerType())
def failed_alone(texts: pa.Array) -> pa.Array:
    return pa.array([failures(text.as_py() or b"") for text in texts.cast(pa.binary())], pa.int32())


def filter_audit(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """How many of ``docs`` (doc_id, text, lang) each filter removes, for every language, order and step.

    Figures per row: ``kept`` after the step and ``removed`` in it; of the
    filter's failures, ``redundant`` ones that an earlier step removed, and
    ``unique_fails`` that no other filter finds; ``good_lost`` and
    ``toxic_lost`` of the removed, by ``labels`` (doc_id, quality, toxic);
    ``shapley``, what the filter removes in all orders together.

    A null text is an empty one and a null lang an empty string.  Repeated rows
    count each.  A row without a doc_id is never a copy, nor does it make others
    copies, and has no label; a document labelled twice has what either label
    says.  Without documents there are no rows.
    """
    docs = docs.select(
        F.col("doc_id").cast("long"),
        F.coalesce("lang", F.lit("")).alias("part"),
        F.coalesce("text", F.lit("")).alias("text"),
    ).withColumn("text_key", F.xxhash64("text"))
    own = ["doc_id", "part", "text_key"]
    alone = stored(docs.select(*own, failed_alone("text").alias("failed")), "failed-filters")
    copies = _later_copies(docs, alone).select(*own, F.lit(COPY).alias("failed"), F.lit(0).alias("n"))
    failed = (
        alone.withColumn("n", F.lit(1)).unionByName(copies)
        .groupBy(*own).agg(F.bit_or("failed").alias("failed"), F.sum("n").alias("n"))
    )
    labelled = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic")
    )
    combinations = (
        failed.join(labelled, "doc_id", "left").groupBy("part", "failed")
        .agg(F.sum("n").alias("n"), *(F.sum(F.expr(f"if({c} = 1, n, 0)")).alias(c) for c in ("good", "toxic")))
    )
    return order_report(combinations, FILTERS)


def _later_copies(docs: DataFrame, keyed: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text a smaller doc_id has too.

    Only texts whose hash occurs again are compared.  Each text's smallest
    doc_id is found first, so that a row meets one partner however many copies
    there are, and the rows of a frequent text are dealt over several tasks.
    """
    repeated = keyed.where("doc_id is not null").groupBy("text_key").agg(F.count("*").alias("n")).where("n > 1")
    tasks = stored(repeated.select("text_key", F.ceil(F.col("n") / COPIES_PER_TASK).alias("tasks")), "repeated-texts")
    rows = docs.join(tasks, "text_key").where("doc_id is not null")
    first = rows.groupBy("text_key", "text", "tasks").agg(F.min("doc_id").alias("first_id")).select(
        F.col("text_key").alias("first_key"), F.col("text").alias("first_text"), "first_id",
        F.explode(F.sequence(F.lit(0).cast("long"), F.col("tasks") - 1)).alias("first_task"),
    )
    dealt = rows.withColumn("task", F.pmod(F.xxhash64("doc_id"), "tasks"))
    same = "text_key = first_key and task = first_task and text = first_text and first_id < doc_id"
    return dealt.join(first, F.expr(same), "left_semi")


def order_report(combinations: DataFrame, filters: str) -> DataFrame:
    """For ``combinations`` (part, failed, n, good, toxic) of failed filters' bits, what each order's steps do.

    What a step does depends on its filter and on which came before it, not
    on their order, so these are summed first and then looked up.
    """
    bit = "shiftleft(1, filter)"
    here, earlier = f"failed & {bit} <> 0", "failed & before <> 0"
    met = (
        combinations.withColumn("filter", F.explode(F.sequence(F.lit(0), F.lit(len(filters) - 1))))
        .withColumn("before", F.explode(F.sequence(F.lit(0), F.lit((1 << len(filters)) - 1))))
        .where(f"before & {bit} = 0")
        .groupBy("part", "filter", "before")
        .agg(
            *(
                F.sum(F.expr(f"if({condition}, {what}, 0)")).alias(name)
                for name, condition, what in [
                    ("kept", f"failed & (before | {bit}) = 0", "n"),
                    ("removed", f"{here} and not {earlier}", "n"),
                    ("redundant", f"{here} and {earlier}", "n"),
                    ("unique_fails", f"failed = {bit}", "n"),
                    ("good_lost", f"{here} and not {earlier}", "good"),
                    ("toxic_lost", f"{here} and not {earlier}", "toxic"),
                ]
            )
        )
    )
    steps = [
        ("".join(filters[i] for i in order), step + 1, order[step], int(np.sum([1 << i for i in order[:step]])))
        for order in permutations(range(len(filters)))
        for step in range(len(filters))
    ]
    steps = combinations.sparkSession.createDataFrame(steps, "filter_order string, step int, filter int, before int")
    report = met.join(F.broadcast(steps), ["filter", "before"])  # as many rows as orders have steps
    shapley = report.groupBy("part", "filter").agg(F.sum("removed").alias("shapley"))
    figures = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost"]
    return report.join(shapley, ["part", "filter"]).select("part", "filter_order", "step", *figures, "shapley")
