"""Quality rules judged per source: failures are counted by source, and a source that fails too often is dropped.

A source with few documents says little about itself.  Its failure rates are
drawn towards those of all sources by a beta prior, fitted to the spread of
rates between sources.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnlake.session import stored

BLANKS = " \t\n\x0b\x0c\r"
SYMBOL = "[#*$%&|<>]"
WINDOW = 5

#: Rules that a document can fail, over the columns that ``measured`` adds.
RULES = {
    "short": "n_words < 10",
    "repetitive": "100 * n_repeat_words > 20 * n_words",
    "symbols": "100 * n_symbols > 10 * word_chars",
    "repeated_lines": "100 * n_dup_lines > 30 * n_lines",
}
#: A source is dropped when its drawn-in failure rate for some rule is above this.
MAX_RATE = 0.5

MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines"]


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def measured(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """``docs`` with measures of each whole text; a null text has no words.

    n_words and word_chars count words and their code points; n_symbols
    counts markup characters; n_lines lines with a word, n_dup_lines those
    among them that equal an earlier one; n_repeat_words the words inside
    runs of five words that the text has at least twice.
    """
    text = F.coalesce(text_column, F.lit(""))
    trimmed = F.btrim(text, F.lit(BLANKS))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, "[ \\t-\\r]+"))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(BLANKS)) != "")
    of_words = _let(words, lambda w: F.struct(F.size(w).cast("long").alias("n_words"), _repeated_words(w).alias("n_repeat_words")))
    of_lines = _let(
        lines,
        lambda some: F.struct(
            F.size(some).cast("long").alias("n_lines"), (F.size(some) - F.size(F.array_distinct(some))).cast("long").alias("n_dup_lines")
        ),
    )
    with_parts = docs.withColumns({"_words": of_words, "_lines": of_lines})
    return with_parts.withColumns(
        {
            "n_words": F.col("_words.n_words"),
            "word_chars": (F.length(text) - F.regexp_count(text, F.lit("[ \\t-\\r]"))).cast("long"),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOL)).cast("long"),
            "n_dup_lines": F.col("_lines.n_dup_lines"),
            "n_repeat_words": F.col("_words.n_repeat_words"),
            "n_lines": F.col("_lines.n_lines"),
        }
    ).drop("_words", "_lines")


def _repeated_words(words: Column) -> Column:
    """Words covered by runs of WINDOW words that occur more than once."""
    starts = F.when(F.size(words) >= WINDOW, F.sequence(F.lit(0), F.size(words) - WINDOW))
    hashes = F.transform(starts, lambda i: F.xxhash64(*(F.get(words, i + k) for k in range(WINDOW))))

    def covered(sorted_: Column) -> Column:
        def place(run: Column, k: Column) -> Column:
            twin = (F.get(sorted_, k - 1).hash == run.hash) | (F.get(sorted_, k + 1).hash == run.hash)
            return F.when(twin, run.at)

        places = F.sort_array(F.array_compact(F.transform(sorted_, place)))
        return _let(
            places,
            lambda p: F.aggregate(
                F.transform(p, lambda at, k: F.least(F.lit(WINDOW), F.get(p, k + 1) - at)), F.lit(0), lambda total, n: total + n
            ),
        )

    def count(runs: Column) -> Column:
        ordered = F.sort_array(F.transform(runs, lambda run, k: F.struct(run.alias("hash"), k.alias("at"))))
        return F.when(F.size(F.array_distinct(runs)) < F.size(runs), _let(ordered, covered)).otherwise(0)

    return F.coalesce(_let(hashes, count), F.lit(0)).cast("long")


def judged(measures: DataFrame, host: str = "source", max_rate: float = MAX_RATE) -> DataFrame:
    """``measures`` (as ``measured`` gives them, stored) with base_failed and kept.

    base_failed: the document itself is too short or too repetitive.  kept is
    false for those, and for all documents of a source whose failure rate,
    drawn in by the prior, is above ``max_rate`` for some rule.  Documents
    with a null source form one source.
    """
    failures = [F.count_if(F.expr(rule)).alias(name) for name, rule in RULES.items()]
    hosts = stored(measures.groupBy(F.col(host).alias("_host")).agg(F.count("*").alias("n"), *failures), "source-failures")
    n = F.col("n").cast("double")
    squares = [F.sum(F.col(name) * F.col(name) / n).alias(f"{name}_squares") for name in RULES]
    sums = hosts.agg(F.count("*").alias("hosts"), F.sum(n).alias("docs"), F.sum(n * n).alias("n_squares"), *(F.sum(name).alias(name) for name in RULES), *squares).first()

    def rate(name: str) -> Column:
        """The failure rate, drawn to the mean as far as sources differ by no more than chance makes them."""
        docs, others = sums["docs"] or 1.0, sums["hosts"] - 1
        mean = (sums[name] or 0) / docs
        chance, room = mean * (1 - mean), docs - (sums["n_squares"] or 0.0) / docs - others
        spread = (sums[f"{name}_squares"] or 0.0) - docs * mean**2  # of the rates, weighted by documents
        alike = min(max((spread / chance - others) / room, 0.0), 0.999999) if chance > 0 and room > 1e-9 else 0.0
        weight = alike / (1 - alike)  # of a document, against the prior's 1
        return (F.col(name) * weight + mean) / (F.col("n") * weight + 1)

    bad = stored(hosts.where(F.greatest(*map(rate, RULES)) > max_rate).select("_host", F.lit(True).alias("_bad")), "bad-sources")
    joined = measures.join(bad, F.col(host).eqNullSafe(F.col("_host")), "left")
    base = F.expr(f"({RULES['short']}) or ({RULES['repetitive']})")
    return joined.withColumn("base_failed", base).withColumn("kept", ~base & F.col("_bad").isNull()).drop("_host", "_bad")
