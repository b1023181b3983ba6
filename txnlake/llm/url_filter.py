"""Judging URLs: rules for hosts and paths, and a character model for those that no rule fits.

The model compares two smoothed variable-order Markov models, of URLs that
rules accept and of URLs that they reject, by the difference of their
log-likelihoods a character.  A URL is blocked when the difference is below a
threshold set on rule-judged URLs that neither model was trained on.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Characters that a model looks back on, at most.
ORDER = 5
#: URLs of each verdict that the models are fitted to, at most; one in HELD_OUT sets the threshold instead.
SAMPLE = 10_000
HELD_OUT = 5

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both are empty without a "://"."""
    rest = F.when(F.instr(url, "://") > 0, F.substring(url, F.instr(url, "://") + 3, F.length(url)))
    host = F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), UPPER, LOWER)
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1), F.lit(""))


def ruling(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The longest of ``rules`` (verdict, host/path) that fits, as a struct; null if none does."""
    fitting = F.lit(None).cast("struct<rule string, verdict string>")
    for verdict, rule in sorted(rules, key=lambda each: len(each[1])):
        of_host, slash, of_path = rule.partition("/")
        fits = ((host == of_host) | host.endswith("." + of_host)) & path.startswith(slash + of_path)
        fitting = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(fitting)
    return fitting


class MarkovModel:
    """Character probabilities after up to ORDER characters, shorter contexts backing up longer ones."""

    def __init__(self, texts: Sequence[str]):
        self.counts: dict[str, dict[str, int]] = defaultdict(lambda: defaultdict(int))
        for text in texts:
            text = "^" + text + "$"
            for at in range(1, len(text)):
                for order in range(min(ORDER, at) + 1):
                    self.counts[text[at - order : at]][text[at]] += 1
        self.counts = {context: dict(after) for context, after in self.counts.items()}
        self.totals = {context: sum(after.values()) for context, after in self.counts.items()}

    def probability(self, context: str, char: str) -> float:
        """Each order is weighted by how often its context came with new characters (Witten-Bell)."""
        found = 1 / 0x110000
        for order in range(len(context) + 1):
            after = self.counts.get(context[len(context) - order :])
            if after is None:
                break
            total = self.totals[context[len(context) - order :]]
            found = (after.get(char, 0) + len(after) * found) / (total + len(after))
        return found


class UrlModel:
    """Both Markov models and the threshold between them."""

    def __init__(self, accepted: Sequence[str], rejected: Sequence[str]):
        train, test = ([[url for i, url in enumerate(urls) if (i % HELD_OUT == 0) == held] for urls in (accepted, rejected)] for held in (False, True))
        self.models = [MarkovModel(urls) for urls in train]
        self.steps: dict[tuple[str, str], float] = {}
        self.threshold = self._calibrated(*([self.score(url) for url in urls] for urls in test))

    def score(self, url: str) -> float:
        """How much likelier an accepted URL is than a rejected one, in nats a character."""
        text, total = "^" + url + "$", 0.0
        if len(self.steps) > 500_000:
            self.steps = {}
        for at in range(1, len(text)):
            step = text[max(0, at - ORDER) : at], text[at]
            if step not in self.steps:
                accepted, rejected = (model.probability(*step) for model in self.models)
                self.steps[step] = math.log(accepted / rejected)
            total += self.steps[step]
        return total / (len(text) - 1)

    @staticmethod
    def _calibrated(accepted: list[float], rejected: list[float]) -> float:
        """The threshold with the best mean of both classes' accuracies; without both classes nothing is blocked."""
        if not accepted or not rejected:
            return -math.inf
        scores = sorted([(score, 1 / len(accepted)) for score in accepted] + [(score, -1 / len(rejected)) for score in rejected])
        best, threshold, gain = 0.0, scores[0][0], 0.0
        for (score, weight), (following, _) in zip(scores, scores[1:]):
            gain -= weight
            if gain > best and following > score:
                best, threshold = gain, (score + following) / 2
        return threshold


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]], sample: int = SAMPLE) -> DataFrame:
    """Host, path, rule and verdict ("allow" or "block") for each row of ``pages`` (page_id, url).

    ``rules`` are pairs of a verdict and "host/path"; a rule fits its host,
    all subdomains and every path that begins with its own, and the longest
    one decides.  The model reads whole URLs and decides on the rest, null
    and empty ones included; it is fitted to up to ``sample`` URLs of each verdict, those of
    the smallest hash.  ``score`` is its log-likelihood difference.
    """
    host, path = host_and_path(F.col("url"))
    judged = pages.select("page_id", "url", host.alias("host"), path.alias("path"))
    judged = judged.withColumn("ruling", ruling(F.col("host"), F.col("path"), rules))

    def examples(verdict: str) -> list[str]:
        own = judged.where(F.col("ruling.verdict") == verdict).select(F.col("url").alias("text")).distinct()
        return [row.text for row in own.orderBy(F.xxhash64("text"), "text").limit(sample).collect()]

    model = pages.sparkSession.sparkContext.broadcast(UrlModel(examples("allow"), examples("block")))

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array([model.value.score(text.as_py()) for text in texts])

    scored = judged.withColumn("score", score(F.coalesce("url", F.lit(""))))
    by_model = F.when(F.col("score") < F.lit(model.value.threshold), "block").otherwise("allow")
    return scored.select(
        "page_id", "host", "path", F.col("ruling.rule").alias("rule"), F.coalesce("ruling.verdict", by_model).alias("verdict"), "score"
    )
