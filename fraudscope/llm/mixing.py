"""Document rates that bring the expected tokens of each domain to target weights.

A softmax classifier learns the domains ``good``, ``poor`` and ``toxic`` from the labelled
documents and gives every document a posterior over them, so a document counts towards each
domain in part. Non-negative rates (how often to read a document) then solve a least-squares
problem: the rate-weighted, posterior-weighted token totals should meet the targets. It is solved
by projected gradient steps. Each step needs only the domain totals, one aggregate, and since the
gradient of a document follows from its posterior, rates are recomputed from the short list of
past steps instead of being stored. Targets are the domains' present totals times their weights,
scaled to the present total of all.

The classifier is fitted on at most ``SAMPLE`` labelled documents, chosen by hash. Null texts
have no tokens and rate 1 less their share of each step, like any other. Without any labelled
document all rates are 1. Repeated rows get equal rates.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudscope.llm.text import write_once

DOMAINS = ("good", "poor", "toxic")
#: Target weight of each domain relative to its present share of the tokens.
WEIGHTS = {"good": 1.0, "poor": 0.25, "toxic": 0.0}
#: Labelled documents to learn from, features kept, and how far from chance a feature must be.
SAMPLE, FEATURES, DEVIATIONS = 4000, 2000, 5.0
STEPS = 25


def features(text: bytes | None) -> tuple[int, set[bytes]]:
    """How many words a text has, its words in lower case, and their last two bytes, which show
    junk endings."""
    words = (text or b"").lower().split()
    return len(words), set(words) | {b"\x00" + w[-2:] for w in set(words)}


class Classifier:
    """Softmax regression on which telling features a text has."""

    def __init__(self, texts: list[bytes], domains: list[int], rounds: int = 200, rate: float = 0.3):
        sets, truth = [features(t)[1] for t in texts], np.eye(len(DOMAINS))[domains]
        self.place = self.telling(sets, truth)
        self.weights = np.zeros((len(self.place) + 1, len(DOMAINS)))
        if not texts:
            return
        at = [self.find(s) for s in sets]
        size = np.array([len(a) for a in at])
        column, row = np.concatenate(at), np.repeat(np.arange(len(at)), size)
        square = np.full_like(self.weights, 1e-8)
        for _ in range(rounds):
            error = self.softmax(np.add.reduceat(self.weights[column], np.cumsum(size) - size)) - truth
            grads = np.stack([np.bincount(column, error[row, d], len(self.weights)) for d in range(len(DOMAINS))], 1)
            grads = grads / len(at) + 1e-4 * self.weights
            square += grads ** 2
            self.weights -= rate * grads / np.sqrt(square)

    @staticmethod
    def telling(sets: list[set[bytes]], truth: np.ndarray) -> dict[bytes, int]:
        """The features whose share in some domain is farthest from their share elsewhere."""
        seen = {f: np.zeros(len(DOMAINS)) for f, n in Counter(f for s in sets for f in s).items() if n > 4}
        for s, domain in zip(sets, truth):
            for f in s & seen.keys():
                seen[f] += domain
        if not seen:
            return {}
        n, inside = len(sets), np.array(list(seen.values()))
        size, total = truth.sum(0), inside.sum(1, keepdims=True)
        spread = np.sqrt(np.maximum(total / n * (1 - total / n), 1e-9) * (1 / np.maximum(size, 1) + 1 / np.maximum(n - size, 1)))
        far = np.abs(inside / np.maximum(size, 1) - (total - inside) / np.maximum(n - size, 1)) / spread
        ranked = sorted(zip(-far.max(1), seen))[:FEATURES]
        return {f: i for i, (z, f) in enumerate(ranked) if -z > DEVIATIONS}

    def find(self, found: set) -> np.ndarray:
        """Places of the known features, and of the constant one."""
        return np.array([i for i in map(self.place.get, found) if i is not None] + [len(self.place)])

    @staticmethod
    def softmax(x: np.ndarray) -> np.ndarray:
        odds = np.exp(x - x.max(-1, keepdims=True))
        return odds / odds.sum(-1, keepdims=True)

    def judge(self, text: bytes | None) -> np.ndarray:
        """The number of words, then the posterior of each domain."""
        n, found = features(text)
        at = self.find(found)
        return np.concatenate([[n], self.softmax(self.weights[at].sum(0))])


def learn(docs: DataFrame, labels: DataFrame) -> Classifier:
    """A classifier from the ``labels`` (doc_id, quality, toxic) of ``docs``."""
    domain = F.when(F.col("toxic") == 1, 2).when(F.col("quality") == 0, 1).when(F.col("quality") == 1, 0)
    chosen = labels.select("doc_id", domain.alias("domain")).dropna().dropDuplicates(["doc_id"]).orderBy(
        F.xxhash64("doc_id")).limit(SAMPLE)
    rows = docs.select("doc_id", F.col("text").cast("binary").alias("text")).join(F.broadcast(chosen), "doc_id").limit(SAMPLE).collect()
    rows.sort(key=lambda r: (r.doc_id, r.text or b""))
    return Classifier([bytes(r.text or b"") for r in rows], [r.domain for r in rows])


def posteriors(docs: DataFrame, model: Classifier) -> DataFrame:
    """``docs`` plus ``_mix``: the number of words and the posterior of each domain."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("array<double>")
    def judged(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known = shared.value
        for part in texts:
            yield part.map(known.judge)

    return docs.withColumn("_mix", judged(F.col("text").cast("binary")))


def rate_after(steps: list[np.ndarray]) -> Column:
    """A document's rate once each step has moved it against its gradient, never below 0."""
    rate = F.lit(1.0)
    if not steps:
        return rate
    moves = F.array(*[F.array(*[F.lit(float(x)) for x in s]) for s in steps])
    moved = lambda r, s: r - sum((F.col("_mix")[d + 1] * s[d] for d in range(1, len(DOMAINS))), F.col("_mix")[1] * s[0])
    return F.aggregate(moves, rate, lambda r, s: F.greatest(F.lit(0.0), moved(r, s)))


def solve(judged: DataFrame, weights: dict[str, float]) -> list[np.ndarray]:
    """The steps that lead from rate 1 to the least-squares rates for ``judged`` (``_mix``)."""
    mix, n = F.col("_mix"), len(DOMAINS)
    part = lambda d: mix[d + 1]
    cells = judged.agg(F.sum(mix[0]), *[F.sum(mix[0] * part(i) * part(j)) for i in range(n) for j in range(n)]).first()
    if not cells[0]:
        return []
    gram = np.array(cells[1:], float).reshape(n, n)
    inverse = np.linalg.inv(gram + 0.01 * np.trace(gram) * np.eye(n))
    target = np.array([weights[d] for d in DOMAINS]) * gram.sum(0)
    target *= cells[0] / max(target.sum(), 1e-9)
    steps: list[np.ndarray] = []
    for _ in range(STEPS):
        total = np.array(judged.select(mix, rate_after(steps).alias("r")).agg(
            *[F.sum(F.col("r") * mix[0] * part(d)) for d in range(n)]).first(), float)
        if np.abs(total - target).max() < 1e-4 * cells[0]:
            break
        steps.append(inverse @ (total - target))
    return steps


def mix_sources(docs: DataFrame, labels: DataFrame, weights: dict[str, float] = WEIGHTS) -> DataFrame:
    """The documents to read, with ``rate``, how often; those of rate 0 go."""
    model = learn(docs, labels)
    if not model.place:
        return docs.withColumn("rate", F.lit(1.0))
    steps = solve(write_once(posteriors(docs.select("text"), model).select("_mix")), weights)
    rated = posteriors(docs, model).withColumn("rate", rate_after(steps)).drop("_mix")
    return rated.filter("rate > 0")


def mixing_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's words, domain posteriors, and the rate at which to read it."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    model = learn(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    judged = write_once(posteriors(docs, model).select("doc_id", "_mix"))
    rated = judged.withColumn("_rate", rate_after(solve(judged, WEIGHTS) if model.place else []))
    return rated.select("doc_id", F.col("_mix")[0].cast("long").alias("n_words"),
                        *[F.col("_mix")[i + 1].alias(f"p_{d}") for i, d in enumerate(DOMAINS)], F.col("_rate").alias("rate"))
