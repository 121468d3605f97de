"""Toxicity scores from weak supervision.

Many simple voters each look for one word beginning. They are mined from
labelled examples, then treated as noisy: a generative label model estimates
how often each voter fires on toxic and on clean texts, discounts voters that
fire together, and gives every example a probability of being toxic. The given
label is one more voter with errors of its own. A linear classifier learns
from these probabilities and scores whole texts.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Labelled texts that the fit reads at most, chosen by a hash of the id.
TRAINING_TEXTS = 12_000
MAX_VOTERS = 300
SHORTEST, LONGEST = 4, 8

_WORDS = re.compile(r"[^\W\d_]{%d,}" % SHORTEST)


@dataclass(frozen=True)
class ToxicityModel:
    """``voters`` are word beginnings, ``weights`` of their counts and then of
    the three summary features and the constant."""

    voters: dict[str, int]
    weights: np.ndarray


def beginnings(word: str) -> list[str]:
    return [word[:n] for n in range(SHORTEST, min(len(word), LONGEST) + 1)]


def _count_beginnings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per task: in how many toxic and clean texts each beginning occurs."""
    seen: tuple[Counter, Counter] = Counter(), Counter()
    for batch in batches:
        for text, toxic in zip(batch["text"].to_pylist(), batch["toxic"].to_pylist(), strict=True):
            seen[toxic].update({b for w in set(_WORDS.findall(text.lower())) for b in beginnings(w)})
    # A toxic beginning occurs in a toxic text; the others need no row.
    names = list(seen[1])
    yield pa.RecordBatch.from_arrays(
        [pa.array(names, pa.string()), pa.array([seen[1][n] for n in names], pa.int64()),
         pa.array([0] * len(names), pa.int64())], ["voter", "toxic", "clean"])
    names = [n for n, k in seen[0].items()]
    yield pa.RecordBatch.from_arrays(
        [pa.array(names, pa.string()), pa.array([0] * len(names), pa.int64()),
         pa.array([seen[0][n] for n in names], pa.int64())], ["voter", "toxic", "clean"])


def mine_voters(examples: DataFrame) -> list[str]:
    """Word beginnings that point to toxic texts, the strongest first.

    Of beginnings found in the same number of toxic and clean texts, such as
    the first 5 and 6 letters of one word, the longest stands for all.
    """
    totals = examples.agg(F.sum("toxic").alias("t"), F.count("*").alias("n")).first()
    if not totals["t"] or totals["t"] == totals["n"]:
        return []
    counts = (examples.select("text", "toxic").mapInArrow(_count_beginnings, "voter string, toxic long, clean long")
              .groupBy("voter").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")))
    # The lower end of the excess of toxic texts, in standard errors.
    base = totals["t"] / totals["n"]
    expected = (F.col("toxic") + F.col("clean")) * base
    strength = (F.col("toxic") - expected) / F.sqrt(expected + 1)
    best = (counts.where((F.col("toxic") >= 3) & (F.col("toxic") >= 4 * base * (F.col("toxic") + F.col("clean"))))
            .withColumn("strength", strength).orderBy(F.desc("strength"), F.desc(F.length("voter")), "voter")
            .limit(4 * MAX_VOTERS).collect())
    kept: list[tuple[str, int, int]] = []
    for row in best:
        name = row["voter"]
        twin = any((name.startswith(k) or k.startswith(name)) and (t, c) == (row["toxic"], row["clean"])
                   for k, t, c in kept)
        if not twin and len(kept) < MAX_VOTERS:
            kept.append((name, row["toxic"], row["clean"]))
    return [name for name, _, _ in kept]


def votes(text: str, voters: dict[str, int], heads: frozenset[str]) -> tuple[np.ndarray, int]:
    """How often each voter's beginning occurs, and the number of words that
    any of them recognises."""
    counts = np.zeros(len(voters), np.float32)
    total = 0
    for word in _WORDS.findall(text.lower()):
        if word[:SHORTEST] in heads:
            found = [voters[b] for b in beginnings(word) if b in voters]
            counts[found] += 1
            total += bool(found)
    return counts, total


def _heads(voters: dict[str, int]) -> frozenset[str]:
    return frozenset(v[:SHORTEST] for v in voters)


def label_posteriors(fired: np.ndarray, labels: np.ndarray, rounds: int = 20) -> np.ndarray:
    """Probability that each example is toxic under the generative model.

    ``fired`` has a column per voter. Every voter fires with one rate on toxic
    and another on clean texts; both are estimated with the unknown labels by
    expectation maximisation. A voter correlated with ``k`` others within a
    class adds one part in ``k + 1`` of its evidence, so that near copies of
    one signal count about once.
    """
    all_votes = np.column_stack([fired, labels]).astype(np.float64)
    chance = np.where(labels == 1, 0.95, 0.05)
    share = np.ones(all_votes.shape[1])
    for step in range(rounds):
        rates = []
        for weight in (chance, 1 - chance):
            rates.append((weight @ all_votes + 0.1) / (weight.sum() + 1))
        if step == 0:
            left = all_votes - np.outer(chance, rates[0]) - np.outer(1 - chance, rates[1])
            scale = np.sqrt((left ** 2).sum(axis=0)) + 1e-9
            alike = np.abs((left / scale).T @ (left / scale)) > 0.5
            share = 1 / np.maximum(alike.sum(axis=0), 1)
        on = np.log(rates[0] / rates[1]) * share
        off = np.log((1 - rates[0]) / (1 - rates[1])) * share
        odds = all_votes @ on + (1 - all_votes) @ off + np.log(chance.mean() / (1 - chance.mean()))
        chance = np.clip(1 / (1 + np.exp(-np.clip(odds, -30, 30))), 1e-4, 1 - 1e-4)
    return chance


def features(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """Damped counts, then: any recognised word, two or more, how many."""
    return np.column_stack([np.log1p(counts), totals > 0, totals > 1, np.log1p(totals), np.ones(len(totals))])


def _train(inputs: np.ndarray, target: np.ndarray, ridge: float = 1.0) -> np.ndarray:
    """Logistic regression by Newton steps."""
    weights = np.zeros(inputs.shape[1])
    penalty = np.full(inputs.shape[1], ridge)
    penalty[-1] = 1e-3
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(inputs @ weights, -30, 30)))
        slope = inputs.T @ (p - target) + penalty * weights
        bend = (inputs * (p * (1 - p))[:, None]).T @ inputs + np.diag(penalty)
        weights -= np.linalg.solve(bend, slope)
    return weights


def fit(examples: DataFrame) -> ToxicityModel:
    """Learn from ``doc_id``, ``text`` and ``toxic`` (0 or 1) of ``examples``.

    Rows without text or label are ignored. With no examples of one of the two
    classes, every text gets the same score: the share of toxic examples.
    """
    usable = examples.where(F.col("text").isNotNull() & F.col("toxic").isin(0, 1)).select(
        "doc_id", "text", F.col("toxic").cast("int").alias("toxic"))
    count = usable.count()
    share = min(1.0, TRAINING_TEXTS / max(count, 1))
    sample = usable.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    voters = {name: i for i, name in enumerate(mine_voters(sample))}
    heads = _heads(voters)

    def vote(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [votes(text, voters, heads) for text in batch["text"]]
            yield pd.DataFrame({"toxic": batch["toxic"], "total": [t for _, t in found],
                                "at": [np.flatnonzero(c).tolist() for c, _ in found],
                                "n": [c[c > 0].tolist() for c, _ in found]})

    rows = sample.mapInPandas(vote, "toxic int, total int, at array<int>, n array<float>").collect()
    labels = np.array([r["toxic"] for r in rows], np.float64)
    if not voters:
        mean = min(max(labels.mean() if len(labels) else 0.0, 1e-3), 1 - 1e-3)
        return ToxicityModel({}, np.array([0, 0, 0, np.log(mean / (1 - mean))]))
    counts = np.zeros((len(rows), len(voters)))
    for i, row in enumerate(rows):
        counts[i, row["at"]] = row["n"]
    target = label_posteriors(counts > 0, labels)
    return ToxicityModel(voters, _train(features(counts, np.array([r["total"] for r in rows])), target))


def score(docs: DataFrame, model: ToxicityModel, column: str = "toxicity") -> DataFrame:
    """``docs`` with ``column``, the probability of being toxic (0 to 1). Whole
    texts are read; a NULL text scores like an empty one."""
    shared = docs.sparkSession.sparkContext.broadcast(model)  # at most MAX_VOTERS words and weights

    @F.pandas_udf("double")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        fitted = shared.value
        heads = _heads(fitted.voters)
        for texts in batches:
            found = [votes(text or "", fitted.voters, heads) for text in texts]
            inputs = features(np.array([c for c, _ in found]).reshape(len(found), -1), np.array([t for _, t in found]))
            yield pd.Series(1 / (1 + np.exp(-np.clip(inputs @ fitted.weights, -30, 30))))

    return docs.withColumn(column, run(F.col("text")))
