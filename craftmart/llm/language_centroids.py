"""Language identification by the nearest centroid.

A text becomes a vector of byte trigram counts, hashed into a fixed number of
dimensions, damped, weighted by inverse document frequency and scaled to
length one. Each language has several centroids, found by clustering its
training texts, so that one language may hold several kinds of text. A text
gets the language of the centroid with the largest cosine. One that is far
from every centroid, compared with training texts of that language, is marked
as rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DIMENSIONS = 1 << 13
UNKNOWN = "und"
# Training texts per language at most, and bytes of each that are learned from.
# Prediction always reads whole texts.
TRAINING_TEXTS = 3000
TRAINING_BYTES = 4000

_LOWER = np.arange(256, dtype=np.uint32)
_LOWER[65:91] += 32
# Digits and ASCII punctuation say little about a language: all count as a blank.
_LOWER[[b for b in range(128) if not chr(b).isalpha()]] = 32


@dataclass(frozen=True)
class LanguageModel:
    """``centroids`` has a row per cluster, ``languages`` its language, and
    ``least`` the cosine under which a text is rejected."""

    idf: np.ndarray
    centroids: np.ndarray
    languages: np.ndarray
    least: np.ndarray


def trigram_counts(text: str) -> np.ndarray:
    """Counts of hashed trigrams; runs of blanks count as one."""
    codes = _LOWER[np.frombuffer(f" {text} ".encode(errors="replace"), np.uint8)]
    codes = codes[np.append(True, (codes[1:] != 32) | (codes[:-1] != 32))]
    if len(codes) < 3:
        return np.zeros(DIMENSIONS, np.float32)
    grams = (codes[:-2] * np.uint32(65599) + codes[1:-1]) * np.uint32(65599) + codes[2:]
    grams = (grams * np.uint32(2654435769)) >> np.uint32(19)
    return np.bincount(grams, minlength=DIMENSIONS).astype(np.float32)


def _vectors(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    out = np.log1p(counts) * idf
    return out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-9)


def _clusters(rows: np.ndarray, count: int, seed: int) -> np.ndarray:
    """Spherical k-means; empty clusters are left out."""
    start = np.random.default_rng(seed).choice(len(rows), min(count, len(rows)), replace=False)
    centres = rows[start]
    for _ in range(12):
        nearest = (rows @ centres.T).argmax(axis=1)
        centres = np.stack([rows[nearest == k].sum(axis=0) for k in np.unique(nearest)])
        centres /= np.maximum(np.linalg.norm(centres, axis=1, keepdims=True), 1e-9)
    return centres


def fit(examples: DataFrame, clusters: int = 4, seed: int = 7) -> LanguageModel:
    """Learn from ``text`` and ``lang`` of ``examples``.

    Rows without a language or without letters are ignored. At most
    ``TRAINING_TEXTS`` texts of each language are used, chosen by a hash of the
    text, so the fit does not depend on how rows are laid out.
    """
    usable = examples.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    # A short rank filter: each task forwards its own smallest hashes only.
    spread = Window.partitionBy("lang", "part").orderBy("order")
    kept = (usable.select("lang", F.xxhash64("text").alias("order"), F.substring("text", 1, TRAINING_BYTES).alias("text"))
            .withColumn("part", F.pmod("order", F.lit(64)))
            .withColumn("rank", F.row_number().over(spread))
            .where(F.col("rank") <= TRAINING_TEXTS // 64)
            .select("lang", "text"))
    rows = sorted((r["lang"], r["text"]) for r in kept.toLocalIterator())
    if not rows:
        empty = np.zeros((0, DIMENSIONS), np.float32)
        return LanguageModel(np.ones(DIMENSIONS, np.float32), empty, np.array([], object), np.zeros(0))
    # One language's vectors are held at a time; counting twice is cheaper than
    # keeping the counts of all.
    found_in = np.zeros(DIMENSIONS)
    for _, text in rows:
        found_in += trigram_counts(text) > 0
    idf = np.log((1 + len(rows)) / (1 + found_in)).astype(np.float32) + 1
    centroids, languages, least = [], [], []
    for name, group in groupby(rows, key=itemgetter(0)):
        own = _vectors(np.stack([trigram_counts(text) for _, text in group]), idf)
        centres = _clusters(own, clusters, seed)
        centroids.append(centres)
        languages += [name] * len(centres)
        least += [np.quantile((own @ centres.T).max(axis=1), 0.005) / 2] * len(centres)
    return LanguageModel(idf, np.concatenate(centroids), np.array(languages, object), np.array(least))


def predict(texts: pd.Series, model: LanguageModel) -> pd.DataFrame:
    """``lang``, ``score`` (cosine from 0 to 1) and ``rejected`` of each text."""
    out = []
    for text in texts:
        if text is None or not len(model.languages) or not any(map(str.isalpha, text)):
            out.append((UNKNOWN, 0.0, True))
            continue
        near = model.centroids @ _vectors(trigram_counts(text)[None], model.idf)[0]
        best = int(near.argmax())
        score = min(1.0, max(0.0, float(near[best])))
        out.append((model.languages[best], score, score < model.least[best]))
    return pd.DataFrame(out, columns=["lang", "score", "rejected"])


def identify(docs: DataFrame, model: LanguageModel, column: str = "language") -> DataFrame:
    """``docs`` with a struct ``column`` of ``lang``, ``score``, ``rejected``.

    Whole texts are read. NULL texts and texts without letters get ``und``;
    so does every text if the model saw no examples. A rejected text keeps its
    nearest language, for the caller to use or not.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # a few hundred kilobytes per language

    @F.pandas_udf("struct<lang:string,score:double,rejected:boolean>")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield predict(texts, shared.value)

    return docs.withColumn(column, run(F.col("text")))
