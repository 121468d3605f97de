"""Ranked search, near duplicates by MinHash and whitening against brute force."""

from __future__ import annotations

import math
import re
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from craftmart.llm import embedding_whitening, lexical_search, minhash_dedup, queries


def terms(text: str | None) -> list[str]:
    lowered = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowered)


def ranked(texts: dict[int, str | None], items: dict[int, str | None], k: int) -> list[tuple]:
    held = {i: Counter(terms(t)) for i, t in texts.items()}
    n_docs, length = sum(bool(c) for c in held.values()), sum(c.total() for c in held.values())
    frequency = Counter(t for c in held.values() for t in c)
    out = []
    for item, text in items.items():
        scores = {}
        for i, c in held.items():
            m = 10 + 90 * c.total() * n_docs // length
            scores[i] = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * frequency[t] + 1)))
                            * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in set(terms(text)) if c[t])
        best = sorted((-s, i) for i, s in scores.items() if s > 0)[:k]
        out += [(item, rank, i, -s) for rank, (s, i) in enumerate(best, 1)]
    return out


@pytest.fixture
def items(spark, rows):
    texts = [rows[15][1], f"{rows[20][1]} and {rows[40][1]}", "two words", "", None, "nowhere", rows[9][1], "İ ſtraße x X"]
    return spark.createDataFrame([(i, t, "n", 0) for i, t in enumerate(texts)], "item_id long, text string, number string, rank int")


def test_ranked_search(docs, rows, none, items, monkeypatch):
    wanted = ranked({i: t for i, t, *_ in rows}, {r.item_id: r.text for r in items.collect()}, 5)
    assert wanted
    found = lexical_search.search(docs, items.unionAll(items), 5)
    assert sorted(map(tuple, found.collect())) == sorted(wanted)
    assert lexical_search.search(none, items).count() == lexical_search.search(docs, items.limit(0)).count() == 0
    # Queries in several passes, and long texts in pieces.
    monkeypatch.setattr(lexical_search, "PASS_BYTES", 1000)
    monkeypatch.setattr(lexical_search, "PIECE_BYTES", 7)
    assert sorted(map(tuple, lexical_search.search(docs, items, 5).collect())) == sorted(wanted)
    assert [t.decode() for part in lexical_search._terms(rows[9][1].encode()) for t in part] == terms(rows[9][1])


def test_accumulators_are_limited_without_losing_results():
    """A rare term settles who is best; a frequent one then only touches those."""
    query = lexical_search.Query(0, [0, 1], [100, 1], [1100, 10])
    docs = np.concatenate([np.arange(5), np.arange(1000)])
    gains = np.concatenate([np.full(5, 10), np.arange(1000) % 10])
    found, scores = lexical_search._score(query, np.array([0, 5, 1005]), docs, gains, 1000, 3, 0)
    assert found.tolist() == [0, 1, 2, 3, 4] and scores.tolist() == [1000, 1001, 1002, 1003, 1004]


def components(rows: list[tuple], width: int, least: Fraction) -> tuple[dict, dict]:
    sets = {}
    for i, text, *_ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(words[k:k + width]) for k in range(len(words) - width + 1)} or ({tuple(words)} if words else set())
    group = {i: i for i in sets}
    for a in sets:
        for b in range(a):
            if len(sets[a] & sets[b]) >= least * len(sets[a] | sets[b]) > 0 and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {k: low if g == high else g for k, g in group.items()}
    return group, {i: len(s) for i, s in sets.items()}


def test_near_duplicates(docs, rows, none):
    group, sizes = components(rows, 5, Fraction(4, 5))
    got = {r.doc_id: r for r in minhash_dedup.near_duplicates(docs).collect()}
    assert {i: r.component_id for i, r in got.items()} == group
    assert {i: r.n_shingles for i, r in got.items()} == sizes
    assert minhash_dedup.near_duplicates(none).count() == 0
    with pytest.raises(ValueError):
        minhash_dedup.near_duplicates(docs, least=Fraction(1, 2))


def test_a_cloud_of_copies_is_joined_where_it_is_linked(spark):
    """Copies of one text with one to ten of its hundred words changed or left
    out: some are linked with the text, some only with each other, some not at all."""
    rng = np.random.default_rng(7)
    base, texts = [f"w{k}" for k in range(100)], []
    for i in range(150):
        words = list(base)
        for at in sorted(rng.choice(100, 1 + i % 10, replace=False), reverse=True):
            words[at:at + 1] = [f"new{rng.integers(3)}"] if i % 3 else []
        texts.append((i, " ".join(words)))
    group, _ = components(texts, 4, Fraction(4, 5))
    assert 1 < len(set(group.values())) < 150
    got = minhash_dedup.near_duplicates(spark.createDataFrame(texts, "doc_id long, text string"), width=4)
    assert {r.doc_id: r.component_id for r in got.collect()} == group


def test_similar_sets_pass_every_batch(spark):
    """Sets just similar enough are given up far more rarely than once in 300, and
    quite different ones always."""
    rng, sides = np.random.default_rng(3), {0.8: [], 0.3: []}
    for likeness, pairs in sides.items():
        for size in rng.integers(20, 400, 300):
            shared = math.ceil(likeness * 2 * size / (1 + likeness))
            grams = rng.integers(0, 2**63, 2 * size - shared).astype(np.uint64)
            bits = (minhash_dedup._minima([grams[:size], grams[size - shared:]], 1024) & np.uint64(1)).astype(np.uint8)
            pairs.append([r.tolist() for r in np.packbits(bits, axis=1).view(np.int64)])
    for likeness, pairs in sides.items():
        passed = spark.createDataFrame(pairs, "x array<long>, y array<long>").select(
            F.count_if(minhash_dedup.may_be_linked(F.col("x"), F.col("y"), 0.8))).first()[0]
        assert passed == (300 if likeness == 0.8 else 0)


def test_whitening(spark):
    rng = np.random.default_rng(2)
    vectors = (rng.standard_normal((400, 20)) * np.linspace(1, 3, 20)).round(3).tolist()
    odd = [None, [], [1.0] * 19 + [None], [float("nan")] * 20, [float("inf")] + [0.0] * 19, [1.0, 2.0]]
    given = [(i, v, 1) for i, v in enumerate([*vectors, *vectors[:50], *odd])]
    frame = spark.createDataFrame(given, "vec_id long, embedding array<double>, component int").repartition(3)
    got = embedding_whitening.whiten(frame, 6).toPandas().sort_values(["vec_id", "component"])
    assert len(got) == 450 * 6

    x = np.floor(64 * np.array(vectors + vectors[:50])).astype(int) + 1_000_000
    fit = np.unique(x, axis=0)
    values, axes = np.linalg.eigh(np.cov((fit - fit.mean(axis=0)).T, bias=True))
    places = (x - fit.mean(axis=0)) @ axes[:, ::-1][:, :6] / np.sqrt(values[::-1][:6])
    assert np.allclose(np.abs(got.whitened.to_numpy().reshape(-1, 6)), np.abs(places), atol=1e-9)
    assert np.allclose(got.explained[:6], values[::-1][:6] / values.sum(), rtol=1e-12)
    assert got.deviation.tolist()[::6] == ((len(fit) * x - fit.sum(axis=0)) ** 2).sum(axis=1).tolist()
    assert set(got.n) == {len(fit)} and got.identity_error.max() < 1e-12
    assert embedding_whitening.whiten(frame.limit(0)).count() == 0
    assert embedding_whitening.whiten(frame.where("vec_id = 3")).count() == 0


@pytest.mark.parametrize("width, repeated", [(40, 0), (200, 0), (60, 20)])
def test_eigenpairs_reach_double_precision(width, repeated):
    """Also with eigenvalues that occur twice, and in a space too wide to be spanned."""
    rng = np.random.default_rng(width)
    values = np.sort(rng.uniform(1, 50, width))[::-1]
    values[1:2 * repeated:2] = values[:2 * repeated:2]
    turn = np.linalg.qr(rng.standard_normal((width, width)))[0]
    matrix = turn * values @ turn.T
    got, axes = embedding_whitening.leading_eigenpairs(lambda v: matrix @ v, width, 10)
    assert np.allclose(got, values[:10], rtol=1e-12)
    assert np.abs(matrix @ axes - axes * got).max() < 1e-11
    assert np.allclose(axes.T @ axes, np.eye(10), atol=1e-13)


def test_stored_tables(spark, sf0001):
    """The ready jobs over whole tables, against the same brute force."""
    docs = {r.doc_id: r.text for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()}
    items = {r.item_id: r.text for r in spark.read.parquet(f"{sf0001}/benchmark.parquet").collect()}
    found = queries.documents_for_benchmark_items(spark, sf0001).collect()
    assert sorted(map(tuple, found)) == sorted(ranked(docs, items, 10))
    group, sizes = components(sorted(docs.items()), 4, Fraction(4, 5))
    got = queries.near_duplicate_documents(spark, sf0001).collect()
    assert {(r.doc_id, r.n_shingles, r.component_id, r.kept) for r in got} == \
        {(i, sizes[i], g, i == g) for i, g in group.items()}
    white = queries.whitened_embeddings(spark, sf0001)
    assert white.count() == 16 * spark.read.parquet(f"{sf0001}/embeddings.parquet").count()
