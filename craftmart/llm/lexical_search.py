"""Ranked lexical search with a limited number of accumulators.

Documents are scored term at a time, a query's rarest term first. Every document
that holds a term gets an accumulator, until the terms that are left could not
lift a new document to the score that the k-th best has already. From then on no
accumulator is added; those that can still reach that score are brought up to date
exactly. Each task does this for its own share of the documents, carries the k-th
best score on from one part to the next, and hands over the best k per query.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from craftmart.llm.texts import text_chunks
from craftmart.session import materialize

# Bytes of query text whose terms are looked for in one pass over the documents;
# more queries take more passes. It bounds what the driver and each task hold.
PASS_BYTES = 8 << 20
# Postings that a task scores at a time.
POSTINGS = 1 << 21
# Longer texts are cut into terms piece by piece.
PIECE_BYTES = 1 << 20

# In UTF-8 every byte of a non-ASCII character is 0x80 or more.
_TERM = re.compile(rb"[0-9a-z\x80-\xFF]+")
_BETWEEN = re.compile(rb"[^0-9A-Za-z\x80-\xFF]")


def _terms(text: bytes) -> Iterator[list[bytes]]:
    """The terms of a text: runs of digits, letters and non-ASCII characters,
    A-Z lower-cased."""
    at = 0
    while at < len(text):
        end = _BETWEEN.search(text, at + PIECE_BYTES)
        stop = end.start() if end else len(text)
        yield _TERM.findall(text[at:stop].lower())
        at = stop


def _query_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_chunks(batches, "text"):
        found = [sorted({t for part in _terms(text or b"") for t in part})
                 for text in batch["text"].cast(pa.binary()).to_pylist()]
        at = np.repeat(np.arange(batch.num_rows), [len(f) for f in found])
        yield pa.RecordBatch.from_arrays([batch["number"].take(pa.array(at)),
                                          pa.array([t for f in found for t in f], pa.binary())], ["number", "term"])


def _postings(vocabulary: dict[bytes, int]):
    """Per document: how many terms it has, and those of the vocabulary with
    their numbers of occurrences."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_chunks(batches, "text"):
            sizes, ends, terms, counts = [], [0], [], []
            for text in batch["text"].cast(pa.binary()).to_pylist():
                size, found = 0, Counter()
                for part in _terms(text or b""):
                    size += len(part)
                    found.update(map(vocabulary.get, part))
                found.pop(None, None)
                sizes.append(size)
                terms += found
                counts += found.values()
                ends.append(len(terms))
            ends = pa.array(ends, pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(sizes, pa.int64()), pa.ListArray.from_arrays(ends, pa.array(terms, pa.int32())),
                 pa.ListArray.from_arrays(ends, pa.array(counts, pa.int64()))], ["doc_id", "size", "terms", "counts"])

    return run


@dataclass
class Query:
    """A query's terms, rarest first: their numbers, their weights, and the most
    that each of them and all after it can add to a score."""

    number: int
    terms: list[int]
    weights: list[int]
    bounds: list[int]


def _score(query: Query, starts: np.ndarray, docs: np.ndarray, gains: np.ndarray, size: int,
           k: int, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Documents (by place) and scores, complete for all that are among the best
    ``k`` here and reach ``least``."""
    scores, alive = np.zeros(size, np.int64), None
    for term, weight, bound in zip(query.terms, query.weights, query.bounds, strict=True):
        # No score can exceed what the terms so far may add, so this is checked first.
        if alive is None and bound < max(least, query.bounds[0] - bound):
            reached = max(least, int(np.partition(scores, size - k)[size - k]) if size >= k else 0)
            if bound < reached:
                alive = np.flatnonzero(scores + bound >= reached)
        first, last = starts[term], starts[term + 1]
        if alive is None:
            scores[docs[first:last]] += weight * gains[first:last]
        elif last > first and len(alive):
            at = np.minimum(np.searchsorted(docs[first:last], alive), last - first - 1)
            held = docs[first + at] == alive
            scores[alive[held]] += weight * gains[first + at[held]]
    found = np.flatnonzero(scores >= max(least, 1)) if alive is None else alive[scores[alive] >= max(least, 1)]
    return found, scores[found]


def _best(queries: list[Query], n_terms: int, k: int):
    def parts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
        held, size = [], 0
        for batch in batches:
            held.append(batch)
            size += len(batch["terms"].flatten())
            if size >= POSTINGS:
                yield pa.Table.from_batches(held)
                held, size = [], 0
        if held:
            yield pa.Table.from_batches(held)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = {q.number: (np.zeros(0, np.int64), np.zeros(0, np.int64)) for q in queries}
        for part in parts(batches):
            part = part.combine_chunks()
            ids, lists = part["doc_id"].to_numpy(), part["terms"]
            terms = lists.combine_chunks().flatten().to_numpy()
            gains = part["gains"].combine_chunks().flatten().to_numpy()
            order = np.argsort(terms, kind="stable")
            starts = np.searchsorted(terms[order], np.arange(n_terms + 1))
            sizes = np.diff(lists.combine_chunks().offsets.to_numpy())
            docs = np.repeat(np.arange(len(ids)), sizes)[order]
            gains = gains[order]
            for query in queries:
                old_ids, old_scores = best[query.number]
                least = int(old_scores[-1]) if len(old_scores) == k else 0
                found, scores = _score(query, starts, docs, gains, len(ids), k, least)
                if len(found):
                    new_ids, scores = np.concatenate([old_ids, ids[found]]), np.concatenate([old_scores, scores])
                    top = np.lexsort((new_ids, -scores))[:k]
                    best[query.number] = new_ids[top], scores[top]
        numbers = np.repeat([*best], [len(i) for i, _ in best.values()]).astype(np.int32)
        if len(numbers):
            yield pa.RecordBatch.from_arrays(
                [pa.array(numbers), *(pa.array(np.concatenate([b[i] for b in best.values()])) for i in (0, 1))],
                ["number", "doc_id", "score"])

    return run


def _search_pass(docs: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The best ``k`` documents of each query; ``queries`` fit one pass."""
    spark = docs.sparkSession
    wanted = queries.mapInArrow(_query_terms, "number int, term binary").distinct().collect()
    vocabulary = {term: i for i, term in enumerate(sorted({bytes(r.term) for r in wanted}))}
    index = materialize(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        _postings(vocabulary), "doc_id long, size long, terms array<int>, counts array<long>"), "postings")
    n_docs, length = index.agg(F.count_if(F.col("size") > 0), F.coalesce(F.sum("size"), F.lit(0))).first()

    # What a term adds to a score, but for its weight: more for frequent terms in
    # short documents, in whole numbers.
    damping = F.expr(f"10 + (90 * size * {n_docs}L) div {max(length, 1)}L")
    gained = index.where(F.size("terms") > 0).withColumn("damping", damping).select(
        "doc_id", "terms", F.expr("transform(counts, n -> (1000000000 * n) div (1000 * n + 8 * damping))").alias("gains"))
    known = {r.term: r for r in gained.select(F.explode(F.arrays_zip("terms", "gains")).alias("p"))
             .groupBy(F.col("p.terms").alias("term")).agg(F.count("*").alias("docs"), F.max("p.gains").alias("gain"))
             .collect()}

    plan: dict[int, list] = {}
    for row in wanted:
        if found := known.get(vocabulary[bytes(row.term)]):
            weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * found.docs + 1)))
            plan.setdefault(row.number, []).append((found.docs, found.term, weight, weight * found.gain))
    ready = []
    for number, terms in plan.items():
        _, ids, weights, most = zip(*sorted(terms), strict=True)
        ready.append(Query(number, list(ids), list(weights), np.cumsum(most[::-1])[::-1].tolist()))
    if not ready:
        return spark.createDataFrame([], "number int, doc_id long, score long")
    return gained.select("doc_id", "terms", "gains").mapInArrow(
        _best(ready, len(vocabulary), k), "number int, doc_id long, score long")


def search(docs: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """``item_id``, ``rank`` (from 1), ``doc_id`` and ``score``: the ``k`` documents
    that score highest for each query, fewer if fewer score above 0.

    ``docs`` has ``doc_id`` and ``text``, ``queries`` has ``item_id`` and ``text``;
    other columns are ignored. Each distinct term of a query counts once. Equal
    scores are ranked by ``doc_id``. NULL and empty texts have no terms: such
    documents are never found, such queries find nothing. Queries that share an
    ``item_id``, NULL too, are one query with all their terms; documents that share
    a ``doc_id`` are scored each on its own. Rows without a ``doc_id`` are left out.
    """
    spark = docs.sparkSession
    docs = docs.where(F.col("doc_id").isNotNull())
    ids = materialize(queries.select("item_id").distinct().coalesce(1)
                      .withColumn("number", F.monotonically_increasing_id().cast("int")), "query-numbers")
    numbered = queries.select("item_id", "text").join(ids, queries["item_id"].eqNullSafe(ids["item_id"])) \
        .select("number", "text")
    size = numbered.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = size // PASS_BYTES + 1
    found = spark.createDataFrame([], "number int, doc_id long, score long")
    for i in range(passes):
        found = found.unionAll(_search_pass(docs, numbered.where(F.col("number") % passes == i), k))
    order = Window.partitionBy("number").orderBy(F.desc("score"), "doc_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .join(ids, "number").select("item_id", "rank", "doc_id", "score"))
