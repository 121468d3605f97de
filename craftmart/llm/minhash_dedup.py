"""Near-duplicate documents by MinHash with sequential Bayesian verification.

Every document's set of word n-grams gets a MinHash signature. Documents that agree
in a whole band of it are candidates. Their signatures are then compared batch by
batch: after each one, the posterior probability that the sets are similar enough,
given the agreements so far, decides whether the pair is worth another look. What is
left at the end is counted out on the full sets.

Documents that share a band are not all paired. First each is compared with the one
among them that meets most other documents, which joins up most groups of copies.
Documents still apart are then paired only if they have enough n-grams in common
with any other document at all.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from craftmart.llm.components import connected_components
from craftmart.llm.shingle_join import shingle_sets
from craftmart.llm.texts import mix, text_chunks
from craftmart.session import materialize

# Two sets of which four fifths agree share one of 32 bands of four hashes but for
# a chance of 5 in 100 million.
BANDS, ROWS = 32, 4
# Signatures keep one bit each of 64 hashes in a long. These are the longs that have
# been compared after each batch; documents that many others resemble, but not enough
# to be joined with them, get a longer signature.
BATCHES = (1, 2, 4, 8, 16)
FINE_BATCHES = (4, 32)
# Rows of such documents (about 450 bytes each) that are sent to every task, so that
# a crowded band is dealt out evenly; more are joined by a shuffle.
SENT_ROWS = 100_000
# The chance that a similar pair may be given up at a batch.
MISS = 1e-6

_MULTIPLIERS = mix(np.arange(1, 1 + 64 * FINE_BATCHES[-1], dtype=np.uint64)) | np.uint64(1)


def _minima(sets: list[np.ndarray], count: int) -> np.ndarray:
    """``count`` MinHash values of each set; none may be empty."""
    grams = np.concatenate(sets)
    starts = np.cumsum([0, *map(len, sets[:-1])])
    out = np.empty((len(sets), count), np.uint64)
    for k in range(count):
        out[:, k] = np.minimum.reduceat(grams * _MULTIPLIERS[k], starts)
    return mix(out)


def _sets(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    for batch in text_chunks(batches, "text"):
        yield batch, shingle_sets([t or b"" for t in batch["text"].cast(pa.binary()).to_pylist()], width)


def _lists(rows: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(np.arange(0, rows.size + 1, rows.shape[1], dtype=np.int32),
                                    pa.array(rows.ravel().view(np.int64)))


def _bands(values: np.ndarray) -> np.ndarray:
    """A hash of each band of the signatures and its number."""
    values = values[:, :BANDS * ROWS].reshape(-1, BANDS, ROWS)
    key = np.arange(BANDS, dtype=np.uint64)[None, :].repeat(len(values), axis=0)
    for row in range(ROWS):
        key = mix(key + values[:, :, row])
    return key


def _banded(width: int):
    """Size, a digest and the hashed bands of each document's set."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, sets in _sets(batches, width):
            full = [i for i, s in enumerate(sets) if len(s)]
            bands = np.zeros((len(sets), BANDS), np.uint64)
            if full:
                bands[full] = _bands(_minima([sets[i] for i in full], BANDS * ROWS))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array([len(s) for s in sets], pa.int64()),
                 pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets]), _lists(bands)],
                ["doc_id", "n_shingles", "set_id", "bands"])

    return run


def _sketches(width: int, longs: int):
    """Size, bands and ``longs`` longs of signature per document."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, sets in _sets(batches, width):
            values = _minima(sets, 64 * longs)
            bits = np.packbits((values & np.uint64(1)).astype(np.uint8), axis=1)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array([len(s) for s in sets], pa.int64()),
                 pa.FixedSizeListArray.from_arrays(pa.array(_bands(values).astype(np.uint32).view(np.int32).ravel()), BANDS)
                 .cast(pa.list_(pa.int32())),
                 _lists(bits.view(np.uint64))], ["node", "size", "bands", "sketch"])

    return run


def _shingles(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, sets in _sets(batches, width):
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].take(pa.array(np.repeat(np.arange(len(sets)), [len(s) for s in sets]))),
                 pa.array(np.concatenate(sets).view(np.int64))], ["node", "shingle"])

    return run


def _linked(width: int, least: Fraction):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                sides = [shingle_sets(part[c].cast(pa.binary()).to_pylist(), width) for c in ("a_text", "b_text")]
                shared = [len(np.intersect1d(x, y, assume_unique=True)) for x, y in zip(*sides, strict=True)]
                keep = [n * least.denominator >= least.numerator * (len(x) + len(y) - n)
                        for n, x, y in zip(shared, *sides, strict=True)]
                yield pa.RecordBatch.from_arrays([part["a"], part["b"]], ["a", "b"]).filter(pa.array(keep))

    return run


def least_agreements(seen: int, least: float) -> int:
    """Of ``seen`` compared bits, the agreements below which the probability that two
    sets are ``least`` alike is under ``MISS``; all likenesses are held equally
    probable before. Of two sets, a share j alike, (1 + j) / 2 of the bits agree."""
    share = (np.linspace(0, 1, 4001)[1:-1] + 1) / 2
    agreed = np.arange(seen + 1)[:, None]
    chance = agreed * np.log(share) + (seen - agreed) * np.log(1 - share)
    chance = np.exp(chance - chance.max(axis=1, keepdims=True))
    alike = chance[:, share >= (1 + least) / 2].sum(axis=1) / chance.sum(axis=1)
    return int(np.argmax(alike >= MISS))


def may_be_linked(left: Column, right: Column, least: float, batches: tuple[int, ...] = BATCHES) -> Column:
    """Whether two signatures pass every batch; later ones are only looked at if
    the earlier ones passed."""
    agreed, done, passed = F.lit(0), 0, F.lit(True)
    for end in batches:
        for i in range(done, end):
            agreed = agreed + 64 - F.bit_count(F.get(left, i).bitwiseXOR(F.get(right, i)))
        passed, done = passed & (agreed >= least_agreements(64 * end, least)), end
    return passed


def _low_bits(key: Column) -> Column:
    """The lower half of a long, as ``bands`` holds it."""
    return F.shiftright(F.shiftleft(key, 32), 32).cast("int")


def _pairs(left: str, right: str) -> list[Column]:
    return [F.greatest(left, right).alias("a"), F.least(left, right).alias("b")]


def near_duplicates(docs: DataFrame, width: int = 5, least: Fraction = Fraction(4, 5)) -> DataFrame:
    """Per document: ``doc_id``, ``n_shingles`` and ``component_id``.

    Two documents are linked when they share at least ``least`` (four fifths or
    more) of all the runs of ``width`` words that either has; words are split at
    ASCII white space and A-Z are lower-cased. ``component_id`` is the smallest
    ``doc_id`` reachable over links. Documents without words (NULL, empty) are linked
    with nothing. Repeated rows give one row each; rows without a ``doc_id`` are left
    out, and columns other than ``doc_id`` and ``text`` are ignored.
    """
    if least < Fraction(4, 5):
        raise ValueError("the bands are made for documents that share four fifths or more")
    alike = float(least)
    texts = docs.where(F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    summary = materialize(texts.mapInArrow(
        _banded(width), "doc_id long, n_shingles long, set_id binary, bands array<long>"), "signatures")

    # Documents with equal sets are one node, named by its smallest document.
    full = summary.where("n_shingles > 0")
    nodes = full.groupBy("set_id").agg(F.min(F.struct("doc_id", "bands")).alias("first"))
    members = nodes.select(F.explode("first.bands").alias("key"), F.col("first.doc_id").alias("node"))
    crowded = members.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    met = materialize(members.join(crowded, "key"), "shared-bands")
    crowd = met.groupBy("node").agg(F.sum("n").alias("meets"))
    met_texts = materialize(texts.join(crowd.select(F.col("node").alias("doc_id")), "doc_id", "left_semi")
                            .dropDuplicates(["doc_id"]), "candidates")
    sketched = lambda frame, longs: materialize(frame.mapInArrow(
        _sketches(width, longs), "node long, size long, bands array<int>, sketch array<long>"), "sketches")
    sketches = sketched(met_texts, BATCHES[-1])

    def links(pairs: DataFrame) -> DataFrame:
        side = lambda name: met_texts.select(F.col("doc_id").alias(name), F.col("text").alias(f"{name}_text"))
        return pairs.join(side("a"), "a").join(side("b"), "b").mapInArrow(_linked(width, least), "a long, b long")

    ranked = met.join(crowd, "node")
    hubs = ranked.groupBy("key").agg(F.max_by("node", F.struct("meets", -F.col("node"))).alias("hub"))
    first = met.join(hubs, "key").where("node <> hub").select(*_pairs("node", "hub")).distinct()
    sketch = lambda name: sketches.select(F.col("node").alias(name), F.col("sketch").alias(f"{name}_sketch"))
    first = (first.join(sketch("a"), "a").join(sketch("b"), "b")
             .where(may_be_linked(F.col("a_sketch"), F.col("b_sketch"), alike)).select("a", "b"))
    found = materialize(links(first), "links")
    joined = materialize(connected_components(found), "groups")

    # Bands in which documents are still apart. A document can only be linked with
    # one of about its size, and over n-grams that it isn't alone with.
    apart = (met.join(hubs, "key").where("node <> hub").select("key", "node")
             .join(joined, "node", "left").withColumn("component", F.coalesce("component", "node")))
    apart = materialize(_with_several_components(apart), "apart")
    texts_of = lambda rows: met_texts.join(rows.select(F.col("node").alias("doc_id")).distinct(), "doc_id", "left_semi")
    lone = (texts_of(apart).mapInArrow(_shingles(width), "node long, shingle long")
            .groupBy("shingle").agg(F.min("node").alias("node"), F.max("node").alias("last")).where("node = last")
            .groupBy("node").agg(F.count("*").alias("lone")))
    # x and y can be linked if either has least / (1 + least) of both sizes in common n-grams.
    sized = (apart.join(sketches.select("node", "size"), "node").join(lone, "node", "left")
             .withColumn("reach", (F.col("size") - F.coalesce("lone", F.lit(0)))
                         * (least.numerator + least.denominator) / least.numerator - F.col("size")))
    ends = sized.groupBy("key").agg(F.min("size").alias("smallest"), F.max("reach").alias("farthest"))
    sized = (sized.join(ends, "key").where("reach >= smallest - 0.001 and size <= farthest + 0.001")
             .select("key", "node", "component", "reach"))
    sized = materialize(_with_several_components(sized), "still-apart")
    sized = materialize(sized.join(sketched(texts_of(sized), FINE_BATCHES[-1]), "node")
                        .withColumn("band", _low_bits(F.col("key"))), "fine-sketches")
    x, y = sized.alias("x"), (F.broadcast(sized) if sized.count() <= SENT_ROWS else sized).alias("y")
    # A pair that shares several bands is looked at in the first.
    rest = x.join(y, (F.col("x.key") == F.col("y.key")) & (F.col("x.component") < F.col("y.component"))
                  & (F.col("x.reach") >= F.col("y.size") - 0.001) & (F.col("y.reach") >= F.col("x.size") - 0.001)
                  & may_be_linked(F.col("x.sketch"), F.col("y.sketch"), alike, FINE_BATCHES)
                  & (F.array_intersect("x.bands", "y.bands")[0] == F.col("x.band"))) \
        .select(*_pairs("x.node", "y.node"))
    late = materialize(links(rest), "late-links")
    components = joined if late.isEmpty() else connected_components(found.unionAll(late))

    by_set = nodes.select("set_id", F.col("first.doc_id").alias("node"))
    return (summary.select("doc_id", "n_shingles", "set_id").join(by_set, "set_id", "left")
            .join(components, "node", "left")
            .select("doc_id", "n_shingles",
                    F.when(F.col("n_shingles") > 0, F.coalesce("component", "node")).otherwise(F.col("doc_id"))
                    .alias("component_id")))


def _with_several_components(rows: DataFrame) -> DataFrame:
    """The rows of those keys that hold more than one ``component``."""
    keys = (rows.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high"))
            .where("low < high").select("key"))
    return rows.join(keys, "key", "left_semi")
