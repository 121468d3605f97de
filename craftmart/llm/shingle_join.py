"""Similarity join of documents on their word n-grams.

Documents and n-grams form a sparse 0/1 matrix whose product with its own
transpose counts the n-grams that two documents share. Its columns are split
into blocks by hash. Two documents that are alike enough differ in fewer
n-grams than a bound given by their sizes; with one block more than that, they
must agree on a whole block. So only pairs that meet in an equal block are
multiplied out, which is exact and leaves common n-grams harmless: a block
holds several n-grams, and all of them have to agree.

Before that, every pair has to pass a bound on its overlap. Each document keeps,
for each of many buckets of n-grams, whether it has an odd number of them there.
Where two documents differ in this, at least one n-gram is in only one of them; so
with more such buckets than their sizes allow, a pair can't be linked.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from craftmart.llm.components import connected_components
from craftmart.llm.texts import mix, powers, text_chunks
from craftmart.session import materialize

# Up to this many blocks, a document with an empty block is dealt out again
# with another hash, since an empty block proves nothing. Above, two documents
# would have to differ in every single other block, whose chance is under e**-60.
DEALT_AGAIN = 64
# Buckets for each n-gram in which linked documents may differ.
BUCKETS = 8
# Documents left over in shared blocks are sent to every task up to this many bytes,
# so that a crowded block is dealt out evenly; more are joined by a shuffle.
SENT_BYTES = 32 << 20

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LETTERS = np.arange(256, dtype=np.uint8)
_LETTERS[65:91] += 32
_CODES = mix(np.arange(1, 257, dtype=np.uint64))
_PLACES = tuple(mix(np.arange(1000, 1064, dtype=np.uint64)))


def shingle_sets(texts: list[bytes], width: int) -> list[np.ndarray]:
    """The sorted distinct n-gram hashes of each text. A text of fewer than
    ``width`` words, but not none, has its whole sequence as one n-gram."""
    buffer = np.frombuffer(b" ".join(texts) + b" ", np.uint8)
    inside = ~_SPACE[buffer]
    change = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    starts, sizes = change[::2], change[1::2] - change[::2]
    if len(starts):
        # A word's hash sums its letters' codes times powers of their places.
        place = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        coded = _CODES[_LETTERS[buffer[inside]]] * powers(int(sizes.max()))[place]
        hashes = mix(np.add.reduceat(coded, np.cumsum(sizes) - sizes))
    else:
        hashes = np.zeros(0, np.uint64)
    grams = np.zeros(max(len(hashes) - width + 1, 0), np.uint64)
    for k in range(width):
        grams += hashes[k:k + len(grams)] * (_PLACES[k] | np.uint64(1))
    grams = mix(grams)
    ends = np.searchsorted(starts, np.cumsum([len(t) + 1 for t in texts]))
    out, first = [], 0
    for end in ends.tolist():
        if end - first >= width:
            out.append(np.unique(grams[first:end - width + 1]))
        elif end > first:
            short = hashlib.blake2b(hashes[first:end].tobytes(), digest_size=8).digest()
            out.append(np.frombuffer(short, np.uint64))
        else:
            out.append(np.zeros(0, np.uint64))
        first = end
    return out


def size_class(size: int, least: Fraction) -> tuple[int, int, int]:
    """The number of the size class that holds ``size``, and the largest sizes
    of the class before and of this one. Linked documents are in the same
    class or in neighbouring ones."""
    number, before, top = 0, 0, 1
    while top < size:
        number, before, top = number + 1, top, max(top + 1, int(top / least))
    return number, before, top


def class_pairs(size: int, least: Fraction) -> Iterator[tuple[int, int]]:
    """The pairs of neighbouring size classes that a document belongs to, as the
    number of the smaller class and the n-grams in which two linked documents of
    the pair differ at most: first its own class with the next one, then, but for
    the smallest class, the one before with its own."""
    number, before, top = size_class(size, least)
    # |A| + |B| - 2 |A and B| is at most this when |A and B| >= least * |A or B|.
    differ = lambda sizes: int(sizes * (1 - least) / (1 + least))
    yield number, differ(top + max(top + 1, int(top / least)))
    if number:
        yield number - 1, differ(before + top)


def block_keys(grams: np.ndarray, least: Fraction) -> np.ndarray:
    """Hashes of the document's blocks, for both of its pairs of size classes."""
    keys = []
    for pair, differ in class_pairs(len(grams), least):
        blocks = differ + 1
        for deal in range(64):
            salt = np.uint64(int(_PLACES[deal]) * (2 * pair + 1) % 2**64)
            block = (mix(grams ^ salt) % np.uint64(blocks)).astype(np.int64)
            sums = np.zeros(blocks, np.uint64)
            np.add.at(sums, block, mix(grams + salt))
            full = np.flatnonzero(np.bincount(block, minlength=blocks))
            keys.append(mix(sums[full] + mix(full.astype(np.uint64) + salt)))
            if len(full) == blocks or blocks > DEALT_AGAIN:
                break
    return np.concatenate(keys)


def odd_buckets(grams: np.ndarray, least: Fraction) -> list[np.ndarray]:
    """One bit per bucket, packed into longs, for each pair of size classes."""
    out = []
    for _, differ in class_pairs(len(grams), least):
        buckets = 64 * (1 + BUCKETS * differ // 64)
        counts = np.bincount((grams % np.uint64(buckets)).astype(np.int64), minlength=buckets)
        out.append(np.packbits((counts & 1).astype(np.uint8)).view(np.int64))
    return out


def _sets(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    for batch in text_chunks(batches, "text"):
        yield batch, shingle_sets([(t or "").encode(errors="replace") for t in batch["text"].to_pylist()], width)


_SUMMARY = "doc_id long, n_shingles long, set_id binary, size_class int, upper array<long>, lower array<long>"


def _summaries(width: int, least: Fraction):
    """Size and digest of each document's set, and its buckets together with the
    next larger (``upper``) and the next smaller size class (``lower``)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, sets in _sets(batches, width):
            bits = [odd_buckets(s, least) if len(s) else [] for s in sets]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array([len(s) for s in sets], pa.int64()),
                 pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets], pa.binary()),
                 pa.array([size_class(len(s), least)[0] for s in sets], pa.int32()),
                 *[pa.array([b[i] if len(b) > i else None for b in bits], pa.list_(pa.int64())) for i in (0, 1)]],
                ["doc_id", "n_shingles", "set_id", "size_class", "upper", "lower"])

    return run


def _keys(width: int, least: Fraction):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, sets in _sets(batches, width):
            # Copies within a batch have equal keys; one of them is enough here.
            seen = {s.tobytes(): (i, s) for i, s in reversed(list(enumerate(sets))) if len(s)}
            ids, keys = np.array(batch["doc_id"]), [(i, block_keys(s, least)) for i, s in seen.values()]
            if keys:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate([k for _, k in keys]).view(np.int64)),
                     pa.array(np.repeat(ids[[i for i, _ in keys]], [len(k) for _, k in keys]))], ["key", "doc_id"])

    return run


def _linked(width: int, least: Fraction):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                left, right = (shingle_sets([t.encode(errors="replace") for t in part[c].to_pylist()], width)
                               for c in ("a_text", "b_text"))
                keep = []
                for x, y in zip(left, right, strict=True):
                    shared = len(np.intersect1d(x, y, assume_unique=True))
                    keep.append(shared * least.denominator >= least.numerator * (len(x) + len(y) - shared))
                yield pa.RecordBatch.from_arrays([part["a"], part["b"]], ["a", "b"]).filter(pa.array(keep))

    return run


def _may_be_linked(x: str, y: str, least: Fraction) -> Column:
    """Whether the buckets in which two documents differ are no more than their
    sizes allow. Linked documents always pass."""
    of = lambda side, name: F.col(f"{side}.{name}")
    bits = lambda side, other: F.when(of(side, "size_class") <= of(other, "size_class"), of(side, "upper")) \
        .otherwise(of(side, "lower"))
    differ = F.aggregate(F.zip_with(bits(x, y), bits(y, x), lambda a, b: F.bit_count(a.bitwiseXOR(b))),
                         F.lit(0), lambda total, n: total + n)
    up, down = least.numerator, least.denominator
    sizes = of(x, "n_shingles"), of(y, "n_shingles")
    return ((F.least(*sizes) * down >= F.greatest(*sizes) * up)
            & (differ * (down + up) <= (sizes[0] + sizes[1]) * (down - up)))


def _pairs(x: str, y: str) -> list[Column]:
    return [F.greatest(x, y).alias("a"), F.least(x, y).alias("b")]


def similar_documents(docs: DataFrame, width: int = 5, least: Fraction = Fraction(4, 5)) -> DataFrame:
    """Per document: ``doc_id``, ``n_shingles`` and ``component_id``.

    Two documents are linked when they share at least ``least`` of all the
    word n-grams that either has; words are split at ASCII white space and A-Z
    are lower-cased. ``component_id`` is the smallest ``doc_id`` reachable over
    links. Documents without words (NULL, empty) are linked with nothing.
    Repeated rows give one row each; rows without a ``doc_id`` are left out.
    """
    texts = docs.where(F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    summary = materialize(texts.mapInArrow(_summaries(width, least), _SUMMARY), "shingles")
    # Documents with equal sets are one node, named by its smallest document.
    full = summary.where("n_shingles > 0")
    nodes = full.groupBy("set_id").agg(F.min("doc_id").alias("node"))
    by_doc = materialize(full.select("doc_id", "set_id").join(nodes, "set_id")
                         .groupBy("doc_id").agg(F.min("node").alias("node")), "nodes")

    # Nodes that meet in a block; a window streams each key's documents in
    # order, so that nothing is gathered for a frequent key.
    order = Window.partitionBy("key").orderBy("doc_id")
    shared = (texts.mapInArrow(_keys(width, least), "key long, doc_id long")
              .withColumn("before", F.lag("doc_id").over(order))
              .withColumn("after", F.lead("doc_id").over(order))
              .where("before is not null or after is not null").select("key", "doc_id"))
    shared = materialize(shared.join(by_doc, "doc_id").select("key", "node").distinct(), "shared-blocks")
    crowded = shared.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    met = materialize(shared.join(crowded, "key"), "met")
    crowd = met.groupBy("node").agg(F.sum("n").alias("meets"))
    sizes = materialize(summary.drop("set_id").withColumnRenamed("doc_id", "node")
                        .join(crowd.select("node"), "node", "left_semi").dropDuplicates(["node"]), "buckets")

    def links(pairs: DataFrame) -> DataFrame:
        """The pairs whose count of shared n-grams reaches the bound."""
        ids = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
        paired = materialize(texts.join(ids, "doc_id", "left_semi").dropDuplicates(["doc_id"]), "candidates")
        side = lambda name: paired.select(F.col("doc_id").alias(name), F.col("text").alias(f"{name}_text"))
        return materialize(pairs.join(side("a"), "a").join(side("b"), "b")
                           .mapInArrow(_linked(width, least), "a long, b long"), "links")

    # First every node is compared with the one in each of its blocks that meets
    # most others, which joins up most groups.
    hubs = materialize(met.join(crowd, "node").groupBy("key")
                       .agg(F.max_by("node", F.struct("meets", -F.col("node"))).alias("hub")), "hubs")
    with_hub = met.join(hubs, "key").where("node <> hub").select("key", "node", "hub")
    first = with_hub.select(*_pairs("node", "hub")).distinct()
    first = (first.join(sizes.alias("x"), F.col("a") == F.col("x.node")).join(sizes.alias("y"), F.col("b") == F.col("y.node"))
             .where(_may_be_linked("x", "y", least)).select("a", "b"))
    found = links(materialize(first, "first-pairs"))
    joined = materialize(connected_components(found), "groups")

    # Nodes of a block that are still apart are compared too, so no link is lost.
    apart = (with_hub.select("key", "node").join(joined, "node", "left")
             .withColumn("component", F.coalesce("component", "node")))
    several = (apart.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high"))
               .where("low < high").select("key"))
    apart = materialize(apart.join(several, "key", "left_semi").join(sizes, "node"), "apart")
    n_bytes = apart.agg(F.sum(64 + 8 * (F.size("upper") + F.coalesce(F.size("lower"), F.lit(0))))).first()[0] or 0
    rest = apart.alias("x").join(
        (F.broadcast(apart) if n_bytes <= SENT_BYTES else apart).alias("y"),
        (F.col("x.key") == F.col("y.key")) & (F.col("x.component") < F.col("y.component")) & _may_be_linked("x", "y", least))
    rest = materialize(rest.select(*_pairs("x.node", "y.node")).distinct(), "late-pairs")
    components = joined if rest.isEmpty() else connected_components(found.unionAll(links(rest)))

    return (summary.select("doc_id", "n_shingles").join(by_doc, "doc_id", "left")
            .join(components, "node", "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "node", "doc_id").alias("component_id")))


def keep_one_per_group(docs: DataFrame, width: int = 5, least: Fraction = Fraction(4, 5)) -> DataFrame:
    """``docs`` with only the smallest ``doc_id`` of each group of near copies.
    Documents without words or without a ``doc_id`` all stay."""
    others = similar_documents(docs, width, least).where("component_id <> doc_id").select("doc_id")
    return docs.join(others, "doc_id", "left_anti").select(*[F.col(f"`{c}`") for c in docs.columns])
