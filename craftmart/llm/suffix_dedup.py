"""Removal of byte strings that an earlier document already holds.

Suffixes are compared by their first ``length`` bytes, as a suffix array would
place them side by side, but only a sample of them is sorted over the cluster:

1. Names: every three neighbouring names are named anew, from single bytes up
   to 20 and 50 bytes, so that equal strings have equal names.
2. Sample: of each window, the position with the lowest 20-byte name. Like a
   difference cover, this samples equal strings at the same distance from their
   start; unlike fixed residues, it takes one position in 16, not one in 4.
3. The sample is sorted by name over all documents. The suffixes between two
   samples are merged into their order by a name of all the text around the
   sample. Neighbours with equal surroundings are equal throughout.
4. Where surroundings differ in part, at the ends of repeated passages, the
   suffixes themselves are sorted by name and neighbours compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from craftmart.llm.texts import mix, text_chunks
from craftmart.session import materialize

LENGTH = 50
SAMPLED = 20
# Starts whose strings hold the same sampled names compete for the lowest.
WINDOW = LENGTH - SAMPLED + 1

_A, _B, _C = (np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9))
_BYTES = mix(np.arange(1, 257, dtype=np.uint64))


def _triples(names: np.ndarray, second: int, third: int) -> np.ndarray:
    """Name each position by the names there, ``second`` and ``third`` after."""
    size = max(len(names) - third, 0)
    return mix(names[:size] * _A + names[second:second + size] * _B + names[third:third + size] * _C)


def names_of(buffer: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Names of the 20-byte and the 50-byte string at each position."""
    nine = _triples(_triples(_BYTES[buffer], 1, 2), 3, 6)
    twenty = _triples(nine, 9, 11)
    return twenty, _triples(twenty, 15, 30)


def sampled_suffixes(names: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sampled positions, and the first and last start that each stands for."""
    low = (names & ~np.uint64(0xFFFFFFFF)) | np.arange(len(names), dtype=np.uint64)
    reach = 1
    while reach < WINDOW:
        step = min(reach, WINDOW - reach)
        low = np.minimum(low[:-step], low[step:])
        reach += step
    chosen = (low & np.uint64(0xFFFFFFFF)).astype(np.int64)
    first = np.flatnonzero(np.diff(chosen, prepend=-1))
    return chosen[first], first, np.append(first[1:], len(chosen)) - 1


def _encoded(text: str | None) -> bytes:
    return (text or "").encode(errors="replace")


def _samples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_chunks(batches, "text", 1 << 20):
        rows: list[tuple[np.ndarray, ...]] = []
        for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist(), strict=True):
            body = np.frombuffer(_encoded(text), np.uint8)
            if len(body) < LENGTH:
                continue
            twenty, fifty = names_of(body)
            at, first, last = sampled_suffixes(twenty)
            around = mix(fifty[first] * _A + fifty[last] * _B + (at - first).astype(np.uint64) * _C
                         + (last - first).astype(np.uint64))
            rows.append((twenty[at].view(np.int64), around.view(np.int64), np.full(len(at), doc_id),
                         first * 64 + last - first))
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*rows, strict=True)],
                                             ["name", "around", "doc_id", "starts"])


def _open_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_chunks(batches, "text", 1 << 20):
        for doc_id, text, starts in zip(*(batch[c].to_pylist() for c in ("doc_id", "text", "starts")), strict=True):
            _, fifty = names_of(np.frombuffer(_encoded(text), np.uint8))
            packed = np.array(starts, np.int64)
            at = np.unique(np.concatenate([np.arange(x >> 6, (x >> 6) + (x & 63) + 1) for x in packed.tolist()]))
            yield pa.RecordBatch.from_arrays(
                [pa.array(fifty[at].view(np.int64)), pa.array(np.full(len(at), doc_id)), pa.array(at * 64)],
                ["name", "doc_id", "starts"])


def repeated_starts(texts: DataFrame) -> DataFrame:
    """``doc_id`` and ``starts`` (first * 64 + further ones) of the strings of
    50 bytes that also start in a document with a smaller id."""
    # A name matters when several documents hold it; its samples are unclear
    # when, besides, what is around them differs.
    by_name = Window.partitionBy("name")
    differ = lambda column: F.min(column).over(by_name) != F.max(column).over(by_name)
    by_around = Window.partitionBy("name", "around").orderBy("doc_id")
    samples = (texts.mapInArrow(_samples, "name long, around long, doc_id long, starts long")
               .withColumn("mixed", differ("around") & differ("doc_id"))
               .withColumn("earliest", F.first("doc_id").over(by_around))
               .where(F.col("mixed") | (F.col("earliest") < F.col("doc_id")))
               .select("doc_id", "starts", (F.col("earliest") < F.col("doc_id")).alias("repeated")))
    samples = materialize(samples, "sampled-suffixes")
    unclear = samples.where("NOT repeated").groupBy("doc_id").agg(F.collect_list("starts").alias("starts"))
    by_string = Window.partitionBy("name").orderBy("doc_id")
    single = (texts.join(unclear, "doc_id").mapInArrow(_open_suffixes, "name long, doc_id long, starts long")
              .withColumn("earliest", F.first("doc_id").over(by_string))
              .where("earliest < doc_id").select("doc_id", "starts"))
    return samples.where("repeated").select("doc_id", "starts").unionAll(single)


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_chunks(batches, "text"):
        rows = []
        for doc_id, text, starts in zip(*(batch[c].to_pylist() for c in ("doc_id", "text", "starts")), strict=True):
            body = _encoded(text)
            edges = np.zeros(len(body) + 1, np.int64)
            packed = np.array(starts or [], np.int64)
            np.add.at(edges, packed >> 6, 1)
            np.add.at(edges, np.minimum((packed >> 6) + (packed & 63) + LENGTH, len(body)), -1)
            gone = np.cumsum(edges[:-1]) > 0
            change = np.flatnonzero(np.diff(gone, prepend=False, append=False))
            kept = np.frombuffer(body, np.uint8)[~gone].tobytes()
            rows.append((doc_id, len(body), int(gone.sum()), [{"start": a, "stop": b} for a, b in
                         zip(change[::2].tolist(), change[1::2].tolist(), strict=True)], kept))
        types = [pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())])),
                 pa.binary()]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)],
                                         ["doc_id", "n_bytes", "n_removed", "spans", "kept"])


def remove_repeated_strings(docs: DataFrame) -> DataFrame:
    """Cut out every byte covered by a string of 50 bytes that also starts in
    a document with a smaller ``doc_id``.

    Per document: ``doc_id``, ``n_bytes``, ``n_removed``, ``spans`` (byte
    offsets of the removed runs) and ``kept`` (the other bytes, which may end
    within a letter). Strings are judged on the texts as given and never cross
    documents. NULL counts as empty; texts under 50 bytes stay whole, as do
    rows without a ``doc_id``. Rows that repeat an id don't count as earlier.
    """
    texts = docs.select("doc_id", "text")
    # Both joins of the texts deal them out alike, so Spark shuffles them once.
    known = texts.where(F.col("doc_id").isNotNull())
    starts = repeated_starts(known).groupBy("doc_id").agg(F.collect_list("starts").alias("starts"))
    unknown = texts.where(F.col("doc_id").isNull()).withColumn("starts", F.lit(None).cast("array<long>"))
    return known.join(starts, "doc_id", "left").unionByName(unknown).mapInArrow(
        _cut, "doc_id long, n_bytes long, n_removed long, spans array<struct<start:long,stop:long>>, kept binary")
