"""Removal of lines or paragraphs that an earlier document already holds.

Every text is cut into units. A unit's words, lower-cased and joined by
single blanks, are hashed; the digests are grouped over the whole corpus and
the occurrence ranked first (smallest ``doc_id``, then offset) stays. All
later ones are cut out, and their offsets in the original text are kept.

A passage may also be repeated within units that differ elsewhere. So long
units can be cut further, into runs of about eleven words. A run begins at a word
whose hash is the smallest around it, so a passage is cut at the same words
wherever it stands.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructType

from craftmart.llm.texts import mix
from craftmart.session import materialize

# A unit ends at a line end, or at an empty line.
UNIT_ENDS = {"line": r"\n", "paragraph": r"\n[^\S\n]*\n"}

SHARES = 1000

# A run begins where a word's hash is below those of this many words on either side.
AROUND = 5

_WORD = re.compile(r"\S+")


def run_starts(words: list[str]) -> list[int]:
    """The places in ``words`` at which a run begins, the first one included."""
    hashes = np.array([zlib.crc32(w.encode(errors="replace")) for w in words], np.uint64)
    hashes = mix(hashes + mix(np.append(hashes[1:], np.uint64(0))))
    edge = np.full(AROUND, np.iinfo(np.uint64).max, np.uint64)
    around = np.lib.stride_tricks.sliding_window_view(np.concatenate([edge, hashes, edge]), AROUND).min(axis=1)
    # Of equal hashes the first counts, so that one word said over and over is one run.
    lowest = (hashes < around[:len(words)]) & (hashes <= around[AROUND + 1:])
    lowest[0] = True
    return np.flatnonzero(lowest).tolist()


def _units(text: str, ends: re.Pattern, min_words: int, runs: bool) -> Iterator[tuple[int, int, list[str]]]:
    """Start, end and words of each unit, and of the runs within it."""
    at = 0
    for end, after in [*((m.start(), m.end()) for m in ends.finditer(text)), (len(text), len(text))]:
        words = text[at:end].lower().split()
        if len(words) >= min_words:
            yield at, after, words
        if runs and len(words) > 2 * AROUND:
            places = [m.start() for m in _WORD.finditer(text, at, end)]
            starts = run_starts(words)
            for first, last in zip(starts, [*starts[1:], len(words)], strict=True):
                if last - first > AROUND:
                    yield places[first], places[last] if last < len(words) else end, words[first:last]
        at = after


def _unit_digests(unit: str, min_words: int, runs: bool):
    ends = re.compile(UNIT_ENDS[unit])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, copies, starts, stops, digests = [], [], [], [], []
            for doc_id, copy, text in zip(*(batch[c].to_pylist() for c in ("doc_id", "copy", "text")), strict=True):
                for start, stop, words in _units(text, ends, min_words, runs):
                    ids.append(doc_id)
                    copies.append(copy)
                    starts.append(start)
                    stops.append(stop)
                    digests.append(hashlib.blake2b(" ".join(words).encode(errors="replace"), digest_size=16).digest())
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(copies, pa.int64()), pa.array(starts, pa.int32()), pa.array(stops, pa.int32()),
                 pa.array(digests, pa.binary())], ["doc_id", "copy", "start", "stop", "digest"])

    return run


def _keyed(docs: DataFrame) -> DataFrame:
    """Should an id come with two texts, each keeps its own offsets."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("copy"), "text")


def repeated_units(docs: DataFrame, unit: str = "line", min_words: int = 8, runs: bool = False) -> DataFrame:
    """One row per repeated unit: ``doc_id``, ``copy`` (a hash of the text),
    ``start``, ``stop`` (code points, end exclusive, with the line end) and
    its ``digest``. With ``runs``, repeated runs of words within units too."""
    units = (_keyed(docs)
             .where(F.col("doc_id").isNotNull() & F.col("text").isNotNull())
             .mapInArrow(_unit_digests(unit, min_words, runs), "doc_id long, copy long, start int, stop int, digest binary"))
    # The first occurrence is a minimum, which each task finds for its own rows
    # before the shuffle; a unit repeated everywhere is one row per task.
    first = materialize(units.groupBy("digest")
                        .agg(F.min(F.struct("doc_id", "start")).alias("first"), F.count("*").alias("n"))
                        .where("n > 1"), "first-units")
    # A unit with over one in SHARES of the repeated rows is joined in several
    # parts. There are fewer than SHARES such units, so their list is small.
    rows = first.agg(F.sum("n")).first()[0] or 1
    parts = F.ceil(F.col("n") * SHARES / rows).cast("int")
    common = first.where(parts > 1).select("digest", parts.alias("parts"))
    dealt = (units.join(F.broadcast(common), "digest", "left")
             .withColumn("part", F.pmod(F.xxhash64("doc_id", "start"), F.coalesce("parts", F.lit(1))).cast("int")))
    first = first.select("digest", "first", F.explode(F.sequence(F.lit(0), parts - 1)).alias("part"))
    return (dealt.join(first, ["digest", "part"])
            .where(F.struct("doc_id", "start") > F.col("first"))
            .select("doc_id", "copy", "start", "stop", "digest"))


_SPANS = ArrayType(StructType().add("start", IntegerType()).add("stop", IntegerType()))


@F.pandas_udf(StructType().add("text", StringType()).add("spans", _SPANS))
def _cut(text: pd.Series, found: pd.Series) -> pd.DataFrame:
    """The text without the spans, which are sorted, and the spans with those that
    overlap made one."""
    texts, merged = [], []
    for body, removed in zip(text, found, strict=True):
        spans: list[dict] = []
        for span in removed if body is not None and removed is not None else ():
            if spans and span["start"] < spans[-1]["stop"]:
                spans[-1]["stop"] = max(spans[-1]["stop"], span["stop"])
            else:
                spans.append({"start": span["start"], "stop": span["stop"]})
        if spans:
            edges = [0, *(e for s in spans for e in (s["start"], s["stop"])), len(body)]
            body = "".join(body[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True))
        texts.append(body)
        merged.append(spans)
    return pd.DataFrame({"text": pd.Series(texts, dtype=object), "spans": pd.Series(merged, dtype=object)})


def remove_repeated_units(docs: DataFrame, unit: str = "line", min_words: int = 8, runs: bool = False) -> DataFrame:
    """Per document: ``doc_id``, ``n_removed`` (code points cut), ``spans``
    (array of start and stop in the original text) and the ``text`` kept.

    Units of fewer than ``min_words`` words always stay: short lines repeat by
    chance. With ``runs``, passages that are repeated within longer units go too, but
    for up to a run at either end. A NULL text gives a NULL text and no spans. Rows
    without a ``doc_id`` have no rank; they stay whole. Rows that repeat both
    ``doc_id`` and text count as one occurrence and are cut alike.
    """
    spans = (repeated_units(docs, unit, min_words, runs)
             .groupBy("doc_id", "copy")
             .agg(F.array_sort(F.collect_set(F.struct("start", "stop"))).alias("found")))
    cut = (_keyed(docs).join(spans, ["doc_id", "copy"], "left")
           .select("doc_id", _cut("text", "found").alias("cut")))
    length = F.aggregate("cut.spans", F.lit(0), lambda n, s: n + s["stop"] - s["start"])
    return cut.select("doc_id", length.alias("n_removed"), "cut.spans", "cut.text")
