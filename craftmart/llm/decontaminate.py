"""Finding benchmark passages in training documents with a positional index.

Benchmark items are cut into windows of consecutive words. Of each window the
rarest words in the corpus are looked up: the postings (document, position) of
the rarest one, shifted by its offset in the window, are the places where the
window can start. They are intersected with the postings of the window's
other words there, so a place is kept as an exact phrase when every word
agrees, or as a proximity match when most of the window's words stand close by.
Only built-in functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from craftmart.session import materialize

# ASCII characters that end a word once A-Z are lower-cased: all but 0-9, a-z.
_BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_BETWEEN_ANY_CASE = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# The windows are sent to every task while there are fewer than this (about
# 200 MB of them); a larger benchmark is joined by a shuffle.
MAX_SENT_WINDOWS = 1_000_000


def words(text: Column) -> Column:
    """Lower-cased words: runs of digits, letters and non-ASCII characters."""
    # Lower-casing all of Unicode is much faster, and the same for texts whose
    # non-ASCII characters have no lower case; others get A-Z replaced alone.
    lowered = F.when(text.rlike(r"[\x{80}-\x{10FFFF}&&[^\p{Ll}\p{Lo}\p{P}\p{Z}\p{M}]]"),
                     F.translate(text, _UPPER, _LOWER)).otherwise(F.lower(text))
    return F.array_remove(F.split(lowered, _BETWEEN), "")


def word_count(text: Column) -> Column:
    """The size of ``words(text)``; the case doesn't matter for it."""
    return F.coalesce(F.size(F.array_remove(F.split(text, _BETWEEN_ANY_CASE), "")), F.lit(0))


def benchmark_windows(items: DataFrame, width: int) -> DataFrame:
    """Every run of ``width`` words of each item, or all words of a shorter
    one; ``window`` (array) and the ``item_ids`` (text) that hold it."""
    listed = items.select(F.col("item_id").cast("string").alias("item_id"), words(F.col("text")).alias("w"))
    starts = F.sequence(F.lit(1), F.greatest(F.lit(1), F.size("w") - width + 1))
    return (listed.where(F.size("w") > 0)
            .select("item_id", F.explode(F.transform(starts, lambda i: F.slice("w", i, width))).alias("window"))
            .groupBy("window").agg(F.collect_set("item_id").alias("item_ids")))


def find_passages(docs: DataFrame, items: DataFrame, width: int = 10, near_share: float = 0.8) -> DataFrame:
    """Places in ``docs`` where a window of ``items`` occurs.

    Columns: ``doc_id``, ``start`` (word position from 0), ``n_words`` of the
    window, ``item_ids`` and ``exact``. Inexact rows are proximity matches: at
    least ``near_share`` of the window's words, counted once each, lie within
    the window's width around the rarest word. NULL and empty texts match
    nothing; repeated rows and items give each place once.
    """
    windows = materialize(benchmark_windows(items, width), "benchmark-windows")
    send = F.broadcast if windows.count() <= MAX_SENT_WINDOWS else (lambda frame: frame)
    vocabulary = windows.select(F.explode("window").alias("term")).distinct()

    texts = docs.where(F.col("text").isNotNull()).select("doc_id", words(F.col("text")).alias("w"))
    counts = (texts.select(F.explode("w").alias("term")).join(send(vocabulary), "term")
              .groupBy("term").agg(F.count("*").alias("n")))
    # Each window is looked up by its rarest word; one that the corpus lacks
    # rules the exact phrase out, not a proximity match, so the rarest word
    # that does occur leads.
    known = F.struct("n", "at", "term")
    leads = (windows.select("window", "item_ids", F.posexplode("window").alias("at", "term"))
             .join(counts, "term")
             .groupBy("window", "item_ids").agg(F.min(known).alias("lead"))
             .select(F.col("lead.term").alias("term"), F.col("lead.at").alias("at"), "window", "item_ids"))
    leads = materialize(leads, "benchmark-leads")

    # A posting carries the words around it, so that the other words' positions
    # are compared where the posting is made and texts are never shuffled.
    start = F.col("pos") - F.col("at")
    size = F.size("window")
    here = F.slice("w", F.greatest(start, F.lit(0)) + 1, size)
    around = F.slice("w", F.greatest(F.col("pos") - size + 1, F.lit(0)) + 1, 2 * size - 1)
    exact = (start >= 0) & (here == F.col("window"))
    near = F.size(F.array_intersect("window", around)) >= F.ceil(near_share * F.size(F.array_distinct("window")))
    return (texts.select("doc_id", "w", F.posexplode("w").alias("pos", "term"))
            .join(send(leads), "term")
            .where(exact | near)
            .select("doc_id", F.greatest(start, F.lit(0)).alias("start"), size.alias("n_words"), "item_ids",
                    exact.alias("exact")))


def contamination(docs: DataFrame, items: DataFrame, width: int = 10) -> DataFrame:
    """Per document: ``doc_id``, ``n_words``, ``n_hit`` (words inside an exact
    phrase), ``item_ids`` (sorted texts, of exact phrases) and ``n_near``
    (proximity matches that are no exact phrase). NULL has no words. Rows that
    share a ``doc_id`` share their hits; a NULL ``doc_id`` is reported clean.
    """
    found = find_passages(docs, items, width)
    spots = F.sequence(F.col("start"), F.col("start") + F.col("n_words") - 1)
    hit = (found.where("exact").select("doc_id", F.explode(spots).alias("spot")).distinct()
           .groupBy("doc_id").agg(F.count("*").alias("n_hit")))
    named = (found.groupBy("doc_id")
             .agg(F.count(F.when(~F.col("exact"), 1)).alias("n_near"),
                  F.array_sort(F.array_distinct(F.flatten(F.collect_set(F.when(F.col("exact"), F.col("item_ids"))))))
                  .alias("item_ids")))
    return (docs.select("doc_id", word_count(F.col("text")).cast("long").alias("n_words"))
            .join(named.join(hit, "doc_id", "left"), "doc_id", "left")
            .select("doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
                    F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
                    F.coalesce("n_near", F.lit(0)).alias("n_near")))


def remove_contaminated(docs: DataFrame, items: DataFrame, width: int = 10) -> DataFrame:
    """``docs`` without the documents that hold an exact benchmark window."""
    found = find_passages(docs, items, width).where("exact").select("doc_id").distinct()
    return docs.join(found, "doc_id", "left_anti").select(*[F.col(f"`{c}`") for c in docs.columns])
