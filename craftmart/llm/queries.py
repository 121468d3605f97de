"""Ready-made corpus jobs over stored tables: ``(spark, folder)`` to a result
with one row per document and digests that are easy to compare between runs."""

from __future__ import annotations

import os
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from craftmart.llm import (byte_bpe, decontaminate, embedding_whitening, language_centroids, lexical_search,
                           minhash_dedup, repeated_units, secret_scan, shingle_join, site_lines, suffix_dedup, toxicity)
from craftmart.llm.texts import is_held_out, read_documents
from craftmart.session import materialize


def _joined_digest(values: Column) -> Column:
    return F.sha2(F.array_join(values, ","), 256)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document, learning from labels outside the held-out part."""
    docs = read_documents(spark, folder)
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "toxic")
    examples = docs.where(~is_held_out(F.col("doc_id"))).select("doc_id", "text").join(labels, "doc_id")
    scored = toxicity.score(docs.select("doc_id", "text"), toxicity.fit(examples), "score")
    return scored.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= 0.3).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict every document's language, learning outside the held-out part."""
    docs = read_documents(spark, folder)
    model = language_centroids.fit(docs.where(~is_held_out(F.col("doc_id"))).select("text", "lang"))
    found = language_centroids.identify(docs.select("doc_id", "text"), model)
    return found.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"),
                        F.col("language.lang").alias("lang_pred"), F.col("language.score").alias("score"),
                        F.col("language.rejected").alias("rejected"))


def documents_without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text without lines that are found on ten sites or more."""
    docs = read_documents(spark, folder).select("doc_id", "source", "text")
    return site_lines.remove_spread_lines(docs, min_sites=10, count_column="n_lines_removed")


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text without lines, however short, and passages within
    lines that occurred before."""
    return repeated_units.remove_repeated_units(read_documents(spark, folder), min_words=1, runs=True)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Count and digest the secrets in every document."""
    docs = read_documents(spark, folder).select("doc_id", "text")
    ledger = materialize(secret_scan.scan_new_blobs(docs), "secret-ledger")
    found = F.col("findings")
    count = lambda kind: F.size(F.filter(found, lambda f: f["kind"] == kind)).cast("long")
    spans = lambda kept: F.array_join(F.transform(kept, lambda f: F.concat_ws(":", f["kind"], f["start"], f["stop"])), ",")
    base = F.filter(found, lambda f: f["kind"].isin("assign", "access", "hex"))
    return secret_scan.findings_by_path(docs, ledger).select(
        "doc_id", *[count(kind).alias(f"n_{kind}") for kind in ("assign", "access", "hex")],
        F.sha2(spans(base), 256).alias("base_sha256"), spans(found).alias("spans"))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages of ten words in every document."""
    items = spark.read.parquet(f"{folder}/benchmark.parquet")
    found = decontaminate.contamination(read_documents(spark, folder), items)
    return found.select("doc_id", "n_words", F.col("n_hit").cast("long").alias("n_hit"),
                        F.size("item_ids").cast("long").alias("n_items"),
                        _joined_digest(F.col("item_ids")).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"), "n_near")


def document_tokens(spark: SparkSession, folder: str, ranks_path: str | None = None) -> DataFrame:
    """Encode every document, then decode the ids again. ``ranks_path`` is a
    rank file, by default the multilingual one in ``$TOKENIZER_DIR``."""
    ranks = byte_bpe.share_ranks(spark, ranks_path or os.path.join(os.environ["TOKENIZER_DIR"],
                                                                  "byte_bpe_multi_50k.tiktoken"))
    coded = read_documents(spark, folder).select("doc_id", byte_bpe.round_trip(F.col("text"), ranks).alias("coded"))
    return coded.select("doc_id", F.size("coded.ids").cast("long").alias("n_tokens"),
                        _joined_digest(F.col("coded.ids")).alias("ids_sha256"),
                        F.sha2("coded.decoded", 256).alias("decoded_sha256"))


def document_components(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents that share 85 percent of their runs of four words."""
    return shingle_join.similar_documents(read_documents(spark, folder), width=4, least=Fraction(85, 100))


def documents_without_repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document once strings of 50 bytes that an earlier
    document holds are cut out."""
    found = suffix_dedup.remove_repeated_strings(read_documents(spark, folder))
    return found.select("doc_id", "n_bytes", "n_removed", F.size("spans").cast("long").alias("n_spans"),
                        F.sha2("kept", 256).alias("kept_sha256"))


def documents_for_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item's words best."""
    return lexical_search.search(read_documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"), k=10)


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding along the 16 components with most variance."""
    return embedding_whitening.whiten(spark.read.parquet(f"{folder}/embeddings.parquet"), components=16)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents that share 80 percent of their runs of four words, and
    tell which one of each group stays."""
    found = minhash_dedup.near_duplicates(read_documents(spark, folder), width=4, least=Fraction(4, 5))
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))
