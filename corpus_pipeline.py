"""From raw documents to token ids, in five stages.

Each stage takes all documents that the one before kept. ``run`` writes every
stage's result to the shared folder and reads it again, so a lost executor
costs one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from craftmart.llm import byte_bpe, decontaminate, shingle_join, site_lines, toxicity
from craftmart.llm.texts import is_held_out, read_documents, small_batches
from craftmart.session import materialize

TOXIC_FROM = 0.3


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents that score under ``TOXIC_FROM``."""
    small_batches(spark)
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "toxic")
    examples = docs.where(~is_held_out(F.col("doc_id"))).select("doc_id", "text").join(labels, "doc_id")
    scored = toxicity.score(docs, toxicity.fit(examples), "__toxicity")
    return scored.where(F.col("__toxicity") < TOXIC_FROM).drop("__toxicity")


def drop_boilerplate_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut lines found on ten sites or more; ``n_chars`` follows the text."""
    small_batches(spark)
    cleaned = site_lines.remove_spread_lines(docs, min_sites=10)
    if "n_chars" in docs.columns:
        cleaned = cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cleaned


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group that shares most runs of five words."""
    small_batches(spark)
    return shingle_join.keep_one_per_group(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents without any ten consecutive words of a benchmark item."""
    return decontaminate.remove_contaminated(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each text, and whether they decode to exactly that text."""
    small_batches(spark)
    ranks = byte_bpe.share_ranks(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    coded = docs.select("doc_id", "lang", "source", "text", byte_bpe.round_trip(F.col("text"), ranks).alias("coded"))
    intact = F.col("coded.decoded") == F.coalesce("text", F.lit("")).cast("binary")
    return coded.select("doc_id", "lang", "source", F.col("coded.ids").alias("ids"),
                        F.size("coded.ids").alias("n_tokens"), intact.alias("intact"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_boilerplate_lines),
    ("near copies", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_passages),
    ("tokens", tokenize),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the stored documents."""
    docs = read_documents(spark, folder)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
