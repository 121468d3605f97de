"""Small helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_ODD = np.uint64(0x9E3779B97F4A7C15)

# Rows that Spark hands to a Python worker at once.
BATCH_ROWS = 1000


def small_batches(spark: SparkSession) -> None:
    """Have the session hand texts to Python in batches of ``BATCH_ROWS`` at
    most. With Spark's default of 10,000 a worker holds three times the memory."""
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(key)) <= BATCH_ROWS:
        spark.conf.set(key, BATCH_ROWS)


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The stored table of documents, set up for handing its texts to Python."""
    small_batches(spark)
    return spark.read.parquet(f"{folder}/documents.parquet")


def is_held_out(doc_id: Column) -> Column:
    """The quarter of the documents that no model may learn from: those whose
    ``crc32`` of the id, written as text, leaves 2 when divided by 4."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection, so it adds no collisions)."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def powers(count: int) -> np.ndarray:
    """The first ``count`` powers of an odd constant modulo 2**64."""
    out = np.full(count, _ODD, np.uint64)
    if count:
        out[0] = 1
    return np.multiply.accumulate(out)


def text_chunks(batches: Iterable[pa.RecordBatch], column: str,
                max_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches into runs of rows holding about ``max_bytes`` of
    text, so that memory follows the longest text and not the batch size."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = np.array([len(v.as_buffer()) if v.is_valid else 0 for v in batch.column(column)])
        cuts = np.flatnonzero(np.diff(np.cumsum(sizes) // max_bytes)) + 1
        edges = [0, *cuts.tolist(), batch.num_rows]
        for start, stop in zip(edges[:-1], edges[1:], strict=True):
            if stop > start:
                yield batch.slice(start, stop - start)
