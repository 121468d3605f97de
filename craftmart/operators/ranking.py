"""Frequencies, ranks and top-1 per group, built to survive hot groups.

A customer who holds a large share of all orders may also use a large
share of all craftsmen, so no operator here windows over one group's items:

* ``frequency`` is a grouped count (partial counts before the shuffle);
* ``top_per_group`` is a grouped ``min`` over ``struct(-count, item)``;
* ``rank_within`` ranks through the histogram of counts: per group, the
  distinct count values (at most about the square root of the group's
  order count) are windowed, then joined back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def frequency(lines: DataFrame, keys: Sequence[str], item: str,
              name: str = "n_orders") -> DataFrame:
    """Lines per (keys..., item)."""
    return lines.groupBy(*keys, item).agg(F.count(F.lit(1)).alias(name))


def rank_within(counts: DataFrame, keys: Sequence[str], value: str = "n_orders",
                name: str = "rank_in_customer") -> DataFrame:
    """SQL ``RANK()`` by ``value`` descending within each group of ``keys``:
    1 plus the number of the group's rows with a strictly greater value, so
    ties share a rank and the next rank is skipped."""
    hist = counts.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_rows"))
    w = (Window.partitionBy(*keys).orderBy(F.col(value).desc())
         .rowsBetween(Window.unboundedPreceding, -1))
    hist = hist.withColumn(
        name, (F.coalesce(F.sum("_rows").over(w), F.lit(0)) + 1).cast("int")).drop("_rows")
    return counts.join(hist, [*keys, value], "inner")


def top_per_group(counts: DataFrame, keys: Sequence[str], item: str,
                  value: str = "n_orders", ties: str = "first") -> DataFrame:
    """The item with the greatest ``value`` per group.

    ``ties='first'`` keeps one row, the smallest item among the tied (binary
    order for strings); ``ties='all'`` keeps every tied item.
    """
    if ties == "all":
        ranked = rank_within(counts, keys, value, "_rank")
        return ranked.filter(F.col("_rank") == 1).drop("_rank")
    if ties != "first":
        raise ValueError("ties must be 'first' or 'all'")
    best = counts.groupBy(*keys).agg(
        F.min(F.struct((-F.col(value)).alias("_neg"), F.col(item).alias("_item")))
        .alias("_best"))
    return best.select(*keys, F.col("_best._item").alias(item),
                       (-F.col("_best._neg")).alias(value))
