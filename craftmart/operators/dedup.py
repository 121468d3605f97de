"""Picking one row per key.

Two rules are used by the load:

* ``latest_per_key``: the row with the greatest ordering value wins; exact
  repeats collapse; two *differing* rows tied at the top are an error,
  because the source gives no way to choose between them.
* ``pick_per_key``: a total order (for example delivered_at, then order id)
  chooses, so ties cannot arise.

Both are single aggregations over structs, not windows: partial
aggregation keeps one candidate per key per task before the shuffle, so a
key with many versions never gathers all its rows in one place.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def row_fingerprint(cols: Sequence[str]) -> Column:
    """A 64-bit hash of a row's values; NULL positions are hashed too, so
    rows that differ only in where their NULLs are get different hashes."""
    return F.xxhash64(*[F.col(c) for c in cols], *[F.col(c).isNull() for c in cols])


def pick_per_key(df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]) -> DataFrame:
    """One row per key: the row with the greatest (order_cols..., whole row).

    The whole row breaks any remaining tie, so the choice is deterministic
    whatever the partitioning or the input order.
    """
    others = [c for c in df.columns if c not in keys]
    # Each column once, since this struct is what the shuffle moves.
    rank = F.struct(*order_cols, *[c for c in others if c not in order_cols])
    picked = df.groupBy(*keys).agg(F.max(rank).alias("_best"))
    return picked.select(*[F.col(k) for k in keys],
                         *[F.col(f"_best.{c}").alias(c) for c in others]
                         ).select(*df.columns)


def latest_per_key(df: DataFrame, keys: Sequence[str], order_col: str,
                   check_ties: bool = True, keep: Sequence[str] | None = None) -> DataFrame:
    """One row per key: its row with the greatest ``order_col``.

    Exact repeats of the winning row collapse. If two differing rows share
    the greatest value the job fails instead of choosing. The check rides on
    the same aggregation: among rows at the top value, the greatest and the
    least row fingerprint must agree (a 64-bit hash, so a conflict can only
    go unnoticed on a hash collision; the pick itself stays deterministic).

    With ``keep``, only the keys and these columns are returned, and moved over
    the network; all columns of ``df`` still count as a difference.
    """
    fp = row_fingerprint([c for c in df.columns if c not in keys])
    columns = df.columns if keep is None else [*keys, *keep]
    others = [c for c in columns if c not in keys]
    hi = F.struct(order_col, fp.alias("_h"), *[c for c in others if c != order_col])
    lo = F.struct(order_col, F.bitwise_not(fp).alias("_h"))
    picked = df.groupBy(*keys).agg(F.max(hi).alias("_hi"), F.max(lo).alias("_lo"))
    if check_ties:
        conflict = F.col("_hi._h") != F.bitwise_not(F.col("_lo._h"))
        picked = picked.withColumn("_hi", F.when(~conflict, F.col("_hi")).otherwise(
            F.raise_error(F.concat(
                F.lit(f"differing rows share the latest {order_col} for "),
                F.to_json(F.struct(*[F.col(k) for k in keys]))))))
    return picked.select(*[F.col(k) for k in keys],
                         *[F.col(f"_hi.{c}").alias(c) for c in others]
                         ).select(*columns)
