"""Data-quality operators: presence, repeated keys, value ranges, implausible
values and constraint checks.

All of them are aggregations, joins back to aggregates, or filters; none
collects rows to the driver except the one summary row of ``assert_valid``.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from craftmart import schemas


class ConstraintViolation(ValueError):
    """Required-column NULLs or repeated keys were found before a write."""


def presence(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table: its row count and whether it holds any rows."""
    frames = [df.agg(F.count(F.lit(1)).alias("row_count"))
              .select(F.lit(name).alias("table_name"), "row_count")
              for name, df in tables.items()]
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out.withColumn("has_rows", F.col("row_count") > 0)


def with_key_count(df: DataFrame, keys: Sequence[str], name: str = "duplicate_count") -> DataFrame:
    """Attach to each row the number of rows sharing its key; NULLs group together.

    Counted with a partial-then-final aggregation and joined back on a
    null-safe key, rather than a window: a hot key then costs one row on the
    build side (and a split partition under adaptive skew handling) instead
    of one window partition holding all its rows.
    """
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))
    cond = [df[k].eqNullSafe(counts[k]) for k in keys]
    return df.join(counts, cond, "inner").select(df["*"], counts[name])


def duplicate_rows(df: DataFrame, keys: Sequence[str],
                   order_by: Sequence[str] | None = None) -> DataFrame:
    """Every row whose key occurs more than once, with ``duplicate_count``.

    The repeated keys are found with an aggregation (partial counts before
    the shuffle) and the rows picked with a semi-join, so a hot key never
    builds one large window partition. NULL keys group together through a
    null-safe join.
    """
    repeated = (df.groupBy(*keys).agg(F.count(F.lit(1)).alias("duplicate_count"))
                .filter(F.col("duplicate_count") > 1))
    cond = [df[k].eqNullSafe(repeated[k]) for k in keys]
    out = df.join(repeated, cond, "inner").select(df["*"], repeated["duplicate_count"])
    if order_by:
        out = out.orderBy(*[F.col(c).asc_nulls_last() for c in order_by])
    return out


def value_range(df: DataFrame, col: str, max_name: str, min_name: str) -> DataFrame:
    """Latest and earliest value of ``col`` in one row; NULLs are ignored."""
    return df.agg(F.max(col).alias(max_name), F.min(col).alias(min_name))


def implausible_birthdays(people: DataFrame, birthday: str, as_of: dt.date,
                          min_age: int) -> DataFrame:
    """Rows whose birthday lies after ``as_of`` ('future') or after ``as_of``
    minus ``min_age`` years ('under_age'); NULL birthdays are skipped."""
    limit = F.add_months(F.lit(as_of), -12 * min_age)
    reason = (F.when(F.col(birthday) > F.lit(as_of), F.lit("future"))
              .when(F.col(birthday) > limit, F.lit("under_age")))
    return people.withColumn("reason", reason).filter(F.col("reason").isNotNull())


def violations(df: DataFrame, table_name: str, not_null: Sequence[str],
               unique: Sequence[str]) -> DataFrame:
    """One row per rule: 'not_null:<col>' counts NULL rows; 'unique:<col>'
    counts rows whose value occurs in more than one row.

    The NULL counts are one pass of ``count_if``; each uniqueness rule is a
    grouped count with partial aggregation, so nothing collects per key.
    """
    null_counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in not_null])
    frames = [null_counts.select(F.lit(table_name).alias("table_name"),
                                 F.lit(f"not_null:{c}").alias("rule"),
                                 F.col(c).cast("long").alias("violations"))
              for c in not_null]
    for col in unique:
        counts = df.groupBy(col).agg(F.count(F.lit(1)).alias("n"))
        frames.append(counts.agg(
            F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0))
            .cast("long").alias("violations"))
            .select(F.lit(table_name).alias("table_name"),
                    F.lit(f"unique:{col}").alias("rule"), "violations"))
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def assert_valid(df: DataFrame, required: Sequence[str], key: Sequence[str],
                 what: str, extra: dict[str, Column] | None = None):
    """Raise ``ConstraintViolation`` if a required column holds a NULL or the
    key repeats; return the summary row, with any ``extra`` aggregates.

    One aggregation computes everything: NULL counts with ``count_if``, and
    repeated keys as the row count minus the distinct key count (Spark
    plans the distinct count as a two-level aggregation, partial before the
    shuffle). Only the one summary row reaches the driver.
    """
    aggs: list[Column] = [F.count(F.lit(1)).alias("_rows")]
    if key:
        any_null = F.lit(False)
        for k in key:
            any_null = any_null | F.col(k).isNull()
        aggs.append(F.count_distinct(*[F.col(k) for k in key]).alias("_keys"))
        aggs.append(F.count_if(any_null).alias("_key_null_rows"))
    aggs += [F.count_if(F.col(c).isNull()).alias(f"_null_{c}") for c in required]
    aggs += [expr.alias(name) for name, expr in (extra or {}).items()]
    row = df.agg(*aggs).collect()[0]
    problems = []
    if key:
        repeated = row["_rows"] - row["_keys"] - row["_key_null_rows"]
        if repeated > 0:
            problems.append(f"{repeated} row(s) repeat a key on {tuple(key)}")
    for c in required:
        if row[f"_null_{c}"]:
            problems.append(f"{row[f'_null_{c}']} NULL(s) in {c}")
    if problems:
        raise ConstraintViolation(f"{what}: " + "; ".join(problems))
    return row


def constraint_report(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """The rule counts for both raw extracts."""
    return violations(orders, "craft_products_orders",
                      schemas.SOURCE_ORDER_RULES["not_null"],
                      schemas.SOURCE_ORDER_RULES["unique"]).unionByName(
        violations(customers, "source_customers",
                   schemas.SOURCE_CUSTOMER_RULES["not_null"],
                   schemas.SOURCE_CUSTOMER_RULES["unique"]))
