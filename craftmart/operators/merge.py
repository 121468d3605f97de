"""Upserts, surrogate ids and report-row maintenance as DataFrame transforms.

Plain Parquet has no MERGE or identity column. Each operator here is a
pure function from the current table and its changes to the next table;
``sources.Warehouse`` stores the result in a new directory.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from craftmart.functions.scalar import ntz
from craftmart.session import materialize

# monotonically_increasing_id() puts the partition index above bit 33 and
# the row's position within the partition below it.
_POSITION_BITS = 33

STATE = "_merge_state"


def assign_ids(rows: DataFrame, id_col: str, after: int,
               order_by: Sequence[str]) -> DataFrame:
    """Give each row a unique id ``after + n``, n = 1, 2, ... in ``order_by`` order.

    No single task sees all rows. The rows are range-partitioned on
    ``order_by`` and sorted within partitions; each row's partition index
    and position within it come from ``monotonically_increasing_id`` in that
    same stage, and the rows are written once to the shared folder, so the
    positions are fixed whatever later stages retry. Only the per-partition
    row counts, one small row per partition, are summed into offsets. The
    ids equal ``after + row_number() over (order by order_by)`` whatever the
    input partitioning or row order, provided ``order_by`` is unique.
    """
    order = [F.col(c).asc_nulls_first() for c in order_by]
    ranged = rows.repartitionByRange(*order).sortWithinPartitions(*order) \
        .withColumn("_mid", F.monotonically_increasing_id())
    placed = materialize(ranged, "ids") \
        .withColumn("_part", F.shiftright(F.col("_mid"), _POSITION_BITS)) \
        .withColumn("_pos", F.col("_mid").bitwiseAND((1 << _POSITION_BITS) - 1))
    sizes = placed.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: a proven-small side, so the window below runs
    # on a handful of rows and the broadcast is bounded by the partition count.
    offsets = sizes.withColumn(
        "_offset",
        F.coalesce(F.sum("_n").over(Window.orderBy("_part")
                                    .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    out = placed.join(F.broadcast(offsets.select("_part", "_offset")), "_part", "inner")
    return out.withColumn(id_col, (F.lit(after) + F.col("_offset") + F.col("_pos") + 1)
                          .cast("long")).drop("_mid", "_part", "_pos", "_offset")


# This many rows are numbered in a single task; it takes one stage instead of several.
FEW_ROWS = 100_000


def number_rows(rows: DataFrame, id_col: str, after: int, order_by: Sequence[str],
                count: int) -> DataFrame:
    """The ids of ``assign_ids`` for ``count`` rows, a number that the caller knows."""
    if count > FEW_ROWS:
        return assign_ids(rows, id_col, after, order_by)
    order = Window.orderBy(*[F.col(c).asc_nulls_first() for c in order_by])
    return rows.withColumn(id_col, (F.lit(after) + F.row_number().over(order)).cast("long"))


def max_id(df: DataFrame, id_col: str) -> int:
    """The largest id in ``df``, or 0 for an empty table (one scalar to the driver)."""
    value = df.agg(F.max(id_col)).collect()[0][0]
    return int(value) if value is not None else 0


def _changed(cols: Sequence[str], left: str, right: str) -> Column:
    diffs = [~F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}")) for c in cols]
    out = F.lit(False)
    for d in diffs:
        out = out | d
    return out


def unique_source(source: DataFrame, keys: Sequence[str],
                  value_cols: Sequence[str]) -> DataFrame:
    """``source`` reduced to (keys, value_cols), failing when two rows share a
    key. The check is a grouped count on the key, so a following join on
    the same key reuses its partitioning."""
    keys = list(keys)
    src = (source.select(*keys, *value_cols).groupBy(*keys)
           .agg(F.count(F.lit(1)).alias("_n"),
                F.max(F.struct(*[F.col(c) for c in value_cols])).alias("_v")))
    src = src.select(*keys, F.when(F.col("_n") == 1, F.col("_v")).otherwise(
        F.raise_error(F.concat(F.lit("two source rows share the merge key "),
                               F.to_json(F.struct(*[F.col(k) for k in keys]))))).alias("_v"))
    return src.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in value_cols])


def merge_delta(target: DataFrame, source: DataFrame, keys: Sequence[str],
                update_cols: Sequence[str], id_col: str, checked: bool = False,
                large: bool = False) -> DataFrame:
    """The rows a type-1 merge would write: source rows whose key is new
    (``id_col`` NULL) or whose values differ from a matching target row
    (that row's id). A key the target holds twice yields both ids. NULL
    keys never match. Only key, id and value columns of the target are read.

    The source is used twice, so it should be a stored table, unless it is ``large``:
    then it is used once, and one grouped by ``keys`` is not moved again. Two source
    rows with one key fail the merge; ``checked`` says that there are none.
    """
    keys = list(keys)
    src = source.select(*keys, *update_cols) if checked else unique_source(source, keys, update_cols)
    old = target.select(id_col, *keys, *[F.col(c).alias(f"_old_{c}") for c in update_cols])
    if not large:
        # The target is cut to the batch's keys first. They are the right side of a
        # semi-join, which Spark broadcasts when they measure small, so that a large
        # target isn't shuffled for a small batch.
        old = old.join(source.select(*keys), keys, "left_semi")
    joined = src.join(old, keys, "left")
    changed = F.lit(False)
    for c in update_cols:
        changed = changed | ~F.col(c).eqNullSafe(F.col(f"_old_{c}"))
    return joined.filter(F.col(id_col).isNull() | changed).select(id_col, *keys, *update_cols)


def apply_delta(target: DataFrame, delta: DataFrame, new: DataFrame | None,
                update_cols: Sequence[str], id_col: str, batch_ts: dt.datetime,
                stamp_col: str = "load_dttm") -> DataFrame:
    """The next table from a (materialized) merge delta and its new rows.

    Changed rows are overwritten by id and restamped; ``new`` rows, numbered
    already, are added with the stamp. The target is joined only to the changed
    rows, a side that adaptive execution broadcasts when it is measured small,
    so a large target is read and rewritten without a shuffle.
    """
    upd = delta.filter(F.col(id_col).isNotNull()).select(
        id_col, *[F.col(c).alias(f"_new_{c}") for c in update_cols], F.lit(True).alias("_hit"))
    hit, values = F.col("_hit").isNotNull(), {c: F.col(f"_new_{c}") for c in update_cols}
    values[stamp_col] = ntz(batch_ts)
    out = target.join(upd, id_col, "left").select(*[
        F.when(hit, values[c]).otherwise(F.col(c)).alias(c) if c in values else F.col(c)
        for c in target.columns])
    if new is None:
        return out
    fill = [F.col(c) if c in new.columns else
            (ntz(batch_ts).alias(c) if c == stamp_col else
             F.lit(None).cast(target.schema[c].dataType).alias(c))
            for c in target.columns]
    return out.unionByName(new.select(*fill))


def upsert(target: DataFrame, source: DataFrame, keys: Sequence[str],
           update_cols: Sequence[str], id_col: str, batch_ts: dt.datetime,
           touch_unchanged: bool = True, stamp_col: str = "load_dttm",
           id_order: Sequence[str] | None = None, after: int | None = None) -> DataFrame:
    """MERGE ``source`` into ``target`` on ``keys``.

    * A target row whose key matches takes the source's ``update_cols``,
      NULLs included. Its stamp becomes ``batch_ts`` if a value changed, or
      always when ``touch_unchanged``.
    * Target rows without a match are left as they are; nothing is deleted.
    * Source rows without a match are inserted with new ids above the
      target's largest, stamped ``batch_ts``.
    * A NULL in a key never matches. Two source rows with one key fail the
      merge.

    ``after`` is the target's largest id when the caller knows it.
    The result carries ``_merge_state``: 'inserted', 'updated', 'unchanged'
    (matched, same values) or 'untouched' (no source row).
    """
    keys = list(keys)
    src_cols = [*keys, *update_cols]
    # The key-uniqueness check is an aggregation on the join key, so the
    # join below reuses its hash partitioning.
    src = (source.select(*src_cols).groupBy(*keys)
           .agg(F.count(F.lit(1)).alias("_n"),
                F.max(F.struct(*[F.col(c) for c in update_cols])).alias("_v")))
    src = src.select(*keys, F.when(F.col("_n") == 1, F.col("_v")).otherwise(
        F.raise_error(F.concat(F.lit("two source rows share the merge key "),
                               F.to_json(F.struct(*[F.col(k) for k in keys]))))).alias("_v"))
    src = src.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in update_cols],
                     F.lit(True).alias("_in_src"))
    tgt = target.withColumn("_in_tgt", F.lit(True))
    joined = tgt.alias("t").join(src.alias("s"), [F.col(f"t.{k}") == F.col(f"s.{k}")
                                                  for k in keys], "full_outer")
    matched = F.col("t._in_tgt").isNotNull() & F.col("s._in_src").isNotNull()
    changed = _changed(update_cols, "t", "s")
    state = (F.when(F.col("t._in_tgt").isNull(), F.lit("inserted"))
             .when(F.col("s._in_src").isNull(), F.lit("untouched"))
             .when(changed, F.lit("updated"))
             .otherwise(F.lit("unchanged")))
    touched = matched & (F.lit(touch_unchanged) | changed)
    out_cols = []
    for name in target.columns:
        if name in keys:
            out_cols.append(F.coalesce(F.col(f"t.{name}"), F.col(f"s.{name}")).alias(name))
        elif name in update_cols:
            out_cols.append(F.when(F.col("s._in_src").isNotNull(), F.col(f"s.{name}"))
                            .otherwise(F.col(f"t.{name}")).alias(name))
        elif name == stamp_col:
            out_cols.append(F.when(touched | F.col("t._in_tgt").isNull(),
                                   ntz(batch_ts))
                            .otherwise(F.col(f"t.{name}")).alias(name))
        else:
            out_cols.append(F.col(f"t.{name}").alias(name))
    # Written once, since old and new rows are both taken from it.
    merged = materialize(joined.select(*out_cols, state.alias(STATE)), "merged")
    existing = merged.filter(F.col(STATE) != "inserted")
    inserted = merged.filter(F.col(STATE) == "inserted")
    after = max_id(target, id_col) if after is None else after
    new_rows = assign_ids(inserted.drop(id_col), id_col, after, id_order or keys)
    return existing.unionByName(new_rows.select(*existing.columns))


def flag_existing(df: DataFrame, target: DataFrame, keys: Sequence[str],
                  name: str = "in_report") -> DataFrame:
    """``df`` with a boolean: does ``target`` hold a row with the same key?

    The target side is reduced to distinct keys first, so rows never multiply.
    """
    present = target.select(*keys).distinct().withColumn(name, F.lit(True))
    return df.join(present, list(keys), "left").select(
        *[df[c] for c in df.columns], F.coalesce(F.col(name), F.lit(False)).alias(name))


def split_by_existence(rows: DataFrame, target: DataFrame,
                       keys: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """(new, existing): rows whose key the target lacks, and rows it holds."""
    present = target.select(*keys)
    return rows.join(present, list(keys), "left_anti"), rows.join(present, list(keys), "left_semi")


def insert_missing(report: DataFrame, rows: DataFrame, keys: Sequence[str],
                   id_col: str = "id") -> DataFrame:
    """The report plus each row whose key it lacks, given new ids above its largest."""
    new, _ = split_by_existence(rows, report, keys)
    new = assign_ids(new.drop(id_col) if id_col in new.columns else new, id_col,
                     max_id(report, id_col), keys)
    return report.unionByName(new.select(*report.columns))


def update_from(report: DataFrame, rows: DataFrame, keys: Sequence[str],
                id_col: str = "id") -> DataFrame:
    """``UPDATE report FROM rows``: matching rows take every column but the
    id from ``rows`` (NULLs included); others stay; no row is added."""
    keys = list(keys)
    src = rows.select(*[c for c in rows.columns if c != id_col]).withColumn("_hit", F.lit(True))
    joined = report.alias("r").join(src.alias("s"), keys, "left")
    cols = []
    for name in report.columns:
        if name in keys:
            cols.append(F.col(name))
        elif name == id_col:
            cols.append(F.col(f"r.{name}").alias(name))
        else:
            cols.append(F.when(F.col("s._hit").isNotNull(), F.col(f"s.{name}"))
                        .otherwise(F.col(f"r.{name}")).alias(name))
    return joined.select(*cols)
