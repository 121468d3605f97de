"""Loading one source batch into the star schema.

Order of work: look the batch's craftsmen, products and customers up in the
dimensions; stage its orders (latest versions, customer join, quarantine) with
references to them; merge the dimensions that have something to merge; then
merge the order fact. A merge writes only the parts of a table that
hold changed rows, to a new directory. Everything is published together at the
end, so a failed stage leaves the earlier published tables in force.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from craftmart import schemas
from craftmart.functions import ntz
from craftmart.operators.dedup import pick_per_key
from craftmart.operators.merge import apply_delta, merge_delta, number_rows, upsert
from craftmart.plans import staging
from craftmart.session import materialize, small_table
from craftmart.sources.warehouse import Version, Warehouse


# The keys of more orders than this are too large for Spark to broadcast by default.
MANY_ORDERS = 300_000


# Up to so many members, the chance that two have the same 64-bit hash is under one in ten million.
FEW_MEMBERS = 1_000_000


class StaleBatch(ValueError):
    """A load stamp that is not later than every stamp already stored."""


class SharedReference(ValueError):
    """Two members of a batch with the same hash; loaded in separate batches, they don't meet."""


def merge_dimension(dim: DataFrame, tuples: DataFrame, spec: schemas.TableSpec,
                    batch_ts: dt.datetime, touch_unchanged: bool = False,
                    after: int | None = None) -> DataFrame:
    """Upsert natural-key tuples into a type-1 dimension (with ``_merge_state``)."""
    return upsert(dim, tuples, spec.natural_key, spec.update_cols, spec.id_col, batch_ts,
                  touch_unchanged=touch_unchanged, after=after)


def merge_craftsmen(dim: DataFrame, rows: DataFrame, batch_ts: dt.datetime,
                    touch_unchanged: bool = False, after: int | None = None) -> DataFrame:
    return merge_dimension(dim, staging.craftsman_tuples(rows), schemas.CRAFTSMAN_SPEC,
                           batch_ts, touch_unchanged, after)


def merge_products(dim: DataFrame, rows: DataFrame, batch_ts: dt.datetime,
                   touch_unchanged: bool = False, after: int | None = None) -> DataFrame:
    return merge_dimension(dim, staging.product_tuples(rows), schemas.PRODUCT_SPEC,
                           batch_ts, touch_unchanged, after)


def merge_customers(dim: DataFrame, rows: DataFrame, batch_ts: dt.datetime,
                    touch_unchanged: bool = False, after: int | None = None) -> DataFrame:
    return merge_dimension(dim, staging.customer_tuples(rows), schemas.CUSTOMER_SPEC,
                           batch_ts, touch_unchanged, after)


def resolve_keys(rows: DataFrame, ids: list[DataFrame]) -> DataFrame:
    """Staged orders (``source_order_id``) with the warehouse ids of their customer,
    craftsman and product in place of the references to them.

    ``ids`` has a table from ``member_ids`` for each dimension, so orders are moved
    without any description. Adaptive execution splits the partition of a hot
    reference (the wholesale customer) across tasks.
    """
    for known in ids:
        ref = known.columns[0]
        rows = rows.join(known, ref, "left").drop(ref)
    return rows.withColumnRenamed("order_id", "source_order_id")


def fact_source(resolved: DataFrame) -> DataFrame:
    """One candidate per fact key: latest delivery, then greatest source order id."""
    cols = ["product_id", "craftsman_id", "customer_id", "order_created_date",
            "order_completion_date", "order_status", "delivered_at", "source_order_id"]
    return pick_per_key(resolved.select(*cols), list(schemas.ORDER_SPEC.natural_key),
                        ["delivered_at", "source_order_id"])


def merge_orders(fact: DataFrame, resolved: DataFrame, batch_ts: dt.datetime,
                 touch_unchanged: bool = False, after: int | None = None) -> DataFrame:
    """Upsert resolved candidates into the fact (with ``_merge_state``):
    status and completion date overwrite, NULLs included."""
    spec = schemas.ORDER_SPEC
    return upsert(fact, fact_source(resolved), spec.natural_key, spec.update_cols,
                  spec.id_col, batch_ts, touch_unchanged=touch_unchanged, after=after)


def max_stamp(wh: Warehouse) -> dt.datetime | None:
    """The latest load stamp stored in any warehouse table, from the figures
    the catalog records with each version (no table scan once recorded)."""
    stamps = [wh.max_stamp(n) for n in ("d_craftsman", "d_product", "d_customer", "f_order")]
    stamps = [s for s in stamps if s is not None]
    return max(stamps) if stamps else None


@dataclass
class Merged:
    """What a merge did to a table: ``schemas.LOAD_COUNTS``, the version to publish
    and the new rows with their ids (both None if there are none)."""

    counts: tuple
    version: Version | None = None
    new: DataFrame | None = None


def merge_changes(wh: Warehouse, name: str, changes: DataFrame, batch_ts: dt.datetime) -> Merged:
    """Write the next version of table ``name`` from ``changes``: its id column
    (NULL for new rows), natural key and update columns.

    The changes are written first, and counted on the way. Without any, no version
    is written. Otherwise only the parts that hold a changed id, and those that the new
    ids fall into, are read and rewritten.
    """
    spec = schemas.WAREHOUSE_SPECS[name]
    current = wh.current(name)
    size = current.part_size if current and current.part_size else wh.part_ids
    part = F.floor(F.col(spec.id_col) / size)
    seen, is_new = Observation(), F.col(spec.id_col).isNull()
    delta = materialize(changes.observe(
        seen, F.count_if(is_new).alias("new"), F.count_if(~is_new).alias("changed"),
        F.collect_set(part).alias("parts")), f"delta-{name}")
    n_new, n_changed = seen.get["new"], seen.get["changed"]
    last, before, _ = wh.stats(name)
    counts = (name, before, n_new, n_changed, before + n_new)
    if n_new + n_changed == 0:
        return Merged(counts)

    new, touched = None, set(seen.get["parts"])
    if n_new:
        new = number_rows(delta.filter(is_new).drop(spec.id_col), spec.id_col, last,
                          spec.natural_key, n_new)
        touched |= set(range((last + 1) // size, (last + n_new) // size + 1))
    in_parts = current is not None and current.parts is not None
    target = wh.read_parts(current.path, sorted(touched), spec.schema) if in_parts else wh.read(name)
    version = wh.write_parts(
        name, wh.new_dir(name), apply_delta(target, delta, new, spec.update_cols, spec.id_col, batch_ts),
        spec, part, size, current.path if in_parts else None)
    version.max_id, version.rows, version.max_stamp = last + n_new, before + n_new, batch_ts
    return Merged(counts, version, new)


def merge_table(wh: Warehouse, name: str, source: DataFrame, batch_ts: dt.datetime) -> Merged:
    """Type-1 merge of ``source`` (natural key and update columns) into a table."""
    spec = schemas.WAREHOUSE_SPECS[name]
    source = materialize(source.select(*spec.natural_key, *spec.update_cols), f"source-{name}")
    return merge_changes(wh, name, merge_delta(wh.read(name), source, spec.natural_key, spec.update_cols,
                                               spec.id_col), batch_ts)


DIMENSIONS = (schemas.CRAFTSMAN_SPEC, schemas.PRODUCT_SPEC, schemas.CUSTOMER_SPEC)


def ref_col(spec: schemas.TableSpec) -> str:
    return f"{spec.name}_ref"


def look_up_members(members: DataFrame, wh: Warehouse, spec: schemas.TableSpec) -> tuple[DataFrame, int]:
    """The batch's members of a dimension with their warehouse id, NULL for new ones, and
    whether they are new or have other values than are stored (``differs``);
    and how many do. A member that is stored twice gives a row for each."""
    stored = wh.read(spec.name).select(spec.id_col, *spec.natural_key,
                                       *[F.col(c).alias(f"_stored_{c}") for c in spec.update_cols])
    differs = F.col(spec.id_col).isNull()
    for c in spec.update_cols:
        differs = differs | ~F.col(c).eqNullSafe(F.col(f"_stored_{c}"))
    seen = Observation()
    found = materialize(members.join(stored, list(spec.natural_key), "left").select(
        "ref", spec.id_col, *spec.natural_key, *spec.update_cols, differs.alias("differs"))
        .observe(seen, F.count_if("differs").alias("n"), F.count(F.lit(1)).alias("all")), f"members-{spec.name}")
    if spec is not schemas.CUSTOMER_SPEC and seen.get["all"] > FEW_MEMBERS and staging.share_refs(found, spec):
        raise SharedReference(f"{spec.name}: two members have the same hash")
    return found, seen.get["n"]


def member_changes(rows: DataFrame, members: DataFrame, spec: schemas.TableSpec) -> DataFrame:
    """The new and changed members among those of the staged ``rows``, with the
    values of the latest row of each."""
    latest = rows.groupBy(F.col(ref_col(spec)).alias("ref")).agg(
        F.max(F.struct(*staging.LATEST_FIRST)).alias("_latest"))
    return pick_per_key(members.join(latest, "ref"), [*spec.natural_key, spec.id_col], ["_latest"]) \
        .filter("differs").select(spec.id_col, *spec.natural_key, *spec.update_cols)


def member_ids(members: DataFrame, new: DataFrame | None, spec: schemas.TableSpec) -> DataFrame:
    """The warehouse id for each reference, once the ``new`` members have theirs."""
    if new is not None:
        new = new.select(*spec.natural_key, F.col(spec.id_col).alias("_new_id"))
        members = members.join(new, list(spec.natural_key), "left") \
            .withColumn(spec.id_col, F.coalesce(spec.id_col, "_new_id"))
    return members.select(F.col("ref").alias(ref_col(spec)), spec.id_col)


def retry_quarantined(wh: Warehouse, orders: DataFrame, customers: DataFrame, since: dt.datetime,
                      batch_ts: dt.datetime) -> DataFrame:
    """Load the orders delivered from ``since`` on, and try those in the quarantine again.

    ``orders`` is the whole extract, so that an order in the quarantine counts at its
    latest row. Orders that can be loaded now leave the quarantine; the others stay
    with their present reasons, also those that the extract no longer holds. A
    retry without new rows loads nothing.
    """
    waiting = wh.read("quarantine").select("order_id").distinct()
    is_new = F.col("delivered_at") >= ntz(since)
    again = orders.filter(~is_new).join(waiting, "order_id", "left_semi").select(*orders.columns)
    return load_warehouse(wh, orders.filter(is_new).unionByName(again), customers, batch_ts, retried=True)


def load_warehouse(wh: Warehouse, orders: DataFrame, customers: DataFrame, batch_ts: dt.datetime,
                   latest: dt.datetime | None = None, retried: bool = False) -> DataFrame:
    """Load one batch; return rows_before, inserted, updated and rows_after
    per warehouse table."""
    return load_batch(wh, orders, customers, batch_ts, latest, retried)[0]


def load_batch(wh: Warehouse, orders: DataFrame, customers: DataFrame, batch_ts: dt.datetime,
               latest: dt.datetime | None = None, retried: bool = False) -> tuple[DataFrame, DataFrame]:
    """Load one batch; return the counts of ``load_warehouse``, and the batch's usable
    orders with their warehouse ids (see ``resolve_keys``). With ``retried``, the
    batch's orders that were in the quarantine leave it unless they are unusable again.

    The batch stamp must be later than every stored stamp (``latest``, taken
    from the catalog's figures unless the caller has it), so the report's
    strict "loaded after the mark" test sees each load exactly once.
    """
    latest = max_stamp(wh) if latest is None else latest
    if latest is not None and batch_ts <= latest:
        raise StaleBatch(f"batch_ts {batch_ts} is not later than stored stamp {latest}")

    # Descriptions of members are compared with the dimensions once per member. The
    # orders, which are many more, are moved with references to them only.
    members = {spec.name: look_up_members(
        staging.customer_members(customers) if spec is schemas.CUSTOMER_SPEC else staging.order_members(orders, spec),
        wh, spec) for spec in DIMENSIONS}
    # The staged batch feeds the quarantine, the dimensions and the facts;
    # writing it once to the shared folder cuts the lineage back to the raw
    # extracts, so a lost executor does not re-run the deduplication.
    seen, is_usable = Observation(), F.size("reasons") == 0
    created = F.when(is_usable, F.col("order_created_date"))
    batch = materialize(staging.staged_refs(orders, members["d_customer"][0]).observe(
        seen, F.count_if(~is_usable).alias("unusable"), F.count_if(is_usable).alias("usable"),
        F.min(created).alias("first"), F.max(created).alias("last")), "staged-batch")
    pending = []
    if seen.get["unusable"] or retried:
        path = wh.new_dir("quarantine")
        aside = schemas.conform(staging.quarantine(batch).withColumn("load_dttm", ntz(batch_ts)), schemas.QUARANTINE)
        if retried:
            aside = aside.unionByName(wh.read("quarantine").join(batch.select("order_id"), "order_id", "left_anti"))
        aside.write.mode("errorifexists").parquet(path)
        pending.append(Version("quarantine", path) if retried else wh.slice_of("quarantine", path))

    usable, counts, ids = batch.filter(is_usable).drop("reasons"), [], []
    for spec in DIMENSIONS:
        known, n_differ = members[spec.name]
        before = wh.row_count(spec.name)
        merged = Merged((spec.name, before, 0, 0, before))
        if n_differ:
            merged = merge_changes(wh, spec.name, member_changes(usable, known, spec), batch_ts)
        counts.append(merged.counts)
        pending += [merged.version] if merged.version else []
        ids.append(member_ids(known, merged.new, spec))
    resolved = resolve_keys(usable, ids)

    merged = Merged(("f_order", wh.row_count("f_order"), 0, 0, wh.row_count("f_order")))
    if seen.get["first"] is not None:
        spec, facts, large = schemas.ORDER_SPEC, fact_source(resolved), seen.get["usable"] > MANY_ORDERS
        if not large:
            facts = materialize(facts, "fact-source")
        # The batch's range of creation dates lets the merge skip most of the fact.
        near = wh.read("f_order").filter(
            F.col("order_created_date").between(F.lit(seen.get["first"]), F.lit(seen.get["last"])))
        merged = merge_changes(wh, "f_order", merge_delta(
            near, facts, spec.natural_key, spec.update_cols, spec.id_col, checked=True, large=large), batch_ts)
    counts.append(merged.counts)
    pending += [merged.version] if merged.version else []
    # Quarantine, dimensions, fact and the record of this load become current
    # together, after all are written.
    wh.publish_many([*pending, Version("load_history", None, max_stamp=batch_ts,
                                       loaded=[{"table_name": name, "inserted": new, "updated": changed}
                                               for name, _, new, changed, _ in counts])])
    return small_table(wh.spark, counts, schemas.LOAD_COUNTS), resolved
