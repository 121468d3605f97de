"""Incremental maintenance of the customer report.

A refresh reads the last logged high-water mark, finds the warehouse lines
whose fact or any dimension row was loaded strictly after it, and
recomputes every month of each customer owning such a line over that
customer's whole history (the median and the favourites cannot be patched
from a delta). Recomputed rows replace the report rows with the same
(customer, month) and keep their ids; new months get new ids. The new
report goes to a new directory, and the log row that names it, carrying
the new mark, is appended last: a refresh that stops in between leaves
the previous report and mark in force, and a rerun redoes the same work.

Finding the delta does not join every fact to every dimension. Each
table is filtered on its own stamp (a filter Parquet can use to skip row
groups), and the facts that use a changed dimension row are found by its id;
a dimension without changes costs no scan of the fact. Only these candidate
facts are joined to the dimensions to apply the exact rule.

The report is stored in parts, by customer. A refresh reads and rewrites only the
parts of the changed customers, and checks only recomputed rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from craftmart import schemas
from craftmart.functions import ntz
from craftmart.operators.merge import max_id, number_rows
from craftmart.operators.quality import assert_valid
from craftmart.plans import report as rep
from craftmart.session import materialize
from craftmart.sources.warehouse import Warehouse

# The mark of an empty log: older than any load.
FLOOR_MARK = dt.datetime(1900, 1, 1)
REPORT_KEY = ["customer_id", "report_period"]


def read_watermark(log: DataFrame) -> DataFrame:
    """One row: the greatest logged mark, or the floor mark for an empty log."""
    return log.agg(F.coalesce(F.max("load_dttm"), ntz(FLOOR_MARK)).alias("watermark"))


def watermark_value(wh: Warehouse) -> dt.datetime:
    """The warehouse's current mark: the newest log row's (marks only grow,
    since a refresh logs only a later stamp), or the floor mark."""
    row = wh.latest_log_row()
    return FLOOR_MARK if row is None else row.load_dttm


def candidate_facts(fact: DataFrame, products: DataFrame, craftsmen: DataFrame,
                    customers: DataFrame, mark: dt.datetime) -> DataFrame:
    """Facts loaded after ``mark`` or using a dimension row loaded after it, each once."""
    stamp = F.col("load_dttm")
    found = fact.filter(stamp > ntz(mark))
    rest = fact.filter((stamp <= ntz(mark)) | stamp.isNull())
    for dim, id_col in ((products, "product_id"), (craftsmen, "craftsman_id"),
                        (customers, "customer_id")):
        changed = dim.filter(stamp > ntz(mark)).select(id_col)
        found = found.unionByName(rest.join(changed, id_col, "left_semi").select(*fact.columns))
        rest = rest.join(changed, id_col, "left_anti").select(*fact.columns)
    return found


def change_delta(fact: DataFrame, products: DataFrame, craftsmen: DataFrame,
                 customers: DataFrame, mark: dt.datetime) -> DataFrame:
    """Warehouse lines whose fact or any dimension row was loaded strictly
    after ``mark``, with the period and all four stamps."""
    star = rep.star_join(candidate_facts(fact, products, craftsmen, customers, mark),
                         products, craftsmen, customers)
    changed_at = F.greatest(*[F.col(c) for c in rep.STAMPS])
    return star.filter(changed_at > ntz(mark)).select(
        "order_id", "customer_id",
        F.date_format("order_created_date", "yyyy-MM").alias("report_period"), *rep.STAMPS)


def changed_customers(delta: DataFrame) -> DataFrame:
    """Each customer with a delta line, once, with the latest change stamp."""
    return delta.groupBy("customer_id").agg(
        F.max(F.greatest(*[F.col(c) for c in rep.STAMPS])).alias("last_change"))


def next_watermark(delta: DataFrame, mark: dt.datetime) -> DataFrame:
    """One row: the greatest stamp over the delta, or ``mark`` when it is empty."""
    return delta.agg(F.coalesce(F.max(F.greatest(*[F.col(c) for c in rep.STAMPS])),
                                ntz(mark)).alias("watermark"))


def affected_facts(fact: DataFrame, customers_changed: DataFrame) -> DataFrame:
    """Every fact of the changed customers, changed or not."""
    return fact.join(customers_changed.select("customer_id"), "customer_id", "left_semi") \
        .select(*fact.columns)


def affected_history(fact: DataFrame, products: DataFrame, craftsmen: DataFrame,
                     customers: DataFrame, mark: dt.datetime) -> DataFrame:
    """The full history of each changed customer, as report input lines."""
    changed = changed_customers(change_delta(fact, products, craftsmen, customers, mark))
    facts = affected_facts(fact, changed)
    return rep.order_lines(rep.star_join(facts, products, craftsmen, customers)) \
        .select(*rep.ORDER_LINE_COLS)


def recompute_rows(fact: DataFrame, products: DataFrame, craftsmen: DataFrame,
                   customers: DataFrame, customers_changed: DataFrame,
                   top_scope: str = "customer") -> DataFrame:
    """Report rows (without id) of the given customers over all their lines."""
    lines = rep.core_lines(affected_facts(fact, customers_changed), products, craftsmen)
    return rep.report_rows(lines, customers, top_scope)


def recompute_changed(fact: DataFrame, products: DataFrame, craftsmen: DataFrame,
                      customers: DataFrame, mark: dt.datetime,
                      top_scope: str = "customer") -> DataFrame:
    """Every report row of each customer with a line changed after ``mark``."""
    changed = changed_customers(change_delta(fact, products, craftsmen, customers, mark))
    return recompute_rows(fact, products, craftsmen, customers, changed, top_scope)


def refresh_report(wh: Warehouse, top_scope: str = "customer",
                   on_report_written: Callable[[str], None] | None = None) -> dict:
    """One incremental refresh. Returns the customers recomputed, rows
    inserted and updated, the mark and the published version (None when
    nothing changed, in which case nothing is written).

    ``on_report_written`` runs after the report directory is complete and
    before the log row is appended (a hook for audits, and for testing a
    stop at that point).
    """
    mark = watermark_value(wh)
    fact, products = wh.read("f_order"), wh.read("d_product")
    craftsmen, customers = wh.read("d_craftsman"), wh.read("d_customer")
    base = wh.report_version()
    in_parts = base is not None and base.parts is not None
    # One row per changed customer; small next to the fact, and read twice
    # (recompute and report ids), so it is written once to the shared folder.
    seen = Observation()
    changed = materialize(
        changed_customers(change_delta(fact, products, craftsmen, customers, mark)).observe(
            seen, F.count(F.lit(1)).alias("n"), F.max("last_change").alias("watermark"),
            F.collect_set(report_part(base.part_size if in_parts else 1)).alias("parts")),
        "changed-customers")
    summary = seen.get
    if summary["n"] == 0:
        return {"customers": 0, "inserted": 0, "updated": 0, "watermark": mark,
                "version": None}
    rows = recompute_rows(fact, products, craftsmen, customers, changed, top_scope)
    report = wh.read_parts(base.path if base else None, summary["parts"], schemas.REPORT)
    # The recomputed rows (changed customers only) take the ids they already
    # have; written once, they are the small side of the join that keeps the
    # other rows of the same parts.
    ids = (report.select(*REPORT_KEY, "id")
           .join(changed.select("customer_id"), "customer_id", "left_semi"))
    seen, is_new = Observation(), F.col("id").isNull()
    matched = materialize(rows.join(ids, REPORT_KEY, "left").observe(
        seen, F.count_if(is_new).alias("new"), F.count_if(~is_new).alias("old")), "recomputed-rows")
    n_new, n_old = seen.get["new"], seen.get["old"]
    spec = schemas.REPORT_SPEC
    assert_valid(matched, [c for c in spec.required if c != "id"], spec.key, spec.name)
    kept = report.join(matched.select(*REPORT_KEY), REPORT_KEY, "left_anti")
    nxt = kept.unionByName(matched.filter(~is_new).select(*report.columns))
    last = base.max_id if in_parts else max_id(report, "id")
    if n_new:
        new = number_rows(matched.filter(is_new).drop("id"), "id", last, REPORT_KEY, n_new)
        nxt = nxt.unionByName(new.select(*report.columns))
    name = wh.new_report_version()
    size = base.part_size if in_parts else (n_new + n_old) // wh.part_report_rows + 1
    version = wh.write_parts("customer_report", wh.report_path(name), nxt, spec, report_part(size), size,
                             base.path if in_parts else None)
    version.max_id = last + n_new
    wh.publish_many([version])
    if on_report_written is not None:
        on_report_written(name)
    wh.append_log(summary["watermark"], name)
    return {"customers": summary["n"], "inserted": n_new, "updated": n_old,
            "watermark": summary["watermark"], "version": name}


def report_part(parts: int) -> Column:
    """The part of the report, of so many, that holds a customer."""
    return F.pmod(F.xxhash64("customer_id"), F.lit(parts)).cast("long")
