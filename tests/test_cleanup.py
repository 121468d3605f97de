"""Deleting what no current table uses."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from craftmart import jobs
from craftmart.plans import incremental, load
from craftmart.plans.tables import read_sources, read_star
from craftmart.sources.warehouse import Warehouse
from tests.helpers import bag

TABLES = ["d_craftsman", "d_product", "d_customer", "f_order"]


def test_only_unused_files_go(spark, sf0001, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"), part_ids=100, part_report_rows=200)
    star = read_star(spark, sf0001)
    for name, table in zip(TABLES, [star.craftsmen, star.products, star.customers, star.fact], strict=True):
        wh.write(name, table)
    orders, customers = read_sources(spark, sf0001)
    for stamp, batch in [(dt.datetime(2025, 2, 1), orders),
                         (dt.datetime(2025, 2, 2), orders.dropDuplicates(["order_id"]).limit(3)
                          .withColumn("order_status", F.lit("returned")))]:
        load.load_warehouse(wh, batch, customers, stamp)
        incremental.refresh_report(wh)
    before = [bag(wh.read(n).collect()) for n in TABLES] + [bag(wh.read_report().collect())]
    assert wh.unused_files("f_order")

    deleted = wh.remove_unused()
    assert deleted["f_order"] > 0 and deleted["customer_report"] > 0 and deleted["work"] > 0
    assert [bag(wh.read(n).collect()) for n in TABLES] + [bag(wh.read_report().collect())] == before
    assert not any(wh.unused_files(n) for n in [*TABLES, "customer_report"])
    assert not any(wh.remove_unused().values())
    # A new reader of the same warehouse finds everything, the record of loads too.
    fresh = Warehouse(spark, wh.root)
    assert bag(fresh.read_report().collect()) == before[-1]
    assert len(fresh.load_stamps()) == 2 and fresh.read("load_history").count() == 8
    assert read_star(spark, sf0001).fact.count() == star.fact.count()


def test_rows_stay_after_a_clean_up(spark, sf0001):
    found = {r.table_name: r for r in jobs.remove_old_versions(spark, sf0001).collect()}
    loaded = {r.table_name: r.rows_after for r in jobs.load_warehouse(spark, sf0001).collect()}
    assert {n: found[n].row_count for n in TABLES} == loaded
    assert all(r.unused_files == 0 and r.deleted_files > 0 for n, r in found.items() if n != "customer_report")
