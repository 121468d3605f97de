"""Quarantined orders that a later load takes, and the balance of a load."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from craftmart.plans import accounting, load, staging
from craftmart.plans.tables import read_sources
from craftmart.sources.warehouse import Warehouse

FIRST, SECOND = dt.datetime(2024, 10, 1), dt.datetime(2025, 2, 1)


def test_a_second_retry_loads_nothing(spark, sf0001, tmp_path):
    wh = Warehouse.from_folder(spark, str(tmp_path / "wh"), sf0001)
    orders, customers = read_sources(spark, sf0001)
    early = F.col("delivered_at") < F.lit(FIRST).cast("timestamp_ntz")
    # Without their customers, all early orders have to wait.
    load.load_warehouse(wh, orders.filter(early), customers.limit(0), FIRST)
    waiting = {r.order_id for r in wh.read("quarantine").collect()}
    assert len(waiting) == orders.filter(early).select("order_id").distinct().count()

    retried = {r.table_name: r for r in load.retry_quarantined(wh, orders, customers, FIRST, SECOND).collect()}
    assert retried["f_order"].inserted > 0
    held = sorted(map(tuple, wh.read("quarantine").select("order_id", "reason").collect()))
    assert 0 < len({i for i, _ in held} & waiting) < len(waiting)
    again = load.retry_quarantined(wh, orders, customers, SECOND, SECOND + dt.timedelta(days=1)).collect()
    assert all((r.inserted, r.updated) == (0, 0) for r in again)
    assert sorted(map(tuple, wh.read("quarantine").select("order_id", "reason").collect())) == held
    # An order that the extract no longer holds keeps waiting.
    load.retry_quarantined(wh, orders.limit(0), customers, SECOND, SECOND + dt.timedelta(days=2))
    assert sorted(map(tuple, wh.read("quarantine").select("order_id", "reason").collect())) == held


def test_rows_that_vanish_are_reported(spark, sf0001, tmp_path, monkeypatch):
    wh = Warehouse.from_folder(spark, str(tmp_path / "wh"), sf0001)
    monkeypatch.setattr(accounting, "quarantined_orders", lambda wh, batch_ts: 0)
    with pytest.raises(accounting.RowsUnaccounted):
        accounting.load_and_account(wh, *read_sources(spark, sf0001), SECOND)


def test_accounting_stages_the_batch_once(spark, sf0001, tmp_path, monkeypatch):
    """Every row is accounted for from what the load staged, without a second staging
    of all orders with their descriptions."""
    def again(*_):
        raise AssertionError("staged again")
    monkeypatch.setattr(staging, "staged_with_reasons", again)
    wh = Warehouse.from_folder(spark, str(tmp_path / "wh"), sf0001)
    orders, customers = read_sources(spark, sf0001)
    found = accounting.load_and_account(wh, orders, customers, SECOND).collect()
    assert sum(r.row_count for r in found) == orders.count()


def test_a_small_load_rewrites_few_parts(spark, sf001, tmp_path):
    """With parts of 500 ids, ten old orders touch ten parts at most."""
    wh = Warehouse.from_folder(spark, str(tmp_path / "wh"), sf001)
    wh.part_ids = 500
    orders, customers = read_sources(spark, sf001)
    load.load_warehouse(wh, orders, customers, SECOND)
    parts = len(wh.folders("f_order"))
    assert parts > 20
    few = orders.orderBy("order_id").dropDuplicates(["order_id"]).limit(10).withColumn("order_status", F.lit("returned"))
    before = wh.read("f_order").count()
    counts = {r.table_name: r for r in load.load_warehouse(
        wh, few, customers, SECOND + dt.timedelta(days=1)).collect()}
    assert 0 < counts["f_order"].updated <= 10
    assert len(wh.current("f_order").parts) <= 10 and len(wh.folders("f_order")) == parts
    facts = wh.read("f_order")
    assert facts.count() == facts.select("order_id").distinct().count() == before
    assert facts.where("order_status = 'returned'").count() >= counts["f_order"].updated
