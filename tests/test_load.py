"""Warehouse load: counts, idempotent reload, and the report after a load."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from craftmart import schemas
from craftmart.plans import incremental as inc
from craftmart.plans import load
from craftmart.plans import report as rep
from craftmart.plans import staging
from craftmart.plans.tables import read_sources
from craftmart.session import work_tables
from craftmart.sources.warehouse import Warehouse
from tests.helpers import bag

TS = dt.datetime(2025, 2, 1)


@pytest.fixture(scope="module")
def loaded(spark, sf001, tmp_path_factory):
    wh = Warehouse.from_folder(spark, str(tmp_path_factory.mktemp("wh")), sf001)
    counts = {r.table_name: r for r in
              load.load_warehouse(wh, *read_sources(spark, sf001), TS).collect()}
    return wh, counts


def test_counts_add_up(loaded):
    _, counts = loaded
    assert set(counts) == {"d_craftsman", "d_product", "d_customer", "f_order"}
    for r in counts.values():
        assert r.rows_after == r.rows_before + r.inserted
        assert r.inserted >= 0 and r.updated >= 0
    assert counts["f_order"].inserted > 0


def test_ids_unique_and_old_ids_kept(spark, sf001, loaded):
    wh, _ = loaded
    from craftmart.plans.tables import read_star
    before = read_star(spark, sf001)
    for name, old, id_col in [("d_customer", before.customers, "customer_id"),
                              ("d_product", before.products, "product_id"),
                              ("f_order", before.fact, "order_id")]:
        new = wh.read(name)
        assert new.select(id_col).distinct().count() == new.count()
        assert old.join(new, id_col, "left_anti").count() == 0


def test_reload_changes_nothing(spark, sf001, loaded):
    wh, first = loaded
    tables = {n: bag(wh.read(n).collect()) for n in first}
    again = {r.table_name: r for r in load.load_warehouse(
        wh, *read_sources(spark, sf001), TS + dt.timedelta(days=1)).collect()}
    for name, r in again.items():
        assert (r.inserted, r.updated) == (0, 0)
        assert r.rows_before == r.rows_after == first[name].rows_after
        assert bag(wh.read(name).collect()) == tables[name]


def test_stale_stamp_rejected(spark, sf001, loaded):
    wh, _ = loaded
    with pytest.raises(load.StaleBatch):
        load.load_warehouse(wh, *read_sources(spark, sf001), TS)


def test_quarantine_written(loaded):
    wh, _ = loaded
    reasons = {r.reason for r in wh.read("quarantine").select("reason").distinct().collect()}
    assert "orphan_customer" in reasons


def test_refresh_after_load_equals_rebuild(spark, loaded):
    wh, _ = loaded
    inc.refresh_report(wh)
    star = [wh.read(n) for n in ("f_order", "d_product", "d_craftsman", "d_customer")]
    assert bag(wh.read_report().drop("id").collect()) == \
        bag(rep.customer_report(*star).drop("id").collect())


def test_orders_move_without_descriptions(spark, odd_orders):
    """Only references to members cross the network with the orders, and each
    order is judged as it is with all its descriptions."""
    orders, customers = odd_orders
    staged = staging.staged_refs(orders, staging.customer_members(customers))
    assert not {"product_description", "craftsman_address"} & set(staged.columns)
    judged = lambda rows: bag(rows.selectExpr("order_id", "delivered_at", "concat_ws(',', reasons)").collect())
    assert judged(staged) == judged(staging.staged_with_reasons(orders, customers))


def test_resolved_orders_are_references(spark, sf0001, tmp_path):
    """A load hands on its orders with ids instead of descriptions, and the ids
    lead to the members that the orders describe."""
    wh = Warehouse.from_folder(spark, str(tmp_path / "wh"), sf0001)
    orders, customers = read_sources(spark, sf0001)
    _, resolved = load.load_batch(wh, orders, customers, TS)
    assert not {"product_description", "craftsman_name", "customer_name"} & set(resolved.columns)
    for name in ("d_product", "d_craftsman", "d_customer"):
        spec = schemas.WAREHOUSE_SPECS[name]
        resolved = resolved.join(wh.read(name).select(spec.id_col, *spec.natural_key), spec.id_col)
    described = staging.stage_facts(staging.usable_rows(orders, customers), TS)
    columns = ["source_order_id", *staging.FACT_NATURAL_KEY, "order_status", "delivered_at"]
    assert bag(resolved.select(*columns).collect()) == bag(described.select(*columns).collect())


def test_many_orders_are_merged_without_being_stored_again(spark, sf0001, tmp_path, monkeypatch):
    """The fact is the same as from a batch whose orders are written and matched by their keys first."""
    def fact(name):
        wh, first = Warehouse.from_folder(spark, str(tmp_path / name), sf0001), len(work_tables)
        load.load_warehouse(wh, *read_sources(spark, sf0001), TS)
        return bag(wh.read("f_order").collect()), [t for t in work_tables[first:] if "fact-source" in t]
    few, stored = fact("few")
    monkeypatch.setattr(load, "MANY_ORDERS", 0)
    assert stored and fact("many") == (few, [])


def test_members_sharing_a_hash_stop_the_load(spark, odd_orders, tmp_path, monkeypatch):
    """Orders are moved with a hash of their product, which must stand for one product only."""
    orders, customers = odd_orders
    monkeypatch.setattr(load, "FEW_MEMBERS", 0)
    load.load_warehouse(Warehouse(spark, str(tmp_path / "wh")), orders, customers, TS)
    monkeypatch.setattr(staging, "member_ref", lambda spec: F.lit(1).cast("long"))
    with pytest.raises(load.SharedReference):
        load.load_warehouse(Warehouse(spark, str(tmp_path / "other")), orders, customers, TS)


def test_collisions_read_descriptions_of_few_orders(spark):
    """Keys are compared by hash; only orders that collide are read with their descriptions."""
    # Made-up orders: 1 and 2 share a fact key, bought under two ids of one person; 2 came twice.
    day, at = dt.date(2024, 5, 1), dt.datetime(2024, 5, 2)
    order = lambda i, product, customer: (i, day, None, "created", 7, "Cal", "a road", day, "cal@example.com", 8,
                                          product, "clay", "pots", D(5), customer, at)
    orders = spark.createDataFrame([order(1, "bowl", 1), order(2, "bowl", 2), order(2, "bowl", 2), order(3, "cup", 1),
                                    order(4, "bowl", 3), order(5, None, 1), order(6, None, 1)], schemas.SOURCE_ORDERS)
    people = spark.createDataFrame([(i, name, "b road", day, "ann@example.com", at)
                                    for i, name in ((1, "Ann"), (2, "Ann"), (3, "ann"))], schemas.SOURCE_CUSTOMERS)
    found = staging.fact_key_collisions(orders, people)
    assert [tuple(r) for r in found.collect()] == [
        ("bowl", "clay", D("5.00"), "Cal", "cal@example.com", "Ann", "ann@example.com", day, 2, 2)]
    assert "BroadcastHashJoin" in found._jdf.queryExecution().executedPlan().toString()


@pytest.fixture()
def odd_orders(spark):
    # Made-up orders: one resent, one without a customer, others with a NULL in a natural key.
    day, at = dt.date(2024, 5, 1), dt.datetime(2024, 5, 2)
    order = lambda i, email, price, customer, hours=0: (
        i, day, None, "created", 7, "Cal", "a road", day, email, 8, "bowl", "a bowl", "wood", price, customer,
        at + dt.timedelta(hours=hours))
    orders = [order(1, "cal@example.com", D(5), 1), order(1, "cal@example.com", D(6), 1, hours=3),
              order(2, None, D(5), 1), order(3, "cal@example.com", None, 2), order(4, "cal@example.com", D(5), 3)]
    people = [(1, "Ann", "b road", day, "ann@example.com", at), (2, "Bob", "c road", day, None, at)]
    return spark.createDataFrame(orders, schemas.SOURCE_ORDERS), spark.createDataFrame(people, schemas.SOURCE_CUSTOMERS)
