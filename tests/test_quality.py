"""Source checks find injected faults and report nothing on clean rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import PySparkException

from craftmart import schemas
from craftmart.operators import quality
from craftmart.operators.dedup import latest_per_key
from craftmart.plans import checks, staging
from craftmart.plans.tables import read_sources

T = dt.datetime(2024, 7, 1, 12, 0)


def _customers(spark, rows):
    return spark.createDataFrame(rows, schemas.SOURCE_CUSTOMERS)


def test_duplicates_nulls_group_together(spark):
    # Made-up customer rows for the test.
    rows = [(1, "Ann", "a", dt.date(1990, 1, 1), None, T),
            (1, "Ann", "b", dt.date(1990, 1, 1), None, T),
            (2, "Bob", "c", dt.date(1990, 1, 1), "bob@example.com", T)]
    out = checks.duplicate_customers(_customers(spark, rows)).collect()
    assert [(r.customer_id, r.customer_address, r.duplicate_count) for r in out] in (
        [(1, "a", 2), (1, "b", 2)], [(1, "b", 2), (1, "a", 2)])


def test_implausible_birthdays(spark):
    rows = [(1, "A", "x", dt.date(2030, 1, 1), "a@example.com", T),
            (2, "B", "x", dt.date(2015, 1, 1), "b@example.com", T),
            (3, "C", "x", dt.date(1990, 1, 1), "c@example.com", T),
            (4, "D", "x", None, "d@example.com", T)]
    orders = spark.createDataFrame([], schemas.SOURCE_ORDERS)
    out = checks.implausible_birthdays(orders, _customers(spark, rows),
                                       dt.date(2025, 1, 1), 18).collect()
    assert sorted((r.person_id, r.reason) for r in out) == [(1, "future"), (2, "under_age")]


def test_assert_valid_rejects_nulls_and_repeats(spark):
    df = spark.createDataFrame([(1, "a"), (1, None)], "k long, v string")
    with pytest.raises(quality.ConstraintViolation, match="repeat a key"):
        quality.assert_valid(df, ["k"], ["k"], "t")
    with pytest.raises(quality.ConstraintViolation, match="NULL"):
        quality.assert_valid(df, ["v"], [], "t")
    quality.assert_valid(df, ["k"], [], "t")


def test_latest_version_tie_fails(spark):
    rows = [(1, "Ann", "a", dt.date(1990, 1, 1), "x@example.com", T),
            (1, "Ann", "b", dt.date(1990, 1, 1), "x@example.com", T)]
    with pytest.raises(PySparkException, match="differing rows share the latest"):
        latest_per_key(_customers(spark, rows), ["customer_id"], "delivered_at").collect()


def test_latest_version_collapses_exact_repeats(spark):
    old = T - dt.timedelta(days=1)
    rows = [(1, "Ann", "a", dt.date(1990, 1, 1), "x@example.com", T),
            (1, "Ann", "a", dt.date(1990, 1, 1), "x@example.com", T),
            (1, "Ann", "old", dt.date(1990, 1, 1), "x@example.com", old)]
    out = latest_per_key(_customers(spark, rows), ["customer_id"], "delivered_at").collect()
    assert [(r.customer_address) for r in out] == ["a"]


def test_odd_tables_fail_on_ambiguous_versions(spark, odd):
    orders, _ = read_sources(spark, odd)
    with pytest.raises(PySparkException, match="differing rows"):
        staging.latest_orders(orders).collect()


def test_odd_tables_checks_run(spark, odd):
    orders, customers = read_sources(spark, odd)
    out = {(r.check, r.table_name): r.value
           for r in checks.check_source(orders, customers).collect()}
    assert len(out) == 8
    assert int(out[("duplicate_rows", "craft_products_orders")]) > 0
    assert int(out[("row_count", "craft_products_orders")]) == orders.count()


def test_duplicate_orders_sorted(spark, sf001):
    orders, _ = read_sources(spark, sf001)
    rows = checks.duplicate_orders(orders).collect()
    keys = [(r.craftsman_id, r.product_id, r.order_id) for r in rows]
    assert keys == sorted(keys) and all(r.duplicate_count > 1 for r in rows)
