"""Small merge cases: type-1 upserts, ids, NULL keys and repeated keys."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from craftmart import schemas
from craftmart.operators.merge import STATE, assign_ids, upsert

OLD = dt.datetime(2024, 1, 1)
NEW = dt.datetime(2025, 2, 1)
BDAY = dt.date(1990, 5, 5)


def _customers(spark):
    # Made-up customers for the test.
    return spark.createDataFrame([
        (1, "Ann", "old road", BDAY, "ann@example.com", OLD),
        (2, "Bob", "bob road", BDAY, "bob@example.com", OLD),
    ], schemas.D_CUSTOMER)


def _merge(spark, rows, touch=False):
    src = spark.createDataFrame(rows, "customer_name string, customer_email string, "
                                      "customer_address string, customer_birthday date")
    out = upsert(_customers(spark), src, ["customer_name", "customer_email"],
                 ["customer_address", "customer_birthday"], "customer_id", NEW,
                 touch_unchanged=touch)
    return {(r.customer_name, r.customer_email): r for r in out.collect()}


def test_new_address_keeps_id_and_restamps(spark):
    out = _merge(spark, [("Ann", "ann@example.com", "new road", BDAY)])
    ann = out[("Ann", "ann@example.com")]
    assert (ann.customer_id, ann.customer_address, ann.load_dttm) == (1, "new road", NEW)
    assert ann[STATE] == "updated"
    bob = out[("Bob", "bob@example.com")]          # missing from the batch: untouched
    assert (bob.customer_address, bob.load_dttm, bob[STATE]) == ("bob road", OLD, "untouched")


def test_new_email_is_a_new_customer(spark):
    out = _merge(spark, [("Ann", "ANN@example.com", "old road", BDAY)])
    assert out[("Ann", "ANN@example.com")].customer_id == 3
    assert out[("Ann", "ANN@example.com")].load_dttm == NEW
    assert out[("Ann", "ann@example.com")].customer_id == 1


def test_identical_row_restamped_only_when_touching(spark):
    row = [("Ann", "ann@example.com", "old road", BDAY)]
    assert _merge(spark, row)[("Ann", "ann@example.com")].load_dttm == OLD
    assert _merge(spark, row, touch=True)[("Ann", "ann@example.com")].load_dttm == NEW


def test_null_key_never_matches(spark):
    out = _merge(spark, [("Ann", None, "x", BDAY)])
    assert out[("Ann", None)].customer_id == 3
    assert out[("Ann", "ann@example.com")].load_dttm == OLD


def test_two_source_rows_with_one_key_fail(spark):
    with pytest.raises(PySparkException, match="share the merge key"):
        _merge(spark, [("Ann", "ann@example.com", "a", BDAY),
                       ("Ann", "ann@example.com", "b", BDAY)])


def test_null_overwrites_a_value(spark):
    fact = spark.createDataFrame([
        (1, 100, 10, 1, dt.date(2024, 1, 2), dt.date(2024, 1, 5), "done", OLD)],
        schemas.F_ORDER)
    src = spark.createDataFrame(
        [(100, 10, 1, dt.date(2024, 1, 2), None, "delivery")],
        "product_id long, craftsman_id long, customer_id long, order_created_date date, "
        "order_completion_date date, order_status string")
    spec = schemas.ORDER_SPEC
    row = upsert(fact, src, spec.natural_key, spec.update_cols, "order_id", NEW,
                 touch_unchanged=False).collect()[0]
    assert row.order_completion_date is None
    assert (row.order_status, row.load_dttm, row.order_id) == ("delivery", NEW, 1)


def test_new_price_is_a_new_product(spark):
    dim = spark.createDataFrame([(7, "kite", "paper kite", "toys", D("10.00"), OLD)],
                                schemas.D_PRODUCT)
    src = spark.createDataFrame([("kite", "paper kite", D("12.00"), "toys")],
                                "product_name string, product_description string, "
                                "product_price decimal(15,2), product_type string")
    spec = schemas.PRODUCT_SPEC
    rows = upsert(dim, src, spec.natural_key, spec.update_cols, "product_id", NEW,
                  touch_unchanged=False).collect()
    assert sorted((r.product_id, str(r.product_price)) for r in rows) == [
        (7, "10.00"), (8, "12.00")]


def test_ids_do_not_depend_on_partitioning(spark):
    df = spark.range(0, 500).select((F.col("id") * 7919 % 500).alias("k"))
    a = assign_ids(df.repartition(7), "rid", 1000, ["k"])
    b = assign_ids(df.repartition(3).orderBy(F.rand(5)), "rid", 1000, ["k"])
    got_a = {r.k: r.rid for r in a.collect()}
    got_b = {r.k: r.rid for r in b.collect()}
    assert got_a == got_b
    assert sorted(got_a.values()) == list(range(1001, 1501))
    assert all(got_a[k] == 1001 + k for k in got_a)


def test_source_is_merged_once(spark):
    """The result reads the stored merge; it does not join source and target again."""
    source = spark.createDataFrame([("Cy", "cy@example.com", "cy road", BDAY)], "customer_name string, "
                                   "customer_email string, customer_address string, customer_birthday date")
    out = upsert(_customers(spark), source, ["customer_name", "customer_email"],
                 ["customer_address", "customer_birthday"], "customer_id", NEW)
    assert "FullOuter" not in out._jdf.queryExecution().optimizedPlan().toString()
    assert {r.customer_id for r in out.collect()} == {1, 2, 3}
