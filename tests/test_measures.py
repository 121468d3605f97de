"""Report measures and checks on small rows made for the test."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from craftmart import schemas
from craftmart.operators.merge import merge_delta
from craftmart.plans import report, staging


def test_average_price_is_rounded_once(spark):
    lines = spark.range(20_001).selectExpr(
        "1L AS customer_id", "'2024-07' AS report_period", "'decor' AS product_type", "1L AS craftsman_id",
        "'done' AS order_status", "3 AS completion_days",
        "CAST(CASE WHEN id = 0 THEN 300.01 ELSE 0 END AS decimal(15,2)) AS product_price")
    for measures in (report.monthly_measures(lines), report.measures_from_summary(report.line_summary(lines))):
        assert measures.first().avg_price_order == Decimal("0.01")


def test_orphans_may_differ_in_other_columns(spark):
    day, at = dt.date(2024, 7, 1), dt.datetime(2024, 7, 1, 9)
    row = lambda status: (1, day, None, status, 7, "maker", "street", day, "m@example.com", 70, "vase", "clay",
                          "decor", Decimal("1.00"), 999, at)
    orders = spark.createDataFrame([row("created"), row("done")], schemas.SOURCE_ORDERS)
    found = staging.orphan_orders(orders, spark.createDataFrame([], schemas.SOURCE_CUSTOMERS)).collect()
    assert [tuple(r) for r in found] == [(1, 999, at)]


def test_merge_delta_holds_only_new_and_changed_rows(spark):
    target = spark.createDataFrame([(1, "a", "x"), (2, "b", "y"), (3, "c", "z"), (4, None, "n")],
                                   "id long, key string, value string")
    source = spark.createDataFrame([("a", "x"), ("b", None), ("d", "new"), (None, "n")], "key string, value string")
    delta = merge_delta(target, source, ["key"], ["value"], "id")
    assert {tuple(r) for r in delta.collect()} == {(2, "b", None), (None, "d", "new"), (None, None, "n")}
