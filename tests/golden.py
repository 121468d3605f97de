"""A hand-built two-batch warehouse with the report worked out by hand.

Names, addresses and emails here are made up for the test.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from craftmart import schemas

BATCH1 = dt.datetime(2022, 3, 1, 10, 0)
BATCH2 = dt.datetime(2022, 3, 1, 15, 0)
day = dt.date


def products(spark):
    return spark.createDataFrame([
        (100, "vase", "clay vase", "clothes", D("10.00"), BATCH1),
        (101, "bear", "toy bear", "toys", D("15.00"), BATCH1),
        (102, "kite", "paper kite", "toys", D("10.01"), BATCH1),
    ], schemas.D_PRODUCT)


def craftsmen(spark):
    return spark.createDataFrame([
        (cid, f"maker {cid}", f"street {cid}", day(1980, 1, 1), f"m{cid}@example.com", BATCH1)
        for cid in (10, 20, 30)], schemas.D_CRAFTSMAN)


def customers(spark):
    return spark.createDataFrame([
        (cid, f"buyer {cid}", f"road {cid}", day(1990, 1, cid), f"b{cid}@example.com", BATCH1)
        for cid in (1, 2, 3)], schemas.D_CUSTOMER)


def facts_batch1(spark):
    return spark.createDataFrame([
        (1, 100, 20, 1, day(2022, 1, 5), day(2022, 1, 6), "done", BATCH1),
        (2, 101, 20, 1, day(2022, 1, 31), day(2022, 2, 2), "done", BATCH1),
        (3, 100, 10, 1, day(2022, 2, 1), None, "created", BATCH1),
        (4, 102, 30, 1, day(2022, 2, 10), None, None, BATCH1),
        (5, 101, 30, 3, day(2022, 1, 20), day(2022, 1, 20), "done", BATCH1),
    ], schemas.F_ORDER)


def facts_batch2(spark):
    return spark.createDataFrame([
        (1, 100, 20, 1, day(2022, 1, 5), day(2022, 1, 6), "done", BATCH1),
        (2, 101, 20, 1, day(2022, 1, 31), day(2022, 2, 2), "done", BATCH1),
        (3, 100, 10, 1, day(2022, 2, 1), day(2022, 2, 5), "done", BATCH2),
        (4, 102, 30, 1, day(2022, 2, 10), None, None, BATCH1),
        (5, 101, 30, 3, day(2022, 1, 20), day(2022, 1, 20), "done", BATCH1),
        (6, 101, 20, 1, day(2022, 3, 1), None, "delivery", BATCH2),
        (7, 100, 10, 2, day(2022, 2, 28), None, "in progress", BATCH2),
    ], schemas.F_ORDER)


# (customer, period, money, platform, orders, average, median, category,
#  craftsman, created, in progress, delivery, done, not done)
AFTER_BATCH1 = [
    (1, "2022-01", 25.00, 3, 2, 12.50, 1.5, "clothes", 20, 0, 0, 0, 2, 0),
    (1, "2022-02", 20.01, 2, 2, 10.01, None, "clothes", 20, 1, 0, 0, 0, 1),
    (3, "2022-01", 15.00, 2, 1, 15.00, 0.0, "toys", 30, 0, 0, 0, 1, 0),
]
AFTER_BATCH2 = [
    (1, "2022-01", 25.00, 3, 2, 12.50, 1.5, "toys", 20, 0, 0, 0, 2, 0),
    (1, "2022-02", 20.01, 2, 2, 10.01, 4.0, "toys", 20, 0, 0, 0, 1, 0),
    (1, "2022-03", 15.00, 2, 1, 15.00, None, "toys", 20, 0, 0, 1, 0, 1),
    (2, "2022-02", 10.00, 1, 1, 10.00, None, "clothes", 10, 0, 1, 0, 0, 1),
    (3, "2022-01", 15.00, 2, 1, 15.00, 0.0, "toys", 30, 0, 0, 0, 1, 0),
]

MEASURE_COLS = ["customer_id", "report_period", "customer_money", "platform_money",
                "count_order", "avg_price_order", "median_time_order_completed",
                "top_product_category", "top_craftsman_id", "count_order_created",
                "count_order_in_progress", "count_order_delivery", "count_order_done",
                "count_order_not_done"]
