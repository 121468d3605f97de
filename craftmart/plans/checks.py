"""Profiling the raw extracts before a load.

Results are kept for a person to read; they never block the load (the
load's own constraint checks do that).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from craftmart.operators import quality

ORDER_KEY = ["craftsman_id", "product_id", "order_id", "customer_id"]
CUSTOMER_KEY = ["customer_id", "customer_email", "customer_name", "customer_birthday"]


def duplicate_orders(orders: DataFrame) -> DataFrame:
    """Order rows whose (craftsman, product, order, customer) ids repeat."""
    return quality.duplicate_rows(orders, ORDER_KEY,
                                  order_by=["craftsman_id", "product_id", "order_id"])


def duplicate_customers(customers: DataFrame) -> DataFrame:
    """Customer rows whose (id, email, name, birthday) repeat."""
    return quality.duplicate_rows(customers, CUSTOMER_KEY, order_by=CUSTOMER_KEY)


def key_multiplicity(orders: DataFrame) -> DataFrame:
    """Each order row's key columns, delivery time and key-group size."""
    return quality.with_key_count(orders.select(*ORDER_KEY, "delivered_at"), ORDER_KEY)


def customer_birthday_range(customers: DataFrame) -> DataFrame:
    return quality.value_range(customers, "customer_birthday",
                               "max_date_customer_birthday", "min_date_customer_birthday")


def craftsman_birthday_range(orders: DataFrame) -> DataFrame:
    return quality.value_range(orders, "craftsman_birthday",
                               "max_date_craft_birthday", "min_date_craft_birthday")


def implausible_birthdays(orders: DataFrame, customers: DataFrame, as_of: dt.date,
                          min_age: int) -> DataFrame:
    """Customers and craftsmen born after ``as_of`` or under ``min_age`` then;
    one row per distinct (role, person, birthday)."""
    people = (customers.select(F.lit("customer").alias("role"),
                               F.col("customer_id").alias("person_id"),
                               F.col("customer_birthday").alias("birthday"))
              .unionByName(orders.select(F.lit("craftsman").alias("role"),
                                         F.col("craftsman_id").alias("person_id"),
                                         F.col("craftsman_birthday").alias("birthday"))))
    return quality.implausible_birthdays(people.distinct(), "birthday", as_of, min_age) \
        .select("role", "person_id", "birthday", "reason")


def _profile(df: DataFrame, table: str, key: list[str], birthday: str) -> DataFrame:
    totals = df.agg(F.count(F.lit(1)).alias("row_count"), F.max(birthday).alias("max_b"),
                    F.min(birthday).alias("min_b"))
    dup = (df.groupBy(*key).agg(F.count(F.lit(1)).alias("n"))
           .agg(F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0))
                .alias("duplicate_rows")))
    dates = totals.select(
        F.lit(table).alias("table_name"),
        F.col("row_count").cast("string").alias("row_count"),
        F.date_format("max_b", "yyyy-MM-dd").alias("max_birthday"),
        F.date_format("min_b", "yyyy-MM-dd").alias("min_birthday"))
    dups = dup.select(F.lit(table).alias("table_name"),
                      F.col("duplicate_rows").cast("string").alias("duplicate_rows"))
    wide = dates.join(dups, "table_name", "inner")
    return wide.unpivot(["table_name"], ["row_count", "duplicate_rows", "max_birthday",
                                         "min_birthday"], "check", "value")


def check_source(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Row counts, rows in repeated key groups and birthday extremes of both
    extracts, as (check, table_name, value) rows."""
    return (_profile(orders, "craft_products_orders", ORDER_KEY, "craftsman_birthday")
            .unionByName(_profile(customers, "source_customers", CUSTOMER_KEY,
                                  "customer_birthday"))
            .select("check", "table_name", "value"))
