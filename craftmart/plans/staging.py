"""Staging a source batch for the warehouse load.

Each source order and customer is reduced to its latest delivered version
(exact repeats collapse; differing rows tied at the latest delivery fail
the batch), orders are joined to their customers, and rows that cannot be
loaded are set aside with a reason. The usable rows feed the dimension
tuples and the fact candidates.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from craftmart import schemas
from craftmart.functions import ntz
from craftmart.operators.dedup import latest_per_key, pick_per_key, row_fingerprint
from craftmart.session import materialize

CUSTOMER_COLS = ["customer_name", "customer_address", "customer_birthday", "customer_email"]
STAGED_COLS = [*schemas.SOURCE_ORDERS.names, *CUSTOMER_COLS]

PRODUCT_KEY = ["product_name", "product_description", "product_price"]
CRAFTSMAN_KEY = ["craftsman_name", "craftsman_email"]
CUSTOMER_KEY = ["customer_name", "customer_email"]
FACT_NATURAL_KEY = [*PRODUCT_KEY, *CRAFTSMAN_KEY, *CUSTOMER_KEY, "order_created_date"]

# Reasons a latest order version cannot be loaded.
ORPHAN = "orphan_customer"
NULL_CRAFTSMAN = "null_craftsman_key"
NULL_PRODUCT = "null_product_key"
NULL_CUSTOMER = "null_customer_key"

# The tie-break after delivery time when several staged rows describe one
# natural key: the greatest source order id.
LATEST_FIRST = ["delivered_at", "order_id"]


def latest_orders(orders: DataFrame) -> DataFrame:
    """Each source order's latest delivered version."""
    return latest_per_key(orders, ["order_id"], "delivered_at")


def latest_customers(customers: DataFrame) -> DataFrame:
    """Each source customer's latest delivered version."""
    return latest_per_key(customers, ["customer_id"], "delivered_at")


def stage_orders(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Latest order versions joined to their customers' latest versions."""
    cust = latest_customers(customers).select("customer_id", *CUSTOMER_COLS)
    return latest_orders(orders).join(cust, "customer_id", "inner").select(*STAGED_COLS)


def orphan_orders(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Latest order versions whose customer id has no row in the customer source.

    Only the columns returned have to be the same in rows tied at the latest
    delivery; the rest of such rows may differ."""
    versions = latest_orders(orders.select("order_id", "customer_id", "delivered_at"))
    return versions.join(customers.select("customer_id"), "customer_id",
                                      "left_anti") \
        .select("order_id", "customer_id", "delivered_at")


def _any_null(cols: list[str]) -> F.Column:
    out = F.lit(False)
    for c in cols:
        out = out | F.col(c).isNull()
    return out


def _reasons(null_craftsman: F.Column, null_product: F.Column, null_customer: F.Column) -> F.Column:
    """Why a row joined to its customer cannot be loaded."""
    return F.filter(F.array(
        F.when(F.col("_has_customer").isNull(), F.lit(ORPHAN)),
        F.when(null_craftsman, F.lit(NULL_CRAFTSMAN)),
        F.when(null_product, F.lit(NULL_PRODUCT)),
        F.when(F.col("_has_customer").isNotNull() & null_customer,
               F.lit(NULL_CUSTOMER))), lambda r: r.isNotNull()).alias("reasons")


def staged_with_reasons(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Every latest order version with its customer's columns (NULL if the
    customer is missing) and ``reasons``, an array, empty when usable."""
    cust = latest_customers(customers).select(
        "customer_id", *CUSTOMER_COLS, F.lit(True).alias("_has_customer"))
    joined = latest_orders(orders).join(cust, "customer_id", "left")
    return joined.select(*STAGED_COLS, _reasons(*map(_any_null, (CRAFTSMAN_KEY, PRODUCT_KEY, CUSTOMER_KEY))))


def member_ref(spec: schemas.TableSpec) -> F.Column:
    """What stands for an order's craftsman or product while orders are moved: a
    64-bit hash of the natural key and the values; NULL if a key column is."""
    return F.when(~_any_null(list(spec.natural_key)), row_fingerprint([*spec.natural_key, *spec.update_cols]))


def share_refs(members: DataFrame, spec: schemas.TableSpec) -> bool:
    """Whether different members have the same ``ref``, told by a second hash."""
    second = F.xxhash64(F.lit(1), *spec.natural_key, *spec.update_cols)
    return not members.groupBy("ref").agg((F.min(second) != F.max(second)).alias("shared")).where("shared").isEmpty()


def order_members(orders: DataFrame, spec: schemas.TableSpec) -> DataFrame:
    """Each craftsman or product that the orders describe, once, with its ``ref``."""
    return orders.select(*spec.natural_key, *spec.update_cols).distinct() \
        .withColumn("ref", member_ref(spec)).filter(F.col("ref").isNotNull())


def customer_members(customers: DataFrame) -> DataFrame:
    """Each source customer's latest version; its source id is the ``ref``."""
    return latest_customers(customers).select(F.col("customer_id").alias("ref"), *CUSTOMER_COLS)


def staged_refs(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """The rows of ``staged_with_reasons`` with a ``d_craftsman_ref``, ``d_product_ref``
    and ``d_customer_ref`` in place of the descriptions, which make up most of
    an order's size. ``customers`` are those of ``customer_members``."""
    refs = {"d_craftsman_ref": member_ref(schemas.CRAFTSMAN_SPEC), "d_product_ref": member_ref(schemas.PRODUCT_SPEC),
            "d_customer_ref": F.col("customer_id")}
    kept = ["order_created_date", "order_completion_date", "order_status", "delivered_at"]
    latest = latest_per_key(orders.withColumns(refs), ["order_id"], "delivered_at", keep=[*kept, *refs])
    known = customers.select(F.col("ref").alias("d_customer_ref"), F.lit(True).alias("_has_customer"),
                             _any_null(CUSTOMER_KEY).alias("_null_customer")).distinct()
    return latest.join(known, "d_customer_ref", "left").select(
        "order_id", *kept, *refs, _reasons(F.col("d_craftsman_ref").isNull(), F.col("d_product_ref").isNull(),
                                           F.col("_null_customer")))


def quarantine(staged: DataFrame) -> DataFrame:
    """One row per unusable order and reason."""
    return staged.select("order_id", F.explode("reasons").alias("reason"), "delivered_at")


def usable(staged: DataFrame) -> DataFrame:
    """The staged rows the load takes: a customer and no NULL natural key."""
    return staged.filter(F.size("reasons") == 0).select(*STAGED_COLS)


def usable_rows(orders: DataFrame, customers: DataFrame) -> DataFrame:
    return usable(staged_with_reasons(orders, customers))


def product_tuples(rows: DataFrame) -> DataFrame:
    """One product per (name, description, price); type from the latest row."""
    return pick_per_key(rows.select(*PRODUCT_KEY, "product_type", *LATEST_FIRST),
                        PRODUCT_KEY, LATEST_FIRST).select(*PRODUCT_KEY, "product_type")


def craftsman_tuples(rows: DataFrame) -> DataFrame:
    """One craftsman per (name, email); address and birthday from the latest row."""
    attrs = ["craftsman_address", "craftsman_birthday"]
    return pick_per_key(rows.select(*CRAFTSMAN_KEY, *attrs, *LATEST_FIRST),
                        CRAFTSMAN_KEY, LATEST_FIRST).select(*CRAFTSMAN_KEY, *attrs)


def customer_tuples(rows: DataFrame) -> DataFrame:
    """One customer per (name, email); address and birthday from the latest row."""
    attrs = ["customer_address", "customer_birthday"]
    return pick_per_key(rows.select(*CUSTOMER_KEY, *attrs, *LATEST_FIRST),
                        CUSTOMER_KEY, LATEST_FIRST).select(*CUSTOMER_KEY, *attrs)


def stage_facts(rows: DataFrame, batch_ts: dt.datetime) -> DataFrame:
    """Fact candidates: natural keys, dates, status, delivery time and load stamp."""
    return rows.select(F.col("order_id").alias("source_order_id"), *PRODUCT_KEY,
                       *CRAFTSMAN_KEY, *CUSTOMER_KEY, "order_created_date",
                       "order_completion_date", "order_status", "delivered_at",
                       ntz(batch_ts).alias("load_dttm"))


def key_hash(cols: list[str]) -> F.Column:
    """A 128-bit hash that stands for a natural key; NULL if one of its columns is."""
    return F.when(~_any_null(cols), F.struct(F.xxhash64(*cols).alias("a"), F.xxhash64(F.lit(1), *cols).alias("b")))


def fact_key_collisions(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Fact natural keys held by several usable orders, and the order kept
    (latest delivery, then greatest source order id).

    Orders are grouped by hashes of their keys. The keys themselves are read for the
    few that collide.
    """
    made = [*PRODUCT_KEY, *CRAFTSMAN_KEY]
    latest = latest_per_key(orders.withColumn("_made", key_hash(made)), ["order_id"], "delivered_at",
                            keep=["delivered_at", "customer_id", "order_created_date", "_made"])
    buyers = materialize(latest_customers(customers).withColumn("_buyer", key_hash(CUSTOMER_KEY))
                         .where("_buyer is not null").select("customer_id", "_buyer", *CUSTOMER_KEY), "buyers")
    found = materialize(
        latest.where("_made is not null").join(buyers.select("customer_id", "_buyer"), "customer_id")
        .groupBy("_made", "_buyer", "order_created_date").agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.max(F.struct("delivered_at", "order_id", "customer_id")).alias("_kept"))
        .where("n_rows > 1").select("n_rows", "_kept.*"), "collisions")
    # An order may have been delivered several times with the same values.
    kept, row = found.alias("k"), orders.select("order_id", "delivered_at", "order_created_date", *made).alias("o")
    same = F.col("k.order_id").eqNullSafe(F.col("o.order_id")) & \
        F.col("k.delivered_at").eqNullSafe(F.col("o.delivered_at"))
    return (row.join(kept, same).select("o.*", "k.n_rows", "k.customer_id").distinct()
            .join(buyers, "customer_id")
            .select(*FACT_NATURAL_KEY, "n_rows", F.col("order_id").alias("kept_order_id")))


def quarantine_by_day(quarantined: DataFrame) -> DataFrame:
    """Quarantined orders per delivery date and reason, to see which days
    lost orders and why."""
    return quarantined.groupBy(F.to_date("delivered_at").alias("delivery_date"), "reason") \
        .agg(F.count(F.lit(1)).alias("orders"))
