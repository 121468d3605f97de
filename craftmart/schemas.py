"""Declared schemas, natural keys and report conformance.

Parquet carries no NOT NULL or primary-key constraint, so each table's
required columns and key live here and are checked before every write
(see ``operators.quality.assert_valid``).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (BooleanType, DateType, DecimalType, LongType,
                               StringType, StructField, StructType,
                               TimestampNTZType)

PRICE = DecimalType(15, 2)
MONEY = DecimalType(15, 2)
AVG_PRICE = DecimalType(10, 2)
MEDIAN_DAYS = DecimalType(10, 1)


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


SOURCE_ORDERS = _struct(
    ("order_id", LongType()),
    ("order_created_date", DateType()),
    ("order_completion_date", DateType()),
    ("order_status", StringType()),
    ("craftsman_id", LongType()),
    ("craftsman_name", StringType()),
    ("craftsman_address", StringType()),
    ("craftsman_birthday", DateType()),
    ("craftsman_email", StringType()),
    ("product_id", LongType()),
    ("product_name", StringType()),
    ("product_description", StringType()),
    ("product_type", StringType()),
    ("product_price", PRICE),
    ("customer_id", LongType()),
    ("delivered_at", TimestampNTZType()),
)

SOURCE_CUSTOMERS = _struct(
    ("customer_id", LongType()),
    ("customer_name", StringType()),
    ("customer_address", StringType()),
    ("customer_birthday", DateType()),
    ("customer_email", StringType()),
    ("delivered_at", TimestampNTZType()),
)

D_CRAFTSMAN = _struct(
    ("craftsman_id", LongType()),
    ("craftsman_name", StringType()),
    ("craftsman_address", StringType()),
    ("craftsman_birthday", DateType()),
    ("craftsman_email", StringType()),
    ("load_dttm", TimestampNTZType()),
)

D_PRODUCT = _struct(
    ("product_id", LongType()),
    ("product_name", StringType()),
    ("product_description", StringType()),
    ("product_type", StringType()),
    ("product_price", PRICE),
    ("load_dttm", TimestampNTZType()),
)

D_CUSTOMER = _struct(
    ("customer_id", LongType()),
    ("customer_name", StringType()),
    ("customer_address", StringType()),
    ("customer_birthday", DateType()),
    ("customer_email", StringType()),
    ("load_dttm", TimestampNTZType()),
)

F_ORDER = _struct(
    ("order_id", LongType()),
    ("product_id", LongType()),
    ("craftsman_id", LongType()),
    ("customer_id", LongType()),
    ("order_created_date", DateType()),
    ("order_completion_date", DateType()),
    ("order_status", StringType()),
    ("load_dttm", TimestampNTZType()),
)

REPORT = _struct(
    ("id", LongType()),
    ("customer_id", LongType()),
    ("customer_name", StringType()),
    ("customer_address", StringType()),
    ("customer_birthday", TimestampNTZType()),
    ("customer_email", StringType()),
    ("customer_money", MONEY),
    ("platform_money", LongType()),
    ("count_order", LongType()),
    ("avg_price_order", AVG_PRICE),
    ("median_time_order_completed", MEDIAN_DAYS),
    ("top_product_category", StringType()),
    ("top_craftsman_id", LongType()),
    ("count_order_created", LongType()),
    ("count_order_in_progress", LongType()),
    ("count_order_delivery", LongType()),
    ("count_order_done", LongType()),
    ("count_order_not_done", LongType()),
    ("report_period", StringType()),
)

LOAD_LOG = _struct(
    ("id", LongType()),
    ("load_dttm", TimestampNTZType()),
    ("report_version", StringType()),
)

QUARANTINE = _struct(
    ("order_id", LongType()),
    ("reason", StringType()),
    ("delivered_at", TimestampNTZType()),
    ("load_dttm", TimestampNTZType()),
)

SOURCE_CHECKS = _struct(
    ("check", StringType()),
    ("table_name", StringType()),
    ("value", StringType()),
    ("checked_at", TimestampNTZType()),
)

LOAD_HISTORY = _struct(
    ("load_dttm", TimestampNTZType()),
    ("table_name", StringType()),
    ("inserted", LongType()),
    ("updated", LongType()),
)

LOAD_COUNTS = _struct(
    ("table_name", StringType()),
    ("rows_before", LongType()),
    ("inserted", LongType()),
    ("updated", LongType()),
    ("rows_after", LongType()),
)

VIOLATIONS = _struct(
    ("table_name", StringType()),
    ("rule", StringType()),
    ("violations", LongType()),
)

PRESENCE = _struct(
    ("table_name", StringType()),
    ("row_count", LongType()),
    ("has_rows", BooleanType()),
)


@dataclass(frozen=True)
class TableSpec:
    """A stored table: schema, generated id, natural key and update columns."""

    name: str
    schema: StructType
    key: tuple[str, ...]
    required: tuple[str, ...]
    id_col: str | None = None
    natural_key: tuple[str, ...] = ()
    update_cols: tuple[str, ...] = ()


def _all_but(schema: StructType, *excluded: str) -> tuple[str, ...]:
    return tuple(f.name for f in schema.fields if f.name not in excluded)


CRAFTSMAN_SPEC = TableSpec(
    "d_craftsman", D_CRAFTSMAN, key=("craftsman_id",),
    required=_all_but(D_CRAFTSMAN), id_col="craftsman_id",
    natural_key=("craftsman_name", "craftsman_email"),
    update_cols=("craftsman_address", "craftsman_birthday"))

PRODUCT_SPEC = TableSpec(
    "d_product", D_PRODUCT, key=("product_id",),
    required=_all_but(D_PRODUCT), id_col="product_id",
    natural_key=("product_name", "product_description", "product_price"),
    update_cols=("product_type",))

CUSTOMER_SPEC = TableSpec(
    "d_customer", D_CUSTOMER, key=("customer_id",),
    required=_all_but(D_CUSTOMER), id_col="customer_id",
    natural_key=("customer_name", "customer_email"),
    update_cols=("customer_address", "customer_birthday"))

ORDER_SPEC = TableSpec(
    "f_order", F_ORDER, key=("order_id",),
    required=_all_but(F_ORDER, "order_completion_date", "order_status"),
    id_col="order_id",
    natural_key=("product_id", "craftsman_id", "customer_id", "order_created_date"),
    update_cols=("order_completion_date", "order_status"))

REPORT_SPEC = TableSpec(
    "customer_report", REPORT, key=("customer_id", "report_period"),
    required=_all_but(REPORT, "median_time_order_completed"), id_col="id")

LOAD_LOG_SPEC = TableSpec(
    "load_log", LOAD_LOG, key=("id",), required=("id", "load_dttm", "report_version"),
    id_col="id")

QUARANTINE_SPEC = TableSpec(
    "quarantine", QUARANTINE, key=("order_id", "reason", "load_dttm"),
    required=("order_id", "reason", "load_dttm"))

SOURCE_CHECKS_SPEC = TableSpec(
    "source_checks", SOURCE_CHECKS, key=("check", "table_name", "checked_at"),
    required=("check", "table_name", "checked_at"))

LOAD_HISTORY_SPEC = TableSpec(
    "load_history", LOAD_HISTORY, key=("load_dttm", "table_name"),
    required=("load_dttm", "table_name"))

WAREHOUSE_SPECS = {s.name: s for s in (LOAD_HISTORY_SPEC, CRAFTSMAN_SPEC, PRODUCT_SPEC, CUSTOMER_SPEC,
                                       ORDER_SPEC, QUARANTINE_SPEC, SOURCE_CHECKS_SPEC)}

# Row rules for the raw extracts, checked before a load writes anything.
SOURCE_ORDER_RULES = {
    "not_null": _all_but(SOURCE_ORDERS, "order_completion_date", "order_status"),
    "unique": ("order_id",),
}
SOURCE_CUSTOMER_RULES = {
    "not_null": _all_but(SOURCE_CUSTOMERS),
    "unique": ("customer_id",),
}


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the declared columns in declared order, cast to declared types.

    Casts run under ANSI mode, so a value that does not fit raises instead of
    becoming NULL. Rounding is the caller's job (``functions``), done before
    the cast.
    """
    cols: list[Column] = [F.col(f.name).cast(f.dataType).alias(f.name)
                          for f in schema.fields]
    return df.select(*cols)


def empty(spark, schema: StructType) -> DataFrame:
    """An empty, typed DataFrame."""
    return spark.createDataFrame([], schema)
