"""Strict reads of tables that consist of several files."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from craftmart import schemas
from craftmart.sources.files import SchemaMismatch, read_table, table_path
from tests.helpers import bag


@pytest.fixture
def orders(spark, sf0001):
    return read_table(spark, table_path(sf0001, "craft_products_orders"), schemas.SOURCE_ORDERS).limit(20).coalesce(1)


def test_every_file_must_have_every_column(spark, orders, tmp_path):
    path = str(tmp_path / "orders")
    orders.write.parquet(path)
    open_orders = orders.withColumn("order_completion_date", F.lit(None).cast("date"))
    open_orders.write.mode("append").parquet(path)           # a column of NULLs is still a column
    assert bag(read_table(spark, path, schemas.SOURCE_ORDERS).collect()) == \
        bag(orders.unionAll(open_orders).collect())
    orders.drop("product_price").write.mode("append").parquet(path)
    with pytest.raises(SchemaMismatch, match="missing column product_price"):
        read_table(spark, path, schemas.SOURCE_ORDERS)


def test_every_file_must_have_the_declared_types(spark, orders, tmp_path):
    path = str(tmp_path / "orders")
    orders.write.parquet(path)
    orders.withColumn("product_price", F.col("product_price").cast("string")).write.mode("append").parquet(path)
    with pytest.raises(SchemaMismatch):
        read_table(spark, path, schemas.SOURCE_ORDERS)
