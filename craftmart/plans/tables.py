"""Reading the marketplace tables from a folder of Parquet tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from craftmart import schemas
from craftmart.sources.files import read_table, table_path


@dataclass
class Star:
    """The four warehouse tables of one warehouse version."""

    fact: DataFrame
    products: DataFrame
    craftsmen: DataFrame
    customers: DataFrame

    def parts(self) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
        return self.fact, self.products, self.craftsmen, self.customers


def read_star(spark: SparkSession, folder: str) -> Star:
    """f_order, d_product, d_craftsman and d_customer from ``folder``."""
    return Star(
        fact=read_table(spark, table_path(folder, "f_order"), schemas.F_ORDER),
        products=read_table(spark, table_path(folder, "d_product"), schemas.D_PRODUCT),
        craftsmen=read_table(spark, table_path(folder, "d_craftsman"), schemas.D_CRAFTSMAN),
        customers=read_table(spark, table_path(folder, "d_customer"), schemas.D_CUSTOMER),
    )


def read_sources(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """The raw order and customer extracts from ``folder``."""
    return (read_table(spark, table_path(folder, "craft_products_orders"), schemas.SOURCE_ORDERS),
            read_table(spark, table_path(folder, "source_customers"), schemas.SOURCE_CUSTOMERS))
