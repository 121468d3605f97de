"""What exact matching and later loads did to people and to reported figures."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FIGURES = ("customer_money", "platform_money", "count_order", "avg_price_order", "median_time_order_completed",
           "count_order_created", "count_order_in_progress", "count_order_delivery", "count_order_done",
           "count_order_not_done")


def simplified(text: Column) -> Column:
    """Lower case, without white space at the ends and with single blanks inside.
    All Unicode white space counts, no-break spaces too; accents stay."""
    return F.trim(F.regexp_replace(F.lower(text), r"(?U)\s+", " "))


def split_members(fact: DataFrame, craftsmen: DataFrame, customers: DataFrame) -> DataFrame:
    """Spellings of a name and email that differ from another one of the same role
    in case or white space only, with the orders that point at each.

    Members without a name or an email match nobody.
    """
    def spellings(members: DataFrame, role: str) -> DataFrame:
        # Orders are counted per member first, so a busy one is a single row in the join.
        orders = fact.groupBy(f"{role}_id").agg(F.count(F.lit(1)).alias("n"))
        return (members.select(f"{role}_id", F.col(f"{role}_name").alias("name"), F.col(f"{role}_email").alias("email"))
                .where("name is not null and email is not null")
                .join(orders, f"{role}_id", "left")
                .groupBy("name", "email").agg(F.coalesce(F.sum("n"), F.lit(0)).alias("count_order"))
                .select(F.lit(role).alias("role"), "name", "email", simplified(F.col("name")).alias("match_name"),
                        simplified(F.col("email")).alias("match_email"), "count_order"))

    found = spellings(craftsmen, "craftsman").unionAll(spellings(customers, "customer"))
    person = ["role", "match_name", "match_email"]
    split = found.groupBy(*person).agg(F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    return (found.join(split, person, "left_semi")
            .select("role", "name", "email", "match_name", "match_email", "count_order"))


def restatements(old: DataFrame, new: DataFrame) -> DataFrame:
    """One row per customer month and figure that differs between two versions of
    the report. Months that only one of them has are left out."""
    key = ["customer_id", "report_period"]
    values = lambda report, name: report.select(
        *key, F.struct(*[F.col(c).cast("decimal(15,2)").alias(c) for c in FIGURES]).alias(name))
    both = values(old, "old").join(values(new, "new"), key)
    figure = F.explode(F.array(*[
        F.struct(F.lit(c).alias("figure"), F.col(f"old.{c}").alias("old_value"), F.col(f"new.{c}").alias("new_value"))
        for c in FIGURES]))
    return (both.where(~F.col("old").eqNullSafe(F.col("new"))).select(*key, figure.alias("f")).select(*key, "f.*")
            .where(~F.col("old_value").eqNullSafe(F.col("new_value"))))
