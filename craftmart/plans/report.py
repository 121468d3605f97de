"""The monthly customer report over the warehouse star.

Plan shape. Lines are facts joined to their product (price, type) and
checked against the craftsman dimension (a semi-join: only the id is
used). Three aggregations read the lines: monthly measures per
(customer, month) and the category and craftsman counts per customer. The
customer dimension is joined *after* aggregation, to one row per
customer-month instead of one per order, so the wholesale customer who holds
a large share of all orders never becomes a hot join key there. Dimension
joins are left to adaptive execution: a dimension is broadcast only when its
measured size is under the broadcast threshold, otherwise the join is a
sort-merge join whose skewed partitions are split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from craftmart import functions as fn
from craftmart import schemas
from craftmart.functions.aggregates import STATUSES
from craftmart.operators.merge import assign_ids
from craftmart.operators.ranking import frequency, rank_within, top_per_group
from craftmart.session import materialize

CUSTOMER_ATTRS = ["customer_name", "customer_address", "customer_birthday", "customer_email"]

MEASURES = ["customer_money", "platform_money", "count_order", "avg_price_order",
            "median_time_order_completed", *STATUSES.values(), "count_order_not_done"]

MONTHLY_METRICS_COLS = ["customer_id", *CUSTOMER_ATTRS, "report_period", *MEASURES]

ORDER_LINE_COLS = ["order_id", "customer_id", *CUSTOMER_ATTRS, "craftsman_id", "product_id",
                   "product_price", "product_type", "order_status", "completion_days",
                   "report_period", "changed_at"]

STAR_COLS = ["order_id", "product_id", "craftsman_id", "customer_id", "order_created_date",
             "order_completion_date", "order_status", "product_price", "product_type",
             "customer_name", "customer_address", "customer_birthday", "customer_email",
             "fact_load_dttm", "product_load_dttm", "craftsman_load_dttm", "customer_load_dttm"]

STAMPS = ["fact_load_dttm", "product_load_dttm", "craftsman_load_dttm", "customer_load_dttm"]


def star_join(fact: DataFrame, products: DataFrame, craftsmen: DataFrame,
              customers: DataFrame) -> DataFrame:
    """Facts with their product, craftsman and customer rows and all four load
    stamps. Inner joins: a fact with a dangling or NULL id drops out."""
    f = fact.withColumnRenamed("load_dttm", "fact_load_dttm")
    p = products.select("product_id", "product_price", "product_type",
                        F.col("load_dttm").alias("product_load_dttm"))
    c = craftsmen.select("craftsman_id", F.col("load_dttm").alias("craftsman_load_dttm"))
    u = customers.select("customer_id", *CUSTOMER_ATTRS,
                         F.col("load_dttm").alias("customer_load_dttm"))
    return (f.join(p, "product_id", "inner").join(c, "craftsman_id", "inner")
            .join(u, "customer_id", "inner").select(*STAR_COLS))


def order_lines(star: DataFrame) -> DataFrame:
    """Report input lines from the star: customer attributes (birthday at
    midnight), price, category, completion days, period and the latest of the
    four stamps."""
    return star.select(
        "order_id", "customer_id", "customer_name", "customer_address",
        fn.birthday_timestamp("customer_birthday").alias("customer_birthday"),
        "customer_email", "craftsman_id", "product_id", "product_price", "product_type",
        "order_status",
        fn.completion_days("order_completion_date", "order_created_date").alias("completion_days"),
        fn.report_period("order_created_date").alias("report_period"),
        fn.latest_stamp(*STAMPS).alias("changed_at"))


def core_lines(fact: DataFrame, products: DataFrame, craftsmen: DataFrame,
               customers: DataFrame | None = None) -> DataFrame:
    """The columns every aggregate needs, one row per usable fact.

    Facts whose product or craftsman is missing drop out here; the customer
    check is the inner join that follows aggregation, or a semi-join when
    ``customers`` is given."""
    lines = (fact.select("order_id", "product_id", "craftsman_id", "customer_id",
                         "order_created_date", "order_completion_date", "order_status")
             .join(products.select("product_id", "product_price", "product_type"),
                   "product_id", "inner")
             .join(craftsmen.select("craftsman_id"), "craftsman_id", "left_semi"))
    if customers is not None:
        lines = lines.join(customers.select("customer_id"), "customer_id", "left_semi")
    return lines.select(
        "order_id", "customer_id", "craftsman_id", "product_id", "product_price",
        "product_type", "order_status",
        fn.completion_days("order_completion_date", "order_created_date").alias("completion_days"),
        fn.report_period("order_created_date").alias("report_period"))


SUMMARY_KEYS = ["customer_id", "report_period", "product_type", "craftsman_id",
                "order_status", "completion_days"]


def line_summary(lines: DataFrame) -> DataFrame:
    """Lines pre-counted per (customer, month, category, craftsman, status,
    days), with their money and count.

    Every report measure can be finished from this summary, so the fact is
    scanned, joined and shuffled once, with partial aggregation before the
    shuffle; the monthly measures and both favourite counts then read the
    written summary. A wholesale customer's many similar orders collapse
    here before any per-customer work.
    """
    return lines.groupBy(*SUMMARY_KEYS).agg(F.sum("product_price").alias("money"),
                                            F.count(F.lit(1)).alias("n"))


def _finish_measures(agg: DataFrame) -> DataFrame:
    return agg.select(
        "customer_id", "report_period",
        F.col("_money").cast(schemas.MONEY).alias("customer_money"),
        fn.platform_fee("_money").alias("platform_money"),
        "count_order",
        fn.average_price("_money", "count_order").alias("avg_price_order"),
        fn.median_days_rounded("_median").alias("median_time_order_completed"),
        *STATUSES.values(), "count_order_not_done")


def monthly_measures(lines: DataFrame) -> DataFrame:
    """Spend, platform revenue, order count, average price, median completion
    and status counts per (customer_id, report_period), from lines."""
    return _finish_measures(lines.groupBy("customer_id", "report_period").agg(
        fn.total_spend("product_price").alias("_money"),
        fn.order_count().alias("count_order"),
        fn.median_days("completion_days").alias("_median"),
        *fn.status_counts("order_status"),
        fn.not_done_count("order_status")))


def measures_from_summary(summary: DataFrame) -> DataFrame:
    """The same measures from ``line_summary`` rows (counts are weights)."""
    return _finish_measures(summary.groupBy("customer_id", "report_period").agg(
        F.sum("money").alias("_money"),
        F.sum("n").alias("count_order"),
        fn.weighted_median_days("completion_days", "n").alias("_median"),
        *fn.status_counts("order_status", weight="n"),
        fn.not_done_count("order_status", weight="n")))


def with_customer(measures: DataFrame, customers: DataFrame) -> DataFrame:
    """Attach current customer attributes (birthday at midnight); an inner
    join, so months of a customer missing from the dimension drop out."""
    cust = customers.select("customer_id", "customer_name", "customer_address",
                            fn.birthday_timestamp("customer_birthday").alias("customer_birthday"),
                            "customer_email")
    return measures.join(cust, "customer_id", "inner")


def monthly_metrics(fact: DataFrame, products: DataFrame, craftsmen: DataFrame,
                    customers: DataFrame) -> DataFrame:
    """Monthly measures with the customer's attributes."""
    lines = core_lines(fact, products, craftsmen)
    return with_customer(monthly_measures(lines), customers).select(*MONTHLY_METRICS_COLS)


def category_counts(lines: DataFrame, keys=("customer_id",)) -> DataFrame:
    return frequency(lines, list(keys), "product_type")


def craftsman_counts(lines: DataFrame, keys=("customer_id",)) -> DataFrame:
    return frequency(lines, list(keys), "craftsman_id")


def _weighted_frequency(summary: DataFrame, keys: list[str], item: str) -> DataFrame:
    return summary.groupBy(*keys, item).agg(F.sum("n").alias("n_orders"))


def favourites(summary: DataFrame, top_scope: str = "customer") -> DataFrame:
    """The most ordered category and the most used craftsman, per customer
    over their whole history (``top_scope='customer'``) or per customer-month
    (``'period'``), from ``line_summary`` rows. Ties go to the smallest
    category (binary order) and the lowest craftsman id."""
    if top_scope == "customer":
        keys = ["customer_id"]
    elif top_scope == "period":
        keys = ["customer_id", "report_period"]
    else:
        raise ValueError("top_scope must be 'customer' or 'period'")
    cat = top_per_group(_weighted_frequency(summary, keys, "product_type"), keys,
                        "product_type") \
        .select(*keys, F.col("product_type").alias("top_product_category"))
    craft = top_per_group(_weighted_frequency(summary, keys, "craftsman_id"), keys,
                          "craftsman_id") \
        .select(*keys, F.col("craftsman_id").alias("top_craftsman_id"))
    return cat.join(craft, keys, "inner")


def report_rows(lines: DataFrame, customers: DataFrame, top_scope: str = "customer") -> DataFrame:
    """Report rows without ids, from core lines and the customer dimension."""
    keys = ["customer_id"] if top_scope == "customer" else ["customer_id", "report_period"]
    # Written once and read by three aggregations: Spark prunes each
    # consumer's copy of the summary differently, so it would otherwise scan
    # and join the fact three times.
    summary = materialize(line_summary(lines), "line-summary")
    rows = with_customer(measures_from_summary(summary), customers).join(
        favourites(summary, top_scope), keys, "inner")
    return rows.select(*[c for c in schemas.REPORT.names if c != "id"])


def with_report_ids(rows: DataFrame, after: int = 0) -> DataFrame:
    """Number report rows ``after + 1, ...`` in (customer_id, report_period) order."""
    return schemas.conform(assign_ids(rows, "id", after, ["customer_id", "report_period"]),
                           schemas.REPORT)


def customer_report(fact: DataFrame, products: DataFrame, craftsmen: DataFrame,
                    customers: DataFrame, top_scope: str = "customer") -> DataFrame:
    """The full monthly customer report with ids."""
    return with_report_ids(report_rows(core_lines(fact, products, craftsmen), customers,
                                       top_scope))


def ranked_categories(lines: DataFrame) -> DataFrame:
    return rank_within(category_counts(lines), ["customer_id"]) \
        .select("customer_id", "product_type", "n_orders", "rank_in_customer")


def ranked_craftsmen(lines: DataFrame) -> DataFrame:
    return rank_within(craftsman_counts(lines), ["customer_id"]) \
        .select("customer_id", "craftsman_id", "n_orders", "rank_in_customer")


def top_category(lines: DataFrame) -> DataFrame:
    return top_per_group(category_counts(lines), ["customer_id"], "product_type") \
        .select("customer_id", F.col("product_type").alias("top_product_category"), "n_orders")


def top_craftsman(lines: DataFrame) -> DataFrame:
    return top_per_group(craftsman_counts(lines), ["customer_id"], "craftsman_id") \
        .select("customer_id", F.col("craftsman_id").alias("top_craftsman_id"), "n_orders")


def by_period(report: DataFrame) -> DataFrame:
    """The report ordered by period, then customer (a total order: the key)."""
    return report.orderBy("report_period", "customer_id")


def reconcile(lines: DataFrame, report: DataFrame) -> DataFrame:
    """Totals recomputed from the lines beside the report's own totals, one
    row per measure, with whether they agree. Each side is a one-row
    aggregate, unpivoted to five rows and joined on the measure name."""
    dec = "decimal(38,2)"
    names = ["count_order", "customer_money", "count_order_done", "count_order_not_done"]
    line_totals = lines.agg(
        F.count(F.lit(1)).cast(dec).alias("count_order"),
        F.sum("product_price").cast(dec).alias("customer_money"),
        F.count_if(F.col("order_status") == "done").cast(dec).alias("count_order_done"),
        F.count_if(F.col("order_status") != "done").cast(dec).alias("count_order_not_done"))
    line_months = lines.select("customer_id", "report_period").distinct() \
        .agg(F.count(F.lit(1)).cast(dec).alias("report_rows"))
    report_totals = report.agg(
        *[F.sum(n).cast(dec).alias(n) for n in names],
        F.count(F.lit(1)).cast(dec).alias("report_rows"))
    from_lines = line_totals.unpivot([], names, "measure", "from_lines").unionByName(
        line_months.unpivot([], ["report_rows"], "measure", "from_lines"))
    from_report = report_totals.unpivot([], [*names, "report_rows"], "measure", "from_report")
    out = from_lines.join(from_report, "measure", "full_outer")
    return out.select("measure", "from_lines", "from_report",
                      F.coalesce(F.col("from_lines") == F.col("from_report"), F.lit(False))
                      .alias("matches"))


def approx_median_days(lines: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median completion days per customer-month.

    One mergeable quantile sketch per group (partial sketches merge after
    the shuffle, so memory is bounded whatever the group size). The sketch
    returns observed values, so the median is the mean of the values just
    below and just above the middle rank; for an even count this
    interpolates as the exact median does. NULL when the group has no
    duration.
    """
    q = F.percentile_approx("completion_days", F.array(F.lit(0.4999), F.lit(0.5001)), accuracy)
    return lines.groupBy("customer_id", "report_period").agg(q.alias("_q")).select(
        "customer_id", "report_period",
        ((F.col("_q")[0].cast("double") + F.col("_q")[1].cast("double")) / 2)
        .alias("approx_median"))


def customer_lifetime(report: DataFrame) -> DataFrame:
    """Per customer, across all report months: first and last ordering
    month, months with orders, total spend, platform revenue and orders.
    An aggregation over the report (one row per customer-month), so even
    the largest customer contributes only its handful of months."""
    return report.groupBy("customer_id").agg(
        F.min("report_period").alias("first_period"),
        F.max("report_period").alias("last_period"),
        F.count(F.lit(1)).alias("active_months"),
        F.sum("customer_money").cast("decimal(20,2)").alias("total_money"),
        F.sum("platform_money").alias("total_platform_money"),
        F.sum("count_order").alias("total_orders"))
