"""Named jobs over a folder of marketplace tables.

Each job takes a session and a folder holding the Parquet tables
(``craft_products_orders``, ``source_customers``, ``d_craftsman``,
``d_product``, ``d_customer``, ``f_order``) and returns a DataFrame. Jobs
that write keep their warehouse versions in a fresh folder under the
cluster's shared ``spark.checkpoint.dir``; the input folder is only read.

Parameters default to the operating calendar used by the reports: the
incremental mark is the start of 2024, the load stamp the first of February
2025 (after the last delivery of the extracts), and the age limit 18 years
as of the first of January 2025.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from craftmart.operators import quality
from craftmart.operators.merge import STATE, assign_ids, max_id
from craftmart.plans import accounting, audit, checks, load, pipeline, staging
from craftmart.plans import incremental as inc
from craftmart.plans import report as rep
from craftmart.plans.tables import read_sources, read_star
from craftmart.session import new_work_dir
from craftmart.streaming import daily, monitor
from craftmart.sources.warehouse import Warehouse

DEFAULT_MARK = dt.datetime(2024, 1, 1)
DEFAULT_BATCH_TS = dt.datetime(2025, 2, 1)
DEFAULT_AS_OF = dt.date(2025, 1, 1)
DEFAULT_MIN_AGE = 18


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    star = read_star(spark, folder)
    return rep.core_lines(star.fact, star.products, star.craftsmen, star.customers)


# -- report over the warehouse -------------------------------------------------------

def star_join(spark: SparkSession, folder: str) -> DataFrame:
    """Facts with product, craftsman and customer rows and their four load stamps."""
    return rep.star_join(*read_star(spark, folder).parts())


def order_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Report input lines with completion days, period and latest change stamp."""
    return rep.order_lines(rep.star_join(*read_star(spark, folder).parts()))


def monthly_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly measures per customer with the customer's attributes."""
    return rep.monthly_metrics(*read_star(spark, folder).parts())


def median_completion_days(spark: SparkSession, folder: str) -> DataFrame:
    """Exact median completion days per customer-month."""
    return rep.monthly_measures(_lines(spark, folder)) \
        .select("customer_id", "report_period", "median_time_order_completed")


def status_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Orders per status per customer-month, with the not-done total."""
    return rep.monthly_measures(_lines(spark, folder)).select(
        "customer_id", "report_period", "count_order_created", "count_order_in_progress",
        "count_order_delivery", "count_order_done", "count_order_not_done")


def category_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Orders per customer and product category over the whole history."""
    return rep.category_counts(_lines(spark, folder))


def craftsman_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Orders per customer and craftsman over the whole history."""
    return rep.craftsman_counts(_lines(spark, folder))


def rank_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Each customer's categories ranked by order count, ties sharing a rank."""
    return rep.ranked_categories(_lines(spark, folder))


def rank_craftsmen(spark: SparkSession, folder: str) -> DataFrame:
    """Each customer's craftsmen ranked by order count, ties sharing a rank."""
    return rep.ranked_craftsmen(_lines(spark, folder))


def top_category(spark: SparkSession, folder: str) -> DataFrame:
    """Each customer's most ordered category (ties: smallest name)."""
    return rep.top_category(_lines(spark, folder))


def top_craftsman(spark: SparkSession, folder: str) -> DataFrame:
    """Each customer's most used craftsman (ties: lowest id)."""
    return rep.top_craftsman(_lines(spark, folder))


def customer_report_rows(spark: SparkSession, folder: str,
                         top_scope: str = "customer") -> DataFrame:
    """The report with ids, computed but not stored."""
    return rep.customer_report(*read_star(spark, folder).parts(), top_scope=top_scope)


def customer_report(spark: SparkSession, folder: str) -> DataFrame:
    """Build the whole monthly report, check it, store it as a new report
    version and return the stored rows."""
    wh = Warehouse(spark, new_work_dir(spark, "customer-report"))
    version = wh.write_report(customer_report_rows(spark, folder))
    return wh.read_report_version(version)


def customer_report_by_period(spark: SparkSession, folder: str) -> DataFrame:
    """The report with favourites chosen within each month."""
    return customer_report_rows(spark, folder, top_scope="period")


def sorted_report(spark: SparkSession, folder: str) -> DataFrame:
    """The report ordered by period, then customer."""
    return rep.by_period(customer_report_rows(spark, folder))


def customer_lifetime(spark: SparkSession, folder: str) -> DataFrame:
    """Each customer's ordering span, active months and totals, from the report."""
    star = read_star(spark, folder)
    lines = rep.core_lines(star.fact, star.products, star.craftsmen)
    return rep.customer_lifetime(rep.report_rows(lines, star.customers))


def reconcile_report(spark: SparkSession, folder: str) -> DataFrame:
    """The report's totals beside the same totals from the warehouse lines."""
    star = read_star(spark, folder)
    lines = rep.core_lines(star.fact, star.products, star.craftsmen, star.customers)
    return rep.reconcile(lines, rep.report_rows(lines, star.customers))


def approx_median_completion_days(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median completion days per customer-month, from mergeable
    quantile sketches."""
    return rep.approx_median_days(_lines(spark, folder))


def approx_customers_by_period(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct ordering customers per month (HyperLogLog++)."""
    return _lines(spark, folder).groupBy("report_period").agg(
        F.approx_count_distinct("customer_id", rsd=0.01).cast("double").alias("approx_customers"))


# -- raw extracts and their checks -------------------------------------------------

def scan_source_orders(spark: SparkSession, folder: str) -> DataFrame:
    """The raw order extract under its declared schema, every row as delivered."""
    return read_sources(spark, folder)[0]


def scan_source_customers(spark: SparkSession, folder: str) -> DataFrame:
    """The raw customer extract under its declared schema, every row as delivered."""
    return read_sources(spark, folder)[1]


def scan_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """The order fact under its declared schema."""
    return read_star(spark, folder).fact


def source_presence(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts of both extracts and whether each holds data."""
    orders, customers = read_sources(spark, folder)
    return quality.presence({"craft_products_orders": orders, "source_customers": customers})


def duplicate_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Order rows whose four ids repeat, sorted for review."""
    return checks.duplicate_orders(read_sources(spark, folder)[0])


def duplicate_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Customer rows whose id, email, name and birthday repeat, sorted for review."""
    return checks.duplicate_customers(read_sources(spark, folder)[1])


def key_multiplicity(spark: SparkSession, folder: str) -> DataFrame:
    """Each order row with the size of its four-id key group."""
    return checks.key_multiplicity(read_sources(spark, folder)[0])


def customer_birthday_range(spark: SparkSession, folder: str) -> DataFrame:
    return checks.customer_birthday_range(read_sources(spark, folder)[1])


def craftsman_birthday_range(spark: SparkSession, folder: str) -> DataFrame:
    return checks.craftsman_birthday_range(read_sources(spark, folder)[0])


def implausible_birthdays(spark: SparkSession, folder: str, as_of: dt.date = DEFAULT_AS_OF,
                          min_age: int = DEFAULT_MIN_AGE) -> DataFrame:
    """Customers and craftsmen born in the future or under the age limit."""
    orders, customers = read_sources(spark, folder)
    return checks.implausible_birthdays(orders, customers, as_of, min_age)


def constraint_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Required-column NULLs and repeated ids in both extracts, per rule."""
    return quality.constraint_report(*read_sources(spark, folder))


def check_source(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts, repeated key groups and birthday extremes of both extracts."""
    return checks.check_source(*read_sources(spark, folder))


# -- staging ------------------------------------------------------------------------

def latest_order_versions(spark: SparkSession, folder: str) -> DataFrame:
    return staging.latest_orders(read_sources(spark, folder)[0])


def latest_customer_versions(spark: SparkSession, folder: str) -> DataFrame:
    return staging.latest_customers(read_sources(spark, folder)[1])


def stage_orders(spark: SparkSession, folder: str) -> DataFrame:
    return staging.stage_orders(*read_sources(spark, folder))


def orphan_orders(spark: SparkSession, folder: str) -> DataFrame:
    return staging.orphan_orders(*read_sources(spark, folder))


def quarantine_source_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Latest order versions the load cannot take, with the reason."""
    return staging.quarantine(staging.staged_with_reasons(*read_sources(spark, folder)))


def quarantine_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Orders the load cannot take, counted per delivery date and reason."""
    return staging.quarantine_by_day(
        staging.quarantine(staging.staged_with_reasons(*read_sources(spark, folder))))


def distinct_dimensions(spark: SparkSession, folder: str) -> DataFrame:
    """One product tuple per product natural key, ready for the merge."""
    return staging.product_tuples(staging.usable_rows(*read_sources(spark, folder)))


def stage_facts(spark: SparkSession, folder: str,
                batch_ts: dt.datetime = DEFAULT_BATCH_TS) -> DataFrame:
    return staging.stage_facts(staging.usable_rows(*read_sources(spark, folder)), batch_ts)


def fact_key_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Fact keys that several source orders share, and the order the load keeps."""
    return staging.fact_key_collisions(*read_sources(spark, folder))


# -- merges and the load ------------------------------------------------------------

def _merged_dimension(spark: SparkSession, folder: str, name: str, tuples,
                      batch_ts: dt.datetime) -> DataFrame:
    """Merge the batch's tuples into one dimension as the load does, publish
    the new version and return the stored table."""
    wh = Warehouse.from_folder(spark, new_work_dir(spark, f"merge-{name}"), folder)
    rows = staging.usable_rows(*read_sources(spark, folder))
    merged = load.merge_table(wh, name, tuples(rows), batch_ts)
    wh.publish_many([merged.version] if merged.version else [])
    return wh.read(name)


def merge_craftsmen(spark: SparkSession, folder: str,
                    batch_ts: dt.datetime = DEFAULT_BATCH_TS) -> DataFrame:
    return _merged_dimension(spark, folder, "d_craftsman", staging.craftsman_tuples, batch_ts) \
        .select("craftsman_id", "craftsman_name", "craftsman_email", "craftsman_address",
                "craftsman_birthday", "load_dttm")


def merge_products(spark: SparkSession, folder: str,
                   batch_ts: dt.datetime = DEFAULT_BATCH_TS) -> DataFrame:
    return _merged_dimension(spark, folder, "d_product", staging.product_tuples, batch_ts) \
        .select("product_id", "product_name", "product_description", "product_price",
                "product_type", "load_dttm")


def merge_customers(spark: SparkSession, folder: str,
                    batch_ts: dt.datetime = DEFAULT_BATCH_TS) -> DataFrame:
    return _merged_dimension(spark, folder, "d_customer", staging.customer_tuples, batch_ts) \
        .select("customer_id", "customer_name", "customer_email", "customer_address",
                "customer_birthday", "load_dttm")


def upsert(spark: SparkSession, folder: str,
           batch_ts: dt.datetime = DEFAULT_BATCH_TS) -> DataFrame:
    """The generic upsert on the craftsman dimension, restamping every match."""
    wh = Warehouse.from_folder(spark, new_work_dir(spark, "upsert"), folder)
    rows = staging.usable_rows(*read_sources(spark, folder))
    merged = load.merge_craftsmen(wh.read("d_craftsman"), rows, batch_ts, touch_unchanged=True)
    wh.write("d_craftsman", merged.drop(STATE))
    return wh.read("d_craftsman") \
        .select("craftsman_id", "craftsman_name", "craftsman_email", "craftsman_address",
                "craftsman_birthday", "load_dttm")


def assign_identity(spark: SparkSession, folder: str) -> DataFrame:
    """New customer tuples numbered above the dimension's largest id."""
    dim = read_star(spark, folder).customers
    tuples = staging.customer_tuples(staging.usable_rows(*read_sources(spark, folder)))
    new = tuples.join(dim.select(*staging.CUSTOMER_KEY), staging.CUSTOMER_KEY, "left_anti")
    return assign_ids(new.select(*staging.CUSTOMER_KEY), "customer_id",
                      max_id(dim, "customer_id"), staging.CUSTOMER_KEY)


def _loaded(spark: SparkSession, folder: str, purpose: str,
            batch_ts: dt.datetime) -> tuple[Warehouse, DataFrame]:
    wh = Warehouse.from_folder(spark, new_work_dir(spark, purpose), folder)
    counts = load.load_warehouse(wh, *read_sources(spark, folder), batch_ts)
    return wh, counts


def resolve_keys(spark: SparkSession, folder: str,
                 batch_ts: dt.datetime = DEFAULT_BATCH_TS) -> DataFrame:
    """Fact candidates pointed at the merged dimensions' ids."""
    wh = Warehouse.from_folder(spark, new_work_dir(spark, "resolve-keys"), folder)
    _, resolved = load.load_batch(wh, *read_sources(spark, folder), batch_ts)
    return resolved.select("source_order_id", "product_id", "craftsman_id", "customer_id", "order_created_date")


def merge_orders(spark: SparkSession, folder: str,
                 batch_ts: dt.datetime = DEFAULT_BATCH_TS) -> DataFrame:
    """The fact after the load, each row showing its dimensions' natural keys."""
    wh, _ = _loaded(spark, folder, "merge-orders", batch_ts)
    f = wh.read("f_order")
    p = wh.read("d_product").select("product_id", *staging.PRODUCT_KEY)
    c = wh.read("d_craftsman").select("craftsman_id", *staging.CRAFTSMAN_KEY)
    u = wh.read("d_customer").select("customer_id", *staging.CUSTOMER_KEY)
    # A fact whose dimension row is missing stays, without its names. Products come
    # last, so that their descriptions, the longest texts, aren't moved again.
    return (f.join(c, "craftsman_id", "left").join(u, "customer_id", "left")
            .join(p, "product_id", "left")
            .select("order_id", *staging.PRODUCT_KEY, *staging.CRAFTSMAN_KEY,
                    *staging.CUSTOMER_KEY, "order_created_date", "order_completion_date",
                    "order_status", "load_dttm"))


def load_warehouse(spark: SparkSession, folder: str,
                   batch_ts: dt.datetime = DEFAULT_BATCH_TS) -> DataFrame:
    """Load all source rows as one batch; counts per warehouse table."""
    return _loaded(spark, folder, "load-warehouse", batch_ts)[1]


def reload_same_batch(spark: SparkSession, folder: str,
                      batch_ts: dt.datetime = DEFAULT_BATCH_TS,
                      again_ts: dt.datetime = DEFAULT_BATCH_TS + dt.timedelta(days=1)
                      ) -> DataFrame:
    """Load the batch, then load it again with a later stamp; the second
    run's counts (nothing inserted or updated)."""
    wh, _ = _loaded(spark, folder, "reload", batch_ts)
    return load.load_warehouse(wh, *read_sources(spark, folder), again_ts)


def retry_quarantined_orders(spark: SparkSession, folder: str,
                             first_ts: dt.datetime = dt.datetime(2024, 10, 1),
                             batch_ts: dt.datetime = DEFAULT_BATCH_TS) -> DataFrame:
    """Load what was delivered before ``first_ts``, then the rest together with the
    orders set aside; what became of each of those."""
    wh = Warehouse.from_folder(spark, new_work_dir(spark, "retry-quarantined"), folder)
    orders, customers = read_sources(spark, folder)
    early = F.col("delivered_at") < F.lit(first_ts).cast("timestamp_ntz")
    load.load_warehouse(wh, orders.filter(early), customers.filter(early), first_ts)
    waiting = wh.read("quarantine").select("order_id").distinct()
    load.retry_quarantined(wh, orders, customers, first_ts, batch_ts)
    still = wh.read("quarantine").select("order_id", F.lit("quarantined").alias("outcome")).distinct()
    latest = orders.join(waiting, "order_id", "left_semi").groupBy("order_id") \
        .agg(F.max("delivered_at").alias("delivered_at"))
    return latest.join(still, "order_id", "left") \
        .select("order_id", "delivered_at", F.coalesce("outcome", F.lit("loaded")).alias("outcome"))


def reconcile_load(spark: SparkSession, folder: str,
                   batch_ts: dt.datetime = DEFAULT_BATCH_TS) -> DataFrame:
    """Load all source rows and account for each order row: seven outcomes."""
    wh = Warehouse.from_folder(spark, new_work_dir(spark, "reconcile-load"), folder)
    return accounting.load_and_account(wh, *read_sources(spark, folder), batch_ts)


def split_members(spark: SparkSession, folder: str,
                  batch_ts: dt.datetime = DEFAULT_BATCH_TS) -> DataFrame:
    """People whom the load stored several times because their name or email is
    spelled in several ways, with the orders each spelling holds."""
    wh, _ = _loaded(spark, folder, "split-members", batch_ts)
    return audit.split_members(wh.read("f_order"), wh.read("d_craftsman"), wh.read("d_customer"))


def report_restatements(spark: SparkSession, folder: str,
                        batch_ts: dt.datetime = DEFAULT_BATCH_TS) -> DataFrame:
    """Figures of already reported customer months that the load changes."""
    report = lambda fact, products, craftsmen, customers: rep.report_rows(
        rep.core_lines(fact, products, craftsmen), customers)
    wh, _ = _loaded(spark, folder, "report-restatements", batch_ts)
    after = [wh.read(name) for name in ("f_order", "d_product", "d_craftsman", "d_customer")]
    return audit.restatements(report(*read_star(spark, folder).parts()), report(*after))


def remove_old_versions(spark: SparkSession, folder: str,
                        batch_ts: dt.datetime = DEFAULT_BATCH_TS) -> DataFrame:
    """Store the given tables, load and refresh, then delete everything the
    current tables don't use: rows, deleted files and files left unused per table."""
    wh = Warehouse(spark, new_work_dir(spark, "remove-old-versions"))
    star = read_star(spark, folder)
    names = {"d_craftsman": star.craftsmen, "d_product": star.products,
             "d_customer": star.customers, "f_order": star.fact}
    for name, table in names.items():
        wh.write(name, table)
    pipeline.load_and_refresh(wh, *read_sources(spark, folder), batch_ts)
    deleted = wh.remove_unused()
    rows = [(name, (wh.read_report() if name == "customer_report" else wh.read(name)).count(),
             deleted.get(name, 0), len(wh.unused_files(name))) for name in [*names, "customer_report"]]
    return spark.createDataFrame(rows, "table_name string, row_count long, deleted_files long, unused_files long")


# -- incremental report ---------------------------------------------------------------

def change_delta(spark: SparkSession, folder: str, mark: dt.datetime = DEFAULT_MARK) -> DataFrame:
    """Lines whose fact or a dimension row was loaded after the mark."""
    return inc.change_delta(*read_star(spark, folder).parts(), mark)


def changed_customers(spark: SparkSession, folder: str,
                      mark: dt.datetime = DEFAULT_MARK) -> DataFrame:
    """Customers with a line changed after the mark."""
    return inc.changed_customers(change_delta(spark, folder, mark)).select("customer_id")


def affected_history(spark: SparkSession, folder: str,
                     mark: dt.datetime = DEFAULT_MARK) -> DataFrame:
    """Every line of each customer with a line changed after the mark."""
    return inc.affected_history(*read_star(spark, folder).parts(), mark)


def next_watermark(spark: SparkSession, folder: str, mark: dt.datetime = DEFAULT_MARK) -> DataFrame:
    """The mark a refresh would log: the latest stamp among changed lines."""
    return inc.next_watermark(change_delta(spark, folder, mark), mark)


def recompute_changed(spark: SparkSession, folder: str,
                      mark: dt.datetime = DEFAULT_MARK) -> DataFrame:
    """Every report month of the customers changed after the mark."""
    return inc.recompute_changed(*read_star(spark, folder).parts(), mark)


def write_table(spark: SparkSession, folder: str) -> DataFrame:
    """Store the report under its declared columns and read it back."""
    return customer_report(spark, folder)


def load_and_refresh(spark: SparkSession, folder: str,
                     batch_ts: dt.datetime = DEFAULT_BATCH_TS) -> DataFrame:
    """Check the sources, load them, refresh the report; the report after."""
    wh = Warehouse.from_folder(spark, new_work_dir(spark, "load-and-refresh"), folder)
    return pipeline.load_and_refresh(wh, *read_sources(spark, folder), batch_ts)


def replay_daily_loads(spark: SparkSession, folder: str) -> DataFrame:
    """Load the sources one delivery day at a time, refreshing after each."""
    wh = Warehouse.from_folder(spark, new_work_dir(spark, "replay-daily"), folder)
    return pipeline.replay_daily_loads(wh, *read_sources(spark, folder))


def load_history(spark: SparkSession, folder: str) -> DataFrame:
    """Rows inserted and updated per table in each of the daily loads."""
    wh = Warehouse.from_folder(spark, new_work_dir(spark, "load-history"), folder)
    pipeline.replay_daily_loads(wh, *read_sources(spark, folder))
    return wh.read("load_history")


# -- streams ----------------------------------------------------------------------------

def stream_delivery_monitor(spark: SparkSession, folder: str) -> DataFrame:
    """Arrival tallies per delivery date from the order extract read as a stream."""
    return monitor.run_delivery_monitor(spark, folder, new_work_dir(spark, "delivery-monitor"))


def stream_daily_report(spark: SparkSession, folder: str) -> DataFrame:
    """The report kept current from both extracts read as streams, one closed
    delivery date at a time."""
    root = new_work_dir(spark, "daily-report-stream")
    wh = Warehouse.from_folder(spark, f"{root}/warehouse", folder)
    return daily.run_daily_report(spark, folder, wh, f"{root}/stream")


def stream_load_orders(spark: SparkSession, folder: str) -> DataFrame:
    """The order fact after upserting each micro-batch of orders as it arrives."""
    root = new_work_dir(spark, "order-upserts")
    wh = Warehouse.from_folder(spark, f"{root}/warehouse", folder)
    return daily.run_order_upserts(spark, folder, wh, f"{root}/stream")
