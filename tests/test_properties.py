"""Properties over generated inputs: ranks and favourites against brute force,
and results that do not depend on the number of shuffle partitions."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from craftmart.operators.ranking import rank_within, top_per_group
from craftmart.plans import report as rep
from craftmart.plans.tables import read_star
from tests.helpers import bag

counts = st.lists(st.tuples(st.integers(1, 4), st.sampled_from(["a", "b", "B", "é", "ab"]),
                            st.integers(1, 5)),
                  min_size=1, max_size=25, unique_by=lambda t: (t[0], t[1]))


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.too_slow])
@given(rows=counts)
def test_rank_and_top_match_brute_force(spark, rows):
    df = spark.createDataFrame(rows, "customer_id int, item string, n_orders long")
    ranks = {(r.customer_id, r.item): r.rank_in_customer
             for r in rank_within(df, ["customer_id"]).collect()}
    tops = {r.customer_id: (r.item, r.n_orders)
            for r in top_per_group(df, ["customer_id"], "item").collect()}
    for cust, item, n in rows:
        mine = [m for c, _, m in rows if c == cust]
        assert ranks[(cust, item)] == 1 + sum(1 for m in mine if m > n)
    for cust in {c for c, _, _ in rows}:
        best = max(m for c, _, m in rows if c == cust)
        first = min((i.encode() for c, i, m in rows if c == cust and m == best))
        assert tops[cust] == (first.decode(), best)


def test_report_independent_of_partitioning(spark, sf0001):
    star = read_star(spark, sf0001)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        few = bag(rep.customer_report(*star.parts()).collect())
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        many = bag(rep.customer_report(*star.parts()).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert few == many


def test_done_plus_not_done_is_orders_less_null_statuses(spark, sf001):
    from pyspark.sql import functions as F

    star = read_star(spark, sf001)
    lines = rep.core_lines(*star.parts())
    nulls = {(r.customer_id, r.report_period): r.n for r in
             lines.filter(F.col("order_status").isNull())
             .groupBy("customer_id", "report_period").agg(F.count(F.lit(1)).alias("n")).collect()}
    for r in rep.monthly_measures(lines).collect():
        key = (r.customer_id, r.report_period)
        assert r.count_order_done + r.count_order_not_done == r.count_order - nulls.get(key, 0)
        assert r.count_order_not_done >= (r.count_order_created + r.count_order_in_progress
                                          + r.count_order_delivery)
