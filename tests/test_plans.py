"""Physical plans: no Python evaluation, no Cartesian products, and the same
results when no side may be broadcast (the plan shape at large scale)."""

from __future__ import annotations

import contextlib
import datetime as dt
import io

import pytest

from craftmart import jobs
from craftmart.plans import incremental as inc
from craftmart.plans import report as rep
from craftmart.plans import staging
from craftmart.plans.tables import read_sources, read_star
from tests.helpers import bag

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython",
             "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")
MARK = dt.datetime(2024, 1, 1)


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


@pytest.fixture(scope="module")
def plans(spark, sf0001):
    star = read_star(spark, sf0001)
    orders, customers = read_sources(spark, sf0001)
    lines = rep.core_lines(*star.parts())
    return {
        "monthly": rep.monthly_measures(lines),
        "favourites": rep.favourites(rep.line_summary(lines)),
        "ranks": rep.ranked_craftsmen(lines),
        "delta": inc.changed_customers(inc.change_delta(*star.parts(), MARK)),
        "staged": staging.staged_with_reasons(orders, customers),
        "tuples": staging.product_tuples(staging.usable_rows(orders, customers)),
    }


@pytest.mark.parametrize("name", ["monthly", "favourites", "ranks", "delta", "staged", "tuples"])
def test_no_python_or_cartesian(plans, name):
    plan = _plan(plans[name])
    for node in FORBIDDEN:
        assert node not in plan, f"{name}: {node}"


def test_filters_reach_the_scans(spark, sf0001):
    star = read_star(spark, sf0001)
    plan = _plan(inc.change_delta(*star.parts(), MARK))
    scans = [line for line in plan.splitlines() if "Scan parquet" in line]
    assert any("order_created_date" in s and "GreaterThan(load_dttm" in s for s in scans)
    assert any("product_type" not in s and "product_id" in s and "GreaterThan(load_dttm" in s for s in scans)


def test_same_report_without_broadcasts(spark, sf0001):
    star = read_star(spark, sf0001)
    with_broadcast = bag(rep.customer_report(*star.parts()).collect())
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        assert "SortMergeJoin" in _plan(rep.core_lines(*star.parts()))
        assert bag(rep.customer_report(*star.parts()).collect()) == with_broadcast
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_product_descriptions_are_joined_last(spark, sf0001):
    """The longest texts of the merged orders are not moved through further joins."""
    plan = jobs.merge_orders(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
    assert "(product_id" in next(line for line in plan.splitlines() if "Join LeftOuter" in line)
