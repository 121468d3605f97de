"""Incremental refresh equals a full rebuild; a stopped refresh resumes cleanly."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from craftmart.functions import ntz
from craftmart.plans import incremental as inc
from craftmart.plans import report as rep
from craftmart.plans.tables import read_star
from craftmart.sources.warehouse import Warehouse
from tests.helpers import bag

MARK = dt.datetime(2024, 1, 1)


class Stop(RuntimeError):
    pass


def _prior(spark, folder, root):
    """A warehouse over ``folder`` whose report covers facts loaded before MARK."""
    wh = Warehouse.from_folder(spark, root, folder)
    star = read_star(spark, folder)
    cut = star.fact.filter(F.col("load_dttm") < ntz(MARK))
    wh.install_report(rep.customer_report(cut, star.products, star.craftsmen, star.customers),
                      MARK, "r0")
    return wh


def _without_id(df):
    return bag(df.drop("id").collect())


@pytest.fixture(scope="module")
def full_report(spark, sf001):
    return _without_id(rep.customer_report(*read_star(spark, sf001).parts()))


def test_refresh_equals_rebuild_and_keeps_ids(spark, sf001, tmp_path, full_report):
    wh = _prior(spark, sf001, str(tmp_path / "wh"))
    before = {(r.customer_id, r.report_period): r.id for r in wh.read_report().collect()}
    result = inc.refresh_report(wh)
    after = wh.read_report()
    assert _without_id(after) == full_report
    ids = {(r.customer_id, r.report_period): r.id for r in after.collect()}
    assert all(ids[k] == v for k, v in before.items())
    assert len(set(ids.values())) == len(ids)
    assert min(v for k, v in ids.items() if k not in before) > max(before.values())
    assert result["inserted"] == len(ids) - len(before)
    assert inc.refresh_report(wh)["version"] is None


def test_stopped_refresh_resumes(spark, sf001, tmp_path, full_report):
    wh = _prior(spark, sf001, str(tmp_path / "wh"))

    def stop(version):
        raise Stop(version)

    with pytest.raises(Stop):
        inc.refresh_report(wh, on_report_written=stop)
    assert wh.latest_log_row().report_version == "r0"
    assert wh.read_log().count() == 1
    inc.refresh_report(wh)
    assert wh.read_log().count() == 2
    assert _without_id(wh.read_report()) == full_report


def test_delta_paths_agree(spark, sf001):
    """The stamp-filtered delta equals filtering the whole star join."""
    star = read_star(spark, sf001)
    fast = inc.change_delta(*star.parts(), MARK)
    lines = rep.star_join(*star.parts())
    slow = lines.filter(F.greatest(*[F.col(c) for c in rep.STAMPS]) > ntz(MARK)) \
        .select("order_id")
    assert bag(fast.select("order_id").collect()) == bag(slow.collect())


def test_read_watermark_floor(spark):
    from craftmart import schemas
    empty = spark.createDataFrame([], schemas.LOAD_LOG)
    assert inc.read_watermark(empty).collect()[0][0] == dt.datetime(1900, 1, 1)


def test_approximations_within_bounds(spark, sf001):
    star = read_star(spark, sf001)
    lines = rep.core_lines(*star.parts())
    approx = {(r.customer_id, r.report_period): r.approx_median
              for r in rep.approx_median_days(lines).collect()}
    exact = lines.groupBy("customer_id", "report_period").agg(
        F.percentile("completion_days", 0.49).alias("lo"),
        F.percentile("completion_days", 0.51).alias("hi")).collect()
    assert len(exact) == len(approx)
    for r in exact:
        got = approx[(r.customer_id, r.report_period)]
        if r.lo is None:
            assert got is None
        else:
            assert r.lo - 1e-9 <= got <= r.hi + 1e-9
