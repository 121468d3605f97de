"""The two-batch golden case: full build, incremental refresh and no-op refresh."""

from __future__ import annotations

from craftmart.plans import incremental as inc
from craftmart.plans import report as rep
from craftmart.sources.warehouse import Warehouse
from tests import golden
from tests.helpers import bag


def _warehouse(spark, tmp_path, facts):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    wh.write("d_product", golden.products(spark))
    wh.write("d_craftsman", golden.craftsmen(spark))
    wh.write("d_customer", golden.customers(spark))
    wh.write("f_order", facts)
    return wh


def _measures(df):
    return bag(df.select(*golden.MEASURE_COLS).collect())


def test_full_report(spark):
    report = rep.customer_report(golden.facts_batch1(spark), golden.products(spark),
                                 golden.craftsmen(spark), golden.customers(spark))
    assert _measures(report) == bag(golden.AFTER_BATCH1)
    assert sorted(r.id for r in report.collect()) == [1, 2, 3]


def test_two_batches_incremental(spark, tmp_path):
    wh = _warehouse(spark, tmp_path, golden.facts_batch1(spark))
    first = inc.refresh_report(wh)
    assert first["watermark"] == golden.BATCH1
    assert _measures(wh.read_report()) == bag(golden.AFTER_BATCH1)
    ids_before = {(r.customer_id, r.report_period): r.id for r in wh.read_report().collect()}

    wh.write("f_order", golden.facts_batch2(spark))
    second = inc.refresh_report(wh)
    assert second["watermark"] == golden.BATCH2
    assert second["customers"] == 2          # customer 3 is not recomputed
    assert (second["inserted"], second["updated"]) == (2, 2)
    after = wh.read_report()
    assert _measures(after) == bag(golden.AFTER_BATCH2)
    ids_after = {(r.customer_id, r.report_period): r.id for r in after.collect()}
    for key, old_id in ids_before.items():
        assert ids_after[key] == old_id
    assert len(set(ids_after.values())) == len(ids_after)
    assert min(v for k, v in ids_after.items() if k not in ids_before) > max(ids_before.values())

    log_rows = wh.read_log().count()
    third = inc.refresh_report(wh)
    assert third["version"] is None
    assert wh.read_log().count() == log_rows


def test_period_scope_favourites(spark):
    report = rep.customer_report(golden.facts_batch2(spark), golden.products(spark),
                                 golden.craftsmen(spark), golden.customers(spark),
                                 top_scope="period")
    tops = {(r.customer_id, r.report_period): (r.top_product_category, r.top_craftsman_id)
            for r in report.collect()}
    # 2022-01 of customer 1: one clothes and one toys order, both by craftsman 20.
    assert tops[(1, "2022-01")] == ("clothes", 20)
    # 2022-02: clothes by 10 and toys by 30 tie; smallest name, lowest id.
    assert tops[(1, "2022-02")] == ("clothes", 10)


def test_reset_then_refresh_rebuilds(spark, tmp_path):
    wh = _warehouse(spark, tmp_path, golden.facts_batch2(spark))
    inc.refresh_report(wh)
    wh.reset_report()
    assert wh.read_report().count() == 0
    assert wh.read_log().count() == 0
    result = inc.refresh_report(wh)
    assert result["inserted"] == len(golden.AFTER_BATCH2)
    assert _measures(wh.read_report()) == bag(golden.AFTER_BATCH2)
