"""People stored under several spellings, and figures that a load restates."""

from __future__ import annotations

from decimal import Decimal

from craftmart import jobs
from craftmart.plans import audit


def test_spellings_of_one_person(spark):
    """Made-up members whose names differ in case, no-break spaces or accents."""
    names = ["Anna Berg", "anna  berg ", "　ANNA BERG", "Änna Berg", "Иван Кузнецов", "ИВАН КУЗНЕЦОВ", None, None]
    people = [(i, name, "A@x.org" if i % 2 else "a@x.org") for i, name in enumerate(names)]
    customers = spark.createDataFrame(people, "customer_id long, customer_name string, customer_email string")
    craftsmen = spark.createDataFrame(people[:1], "craftsman_id long, craftsman_name string, craftsman_email string")
    fact = spark.createDataFrame([(0, 0), (1, 0), (1, 0), (4, 0)], "customer_id long, craftsman_id long")
    got = {r.name: r for r in audit.split_members(fact, craftsmen, customers).collect()}
    assert {n: r.count_order for n, r in got.items()} == {names[0]: 1, names[1]: 2, names[2]: 0, names[4]: 1, names[5]: 0}
    assert {(r.role, r.match_name, r.match_email) for r in got.values()} == {
        ("customer", "anna berg", "a@x.org"), ("customer", "иван кузнецов", "a@x.org")}


def test_changed_figures(spark):
    figures = ", ".join(f"{c} decimal(15,2)" for c in audit.FIGURES)
    row = lambda customer, first, fifth: (customer, "2024-01", first, *[Decimal(1)] * 3, fifth, *[Decimal(1)] * 5)
    report = lambda *rows: spark.createDataFrame(rows, f"customer_id long, report_period string, {figures}")
    old = report(row(1, Decimal(5), None), row(2, Decimal(5), None), row(3, Decimal(5), None))
    new = report(row(1, Decimal(6), Decimal(2)), row(2, Decimal(5), None), row(4, Decimal(1), None))
    assert {tuple(r) for r in audit.restatements(old, new).collect()} == {
        (1, "2024-01", "customer_money", Decimal(5), Decimal(6)),
        (1, "2024-01", "median_time_order_completed", None, Decimal(2))}


def test_jobs_over_stored_tables(spark, sf0001):
    split = jobs.split_members(spark, sf0001).collect()
    people = [(r.role, r.match_name, r.match_email) for r in split]
    assert split and all(people.count(p) > 1 for p in people)
    restated = jobs.report_restatements(spark, sf0001).collect()
    assert restated and len({r[:3] for r in restated}) == len(restated)
