"""Monthly scorecards and baiting outcomes. All small rows are made up for the test."""

from datetime import date, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from fieldops import jobs
from fieldops.plans import trends

from conftest_shared import d, sf_dir, table, ts

LATEST = ["last_entry", "last_inspection", "last_audit"]


@pytest.mark.parametrize("scale, months", [
    ("sf0.01", [date(2022, 1, 1), date(2023, 12, 1), date(2024, 2, 1)]), ("odd", [date(2024, 1, 1)])])
def test_each_month_equals_the_scorecard_of_that_month(spark, scale, months):
    monthly = jobs.monthly_site_scorecard(spark, sf_dir(scale)).cache()
    for month in months:
        end = (month + timedelta(days=31)).replace(day=1) - timedelta(days=1)
        expected = jobs.site_scorecard(spark, sf_dir(scale), month, end).drop(*LATEST)
        got = monthly.filter(F.col("month") == month).drop("month", *LATEST)
        assert got.dtypes == expected.dtypes
        rows = sorted(map(repr, got.collect()))
        assert rows and rows == sorted(map(repr, expected.collect()))
    last = monthly.agg(F.max("month")).first()[0]
    by_site = {r.omppropid: r for r in jobs.site_last_activity(spark, sf_dir(scale)).collect()}
    for row in monthly.filter((F.col("month") == last) & F.col("omppropid").isNotNull()).collect():
        assert [row[c] for c in LATEST] == [by_site[row.omppropid][c] for c in LATEST]


def test_latest_dates_ignore_later_months_and_idle_months_stay(spark):
    empty = lambda name: table(spark, name, [])
    sites = table(spark, "sites", [{"omppropid": "S1", "gispropnum": "P", "gisobjid": 7}])
    tasks = table(spark, "daily_tasks", [
        {"task_id": 1, "gisobjid": 7, "date_worked": d("01-31"), "activity": "Work", "route_name": "packer 1"},
        {"task_id": 2, "gisobjid": 7, "date_worked": d("03-02"), "activity": "work"}])
    rest = ["inspections", "audits", "audit_hazards", "work_orders", "booked_hours", "order_comments", "order_objects"]
    got = trends.monthly_site_scorecard(sites, tasks, *map(empty, rest)).filter("omppropid IS NOT NULL")
    assert [tuple(r) for r in got.select("month", "ncleaning_visits", "npacker_visits", "last_entry")
            .orderBy("month").collect()] == [
        (d("01-01"), 0, 1, d("01-31")), (d("02-01"), 1, 0, d("01-31")), (d("03-01"), 1, 0, d("03-02"))]
    assert trends.monthly_site_scorecard(sites, *map(empty, ["daily_tasks", *rest])).count() == 0


def test_work_counts_for_every_site_of_its_object_only(spark):
    sites = table(spark, "sites", [{"omppropid": site, "gispropnum": "P", "gisobjid": obj}
                                   for site, obj in [("S1", 7), ("S2", 7), ("S3", None), ("S4", 8)]])
    tasks = table(spark, "daily_tasks", [{"gisobjid": obj, "date_worked": d(day), "activity": "work"} for obj, day in [
        (7, "01-05"), (7, "01-05"), (None, "01-06"), (9, "01-07"), (9, "02-07")]])
    rest = ["inspections", "audits", "audit_hazards", "work_orders", "booked_hours", "order_comments", "order_objects"]
    got = trends.monthly_site_scorecard(sites, tasks, *(table(spark, name, []) for name in rest))
    first = got.filter("month = '2024-01-01'").select("omppropid", "ncleaning_visits", "ncleaning_days", "last_entry")
    assert sorted(map(tuple, first.collect()), key=str) == sorted([
        ("S1", 2, 1, d("01-05")), ("S2", 2, 1, d("01-05")), ("S3", 1, 0, None), ("S4", 1, 0, None),
        (None, 6, 2, d("01-05"))], key=str)
    assert got.count() == 10


def test_baiting_between_inspections(spark):
    burrows = lambda n: [("Litter", "", f"holes [{n}]")]
    done = lambda i, at, n, site="S1": {"inspection_id": i, "omppropid": site, "inspection_date": at,
                                        "inspection_status": "completed", "findings": burrows(n)}
    inspections = table(spark, "inspections", [
        done(1, ts("01-10", 9), 3), done(2, ts("01-10", 15), 2), done(3, ts("01-20"), 1), done(4, ts("02-01"), 0),
        done(5, ts("01-10"), 4, "S2"), done(6, ts("01-10"), 4, "X"), done(7, ts("01-12"), 4, "X")])
    sites = table(spark, "sites", [{"omppropid": s, "gispropnum": "P"} for s in ("S1", "S2")])
    orders = table(spark, "work_orders", [{"evt_code": c, "evt_standwork": "PEST", "evt_desc": "rodent bait"}
                                          for c in ("W1", "W2")])
    objects = table(spark, "order_objects", [
        {"eob_event": e, "eob_object": "S1", "eob_level": 1} for e in ("W1", "w1", "W2")])
    booked = table(spark, "booked_hours", [
        {"boo_code": i, "boo_event": event, "boo_date": at, "boo_hours": hours, "boo_act": 10}
        for i, (event, at, hours) in enumerate([
            ("W1", ts("01-09"), Decimal(8)),            # before the first inspection
            ("W1", ts("01-10", 7), Decimal(2)), ("W2", ts("01-10", 8), Decimal(-1)), ("W1", ts("01-19", 23), None),
            ("W1", ts("02-01"), Decimal(5))])])         # after the last
    got = trends.baiting_outcomes(sites, inspections, orders, booked, objects)
    assert sorted(tuple(r) for r in got.collect()) == [
        ("S1", d("01-10"), d("01-20"), 5, 1, 2, Decimal("1.00")),
        ("S1", d("01-20"), d("02-01"), 1, 0, 0, Decimal("0.00"))]
