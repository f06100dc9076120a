"""Sittings of task entry, and percentiles of hours. All small rows are made up for the test."""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import timedelta
from decimal import Decimal

import pytest

from fieldops.plans.entries import route_entry_sessions
from fieldops.plans.service import worked_span
from fieldops.plans.service_hours import service_hour_percentiles
from fieldops.sources.tables import Tables

from conftest_shared import d, sf_dir, table, ts


def test_sittings_end_after_a_gap_and_go_on_past_midnight(spark):
    at = lambda task, route, entered, day: {"task_id": task, "route_name": route, "entered_at": entered, "date_worked": d(day)}
    log = table(spark, "daily_tasks", [
        at(1, "Packer 1", ts("01-05", 22), "01-05"), at(2, "PACKER 1 ", ts("01-05", 23), "01-02"),
        at(2, "PACKER 1 ", ts("01-05", 23), "01-02"),                               # sent twice
        at(3, "packer 1", ts("01-06", 1), "01-04"),                                 # exactly the gap later
        at(4, "packer 1", ts("01-06", 4), "01-06"), at(5, "packer 1", ts("01-06", 6), "01-06"),
        at(6, "mobile", ts("01-06", 1), "01-01"), at(7, None, ts("01-06", 1), "01-01")])
    rows = sorted(tuple(r) for r in route_entry_sessions(log, timedelta(hours=2)).collect())
    assert rows == [("mobile", ts("01-06", 1), ts("01-06", 1), 1, d("01-01"), d("01-01")),
                    ("packer 1", ts("01-05", 22), ts("01-06", 1), 3, d("01-02"), d("01-05")),
                    ("packer 1", ts("01-06", 4), ts("01-06", 6), 2, d("01-06"), d("01-06"))]
    assert route_entry_sessions(log.limit(0)).count() == 0


def test_a_day_counts_under_the_level_in_force(spark):
    work = lambda task, day, hours, unit="Q1": {"task_id": task, "omppropid": unit, "date_worked": d(day), "activity": "Work",
                                                "nhours": hours and Decimal(hours)}
    log = table(spark, "daily_tasks", [
        work(1, "01-01", 2), work(2, "01-01", 3), work(3, "01-02", 1), work(4, "01-03", 9), work(5, "02-01", 4),
        work(6, "01-04", None), work(7, "03-01", 7), work(8, "01-01", 8, "Q2")])
    level = lambda sla, first, last: {"unit_id": "Q1", "borough": "Q", "district": "Q-01", "sla_id": sla, "sla_min_days": 1,
                                      "effective_start_adj": d(first), "effective_end_adj": d(last)}
    history = table(spark, "sla_history", [level("A", "01-01", "01-31"), level("B", "02-01", "02-28")])
    first, last = worked_span(log)
    assert (first, last) == (d("01-01"), d("03-01"))
    rows = sorted(tuple(r) for r in service_hour_percentiles(log, history, first, last).collect())
    assert rows == [("Q-01", "A", 3, 5.0, 9.0, 9.0), ("Q-01", "B", 1, 4.0, 4.0, 4.0)]


@pytest.mark.parametrize("sketch_k, error", [(2048, 0.01), (200, 0.04)])
def test_percentiles_are_close_to_exact_ranks(spark, sketch_k, error):
    t = Tables(spark, sf_dir("sf0.01"))
    hours = defaultdict(Decimal)
    for r in t.daily_tasks.filter("lower(rtrim(activity)) = 'work' AND nhours IS NOT NULL AND omppropid IS NOT NULL").collect():
        hours[r.omppropid, r.date_worked] += r.nhours
    # One level for everybody, so that the group is large enough for the sketch to be an estimate.
    units = sorted({unit for unit, _ in hours})
    history = table(spark, "sla_history", [
        {"unit_id": u, "borough": "Q", "district": "Q-01", "sla_id": "A", "sla_min_days": 1,
         "effective_start_adj": d("01-01", 2022), "effective_end_adj": d("12-31")} for u in units])
    row, = service_hour_percentiles(t.daily_tasks, history, *worked_span(t.daily_tasks), sketch_k=sketch_k).collect()
    exact = sorted(float(h) for h in hours.values())
    assert row.visit_days == len(exact)
    for share, value in ((0.5, row.median_hours), (0.9, row.p90_hours), (0.99, row.p99_hours)):
        low, high = bisect_left(exact, value) / len(exact), bisect_right(exact, value) / len(exact)
        assert low - error <= share <= high + error
