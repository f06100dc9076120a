"""Invariants that hold for any input, checked on the sf0.01 tables."""

from collections import defaultdict

import pytest

from fieldops.plans import pest, service
from fieldops.sources.tables import Tables

from conftest_shared import sf_dir


@pytest.fixture(scope="module")
def t(spark):
    return Tables(spark, sf_dir("sf0.01"))


def test_progress_is_a_capped_percentage(t):
    rows = service.weekly_sla_report(t.calendar, t.sla_history, t.daily_tasks, t.properties,
                                     ordered=False).collect()
    assert rows
    assert all(r.SLAProgress is None or 0 <= r.SLAProgress <= 100 for r in rows)
    assert all(r.visits <= 7 for r in rows)


def test_visit_days_never_exceed_visits(t):
    days = service.daily_service(t.daily_tasks).collect()
    assert all(r.visited <= r.nvisits for r in days)
    weeks = service.fiscal_week_totals(t.calendar, t.properties, t.daily_tasks).collect()
    assert all(r.week_visit_days <= r.week_visits for r in weeks)
    review = service.site_review_report(t.calendar, t.properties, t.daily_tasks, t.sla_history,
                                        ordered=False).collect()
    assert all(r.avgvisitsunq <= r.avgvisits for r in review)


PEST_COUNTS = ["ncleaning_visits", "ncleaning_days_visits", "ncleaning_hours", "npacker_visits",
               "npacker_days_visits", "nsupervisor_inspections", "nsupervisor_inspections_rodents",
               "nsupervisor_inspections_burrows", "npip_inspections", "npip_rodents",
               "ndays_baited", "nhours_baiting", "ndryice_application"]
PEST_DATES = ["last_dailytaskentry", "last_supervisorinspection", "last_pipinspection"]


def _pest_inputs(t):
    return (t.sites, t.daily_tasks, t.inspections, t.audits, t.audit_hazards, t.work_orders,
            t.booked_hours, t.order_comments, t.order_objects)


def test_subtotals_hold_the_sums_and_latest_dates_of_their_sites(t):
    rows = pest.pest_control_report(*_pest_inputs(t)).collect()
    details = defaultdict(list)
    for r in rows:
        if r.omppropid is not None:
            details[r.gispropnum].append(r)
    subtotals = [r for r in rows if r.omppropid is None]
    assert subtotals
    for s in subtotals:
        sites = details[s.gispropnum]
        assert len(sites) > 1
        for c in PEST_COUNTS:
            assert s[c] == sum(r[c] for r in sites), c
        for c in PEST_DATES:
            dates = [r[c] for r in sites if r[c] is not None]
            assert s[c] == (max(dates) if dates else None), c


def test_repartitioning_inputs_changes_nothing(t):
    inputs = _pest_inputs(t)
    shuffled = [df.repartition(7) for df in inputs]
    a = pest.pest_control_report(*inputs).collect()
    b = pest.pest_control_report(*shuffled).collect()
    assert [tuple(r) for r in a] == [tuple(r) for r in b]
    w1 = service.weekly_sla_report(t.calendar, t.sla_history, t.daily_tasks, t.properties,
                                   ordered=False).collect()
    w2 = service.weekly_sla_report(t.calendar.repartition(3), t.sla_history.repartition(5),
                                   t.daily_tasks.repartition(11), t.properties.repartition(2),
                                   ordered=False).collect()
    assert sorted(map(tuple, w1), key=str) == sorted(map(tuple, w2), key=str)
