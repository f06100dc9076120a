"""Hand-worked report cases: small inputs whose every output row is known.

The inputs are made up for the tests. Dates without a year are in 2024; the
period starts on a Wednesday, so the first week is cut short.
"""

from datetime import date
from decimal import Decimal

import pytest

from fieldops.plans import pest, service
from fieldops.sources.tables import Tables

from conftest_shared import d, sf_dir, table, ts

START, END = d("01-03"), d("01-13")


@pytest.fixture(scope="module")
def calendar(spark):
    return Tables(spark, sf_dir("sf0.001")).calendar


@pytest.fixture(scope="module")
def service_inputs(spark):
    sla = table(spark, "sla_history", [
        dict(unit_id="U1", borough="Q", district="Q-1", sla_id="A", sla_min_days=5, sla_max_days=7,
             effective_start_adj=date(2023, 1, 1), effective_end_adj=d("01-09")),
        dict(unit_id="U1", borough="Q", district="Q-1", sla_id="B", sla_min_days=2, sla_max_days=4,
             effective_start_adj=d("01-10"), effective_end_adj=date(2099, 12, 31)),
        dict(unit_id="U2", borough="Q", district="Q-1", sla_id="C", sla_min_days=1, sla_max_days=2,
             effective_start_adj=date(2023, 1, 1), effective_end_adj=date(2099, 12, 31)),
        dict(unit_id="U3", borough="Q", district="Q-1", sla_id="N", sla_min_days=0, sla_max_days=0,
             effective_start_adj=date(2023, 1, 1), effective_end_adj=date(2099, 12, 31)),
        dict(unit_id="U4", borough="Q", district="Q-1", sla_id="A", sla_min_days=5, sla_max_days=7,
             effective_start_adj=d("01-08"), effective_end_adj=None),
    ])
    task_rows = [("U1", "01-03", "Work", "1.00", 2), ("U1", "01-03", "WORK", "2.00", 1),
                 ("U1", "01-08", "Work", "1.50", 2), ("U1", "01-11", "Work", "1.00", 1),
                 ("U1", "01-12", "Work", "0.50", 4), ("U2", "01-04", "Travel", "1.00", 1),
                 ("U2", "01-09", "Work", "0.25", 1)]
    tasks = table(spark, "daily_tasks", [
        dict(task_id=i, omppropid=u, date_worked=d(day), activity=a, nhours=Decimal(h), ncrew=c,
             entered_at=ts(day, 20))
        for i, (u, day, a, h, c) in enumerate(task_rows)])
    props = table(spark, "properties", [
        dict(omppropid="U1", district="Q-1", description="One"),
        dict(omppropid="U2", district="Q-1", description="Two", obj_withdraw=ts("01-05")),
        dict(omppropid="U3", district="Q-1", description="Three", obj_withdraw=ts("06-01")),
        dict(omppropid="U4", district="Q-1", description="Four"),
    ])
    return sla, tasks, props


def test_weekly_sla_report(calendar, service_inputs):
    sla, tasks, props = service_inputs
    rows = service.weekly_sla_report(calendar, sla, tasks, props, START, END, "Q").collect()
    got = [(r.week_start, r.sla, r.property_number, r.visits, r.SLAProgress) for r in rows]
    assert got == [
        (None, "A", "U4", 0, 0.0),
        (d("01-03"), "A", "U1", 1, 20.0),
        (d("01-07"), "A", "U1", 3, 60.0),
        (d("01-07"), "B", "U1", 3, 100.0),
        (d("01-03"), "C", "U2", 0, 0.0),
        (d("01-07"), "C", "U2", 1, 100.0),
    ]
    assert {r.Boro_Code for r in rows} == {"Q"}
    assert rows[1].property_name == "One"


def test_site_review_report(calendar, service_inputs):
    sla, tasks, props = service_inputs
    rows = service.site_review_report(calendar, props, tasks, sla, START, END).collect()
    got = sorted((r.omppropid, r.sla_id or "", r.ndays, str(r.avgvisits), str(r.avgvisitsunq),
                  str(r.avghours), str(r.avgcrewhours)) for r in rows)
    assert got == [
        ("U1", "A", 11, "2.50", "2.00", "3.00", "5.00"),
        ("U1", "B", 7, "3.00", "3.00", "3.00", "6.00"),
        ("U2", "C", 11, "0.50", "0.50", "0.13", "0.13"),
        ("U4", "", 11, "0.00", "0.00", "0.00", "0.00"),
    ]
    assert [r.omppropid for r in rows] == sorted(r.omppropid for r in rows)


def test_site_review_keeps_withdrawn_later_on_request(calendar, service_inputs):
    sla, tasks, props = service_inputs
    rows = service.site_review_report(calendar, props, tasks, sla, START, END,
                                      include_withdrawn_later=True).collect()
    assert "U3" in {r.omppropid for r in rows}


PEST_START, PEST_END = d("01-07"), d("01-13")


@pytest.fixture(scope="module")
def pest_inputs(spark):
    site_rows = [("P1", "P1", 1), ("P1", "P1a", 2), ("P2", "P2", 3), ("P3", "P3a", 4),
                 ("P3", "P3b", 5)]
    sites = table(spark, "sites", [
        dict(gispropnum=p, omppropid=s, district="Q-1", site_name=f"site {s}", gisobjid=g,
             nrr_name="zone", sla="A") for p, s, g in site_rows])
    task_rows = [(1, "01-08", "2.00", 2, "Mobile"), (1, "01-08", "1.00", 3, "Packer 3"),
                 (2, "01-08", "1.50", 1, None), (2, "02-01", "1.00", 1, "Mobile")]
    tasks = table(spark, "daily_tasks", [
        dict(task_id=i, gisobjid=g, date_worked=d(day), activity="Work", nhours=Decimal(h),
             ncrew=c, route_name=r, entered_at=ts(day, 20))
        for i, (g, day, h, c, r) in enumerate(task_rows)])

    def finding(feature, text, comments):
        return {"feature": feature, "findings": text, "comments": comments}

    inspections = table(spark, "inspections", [
        dict(inspection_id=1, omppropid="P1", inspection_date=ts("01-09", 9),
             inspection_status="Completed", findings=[finding("Litter", "Rodent signs", "holes [3]")]),
        dict(inspection_id=2, omppropid="P1", inspection_date=ts("01-09", 15),
             inspection_status="Completed", findings=[finding("Litter", "clean", "[2]")]),
        dict(inspection_id=3, omppropid="P1a", inspection_date=ts("01-13", 16),
             inspection_status="Completed", findings=[finding("Lawn", "rodent", "[9]")]),
        dict(inspection_id=4, omppropid="P1a", inspection_date=ts("01-20"),
             inspection_status="Open", findings=[]),
    ])
    hazards = table(spark, "audit_hazards", [
        dict(prop_id="P1", audit_id=10, audit_date=ts("01-10"), inspectiontype="PIP",
             probhaz="Rodent Holes", number="4"),
        dict(prop_id="P1", audit_id=10, audit_date=ts("01-10"), inspectiontype="PIP",
             probhaz="Rodent Holes", number="10+"),
        dict(prop_id="P1a", audit_id=11, audit_date=ts("01-10"), inspectiontype="PIP",
             probhaz="Graffiti", number="2"),
    ])
    audits = table(spark, "audits", [
        dict(audit_id=10, prop_id="P1", audit_date=ts("01-10")),
        dict(audit_id=11, prop_id="P1a", audit_date=ts("01-10")),
        dict(audit_id=12, prop_id="P2", audit_date=ts("01-11")),
    ])
    orders = table(spark, "work_orders", [
        dict(evt_code="WO1", evt_standwork="PEST", evt_desc="Rat baiting", evt_created=ts("01-01")),
        dict(evt_code="WO2", evt_standwork="PEST", evt_desc="fix grate", evt_created=ts("01-01")),
    ])
    booked = table(spark, "booked_hours", [
        dict(boo_code=i, boo_event=e, boo_date=stamp, boo_hours=Decimal(h), boo_act=10)
        for i, (e, stamp, h) in enumerate([("WO1", ts("01-08"), "1.50"), ("WO1", ts("01-09"), "1.00"),
                                           ("WO1", ts("01-13", 9), "4.00"), ("WO2", ts("01-08"), "2.00")])])
    comments = table(spark, "order_comments", [
        dict(add_code="WO1", add_entity="EVNT", add_created=ts("01-08", 10), add_text="Dry Ice applied"),
        dict(add_code="WO1", add_entity="EVNT", add_created=ts("01-09", 10), add_text="checked"),
    ])
    objects = table(spark, "order_objects", [
        dict(eob_event=e, eob_object=o, eob_level=lv)
        for e, o, lv in [("wo1", "GATE1", 0), ("wo1", "P1a", 1), ("wo1", "P1", 2), ("wo1", "p2", 1),
                         ("WO2", "P2", 1)]])
    return sites, tasks, inspections, audits, hazards, orders, booked, comments, objects


def _measures(r):
    return ((r.ncleaning_visits, r.ncleaning_days_visits, str(r.ncleaning_hours), r.npacker_visits,
             r.npacker_days_visits, r.last_dailytaskentry),
            (r.nsupervisor_inspections, r.nsupervisor_inspections_rodents,
             r.nsupervisor_inspections_burrows, r.last_supervisorinspection),
            (r.npip_inspections, r.npip_rodents, r.last_pipinspection),
            (r.ndays_baited, str(r.nhours_baiting), r.ndryice_application))


def test_pest_control_report(pest_inputs):
    rows = pest.pest_control_report(*pest_inputs, PEST_START, PEST_END).collect()
    got = [(r.gispropnum, r.omppropid, *_measures(r)) for r in rows]
    none = (0, 0, 0, None)
    assert got == [
        ("P1", None, (2, 2, "5.50", 1, 1, d("02-01")), (2, 1, 5, d("01-13")), (2, 14, d("01-10")),
         (4, "5.00", 1)),
        ("P1", "P1", (1, 1, "4.00", 1, 1, d("01-08")), (1, 1, 5, d("01-09")), (1, 14, d("01-10")),
         (0, "0.00", 0)),
        ("P1", "P1a", (1, 1, "1.50", 0, 0, d("02-01")), (1, 0, 0, d("01-13")), (1, 0, d("01-10")),
         (4, "5.00", 1)),
        ("P2", "P2", (1, 0, "0.00", 0, 0, None), none, (0, 0, d("01-11")), (0, "0.00", 0)),
        ("P3", "P3a", (1, 0, "0.00", 0, 0, None), none, (0, 0, None), (0, "0.00", 0)),
        ("P3", "P3b", (1, 0, "0.00", 0, 0, None), none, (0, 0, None), (0, "0.00", 0)),
    ]
    subtotal = rows[0]
    assert (subtotal.site_name, subtotal.borough) == ("site P1", "Q")


def test_pest_control_report_corrected(pest_inputs):
    rows = pest.pest_control_report(*pest_inputs, PEST_START, PEST_END, count_labour_once=True,
                                    zero_when_idle=True).collect()
    by_key = {(r.gispropnum, r.omppropid): r for r in rows}
    for key in [("P1", "P1a"), ("P1", None)]:
        r = by_key[key]
        assert (r.ndays_baited, str(r.nhours_baiting), r.ndryice_application) == (2, "2.50", 1)
    for key in [("P2", "P2"), ("P3", "P3a"), ("P3", "P3b")]:
        assert by_key[key].ncleaning_visits == 0
    assert by_key[("P1", "P1")].ncleaning_visits == 1


def test_scorecard_has_no_grand_total(pest_inputs):
    card = pest.site_scorecard(*pest_inputs, PEST_START, PEST_END).collect()
    assert all(r.gispropnum is not None for r in card)
    parents = {r.gispropnum: r.nsites for r in card if r.omppropid is None}
    assert parents == {"P1": 2, "P2": 1, "P3": 2}
    subtotals = pest.parent_subtotals(*pest_inputs, PEST_START, PEST_END).collect()
    assert [r.gispropnum for r in subtotals] == ["P1"]
