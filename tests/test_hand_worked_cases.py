"""Jobs on a few made-up rows whose results were worked out by hand."""

from datetime import date, datetime, timedelta
from decimal import Decimal

from fieldops.plans import entries, pest, service, trends

from conftest_shared import d, table, ts


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def calendar(spark, first, last):
    """Days with Sunday-start weeks counted from the first Sunday of 2023."""
    days = [first + timedelta(days=i) for i in range((last - first).days + 1)]
    return table(spark, "calendar", [
        {"ref_date": x, "calndr_year": x.year, "fiscal_year": x.year, "calndr_week": (x - date(2023, 1, 1)).days // 7,
         "fiscal_week": (x - date(2023, 1, 1)).days // 7} for x in days])


def version(unit, level, days, start, end, borough="Q", most=None):
    return {"unit_id": unit, "borough": borough, "district": "Q-01", "sla_id": level, "sla_min_days": days, "sla_max_days": most,
            "effective_start_adj": start, "effective_end_adj": end}


def work(task, unit, day, **more):
    return {"task_id": task, "omppropid": unit, "date_worked": day, "activity": "Work ", "nhours": Decimal(2), "ncrew": 3} | more


def test_attainment_of_a_district(spark):
    sla = table(spark, "sla_history", [version("A", "A", 2, d("01-01"), d("12-31")), version("B", "B", 4, d("01-01"), d("12-31"))])
    tasks = table(spark, "daily_tasks", [work(1, "A", d("01-07")), work(2, "A", d("01-08")), work(3, "B", d("01-09"))])
    found = service.district_weekly_sla_attainment(calendar(spark, d("01-07"), d("01-13")), sla, tasks, table(spark, "properties", []),
                                                   d("01-07"), d("01-13"), "Q")
    assert rows(found) == [("Q", "Q-01", d("01-07"), 2, 2, 1, 62.5)]       # 100 % and 25 %


def test_target_of_a_short_week(spark):
    properties = table(spark, "properties", [{"omppropid": "A", "district": "Q-01"}])
    sla = table(spark, "sla_history", [version("A", "A", 5, d("01-01"), d("12-31"))])
    found = service.prorated_target(calendar(spark, d("01-05"), d("01-13")), properties, sla, d("01-05"), d("01-13"))
    assert [(r.ndays, round(r.target, 6)) for r in found.orderBy("fiscal_week").collect()] == [(2, round(2 / 7, 6)), (7, round(5 / 7, 6))]


def test_versions_on_days_of_service_and_their_descriptions(spark):
    sla = table(spark, "sla_history", [version("A", "A", 5, d("01-01"), d("01-10")), version("A", "B", 3, d("01-10"), None),
                                       version("A", "C", 1, d("01-10"), d("01-31"))])
    tasks = table(spark, "daily_tasks", [work(1, "A", d("01-10")), work(2, "A", d("01-10")), work(3, "X", d("01-10"))])
    found = service.task_day_sla_versions(tasks, sla, d("01-01"), d("01-31"))
    assert [r[:4] for r in rows(found)] == [("A", d("01-10"), 2, "A"), ("A", d("01-10"), 2, "C"), ("X", d("01-10"), 1, None)]
    named = service.property_descriptions(sla, table(spark, "properties", [{"omppropid": "a", "description": "Park"}]))
    assert {r.description for r in named.collect()} == {None} and named.count() == 3


SITES = [{"omppropid": "P", "gispropnum": "P", "site_name": "Own", "gisobjid": 1, "nrr_name": "Z"},
         {"omppropid": "S", "gispropnum": "P", "gisobjid": 2, "nrr_name": "Z"}, {"omppropid": "T", "gispropnum": "X", "gisobjid": 3}]


def test_sites_and_their_parents(spark):
    sites = table(spark, "sites", SITES)
    assert rows(pest.site_parent_links(sites)) == [("P", "P", 1, "Own", 2), ("S", "P", 1, "Own", 2), ("T", "X", 0, None, 1)]
    tasks = table(spark, "daily_tasks", [
        work(1, "?", d("01-10"), gisobjid=1, notes="OVERFLOWing can with food"), work(2, "?", d("01-10"), gisobjid=2, notes="Food"),
        work(3, "?", d("01-11"), gisobjid=2), work(4, "?", d("03-01"), gisobjid=2, notes="food"),
        work(5, "?", d("01-10"), gisobjid=2, activity="Lunch", notes="food")])
    totals = pest.site_parent_work_totals(sites, tasks, d("01-01"), d("01-31"))
    busy = [r for r in rows(totals) if r[3]]
    assert busy == [("P", "P", 1, 1, Decimal("6.00")), ("P", "S", 1, 2, Decimal("12.00")), ("P", None, 2, 3, Decimal("18.00"))]
    assert rows(pest.task_note_counts(sites, tasks, d("01-01"), d("01-31")))[:2] == [("P", 1, 1), ("S", 0, 1)]


def test_routes_and_order_objects(spark):
    tasks = table(spark, "daily_tasks", [work(1, "A", d("01-10"), route_name="my PACKER-7"), work(2, "A", d("01-10"), ncrew=None),
                                         work(3, "A", d("01-10"), activity="Travel")])
    assert rows(pest.packer_route_flags(tasks)) == [(1, "my PACKER-7", 1, 0, Decimal("6.00")), (2, None, 0, 1, None)]
    orders = table(spark, "work_orders", [{"evt_code": "W1"}, {"evt_code": "W2"}])
    objects = table(spark, "order_objects", [{"eob_event": "w1 ", "eob_object": "S", "eob_level": 1}, {"eob_event": " W2", "eob_object": "S"}])
    assert rows(pest.order_objects_linked(orders, objects)) == [("W1", "w1 ", "S", 1)]


def test_sites_without_a_later_finding_count_as_censored(spark):
    seen = lambda i, site, day, n: {"inspection_id": i, "omppropid": site, "inspection_date": ts(day), "inspection_status": "Completed",
                                    "findings": [("Litter", "", f"[{n}]")]}
    inspections = table(spark, "inspections", [
        seen(1, "P", "01-05", 1), seen(2, "P", "01-11", 0), seen(3, "P", "01-20", 2),       # back 10 days after the first baiting
        seen(4, "S", "01-30", 0),                                                         # free for 20 days at least
        seen(5, "P", "02-09", 4)])                                                        # back 20 days after the second baiting
    orders = table(spark, "work_orders", [{"evt_code": c, "evt_standwork": "PEST", "evt_desc": "rodent bait"} for c in ("W1", "W2")])
    objects = table(spark, "order_objects", [{"eob_event": "W1", "eob_object": "P", "eob_level": 1},
                                             {"eob_event": "W2", "eob_object": "S", "eob_level": 1}])
    booked = table(spark, "booked_hours", [
        {"boo_code": i, "boo_event": e, "boo_date": ts(day), "boo_hours": Decimal(1), "boo_act": 10}
        for i, (e, day) in enumerate([("W1", "01-10"), ("W1", "01-20"), ("W2", "01-10"), ("W2", "02-20")])])
    found = trends.rodent_return_curve(table(spark, "sites", SITES), inspections, orders, booked, objects)
    assert rows(found) == [("Z", 10, 3, 1, 1 - 1 / 3), ("Z", 20, 2, 1, (1 - 1 / 3) / 2)]


def test_which_reports_count_a_task(spark):
    properties = table(spark, "properties", [{"omppropid": "A"}, {"omppropid": "B", "obj_withdraw": datetime(2024, 3, 1)}])
    sla = table(spark, "sla_history", [version("A", "A", 5, d("01-10"), d("01-10")), version("B", "N", 0, d("01-01"), d("12-31"))])
    tasks = table(spark, "daily_tasks", [
        work(1, "A", d("01-08"), gisobjid=1), work(1, "A", d("01-08"), gisobjid=1),     # in the week of the one day with a level
        work(2, "A", d("01-20"), gisobjid=9), work(3, "B", d("01-08")), work(4, "a", d("01-08")), work(5, "?", d("01-08")),
        work(6, None, d("01-08"), nhours=None)])
    found = entries.work_report_coverage(tasks, calendar(spark, d("01-01"), d("01-31")), properties, sla, table(spark, "sites", SITES))
    month = d("01-01")
    assert rows(found) == sorted([
        (month, "registered", True, True, True, 2, 1, Decimal("4.00")), (month, "registered", False, True, False, 1, 1, Decimal("2.00")),
        (month, "registered", False, False, False, 1, 1, Decimal("2.00")), (month, "case", False, False, False, 1, 1, Decimal("2.00")),
        (month, "unknown", False, False, False, 1, 1, Decimal("2.00")), (month, "none", False, False, False, 1, 1, Decimal("0.00"))], key=repr)


def test_late_entries_are_expected_as_they_came_before(spark):
    # Of the days before the last one, half of the entries came on the day itself and half a day later.
    came = [(d("06-10"), ts("06-10")), (d("06-10"), ts("06-11")), (d("06-11"), ts("06-11")), (d("06-11"), ts("06-12")),
            (d("06-12"), ts("06-12")), (d("06-12"), ts("06-12", 9)), (d("06-12"), ts("06-13")), (d("06-12"), ts("06-14"))]
    tasks = [work(i, "A", day, entered_at=at) for i, (day, at) in enumerate(came)]
    found = entries.weekly_entry_nowcast(table(spark, "daily_tasks", tasks + tasks[:2]), table(spark, "properties", [{"omppropid": "A", "district": "Q-01"}]),
                                         calendar(spark, d("06-09"), d("06-15")), datetime(2024, 6, 13))
    assert rows(found) == [("Q-01", d("06-09"), 6, 4 + 2 * 2.0, 8)]


def test_phrases_count_once_per_note(spark):
    notes = ["Can is FULL, can is full!", "can--is", "full can", None, "Can"]
    tasks = [work(i, "A" if i < 4 else "B", d("01-10"), notes=n) for i, n in enumerate(notes)]
    properties = table(spark, "properties", [{"omppropid": "A", "district": "Q-01"}])
    found = entries.frequent_note_phrases(table(spark, "daily_tasks", tasks + tasks[:1]), properties, share=0.5)
    assert rows(found) == [("Q-01", "can is", 2, 3), ("Q-01", "full can", 2, 3)]
