"""Hand-worked rows of queries that are otherwise only compared with SQL."""

from decimal import Decimal

from fieldops.plans import curation, pest, service
from fieldops.sources.storage import write_table

from conftest_shared import d, table, ts


def rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=str)


def test_weekly_report_of_odd_versions(spark):
    days = table(spark, "calendar", [{"ref_date": d(f"01-{n:02}"), "calndr_year": 2024, "calndr_week": (n + 6) // 7}
                                     for n in range(1, 15) if n != 3])
    version = {"borough": "Q", "sla_id": "A", "sla_min_days": 2}
    spans = [("Q1", d("01-01"), d("01-05")), ("Q1", d("01-01"), d("01-05")), ("Q1", d("01-04"), d("01-09")),   # overlap in the first week
             ("Q2", d("01-03"), d("01-03")), ("Q2", d("01-03"), d("01-08")),     # the 3rd is no day of the calendar
             ("Q3", d("01-02"), None), (None, d("01-01"), d("01-14"))]
    versions = table(spark, "sla_history", [{"unit_id": unit, "effective_start_adj": lo, "effective_end_adj": hi, **version}
                                            for unit, lo, hi in spans])
    tasks = table(spark, "daily_tasks", [{"omppropid": unit, "activity": "WORK", "date_worked": day} for unit, day in [
        ("Q1", d("01-02")), ("Q1", d("01-02")), ("Q1", d("01-03")), ("Q1", d("01-08")), ("Q1", d("01-09")), (None, d("01-02"))]])
    properties = table(spark, "properties", [{"omppropid": "Q1", "description": name} for name in ("old", "new")])
    found = service.weekly_sla_report(days, versions, tasks, properties, d("01-01"), d("01-14"), "Q")
    assert rows(found, "property_number", "property_name", "week_start", "visits", "SLAProgress") == sorted([
        *(("Q1", name, *week) for name in ("old", "new") for week in [(d("01-01"), 1, 50.0), (d("01-08"), 2, 100.0)]),
        ("Q2", None, None, 0, 0.0), ("Q2", None, d("01-01"), 0, 0.0), ("Q2", None, d("01-08"), 0, 0.0), ("Q3", None, None, 0, 0.0)], key=str)


def test_why_orders_are_not_credited(spark):
    orders = ["credited", "bare", "flat", "case", "other", "idle"]
    work = table(spark, "work_orders", [{"evt_code": o, "evt_standwork": "PEST", "evt_desc": "rats seen"} for o in orders])
    hours = table(spark, "booked_hours", [
        {"boo_code": i, "boo_event": o, "boo_act": 10, "boo_date": ts("01-02", h), "boo_hours": Decimal("1.50")}
        for i, (o, h) in enumerate((o, h) for o in orders[:5] for h in (0, 9))])
    objects = table(spark, "order_objects", [
        {"eob_event": "CREDITED ", "eob_object": "Q1", "eob_level": 1}, {"eob_event": "credited", "eob_object": "Q1"},
        {"eob_event": "flat", "eob_object": "Q1 "}, {"eob_event": "flat", "eob_object": "q1", "eob_level": 1},
        {"eob_event": "case", "eob_object": "q1", "eob_level": 2}, {"eob_event": "other", "eob_object": "Q9", "eob_level": 1}])
    sites = table(spark, "sites", [{"omppropid": "Q1", "gispropnum": "Q"}])
    found = pest.uncredited_rodent_orders(work, hours, objects, sites)
    assert rows(found, "evt_code", "reason", "ndays", "hours") == [
        ("bare", "no objects", 1, Decimal("3.00")), ("case", "case", 1, Decimal("3.00")),
        ("flat", "no level", 1, Decimal("3.00")), ("other", "no site", 1, Decimal("3.00"))]


def test_findings_are_read_for_the_period_only(spark, tmp_path):
    one = {"omppropid": "Q1", "inspection_status": "Completed", "findings": [("Litter", "rodent seen", "holes [3]")]}
    inspections = [{"inspection_id": i, "inspection_date": ts(day, 8), **one} for i, day in enumerate(["01-02", "01-02", "03-01"])]
    table(spark, "inspections", inspections).write.parquet(str(tmp_path / "inspections"))
    stored = spark.read.parquet(str(tmp_path / "inspections"))
    sites = table(spark, "sites", [{"omppropid": "Q1", "gispropnum": "Q"}, {"omppropid": "Q2", "gispropnum": "Q"}])
    found = pest.inspection_summary(sites, stored, d("01-01"), d("01-31"))
    assert rows(found, *found.columns) == [("Q1", 1, 2, 6, d("03-01")), ("Q2", 0, 0, 0, None)]
    plan = found._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.split("\n") if "FileScan parquet" in line and "inspection_date" in line]
    with_findings = [s for s in scans if "findings" in s.split("ReadSchema")[-1]]
    assert len(scans) == 2 and len(with_findings) == 1
    assert "GreaterThanOrEqual(inspection_date" in with_findings[0]


def test_merged_table_keeps_the_curated_layout(spark, tmp_path):
    def entry(task, day, hour, activity="Work "):
        return {"task_id": task, "date_worked": d(day), "entered_at": ts("02-01", hour), "activity": activity}
    old, new, newer = (str(tmp_path / p) for p in ("old", "new", "newer"))
    write_table(curation.with_normal_activity(table(spark, "daily_tasks", [entry(1, "01-01", 1), entry(2, "01-02", 1)])),
                old, ["date_worked"])
    batch = table(spark, "daily_tasks", [entry(2, "01-03", 2, "Travel"), entry(2, "01-03", 2, "Travel"), entry(3, "01-01", 2)])
    merged = curation.merge_into_table(spark, old, batch, new, curated_is_unique=True)
    assert merged.columns == curation.TASK_COLUMNS
    again = curation.merge_into_table(spark, new, batch, newer, curated_is_unique=True)
    for path in (new, newer):
        stored = spark.read.parquet(path)
        assert rows(stored, "task_id", "date_worked", "activity_norm") == [
            (1, d("01-01"), "work"), (2, d("01-03"), "travel"), (3, d("01-01"), "work")]
        assert len(list((tmp_path / path.rsplit("/", 1)[1]).glob("date_worked=*"))) == 2
    assert rows(again, *again.columns) == rows(merged, *merged.columns)


def test_eligible_properties_and_site_links(spark):
    properties = table(spark, "properties", [
        {"omppropid": "Q1"}, {"omppropid": "Q2", "obj_withdraw": ts("01-10")}, {"omppropid": "Q3", "obj_withdraw": ts("12-31", 0, 2023)},
        {"omppropid": "Q4", "obj_withdraw": ts("03-01")}])
    found = service.eligible_properties(properties, d("01-01"), d("01-31"))
    assert [r[0] for r in rows(found, "omppropid")] == ["Q1", "Q2"]
    sites = table(spark, "sites", [{"omppropid": "Q1", "gispropnum": "Q1"}, {"omppropid": "Q2", "gispropnum": "Q1"},
                                   {"omppropid": "B1", "gispropnum": "B9"}, {"omppropid": "B2", "gispropnum": "B9"}])
    assert len(pest.parents_with_own_row(sites).collect()) == 1
