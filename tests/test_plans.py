"""Physical plans of the reports stay on the JVM, avoid keyless joins and push
their period filters into the Parquet scans."""

import re

import pytest

from fieldops import jobs

from conftest_shared import sf_dir

REPORTS = ["weekly_sla_report", "weekly_sla_all_boroughs", "site_review_report",
           "pest_control_report", "pest_control_report_corrected", "site_scorecard",
           "late_task_restatements", "approx_district_visit_days", "sla_version_conflicts",
           "calendar_sla_full_join", "fiscal_week_totals", "attribute_to_sites",
           "sla_shortfall_streaks", "rodent_inspection_response", "site_monthly_activity",
           "unregistered_task_properties", "unit_week_idle_flags", "baiting_outcomes",
           "monthly_site_scorecard"]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", REPORTS)
def test_plan_has_no_python_or_keyless_join(spark, name):
    plan = plan_text(getattr(jobs, name)(spark, sf_dir("sf0.001")))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, f"{name} plan uses {bad}"


@pytest.mark.parametrize("name", REPORTS)
def test_plan_never_gathers_rows_into_one_partition(spark, name):
    plan = plan_text(getattr(jobs, name)(spark, sf_dir("sf0.001")))
    assert "SinglePartition" not in plan, f"{name} plan moves all rows to one partition"


def test_period_filters_reach_the_scan(spark):
    plan = plan_text(jobs.weekly_sla_report(spark, sf_dir("sf0.001")))
    assert "PushedFilters: [IsNotNull(date_worked), GreaterThanOrEqual(date_worked,2023-12-27)" in plan
    plan = plan_text(jobs.inspection_summary(spark, sf_dir("sf0.001")))
    assert "ReadSchema: struct<omppropid:string,inspection_date:timestamp_ntz,inspection_status:string" in plan
    plan = plan_text(jobs.booked_labour(spark, sf_dir("sf0.001")))
    assert "GreaterThanOrEqual(boo_date,2023-12-27T00:00)" in plan


@pytest.mark.parametrize("name", ["site_review_report", "weekly_compliance",
                                  "site_review_report_by_fiscal_year"])
def test_site_review_builds_its_day_grid_once(spark, name):
    plan = plan_text(getattr(jobs, name)(spark, sf_dir("sf0.001")))
    assert plan.count("Generate explode") == 1, f"{name} builds the property-day grid more than once"


@pytest.mark.parametrize("name", ["site_review_report", "weekly_compliance", "site_review_report_by_fiscal_year"])
def test_site_review_shuffles_no_row_per_property_and_day(spark, name):
    plan = plan_text(getattr(jobs, name)(spark, sf_dir("sf0.001")))
    assert not re.search(r"hashpartitioning\([^)]*ref_date", plan), f"{name} shuffles its grid by day"


@pytest.mark.parametrize("name", ["weekly_sla_report", "weekly_sla_all_boroughs", "unit_week_targets"])
def test_sla_terms_are_shuffled_before_they_expand_to_weeks(spark, name):
    plan = plan_text(getattr(jobs, name)(spark, sf_dir("sf0.001")))
    assert not re.search(r"hashpartitioning\([^)]*week_start[^)]*sla_id", plan), f"{name} shuffles a row per unit and week"
    assert not re.search(r"hashpartitioning\(unit_id[^)]*week_start", plan), f"{name} shuffles a row per unit and week"


def test_monthly_scorecard_drops_the_work_of_other_objects_before_a_shuffle(spark):
    plan = plan_text(jobs.monthly_site_scorecard(spark, sf_dir("sf0.001")))
    below = re.search(r"\[gisobjid#\d+L?\], \[gisobjid#\d+L?\], LeftSemi[^\n]*\n(.*?)FileScan", plan, re.S)
    assert below and "Exchange" not in below[1]
