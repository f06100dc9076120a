"""Runnable jobs: each takes a session and the folder holding the source tables.

Every job reads ``<tables_dir>/<table>.parquet`` with the declared schemas
and returns a lazy ``DataFrame`` for the default period (2023-12-27 to
2024-01-23, borough Q); keyword arguments change the parameters. Jobs that
write tables put each run's table in a new folder below the shared folder
named by ``spark.checkpoint.dir`` (or at a new path given to them).
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldops.config import DEFAULT_BOROUGH, DEFAULT_END, DEFAULT_START, FACT_SPAN_END, FACT_SPAN_START
from fieldops.plans import curation, entries, pairing, pest, quality, service, service_hours, trends, visit_rates
from fieldops.sources.schemas import SCHEMAS
from fieldops.sources.storage import new_run, read_back, run_output_path, write_table
from fieldops.sources.tables import Tables, check_every_file

S, E, B = DEFAULT_START, DEFAULT_END, DEFAULT_BOROUGH


def conform_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count of every source table read with its declared schema.

    Fails if any file of a table lacks a column or has another type than declared.
    """
    t = Tables(spark, tables_dir)
    for name in SCHEMAS:
        check_every_file(spark, t.path(name), name)
    counts = [t.read(name).agg(F.count(F.lit(1)).alias("nrows"))
              .select(F.lit(name).alias("table_name"), "nrows") for name in SCHEMAS]
    out = counts[0]
    for df in counts[1:]:
        out = out.unionByName(df)
    return out


# --- weekly SLA -----------------------------------------------------------------------------

def calendar_weeks(spark: SparkSession, tables_dir: str, start: date = S,
                   end: date = E) -> DataFrame:
    from fieldops.operators.calendar import calendar_weeks as weeks
    return weeks(Tables(spark, tables_dir).calendar, start, end)


def reportable_sla_versions(spark, tables_dir, start=S, end=E, borough=B) -> DataFrame:
    return service.reportable_sla_versions(Tables(spark, tables_dir).sla_history, start, end,
                                           borough)


def calendar_sla_full_join(spark, tables_dir, start=S, end=E, borough=B) -> DataFrame:
    t = Tables(spark, tables_dir)
    return service.calendar_sla_full_join(t.calendar, t.sla_history, start, end, borough)


def property_descriptions(spark, tables_dir) -> DataFrame:
    t = Tables(spark, tables_dir)
    return service.property_descriptions(t.sla_history, t.properties)


def unit_week_targets(spark, tables_dir, start=S, end=E, borough=B) -> DataFrame:
    t = Tables(spark, tables_dir)
    return service.unit_week_targets(t.calendar, t.sla_history, t.properties, start, end,
                                     borough)


def work_tasks_in_period(spark, tables_dir, start=S, end=E) -> DataFrame:
    return service.work_tasks_in_period(Tables(spark, tables_dir).daily_tasks, start, end)


def unit_visit_days(spark, tables_dir, start=S, end=E) -> DataFrame:
    return service.unit_visit_days(Tables(spark, tables_dir).daily_tasks, start, end)


def weekly_visit_days(spark, tables_dir, start=S, end=E) -> DataFrame:
    t = Tables(spark, tables_dir)
    return service.weekly_visit_days(t.calendar, t.daily_tasks, start, end)


def sla_progress(spark, tables_dir, start=S, end=E, borough=B) -> DataFrame:
    t = Tables(spark, tables_dir)
    return service.sla_progress(t.calendar, t.sla_history, t.daily_tasks, t.properties, start,
                                end, borough)


def weekly_sla_report(spark, tables_dir, start=S, end=E, borough=B) -> DataFrame:
    """Weekly SLA progress per property of one borough, sorted for publication."""
    t = Tables(spark, tables_dir)
    return service.weekly_sla_report(t.calendar, t.sla_history, t.daily_tasks, t.properties,
                                     start, end, borough)


def weekly_sla_all_boroughs(spark, tables_dir, start=FACT_SPAN_START,
                            end=FACT_SPAN_END) -> DataFrame:
    """The weekly SLA report for every borough at once over the whole fact span."""
    t = Tables(spark, tables_dir)
    return service.weekly_sla_report(t.calendar, t.sla_history, t.daily_tasks, t.properties,
                                     start, end, None, ordered=False)


def district_weekly_sla_attainment(spark, tables_dir, start=S, end=E, borough=B) -> DataFrame:
    """Per district and week of one borough: properties at their SLA target."""
    t = Tables(spark, tables_dir)
    return service.district_weekly_sla_attainment(t.calendar, t.sla_history, t.daily_tasks,
                                                  t.properties, start, end, borough)


def sla_shortfall_streaks(spark, tables_dir, start=S, end=E, borough=B) -> DataFrame:
    """Runs of consecutive weeks a property of one borough stayed below its SLA target."""
    t = Tables(spark, tables_dir)
    return service.sla_shortfall_streaks(t.calendar, t.sla_history, t.daily_tasks, t.properties,
                                         start, end, borough)


# --- site review ----------------------------------------------------------------------------

def eligible_properties(spark, tables_dir, start=S, end=E) -> DataFrame:
    return service.eligible_properties(Tables(spark, tables_dir).properties, start, end)


def property_day_spine(spark, tables_dir, start=S, end=E) -> DataFrame:
    t = Tables(spark, tables_dir)
    return service.property_day_spine(t.properties, t.calendar, start, end)


def daily_service(spark, tables_dir, start=S, end=E) -> DataFrame:
    return service.daily_service(Tables(spark, tables_dir).daily_tasks, start, end)


def fiscal_week_totals(spark, tables_dir, start=S, end=E) -> DataFrame:
    t = Tables(spark, tables_dir)
    return service.fiscal_week_totals(t.calendar, t.properties, t.daily_tasks, start, end)


def prorated_target(spark, tables_dir, start=S, end=E) -> DataFrame:
    t = Tables(spark, tables_dir)
    return service.prorated_target(t.calendar, t.properties, t.sla_history, start, end)


def weekly_compliance(spark, tables_dir, start=S, end=E) -> DataFrame:
    t = Tables(spark, tables_dir)
    return service.weekly_compliance(t.calendar, t.properties, t.daily_tasks, t.sla_history,
                                     start, end)


def unit_week_idle_flags(spark, tables_dir, start=S, end=E) -> DataFrame:
    t = Tables(spark, tables_dir)
    return service.unit_week_idle_flags(t.calendar, t.properties, t.daily_tasks, start, end)


def task_day_sla_versions(spark, tables_dir, start=S, end=E) -> DataFrame:
    t = Tables(spark, tables_dir)
    return service.task_day_sla_versions(t.daily_tasks, t.sla_history, start, end)


def site_review_report(spark, tables_dir, start=S, end=E) -> DataFrame:
    """Average weekly service per property and service level, sorted by property."""
    t = Tables(spark, tables_dir)
    return service.site_review_report(t.calendar, t.properties, t.daily_tasks, t.sla_history,
                                      start, end)


def site_review_report_incl_withdrawn_later(spark, tables_dir, start=S, end=E) -> DataFrame:
    """The site review, also keeping properties withdrawn after the period."""
    t = Tables(spark, tables_dir)
    return service.site_review_report(t.calendar, t.properties, t.daily_tasks, t.sla_history,
                                      start, end, include_withdrawn_later=True)


def site_review_report_by_fiscal_year(spark, tables_dir, start: date | None = None,
                                      end: date | None = None) -> DataFrame:
    """The site review, by default over all dates of the task log, with weeks keyed on
    (fiscal_year, fiscal_week), so equal labels of different years stay apart."""
    t = Tables(spark, tables_dir)
    if start is None or end is None:
        first, last = service.worked_span(t.daily_tasks)
        start, end = start or first, end or last
    return service.site_review_report(t.calendar, t.properties, t.daily_tasks, t.sla_history,
                                      start, end, year_unique_weeks=True)


# --- pest control ---------------------------------------------------------------------------

def _pest_inputs(t: Tables) -> tuple:
    return (t.sites, t.daily_tasks, t.inspections, t.audits, t.audit_hazards, t.work_orders,
            t.booked_hours, t.order_comments, t.order_objects)


def site_register(spark, tables_dir) -> DataFrame:
    return pest.site_register(Tables(spark, tables_dir).sites)


def site_parent_links(spark, tables_dir) -> DataFrame:
    return pest.site_parent_links(Tables(spark, tables_dir).sites)


def parents_with_own_row(spark, tables_dir) -> DataFrame:
    return pest.parents_with_own_row(Tables(spark, tables_dir).sites)


def task_split_summary(spark, tables_dir, start=S, end=E) -> DataFrame:
    t = Tables(spark, tables_dir)
    return pest.task_split_summary(t.sites, t.daily_tasks, start, end)


def task_note_counts(spark, tables_dir, start=S, end=E) -> DataFrame:
    t = Tables(spark, tables_dir)
    return pest.task_note_counts(t.sites, t.daily_tasks, start, end)


def packer_route_flags(spark, tables_dir) -> DataFrame:
    return pest.packer_route_flags(Tables(spark, tables_dir).daily_tasks)


def site_parent_work_totals(spark, tables_dir, start=S, end=E) -> DataFrame:
    t = Tables(spark, tables_dir)
    return pest.site_parent_work_totals(t.sites, t.daily_tasks, start, end)


def completed_inspection_days(spark, tables_dir, start=S, end=E) -> DataFrame:
    return pest.completed_inspection_days(Tables(spark, tables_dir).inspections, start, end)


def inspection_summary(spark, tables_dir, start=S, end=E) -> DataFrame:
    t = Tables(spark, tables_dir)
    return pest.inspection_summary(t.sites, t.inspections, start, end)


def litter_rodent_findings(spark, tables_dir, start=S, end=E) -> DataFrame:
    return pest.litter_rodent_findings(Tables(spark, tables_dir).inspections, start, end)


def finding_burrow_counts(spark, tables_dir) -> DataFrame:
    return pest.finding_burrow_counts(Tables(spark, tables_dir).inspections)


def hazard_hole_counts(spark, tables_dir) -> DataFrame:
    return pest.hazard_hole_counts(Tables(spark, tables_dir).audit_hazards)


def audit_summary(spark, tables_dir, start=S, end=E) -> DataFrame:
    t = Tables(spark, tables_dir)
    return pest.audit_summary(t.sites, t.audit_hazards, t.audits, start, end)


def site_last_activity(spark, tables_dir) -> DataFrame:
    t = Tables(spark, tables_dir)
    return pest.site_last_activity(t.sites, t.daily_tasks, t.inspections, t.audits)


def rodent_work_orders(spark, tables_dir) -> DataFrame:
    return pest.rodent_work_orders(Tables(spark, tables_dir).work_orders)


def booked_labour(spark, tables_dir, start=S, end=E) -> DataFrame:
    return pest.booked_labour(Tables(spark, tables_dir).booked_hours, start, end)


def dry_ice_comment_flags(spark, tables_dir) -> DataFrame:
    return pest.dry_ice_comment_flags(Tables(spark, tables_dir).order_comments)


def work_order_comment_counts(spark, tables_dir, start=S, end=E) -> DataFrame:
    return pest.work_order_comment_counts(Tables(spark, tables_dir).order_comments, start, end)


def orders_with_labour(spark, tables_dir, start=S, end=E) -> DataFrame:
    t = Tables(spark, tables_dir)
    return pest.orders_with_labour(t.work_orders, t.booked_hours, start, end)


def work_order_summary(spark, tables_dir, start=S, end=E) -> DataFrame:
    t = Tables(spark, tables_dir)
    return pest.work_order_summary(t.work_orders, t.booked_hours, t.order_comments, start, end)


def order_objects_linked(spark, tables_dir) -> DataFrame:
    t = Tables(spark, tables_dir)
    return pest.order_objects_linked(t.work_orders, t.order_objects)


def order_objects_on_sites(spark, tables_dir) -> DataFrame:
    t = Tables(spark, tables_dir)
    return pest.order_objects_on_sites(t.order_objects, t.sites)


def order_min_level_objects(spark, tables_dir) -> DataFrame:
    t = Tables(spark, tables_dir)
    return pest.order_min_level_objects(t.order_objects, t.sites)


def attribute_to_sites(spark, tables_dir, start=S, end=E) -> DataFrame:
    t = Tables(spark, tables_dir)
    return pest.attribute_to_sites(t.work_orders, t.booked_hours, t.order_comments,
                                   t.order_objects, t.sites, start, end)


def rodent_inspection_response(spark, tables_dir, start=S, end=E) -> DataFrame:
    """Days from each rodent-finding inspection of a programme site to its next baiting."""
    t = Tables(spark, tables_dir)
    return pest.rodent_inspection_response(t.sites, t.inspections, t.work_orders,
                                           t.booked_hours, t.order_objects, start, end)


def site_monthly_activity(spark, tables_dir, start: date | None = None,
                          end: date | None = None) -> DataFrame:
    """Month-by-month programme activity per site, by default over all dates of the facts."""
    t = Tables(spark, tables_dir)
    if start is None or end is None:
        first, last = pest.fact_span(t.daily_tasks, t.inspections, t.booked_hours)
        start, end = start or first, end or last
    return pest.site_monthly_activity(t.sites, t.daily_tasks, t.inspections, t.work_orders,
                                      t.booked_hours, t.order_objects, start, end)


def uncredited_rodent_orders(spark, tables_dir) -> DataFrame:
    """Rodent work orders whose labour the scorecard credits to no site, with the reason."""
    t = Tables(spark, tables_dir)
    return pest.uncredited_rodent_orders(t.work_orders, t.booked_hours, t.order_objects, t.sites)


def site_scorecard(spark, tables_dir, start=S, end=E) -> DataFrame:
    return pest.site_scorecard(*_pest_inputs(Tables(spark, tables_dir)), start, end)


def monthly_site_scorecard(spark, tables_dir) -> DataFrame:
    """The scorecard of every site and parent for each calendar month of the facts."""
    return trends.monthly_site_scorecard(*_pest_inputs(Tables(spark, tables_dir)))


def baiting_outcomes(spark, tables_dir) -> DataFrame:
    """Burrows at each site's successive inspection days, with the baiting in between."""
    t = Tables(spark, tables_dir)
    return trends.baiting_outcomes(t.sites, t.inspections, t.work_orders, t.booked_hours, t.order_objects)


def rodent_return_curve(spark, tables_dir) -> DataFrame:
    """How long baited sites stay free of burrows, per mitigation zone."""
    t = Tables(spark, tables_dir)
    return trends.rodent_return_curve(t.sites, t.inspections, t.work_orders, t.booked_hours, t.order_objects)


def inspection_audit_pairs(spark, tables_dir, gap: int = pairing.DEFAULT_GAP) -> DataFrame:
    """Each site's inspections beside the independent audits closest to them."""
    t = Tables(spark, tables_dir)
    return pairing.inspection_audit_pairs(t.sites, t.inspections, t.audits, t.audit_hazards, gap)


def parent_subtotals(spark, tables_dir, start=S, end=E) -> DataFrame:
    return pest.parent_subtotals(*_pest_inputs(Tables(spark, tables_dir)), start, end)


def pest_control_report(spark, tables_dir, start=S, end=E) -> DataFrame:
    """The pest-control scorecard with parent subtotals, sorted for publication."""
    return pest.pest_control_report(*_pest_inputs(Tables(spark, tables_dir)), start, end)


def pest_control_report_corrected(spark, tables_dir, start=S, end=E) -> DataFrame:
    """The pest-control scorecard with labour counted once and idle sites at zero."""
    return pest.pest_control_report(*_pest_inputs(Tables(spark, tables_dir)), start, end,
                                    count_labour_once=True, zero_when_idle=True)


# --- the task log itself --------------------------------------------------------------------

def work_report_coverage(spark, tables_dir) -> DataFrame:
    """Which reports count each month's work, and which miss it."""
    t = Tables(spark, tables_dir)
    return entries.work_report_coverage(t.daily_tasks, t.calendar, t.properties, t.sla_history, t.sites)


def weekly_entry_nowcast(spark, tables_dir, cutoff: datetime = quality.DEFAULT_CUTOFF) -> DataFrame:
    """Entries per district and week, with an estimate of those that are still to come."""
    t = Tables(spark, tables_dir)
    return entries.weekly_entry_nowcast(t.daily_tasks, t.properties, t.calendar, cutoff)


def frequent_note_phrases(spark, tables_dir) -> DataFrame:
    """Phrases that crews write often in each district's task notes."""
    t = Tables(spark, tables_dir)
    return entries.frequent_note_phrases(t.daily_tasks, t.properties)


def route_entry_sessions(spark, tables_dir, gap: timedelta = entries.SESSION_GAP) -> DataFrame:
    """The sittings in which each route's entries were typed in, and the work days they cover."""
    return entries.route_entry_sessions(Tables(spark, tables_dir).daily_tasks, gap)


def service_hour_percentiles(spark, tables_dir, start: date | None = None, end: date | None = None) -> DataFrame:
    """Hours worked on a visit day, by district and service level, by default over all dates of the task log."""
    t = Tables(spark, tables_dir)
    if start is None or end is None:
        first, last = service.worked_span(t.daily_tasks)
        start, end = start or first, end or last
    return service_hours.service_hour_percentiles(t.daily_tasks, t.sla_history, start, end)


def visit_rate_changes(spark, tables_dir, penalty: float = visit_rates.DEFAULT_PENALTY) -> DataFrame:
    """When each property's weekly visits changed for good, and from what rate to what."""
    return visit_rates.visit_rate_changes(Tables(spark, tables_dir).daily_tasks, penalty)


# --- data quality ---------------------------------------------------------------------------

def duplicate_task_entries(spark, tables_dir, table_path: str | None = None) -> DataFrame:
    """Entries submitted more than once, written as a new quarantine table."""
    dupes = quality.duplicate_task_entries(Tables(spark, tables_dir).daily_tasks)
    path = table_path or run_output_path(spark, "quarantine", "duplicate_task_entries")
    write_table(dupes, path)
    return read_back(spark, path, ["task_id", "copies", "identical"])


def sla_level_periods(spark, tables_dir) -> DataFrame:
    """Unbroken periods of equal service-level terms per property."""
    return quality.sla_level_periods(Tables(spark, tables_dir).sla_history)


def sla_resolved_periods(spark, tables_dir) -> DataFrame:
    """The one service level in force for each property on each day."""
    return quality.sla_resolved_periods(Tables(spark, tables_dir).sla_history)


def sla_version_conflicts(spark, tables_dir) -> DataFrame:
    return quality.sla_version_conflicts(Tables(spark, tables_dir).sla_history)


def late_task_restatements(spark, tables_dir,
                           cutoff: datetime = quality.DEFAULT_CUTOFF) -> DataFrame:
    t = Tables(spark, tables_dir)
    return quality.late_task_restatements(t.daily_tasks, t.calendar, cutoff)


def approx_district_visit_days(spark, tables_dir) -> DataFrame:
    t = Tables(spark, tables_dir)
    return quality.approx_district_visit_days(t.daily_tasks, t.properties)


def unregistered_task_properties(spark, tables_dir) -> DataFrame:
    """Property ids in the work log that the property register lacks."""
    t = Tables(spark, tables_dir)
    return quality.unregistered_task_properties(t.daily_tasks, t.properties)


# --- curation -------------------------------------------------------------------------------

def ingest_daily_tasks(spark, tables_dir, table_path: str | None = None,
                       quarantine_path: str | None = None) -> DataFrame:
    """Write the curated task table and its quarantine; return the curated table."""
    t = Tables(spark, tables_dir)
    run = new_run()
    return curation.ingest_daily_tasks(
        spark, t.daily_tasks,
        table_path or run_output_path(spark, "curated", "daily_tasks", run=run),
        quarantine_path or run_output_path(spark, "quarantine", "daily_tasks", run=run))


def flatten_inspection_findings(spark, tables_dir, table_path: str | None = None) -> DataFrame:
    """Write one row per inspection finding and return the written table."""
    t = Tables(spark, tables_dir)
    return curation.flatten_inspection_findings(
        spark, t.inspections, table_path or run_output_path(spark, "curated", "inspection_findings"))
