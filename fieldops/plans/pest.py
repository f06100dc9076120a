"""The rodent-programme (pest control) scorecard.

Per programme site, and per parent property with several sites, over a
period: cleaning and packer-truck visits from crew task logs, supervisor
inspections and their rodent findings, audits with rodent holes, and rodent
baiting from work orders with their labour and dry-ice comments.

Each summary is aggregated to one row per join key before it meets the site
register, so a park holding a large share of the facts is reduced by partial
aggregation on the map side and never lands on one task. The register itself
is a dimension; the planner broadcasts it when its measured size allows.

Rules that reproduce the published report (and have opt-in corrections):

* a site with no work task in the period reports one cleaning visit
  (``zero_when_idle`` reports 0);
* baiting days and hours of a work order are multiplied by its number of
  order comments in the period (``count_labour_once`` does not multiply).
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fieldops.config import DEFAULT_END, DEFAULT_START
from fieldops.functions.dates import (
    check_period, date_in, day_of_timestamp_in, first_of_month, midnight,
    timestamp_between_midnights)
from fieldops.functions.text import (
    COMPLETED, FOOD, LITTER, ORDER_ENTITY, OVERFLOW, PEST, PIP, RODENT, WORK, bracket_count,
    code_key, contains_ci, equals_ignoring_case, flag, hole_count, ice_flag,
    is_packer, is_rodent_description, rtrim_spaces)
from fieldops.operators.hierarchy import keep_group_minimum, site_parent_rollup

SUM_HOURS = T.DecimalType(20, 2)
REPORT_HOURS = T.DecimalType(10, 2)
BAITING_ACTIVITY = 10


# --- site register --------------------------------------------------------------------------

def site_register(sites: DataFrame) -> DataFrame:
    """Programme sites with the borough taken from the district's first character.

    Columns: omppropid, gispropnum, borough, district, site_name, gisobjid,
    nrr_name, sla.
    """
    return sites.select("omppropid", "gispropnum",
                        F.substring("district", 1, 1).alias("borough"), "district",
                        "site_name", "gisobjid", "nrr_name", "sla")


def site_parent_links(sites: DataFrame) -> DataFrame:
    """Each site with its parent's own site row, if any, and the parent's site count.

    Columns: omppropid, gispropnum, parent_has_row, parent_name, parent_sites.
    """
    counts = sites.groupBy(F.col("gispropnum").alias("_c_parent")).agg(
        F.count(F.lit(1)).cast("int").alias("parent_sites"))
    own = sites.select(F.col("omppropid").alias("_own_id"),
                       F.col("site_name").alias("parent_name"))
    return (sites.join(own, sites["gispropnum"] == own["_own_id"], "left")
            .join(counts, sites["gispropnum"] == counts["_c_parent"], "left")
            .select("omppropid", "gispropnum",
                    flag(F.col("_own_id").isNotNull()).alias("parent_has_row"),
                    "parent_name", "parent_sites"))


def parents_with_own_row(sites: DataFrame) -> DataFrame:
    """Parents with more than one site and a site row of their own.

    Columns: gispropnum, nsites.
    """
    counts = (sites.groupBy("gispropnum")
              .agg(F.count(F.lit(1)).cast("int").alias("nsites"))
              .filter(F.col("nsites") > 1))
    own = sites.select(F.col("omppropid").alias("gispropnum")).distinct()
    return counts.join(own, "gispropnum", "left_semi").select("gispropnum", "nsites")


# --- tasks --------------------------------------------------------------------------------

def _period_work_by_object(daily_tasks: DataFrame, start: date, end: date) -> DataFrame:
    """Work tasks of the period aggregated per site object id."""
    check_period(start, end)
    return work_totals(daily_tasks.filter(date_in(F.col("date_worked"), start, end)), "gisobjid")


def work_totals(daily_tasks: DataFrame, *keys: str | Column, objects: DataFrame | None = None) -> DataFrame:
    """Work tasks aggregated by ``keys``, made of ``gisobjid`` and ``date_worked``.

    Reduced first to (object, day, packer) so that distinct-day counts and
    sums come out of one two-level aggregation without an ``Expand``. With
    ``objects`` only the work on their ``gisobjid`` counts; other rows go
    before the second level, or before the first if ``objects`` is small
    enough to broadcast.
    """
    tasks = daily_tasks.filter(equals_ignoring_case(F.col("activity"), WORK)
                               & F.col("gisobjid").isNotNull())
    per_day = (tasks.groupBy("gisobjid", "date_worked", is_packer(F.col("route_name")).alias("packer"))
               .agg(F.count(F.lit(1)).alias("n"),
                    F.sum(F.col("nhours") * F.col("ncrew")).alias("crew_hours"),
                    F.sum(flag(contains_ci(F.col("notes"), OVERFLOW))).alias("overflow"),
                    F.sum(flag(contains_ci(F.col("notes"), FOOD))).alias("food")))
    if objects is not None:
        per_day = per_day.join(objects.select("gisobjid"), "gisobjid", "left_semi")
    cleaning, packer = ~F.col("packer"), F.col("packer")
    return per_day.groupBy(*keys).agg(
        F.sum("n").alias("ntasks"),
        F.sum(F.when(cleaning, F.col("n"))).alias("ncleaning_visits"),
        F.count(F.when(cleaning, F.lit(1))).alias("ncleaning_days"),
        F.sum(F.when(cleaning, F.col("crew_hours"))).alias("ncleaning_hours"),
        F.sum(F.when(packer, F.col("n"))).alias("npacker_visits"),
        F.count(F.when(packer, F.lit(1))).alias("npacker_days"),
        F.sum("overflow").alias("overflowing"),
        F.sum("food").alias("food"),
        F.sum("crew_hours").alias("crew_hours"),
        F.max("date_worked").alias("last_day"))


def _last_work_by_object(daily_tasks: DataFrame) -> DataFrame:
    """Latest work day per site object id over all history."""
    return (daily_tasks.filter(equals_ignoring_case(F.col("activity"), WORK)
                               & F.col("gisobjid").isNotNull())
            .groupBy("gisobjid").agg(F.max("date_worked").alias("last_entry")))


TASK_COLUMNS = ["ncleaning_visits", "ncleaning_days", "ncleaning_hours", "npacker_visits",
                "npacker_days", "last_entry", "overflowing", "food", "visits", "crew_hours"]


def _attach_task_measures(base: DataFrame, daily_tasks: DataFrame, start: date, end: date,
                          zero_when_idle: bool) -> DataFrame:
    """``base`` (rows carrying ``gisobjid``) with the task measures of each row's object.

    Columns of ``base`` followed by ``TASK_COLUMNS``.
    """
    per_obj = _period_work_by_object(daily_tasks, start, end)
    last = _last_work_by_object(daily_tasks)
    joined = base.join(per_obj, "gisobjid", "left").join(last, "gisobjid", "left")
    idle_visits = F.lit(0 if zero_when_idle else 1)
    zero = F.lit(0)
    return joined.select(
        *base.columns,
        F.when(F.coalesce(F.col("ntasks"), zero) == 0, idle_visits)
        .otherwise(F.coalesce(F.col("ncleaning_visits"), zero)).cast("int").alias("ncleaning_visits"),
        F.coalesce(F.col("ncleaning_days"), zero).cast("int").alias("ncleaning_days"),
        F.coalesce(F.col("ncleaning_hours"), zero).cast(SUM_HOURS).alias("ncleaning_hours"),
        F.coalesce(F.col("npacker_visits"), zero).cast("int").alias("npacker_visits"),
        F.coalesce(F.col("npacker_days"), zero).cast("int").alias("npacker_days"),
        "last_entry",
        F.coalesce(F.col("overflowing"), zero).cast("int").alias("overflowing"),
        F.coalesce(F.col("food"), zero).cast("int").alias("food"),
        F.coalesce(F.col("ntasks"), zero).cast("bigint").alias("visits"),
        F.coalesce(F.col("crew_hours"), zero).cast(SUM_HOURS).alias("crew_hours"))


def _task_measures(sites: DataFrame, daily_tasks: DataFrame, start: date, end: date,
                   zero_when_idle: bool) -> DataFrame:
    return _attach_task_measures(sites.select("omppropid", "gisobjid"), daily_tasks, start, end,
                                 zero_when_idle)


def task_split_from_totals(sites: DataFrame, totals: DataFrame,
                          zero_when_idle: bool = False) -> DataFrame:
    """Per site task measures from totals kept per site object id.

    ``totals`` has one row per gisobjid with ntasks, ncleaning_visits,
    ncleaning_days, ncleaning_hours, npacker_visits, npacker_days and
    last_entry (as a stream of task entries maintains them). The site rules
    are those of ``task_split_summary``: a site without a task in the period
    reports one cleaning visit (0 with ``zero_when_idle``), other measures
    are zero-filled and the last entry stays NULL.

    Columns: omppropid, ncleaning_visits, ncleaning_days, ncleaning_hours,
    npacker_visits, npacker_days, last_entry.
    """
    joined = sites.select("omppropid", "gisobjid").join(totals, "gisobjid", "left")
    zero = F.lit(0)
    return joined.select(
        "omppropid",
        F.when(F.coalesce(F.col("ntasks"), zero) == 0, F.lit(0 if zero_when_idle else 1))
        .otherwise(F.coalesce(F.col("ncleaning_visits"), zero)).cast("int").alias("ncleaning_visits"),
        F.coalesce(F.col("ncleaning_days"), zero).cast("int").alias("ncleaning_days"),
        F.coalesce(F.col("ncleaning_hours"), zero).cast(SUM_HOURS).alias("ncleaning_hours"),
        F.coalesce(F.col("npacker_visits"), zero).cast("int").alias("npacker_visits"),
        F.coalesce(F.col("npacker_days"), zero).cast("int").alias("npacker_days"),
        "last_entry")


def task_split_summary(sites: DataFrame, daily_tasks: DataFrame, start: date = DEFAULT_START,
                       end: date = DEFAULT_END, zero_when_idle: bool = False) -> DataFrame:
    """Per site: cleaning and packer visits and days, cleaning crew hours, last entry.

    Tasks attach by the site's numeric object id. A task is a packer visit
    when its route names a packer; every other work task, a NULL route
    included, is cleaning. ``last_entry`` ignores the period.

    Columns: omppropid, ncleaning_visits, ncleaning_days, ncleaning_hours,
    npacker_visits, npacker_days, last_entry.
    """
    return _task_measures(sites, daily_tasks, start, end, zero_when_idle).select(
        "omppropid", "ncleaning_visits", "ncleaning_days", "ncleaning_hours",
        "npacker_visits", "npacker_days", "last_entry")


def task_note_counts(sites: DataFrame, daily_tasks: DataFrame, start: date = DEFAULT_START,
                     end: date = DEFAULT_END) -> DataFrame:
    """Per site: work visits whose notes mention overflow, and food.

    Columns: omppropid, overflowing, food.
    """
    return _task_measures(sites, daily_tasks, start, end, False).select(
        "omppropid", "overflowing", "food")


def packer_route_flags(daily_tasks: DataFrame) -> DataFrame:
    """Each work task split into packer or cleaning, with its crew hours.

    Columns: task_id, route_name, packer, cleaning, crew_hours.
    """
    packer = flag(is_packer(F.col("route_name")))
    return (daily_tasks.filter(equals_ignoring_case(F.col("activity"), WORK))
            .select("task_id", "route_name", packer.alias("packer"),
                    (F.lit(1) - packer).alias("cleaning"),
                    (F.col("nhours") * F.col("ncrew")).alias("crew_hours")))


def site_parent_work_totals(sites: DataFrame, daily_tasks: DataFrame,
                            start: date = DEFAULT_START, end: date = DEFAULT_END) -> DataFrame:
    """Work visits and crew hours per site and per parent, without a grand total.

    Columns: gispropnum, omppropid, nsites, visits, crew_hours.
    """
    per_site = _task_measures(sites, daily_tasks, start, end, False)
    rows = sites.select("omppropid", "gispropnum").join(per_site, "omppropid", "left")
    return site_parent_rollup(
        rows, "gispropnum", "omppropid",
        [F.sum("visits").cast("bigint").alias("visits"),
         F.sum("crew_hours").cast(SUM_HOURS).alias("crew_hours")])


# --- supervisor inspections ---------------------------------------------------------------

def _completed(inspections: DataFrame) -> DataFrame:
    return inspections.filter(equals_ignoring_case(F.col("inspection_status"), COMPLETED))


def _litter_findings(findings: F.Column) -> F.Column:
    return F.filter(findings, lambda f: equals_ignoring_case(f["feature"], LITTER))


def completed_inspection_days(inspections: DataFrame, start: date = DEFAULT_START,
                              end: date = DEFAULT_END) -> DataFrame:
    """Per property, the days of the period with a completed inspection.

    Columns: omppropid, inspection_day, ninspections.
    """
    check_period(start, end)
    return (_completed(inspections)
            .filter(day_of_timestamp_in(F.col("inspection_date"), start, end))
            .groupBy("omppropid", F.to_date("inspection_date").alias("inspection_day"))
            .agg(F.count(F.lit(1)).cast("int").alias("ninspections")))


def inspected_days(inspections: DataFrame) -> DataFrame:
    """Per property and day with a completed inspection: rodent litter findings and burrows.

    The findings are counted by higher-order functions, so no row is
    multiplied by them.

    Columns: omppropid, day, rodents, burrows.
    """
    litter = _litter_findings(F.col("findings"))
    return (_completed(inspections)
            .select("omppropid", F.to_date("inspection_date").alias("day"),
                    F.size(F.filter(litter, lambda f: contains_ci(f["findings"], RODENT))).alias("rodents"),
                    F.aggregate(litter, F.lit(0).cast("bigint"),
                                lambda acc, f: acc + bracket_count(f["comments"])).alias("burrows"))
            .groupBy("omppropid", "day")
            .agg(F.sum("rodents").alias("rodents"), F.sum("burrows").alias("burrows")))


def _inspections_by_site(inspections: DataFrame, start: date, end: date) -> DataFrame:
    """Per property: in-period inspection days, rodent findings, burrows; last ever.

    The nested findings are read for the period's inspections only. The last
    inspection ever needs three narrow columns of the whole history.
    """
    check_period(start, end)
    inside = inspections.filter(day_of_timestamp_in(F.col("inspection_date"), start, end))
    per_property = (inspected_days(inside).groupBy("omppropid")
                    .agg(F.count(F.lit(1)).alias("ninspections"), F.sum("rodents").alias("nrodents"),
                         F.sum("burrows").alias("nburrows")))
    last = _completed(inspections).groupBy("omppropid").agg(
        F.max(F.to_date("inspection_date")).alias("last_inspection"))
    return last.join(per_property, "omppropid", "left").select(
        "omppropid", F.coalesce("ninspections", F.lit(0)).alias("ninspections"), "nrodents", "nburrows",
        "last_inspection")


def inspection_summary(sites: DataFrame, inspections: DataFrame, start: date = DEFAULT_START,
                       end: date = DEFAULT_END) -> DataFrame:
    """Per site: completed inspection days, rodent litter findings, burrows, last ever.

    Columns: omppropid, ninspections, nrodents, nburrows, last_inspection.
    """
    agg = _inspections_by_site(inspections, start, end)
    zero = F.lit(0)
    return (sites.select("omppropid").join(agg, "omppropid", "left")
            .select("omppropid",
                    F.coalesce("ninspections", zero).cast("int").alias("ninspections"),
                    F.coalesce("nrodents", zero).cast("int").alias("nrodents"),
                    F.coalesce("nburrows", zero).cast("int").alias("nburrows"),
                    "last_inspection"))


def litter_rodent_findings(inspections: DataFrame, start: date = DEFAULT_START,
                           end: date = DEFAULT_END) -> DataFrame:
    """Litter findings mentioning rodents, of completed inspections in the period.

    Columns: inspection_id, finding_no, omppropid, inspection_day, findings,
    comments.
    """
    check_period(start, end)
    rows = (_completed(inspections)
            .filter(day_of_timestamp_in(F.col("inspection_date"), start, end))
            .select("inspection_id", "omppropid",
                    F.to_date("inspection_date").alias("inspection_day"),
                    F.posexplode("findings").alias("pos", "f")))
    return (rows.filter(equals_ignoring_case(F.col("f.feature"), LITTER)
                        & contains_ci(F.col("f.findings"), RODENT))
            .select("inspection_id", (F.col("pos") + 1).cast("int").alias("finding_no"),
                    "omppropid", "inspection_day", F.col("f.findings").alias("findings"),
                    F.col("f.comments").alias("comments")))


def finding_burrow_counts(inspections: DataFrame) -> DataFrame:
    """Burrow count of every inspection finding, from its bracketed comment.

    Columns: inspection_id, finding_no, comments, burrows.
    """
    rows = inspections.select("inspection_id", F.posexplode("findings").alias("pos", "f"))
    return rows.select("inspection_id", (F.col("pos") + 1).cast("int").alias("finding_no"),
                       F.col("f.comments").alias("comments"),
                       bracket_count(F.col("f.comments")).alias("burrows"))


# --- audits -------------------------------------------------------------------------------

def hazard_hole_counts(audit_hazards: DataFrame) -> DataFrame:
    """Integer rodent-hole count of every audit hazard row.

    Columns: audit_id, prop_id, probhaz, number, holes.
    """
    return audit_hazards.select("audit_id", "prop_id", "probhaz", "number",
                                hole_count(F.col("probhaz"), F.col("number")).alias("holes"))


def _audits_by_site(audit_hazards: DataFrame, audits: DataFrame, start: date,
                    end: date) -> tuple[DataFrame, DataFrame]:
    check_period(start, end)
    per_prop = hazard_totals(audit_hazards.filter(day_of_timestamp_in(F.col("audit_date"), start, end)))
    last = audits.groupBy(F.col("prop_id").alias("omppropid")).agg(
        F.max(F.to_date("audit_date")).alias("last_audit"))
    return per_prop, last


def hazard_totals(audit_hazards: DataFrame, *keys: str) -> DataFrame:
    """Audits with hazards (``npip_audits``) and their rodent holes (``npip_rodents``) by ``keys`` and property."""
    per_audit = (audit_hazards.filter(equals_ignoring_case(F.col("inspectiontype"), PIP))
                 .groupBy(*keys, F.col("prop_id").alias("omppropid"), "audit_id")
                 .agg(F.sum(hole_count(F.col("probhaz"), F.col("number"))).alias("holes")))
    return per_audit.groupBy(*keys, "omppropid").agg(
        F.sum("holes").alias("npip_rodents"), F.count("audit_id").alias("npip_audits"))


def audit_summary(sites: DataFrame, audit_hazards: DataFrame, audits: DataFrame,
                  start: date = DEFAULT_START, end: date = DEFAULT_END) -> DataFrame:
    """Per site: audits with hazards, rodent holes counted, and last audit ever.

    Columns: omppropid, npip_rodents, npip_audits, last_audit.
    """
    per_prop, last = _audits_by_site(audit_hazards, audits, start, end)
    zero = F.lit(0)
    return (sites.select("omppropid").join(per_prop, "omppropid", "left")
            .join(last, "omppropid", "left")
            .select("omppropid",
                    F.coalesce("npip_rodents", zero).cast("int").alias("npip_rodents"),
                    F.coalesce("npip_audits", zero).cast("int").alias("npip_audits"),
                    "last_audit"))


def site_last_activity(sites: DataFrame, daily_tasks: DataFrame, inspections: DataFrame,
                       audits: DataFrame) -> DataFrame:
    """Per site, the latest work entry, completed inspection and audit ever.

    Columns: omppropid, last_entry, last_inspection, last_audit.
    """
    work = _last_work_by_object(daily_tasks)
    insp = _completed(inspections).groupBy("omppropid").agg(
        F.max(F.to_date("inspection_date")).alias("last_inspection"))
    aud = audits.groupBy(F.col("prop_id").alias("omppropid")).agg(
        F.max(F.to_date("audit_date")).alias("last_audit"))
    return (sites.select("omppropid", "gisobjid")
            .join(work, "gisobjid", "left")
            .join(insp, "omppropid", "left")
            .join(aud, "omppropid", "left")
            .select("omppropid", "last_entry", "last_inspection", "last_audit"))


# --- work orders --------------------------------------------------------------------------

def rodent_work_orders(work_orders: DataFrame) -> DataFrame:
    """Pest work orders whose description is about rats or rodents. Rows unchanged."""
    return work_orders.filter(equals_ignoring_case(F.col("evt_standwork"), PEST)
                              & is_rodent_description(F.col("evt_desc")))


def booked_labour(booked_hours: DataFrame, start: date = DEFAULT_START, end: date = DEFAULT_END,
                  activity: int = BAITING_ACTIVITY) -> DataFrame:
    """Per work order: distinct days and total hours of one activity's labour.

    Bookings count from the start's midnight to the end's midnight, so on
    the last day only bookings at exactly 00:00 count.

    Columns: boo_event, ndays, hours.
    """
    check_period(start, end)
    return labour_totals(
        booked_hours.filter(timestamp_between_midnights(F.col("boo_date"), start, end)), "boo_event",
        activity=activity)


def labour_totals(booked_hours: DataFrame, *keys: str | Column,
                  activity: int = BAITING_ACTIVITY) -> DataFrame:
    """Distinct days (``ndays``) and ``hours`` of one activity by ``keys``, made of ``boo_event`` and ``day``."""
    per_day = (booked_hours.filter(F.col("boo_act") == F.lit(activity))
               .groupBy("boo_event", F.to_date("boo_date").alias("day"))
               .agg(F.sum("boo_hours").alias("hours")))
    return per_day.groupBy(*keys).agg(F.count(F.lit(1)).cast("int").alias("ndays"),
                                      F.sum("hours").cast(SUM_HOURS).alias("hours"))


def dry_ice_comment_flags(order_comments: DataFrame) -> DataFrame:
    """Every order comment with 1 when it records a dry-ice or rat-ice application.

    Columns: add_code, add_entity, add_created, ice.
    """
    return order_comments.select("add_code", "add_entity", "add_created",
                                 ice_flag(F.col("add_text")).alias("ice"))


def work_order_comment_counts(order_comments: DataFrame, start: date = DEFAULT_START,
                              end: date = DEFAULT_END) -> DataFrame:
    """Per work order: order-level comments in the period and those recording ice.

    Columns: add_code, ncomments, nice.
    """
    check_period(start, end)
    return comment_totals(
        order_comments.filter(timestamp_between_midnights(F.col("add_created"), start, end)), "add_code")


def comment_totals(order_comments: DataFrame, *keys: str | Column) -> DataFrame:
    """Order-level comments (``ncomments``) and those recording ice (``nice``) by ``keys``."""
    return (order_comments.filter(F.col("add_entity") == F.lit(ORDER_ENTITY)).groupBy(*keys)
            .agg(F.count(F.lit(1)).cast("int").alias("ncomments"),
                 F.sum(ice_flag(F.col("add_text"))).cast("int").alias("nice")))


def orders_with_labour(work_orders: DataFrame, booked_hours: DataFrame,
                       start: date = DEFAULT_START, end: date = DEFAULT_END) -> DataFrame:
    """Rodent work orders with activity-10 labour in the period, with that labour.

    Columns: evt_code, evt_desc, ndays, hours.
    """
    orders = rodent_work_orders(work_orders).select("evt_code", "evt_desc")
    labour = booked_labour(booked_hours, start, end)
    return (orders.join(labour, orders["evt_code"] == labour["boo_event"], "inner")
            .select("evt_code", "evt_desc", "ndays", "hours"))


def work_order_summary(work_orders: DataFrame, booked_hours: DataFrame,
                       order_comments: DataFrame, start: date = DEFAULT_START,
                       end: date = DEFAULT_END, count_labour_once: bool = False) -> DataFrame:
    """Per rodent work order with labour: days baited, hours baiting, dry-ice uses.

    Labour days and hours are multiplied by the order's comment count in the
    period (at least 1) unless ``count_labour_once``.

    Columns: evt_code, ndays_baited, nhours_baiting, ndryice.
    """
    orders = orders_with_labour(work_orders, booked_hours, start, end)
    comments = (work_order_comment_counts(order_comments, start, end)
                .withColumnRenamed("add_code", "evt_code"))
    return baiting_of_orders(orders, comments, "evt_code", count_labour_once=count_labour_once)


def baiting_of_orders(labour: DataFrame, comments: DataFrame, *keys: str,
                      count_labour_once: bool = False) -> DataFrame:
    """Labour and comment totals joined on ``keys`` into days baited, hours and dry-ice uses."""
    return _baiting(labour.join(comments, list(keys), "left"), *keys, count_labour_once=count_labour_once)


def work_order_summary_from_totals(work_orders: DataFrame, totals: DataFrame, count_labour_once: bool = False) -> DataFrame:
    """``work_order_summary`` from each order's ``ndays``, ``hours``, ``ncomments`` and ``nice``, as a stream keeps them."""
    booked = rodent_work_orders(work_orders).select("evt_code").join(totals.filter("ndays > 0"), "evt_code")
    return _baiting(booked, "evt_code", count_labour_once=count_labour_once)


def _baiting(joined: DataFrame, *keys: str, count_labour_once: bool) -> DataFrame:
    times = F.lit(1) if count_labour_once else F.greatest(F.coalesce("ncomments", F.lit(0)), F.lit(1))
    return joined.select(
        *keys,
        (F.col("ndays") * times).cast("int").alias("ndays_baited"),
        (F.col("hours") * times).cast(SUM_HOURS).alias("nhours_baiting"),
        F.coalesce("nice", F.lit(0)).cast("int").alias("ndryice"))


# --- hierarchy attribution ----------------------------------------------------------------

def order_objects_linked(work_orders: DataFrame, order_objects: DataFrame) -> DataFrame:
    """Work orders with their hierarchy objects, order codes matched ignoring case.

    Columns: evt_code, eob_event, eob_object, eob_level.
    """
    orders = work_orders.select("evt_code", code_key(F.col("evt_code")).alias("_k"))
    objects = order_objects.select("eob_event", "eob_object", "eob_level",
                                   code_key(F.col("eob_event")).alias("_k2"))
    return (orders.join(objects, orders["_k"] == objects["_k2"], "inner")
            .select("evt_code", "eob_event", "eob_object", "eob_level"))


def order_objects_on_sites(order_objects: DataFrame, sites: DataFrame) -> DataFrame:
    """Hierarchy objects that are programme sites, with case significant.

    Columns: eob_event, eob_object, eob_level, omppropid, gispropnum.
    """
    objects = order_objects.select("eob_event", "eob_object", "eob_level",
                                   rtrim_spaces(F.col("eob_object")).alias("_obj"))
    site_keys = sites.select("omppropid", "gispropnum",
                             rtrim_spaces(F.col("omppropid")).alias("_site"))
    return (objects.join(site_keys, objects["_obj"] == site_keys["_site"], "inner")
            .select("eob_event", "eob_object", "eob_level", "omppropid", "gispropnum"))


def order_min_level_objects(order_objects: DataFrame, sites: DataFrame) -> DataFrame:
    """Per work order, its programme-site objects at the lowest hierarchy level.

    The minimum is taken after restricting to site objects; ties all stay.

    Columns: event, omppropid, eob_level.
    """
    on_sites = order_objects_on_sites(order_objects, sites).select(
        code_key(F.col("eob_event")).alias("event"), "omppropid", "eob_level")
    return keep_group_minimum(on_sites, ["event"], "eob_level").select(
        "event", "omppropid", "eob_level")


def credited_baiting(summary: DataFrame, order_objects: DataFrame, sites: DataFrame,
                     *keys: str) -> DataFrame:
    """Baiting of order summaries credited to sites, totalled by ``keys`` and ``omppropid``.

    Columns: the keys, omppropid, ndays_baited, ndryice, nhours_baiting.
    """
    credited = (summary.withColumn("event", code_key(F.col("evt_code")))
                .join(order_min_level_objects(order_objects, sites), "event"))
    return credited.groupBy(*keys, "omppropid").agg(
        F.max("ndays_baited").cast("int").alias("ndays_baited"),
        F.sum("ndryice").cast("int").alias("ndryice"),
        F.sum("nhours_baiting").cast(SUM_HOURS).alias("nhours_baiting"))


def attribute_to_sites(work_orders: DataFrame, booked_hours: DataFrame,
                       order_comments: DataFrame, order_objects: DataFrame, sites: DataFrame,
                       start: date = DEFAULT_START, end: date = DEFAULT_END,
                       count_labour_once: bool = False) -> DataFrame:
    """Credit rodent work orders to programme sites at their lowest level.

    Orders link to objects by code ignoring case, objects to sites with case
    significant. Per order only the site objects at its lowest level keep
    credit; tied sites each get full credit. Per site days baited is the
    maximum over its orders, hours and dry-ice uses are sums.

    Columns: omppropid, ndays_baited, ndryice, nhours_baiting.
    """
    summary = work_order_summary(work_orders, booked_hours, order_comments, start, end,
                                 count_labour_once)
    return credited_baiting(summary, order_objects, sites)


def uncredited_rodent_orders(work_orders: DataFrame, booked_hours: DataFrame,
                             order_objects: DataFrame, sites: DataFrame,
                             activity: int = BAITING_ACTIVITY) -> DataFrame:
    """Rodent work orders with labour that credit no programme site, and why.

    The reason is the first that holds: ``no objects``; ``no level`` (a site
    object without a hierarchy level); ``case`` (an object that would be a site
    if letter case were ignored); ``no site``. Labour counts at any time.

    Columns: evt_code, reason, ndays, hours.
    """
    labour = labour_totals(booked_hours, "boo_event", activity=activity)
    orders = rodent_work_orders(work_orders).select("evt_code", code_key(F.col("evt_code")).alias("event"))
    orders = orders.join(labour, orders["evt_code"] == labour["boo_event"]).drop("boo_event")
    # Per object name ignoring case, the exact names of the sites it may mean.
    names = sites.groupBy(code_key(F.col("omppropid")).alias("name")).agg(
        F.collect_set(rtrim_spaces(F.col("omppropid"))).alias("exact"))
    objects = order_objects.select(code_key(F.col("eob_event")).alias("event"), "eob_level",
                                   rtrim_spaces(F.col("eob_object")).alias("object"))
    met = objects.join(names, F.lower("object") == names["name"], "left")
    is_site = F.coalesce(F.array_contains("exact", F.col("object")), F.lit(False))
    levelled = F.col("eob_level").isNotNull()
    per_order = met.groupBy("event").agg(
        F.max(is_site & levelled).alias("credited"), F.max(is_site & ~levelled).alias("unlevelled"),
        F.max(F.col("exact").isNotNull() & levelled).alias("other_case"))
    reason = (F.when(F.col("credited").isNull(), "no objects").when(F.col("unlevelled"), "no level")
              .when(F.col("other_case"), "case").otherwise("no site"))
    return (orders.join(per_order, "event", "left").filter(~F.coalesce("credited", F.lit(False)))
            .select("evt_code", reason.alias("reason"), "ndays", "hours"))


def rodent_inspection_response(sites: DataFrame, inspections: DataFrame, work_orders: DataFrame,
                               booked_hours: DataFrame, order_objects: DataFrame,
                               start: date = DEFAULT_START, end: date = DEFAULT_END,
                               activity: int = BAITING_ACTIVITY) -> DataFrame:
    """Days from each rodent-finding inspection of a programme site to its next baiting.

    Inspections are the completed ones of the period at programme sites
    with at least one litter finding that mentions rodents (``nrodents``
    counts those findings). Baiting is labour of ``activity`` booked on a
    rodent work order that credits the site at the order's lowest hierarchy
    level, as the scorecard credits it, from the period start on with no end,
    so a response after the period still counts. The next baiting day is the
    first on or after the inspection day; without one it and the delay are
    NULL.

    The as-of lookup runs over distinct (site, day) rows: a running minimum
    over each site's days in descending order carries the next baiting day
    back to every inspection day, so a site's window holds at most two rows
    per calendar day however many bookings or inspections it has.

    Columns: inspection_id, omppropid, inspection_day, nrodents,
    first_baiting_day, days_to_baiting.
    """
    check_period(start, end)
    litter = _litter_findings(F.col("findings"))
    found = (_completed(inspections)
             .filter(day_of_timestamp_in(F.col("inspection_date"), start, end))
             .select("inspection_id", "omppropid",
                     F.to_date("inspection_date").alias("inspection_day"),
                     F.size(F.filter(litter, lambda f: contains_ci(f["findings"], RODENT)))
                     .cast("int").alias("nrodents"))
             .filter(F.col("nrodents") > 0)
             .join(sites.select("omppropid"), "omppropid", "left_semi"))
    orders = rodent_work_orders(work_orders).select(
        "evt_code", code_key(F.col("evt_code")).alias("event"))
    booked = (booked_hours.filter((F.col("boo_act") == F.lit(activity))
                                  & (F.col("boo_date") >= midnight(start)))
              .select("boo_event", F.to_date("boo_date").alias("day")).distinct())
    order_days = booked.join(orders, booked["boo_event"] == orders["evt_code"], "inner")
    site_days = (order_days.join(order_min_level_objects(order_objects, sites), "event", "inner")
                 .select("omppropid", "day").distinct())
    marks = (found.select("omppropid", F.col("inspection_day").alias("day"),
                          F.lit(0).alias("_bait")).distinct()
             .unionByName(site_days.withColumn("_bait", F.lit(1))))
    # Descending days with a day's baiting before its inspection: the running
    # minimum of baiting days so far is the first one on or after each day.
    behind = (Window.partitionBy("omppropid")
              .orderBy(F.col("day").desc(), F.col("_bait").desc())
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    next_bait = (marks.withColumn("_next", F.min(F.when(F.col("_bait") == 1, F.col("day")))
                                  .over(behind))
                 .filter(F.col("_bait") == 0)
                 .select(F.col("omppropid").alias("_p"), F.col("day").alias("_d"), "_next"))
    joined = found.join(next_bait, (found["omppropid"] == next_bait["_p"])
                        & (found["inspection_day"] == next_bait["_d"]), "left")
    return joined.select("inspection_id", "omppropid", "inspection_day", "nrodents",
                         F.col("_next").alias("first_baiting_day"),
                         F.datediff(F.col("_next"), F.col("inspection_day"))
                         .alias("days_to_baiting"))


def fact_span(daily_tasks: DataFrame, inspections: DataFrame,
              booked_hours: DataFrame) -> tuple[date, date]:
    """First and last date of tasks, inspections and bookings; today if there are none."""
    days = (daily_tasks.select(F.col("date_worked").alias("day"))
            .unionAll(inspections.select(F.to_date("inspection_date")))
            .unionAll(booked_hours.select(F.to_date("boo_date"))))
    first, last = days.agg(F.min("day"), F.max("day")).first()
    return first or date.today(), last or date.today()


def site_monthly_activity(sites: DataFrame, daily_tasks: DataFrame, inspections: DataFrame,
                          work_orders: DataFrame, booked_hours: DataFrame,
                          order_objects: DataFrame, start: date, end: date,
                          activity: int = BAITING_ACTIVITY) -> DataFrame:
    """Month-by-month programme activity per site, for trend reports.

    For every programme site and every calendar month touching the span
    (only days inside it count): work visits split into cleaning and packer
    by route, distinct days with work, distinct days with a completed
    inspection and the rodent litter findings of those inspections, and
    distinct days with ``activity`` labour on rodent work orders credited to
    the site at the order's lowest level. Tasks attach by the site's object
    id, inspections by its property id. Months without activity report
    zeros; unlike the scorecard, an idle month has no cleaning visit and
    labour is not multiplied by comments.

    Each fact table is reduced to one row per (key, month) before it meets
    the grid of sites and months, whose size is sites times months.

    Columns: omppropid, month, ncleaning_visits, npacker_visits, nwork_days,
    ninspection_days, nrodents, nbaiting_days.
    """
    check_period(start, end)
    work = daily_tasks.filter(date_in(F.col("date_worked"), start, end)
                              & equals_ignoring_case(F.col("activity"), WORK)
                              & F.col("gisobjid").isNotNull())
    packer = is_packer(F.col("route_name"))
    work_days = (work.groupBy("gisobjid", "date_worked")
                 .agg(F.count(F.when(~packer, F.lit(1))).alias("_c"),
                      F.count(F.when(packer, F.lit(1))).alias("_p")))
    tasks = (work_days.groupBy("gisobjid", first_of_month(F.col("date_worked")).alias("month"))
             .agg(F.sum("_c").alias("_c"), F.sum("_p").alias("_p"),
                  F.count(F.lit(1)).alias("_d")))
    litter = _litter_findings(F.col("findings"))
    inspection_days = (_completed(inspections)
                       .filter(day_of_timestamp_in(F.col("inspection_date"), start, end))
                       .groupBy("omppropid", F.to_date("inspection_date").alias("day"))
                       .agg(F.sum(F.size(F.filter(litter, lambda f: contains_ci(
                           f["findings"], RODENT)))).alias("_r")))
    inspected = (inspection_days.groupBy("omppropid", first_of_month(F.col("day")).alias("month"))
                 .agg(F.count(F.lit(1)).alias("_i"), F.sum("_r").alias("_r")))
    orders = rodent_work_orders(work_orders).select(
        "evt_code", code_key(F.col("evt_code")).alias("event"))
    booked = (booked_hours.filter((F.col("boo_act") == F.lit(activity))
                                  & day_of_timestamp_in(F.col("boo_date"), start, end))
              .select("boo_event", F.to_date("boo_date").alias("day")).distinct())
    order_days = booked.join(orders, booked["boo_event"] == orders["evt_code"], "inner")
    baited = (order_days.join(order_min_level_objects(order_objects, sites), "event", "inner")
              .select("omppropid", "day").distinct()
              .groupBy("omppropid", first_of_month(F.col("day")).alias("month"))
              .agg(F.count(F.lit(1)).alias("_b")))
    months = F.sequence(F.lit(date(start.year, start.month, 1)),
                        F.lit(date(end.year, end.month, 1)), F.expr("INTERVAL 1 MONTH"))
    grid = sites.select("omppropid", "gisobjid", F.explode(months).alias("month"))
    joined = (grid.join(tasks, ["gisobjid", "month"], "left")
              .join(inspected, ["omppropid", "month"], "left")
              .join(baited, ["omppropid", "month"], "left"))
    zero = F.lit(0)
    return joined.select(
        "omppropid", "month",
        *[F.coalesce(F.col(c), zero).cast("int").alias(name) for c, name in [
            ("_c", "ncleaning_visits"), ("_p", "npacker_visits"), ("_d", "nwork_days"),
            ("_i", "ninspection_days"), ("_r", "nrodents"), ("_b", "nbaiting_days")]])


# --- scorecard and report -----------------------------------------------------------------

COUNT_MEASURES = ["ncleaning_visits", "ncleaning_days", "npacker_visits", "npacker_days",
                  "ninspections", "nrodents", "nburrows", "npip_audits", "npip_rodents",
                  "ndays_baited", "ndryice"]
HOUR_MEASURES = ["ncleaning_hours", "nhours_baiting"]
DATE_MEASURES = ["last_entry", "last_inspection", "last_audit"]


LABELS = ["borough", "nrr_name", "district", "site_name", "sla"]


def _site_measures(sites, daily_tasks, inspections, audits, audit_hazards, work_orders,
                   booked_hours, order_comments, order_objects, start, end,
                   count_labour_once=False, zero_when_idle=False) -> DataFrame:
    """One row per site with its labels and every measure, zero-filled.

    Each summary arrives with one row per key and is joined once to the
    register; the planner broadcasts the summaries that measure small.
    """
    register = site_register(sites).select("gispropnum", "omppropid", "gisobjid", *LABELS)
    with_tasks = _attach_task_measures(register, daily_tasks, start, end, zero_when_idle)
    insp = _inspections_by_site(inspections, start, end)
    pip, last_audit = _audits_by_site(audit_hazards, audits, start, end)
    bait = attribute_to_sites(work_orders, booked_hours, order_comments, order_objects, sites,
                              start, end, count_labour_once)
    joined = (with_tasks
              .join(insp, "omppropid", "left")
              .join(pip, "omppropid", "left")
              .join(last_audit, "omppropid", "left")
              .join(bait, "omppropid", "left"))
    zero = F.lit(0)
    return joined.select(
        "gispropnum", "omppropid", *LABELS,
        *[F.coalesce(c, zero).cast("int").alias(c) for c in COUNT_MEASURES],
        *[F.coalesce(c, zero).cast(SUM_HOURS).alias(c) for c in HOUR_MEASURES],
        *DATE_MEASURES)


def rollup_measures(measures: DataFrame, *keys: str, with_labels: bool = False) -> DataFrame:
    """Site and parent rows of each value of ``keys`` in one pass; ``_is_parent`` marks parent rows.

    With ``with_labels`` site rows keep their labels (a site row summarises
    exactly one site, so its maximum is its own value).
    """
    labels = [F.max(c).alias(c) for c in LABELS] if with_labels else []
    return site_parent_rollup(
        measures, "gispropnum", "omppropid",
        [F.grouping("omppropid").alias("_is_parent")]
        + [F.sum(c).cast("int").alias(c) for c in COUNT_MEASURES]
        + [F.sum(c).cast(SUM_HOURS).alias(c) for c in HOUR_MEASURES]
        + [F.max(c).alias(c) for c in DATE_MEASURES] + labels, keys=keys)


SCORECARD_COLUMNS = ["gispropnum", "omppropid", "nsites", "ncleaning_visits", "ncleaning_days",
                     "ncleaning_hours", "npacker_visits", "npacker_days", "last_entry",
                     "ninspections", "nrodents", "nburrows", "last_inspection", "npip_audits",
                     "npip_rodents", "last_audit", "ndays_baited", "nhours_baiting", "ndryice"]


def site_scorecard(sites: DataFrame, daily_tasks: DataFrame, inspections: DataFrame,
                   audits: DataFrame, audit_hazards: DataFrame, work_orders: DataFrame,
                   booked_hours: DataFrame, order_comments: DataFrame,
                   order_objects: DataFrame, start: date = DEFAULT_START,
                   end: date = DEFAULT_END, count_labour_once: bool = False,
                   zero_when_idle: bool = False) -> DataFrame:
    """Site rows and parent rows of every programme measure, no grand total.

    Parent rows (NULL omppropid) sum counts and hours over their sites -- day
    counts are summed, not deduplicated -- and take the latest of each date.
    """
    measures = _site_measures(sites, daily_tasks, inspections, audits, audit_hazards,
                              work_orders, booked_hours, order_comments, order_objects,
                              start, end, count_labour_once, zero_when_idle)
    return rollup_measures(measures).select(*SCORECARD_COLUMNS)


def _labelled_rows(rolled: DataFrame, sites: DataFrame) -> DataFrame:
    """Site rows with their own labels and, for parents with several sites and a
    site row of their own, parent rows labelled from that row; other parents go.

    A parent's own row names the parent as site and as parent. One join: only
    parent rows look for their own row.
    """
    own = site_register(sites).filter(F.col("omppropid") == F.col("gispropnum")).select(F.col("omppropid").alias("_own_id"),
                                      *[F.col(c).alias(f"_own_{c}") for c in LABELS])
    parent = F.col("_is_parent") == 1
    joined = rolled.join(own, parent & (rolled["gispropnum"] == own["_own_id"]), "left")
    kept = joined.filter(~parent | ((F.col("nsites") > 1) & F.col("_own_id").isNotNull()))
    return kept.select(
        *[c for c in rolled.columns if c not in LABELS],
        *[F.when(parent, F.col(f"_own_{c}")).otherwise(F.col(c)).alias(c) for c in LABELS])


def parent_subtotals(sites: DataFrame, daily_tasks: DataFrame, inspections: DataFrame,
                     audits: DataFrame, audit_hazards: DataFrame, work_orders: DataFrame,
                     booked_hours: DataFrame, order_comments: DataFrame,
                     order_objects: DataFrame, start: date = DEFAULT_START,
                     end: date = DEFAULT_END) -> DataFrame:
    """Labelled subtotal rows of parents with several sites and a row of their own.

    Columns: gispropnum, omppropid, borough, nrr_name, district, site_name,
    sla, ncleaning_visits, npacker_visits, ninspections, npip_rodents,
    ndays_baited, nhours_baiting, ndryice, last_entry.
    """
    measures = _site_measures(sites, daily_tasks, inspections, audits, audit_hazards,
                              work_orders, booked_hours, order_comments, order_objects,
                              start, end)
    rows = _labelled_rows(rollup_measures(measures, with_labels=True), sites).filter(F.col("_is_parent") == 1)
    return rows.select(
        "gispropnum", F.lit(None).cast("string").alias("omppropid"), *LABELS,
        "ncleaning_visits", "npacker_visits", "ninspections", "npip_rodents", "ndays_baited",
        "nhours_baiting", "ndryice", "last_entry")


REPORT_COLUMNS = [
    ("borough", "borough"), ("nrr_name", "nrr_name"), ("district", "district"),
    ("gispropnum", "gispropnum"), ("omppropid", "omppropid"), ("site_name", "site_name"),
    ("sla", "sla"), ("ncleaning_visits", "ncleaning_visits"),
    ("ncleaning_days", "ncleaning_days_visits"), ("ncleaning_hours", "ncleaning_hours"),
    ("npacker_visits", "npacker_visits"), ("npacker_days", "npacker_days_visits"),
    ("last_entry", "last_dailytaskentry"), ("ninspections", "nsupervisor_inspections"),
    ("nrodents", "nsupervisor_inspections_rodents"),
    ("nburrows", "nsupervisor_inspections_burrows"),
    ("last_inspection", "last_supervisorinspection"), ("npip_audits", "npip_inspections"),
    ("npip_rodents", "npip_rodents"), ("last_audit", "last_pipinspection"),
    ("ndays_baited", "ndays_baited"), ("nhours_baiting", "nhours_baiting"),
    ("ndryice", "ndryice_application"),
]


def pest_control_report(sites: DataFrame, daily_tasks: DataFrame, inspections: DataFrame,
                        audits: DataFrame, audit_hazards: DataFrame, work_orders: DataFrame,
                        booked_hours: DataFrame, order_comments: DataFrame,
                        order_objects: DataFrame, start: date = DEFAULT_START,
                        end: date = DEFAULT_END, count_labour_once: bool = False,
                        zero_when_idle: bool = False, ordered: bool = True) -> DataFrame:
    """The pest-control scorecard: a row per site plus labelled parent subtotals.

    Sorted by parent, with each subtotal (NULL omppropid) before its sites.
    Hours are ``decimal(10,2)``; counts are zero-filled, dates stay NULL.
    """
    measures = _site_measures(sites, daily_tasks, inspections, audits, audit_hazards,
                              work_orders, booked_hours, order_comments, order_objects,
                              start, end, count_labour_once, zero_when_idle)
    rows = _labelled_rows(rollup_measures(measures, with_labels=True), sites)
    out = rows.select(*[
        (F.col(src).cast(REPORT_HOURS) if src in HOUR_MEASURES else F.col(src)).alias(dst)
        for src, dst in REPORT_COLUMNS])
    if not ordered:
        return out
    return out.orderBy(F.col("gispropnum").asc_nulls_first(), F.col("omppropid").asc_nulls_first())
