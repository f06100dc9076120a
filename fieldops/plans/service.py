"""Service-level reports: weekly SLA progress and the site review.

Both reports measure crew visits to properties against the service level in
force. A *visit* is a daily task with activity ``work`` (any case, trailing
spaces ignored); a *visit day* is a property-day with at least one visit.

``weekly_sla_report`` -- per property and calendar week of a period, the
visit days against the borough's SLA minimum, as a percentage capped at 100.

``site_review_report`` -- per property and SLA, the average weekly visits,
visit days, hours and crew hours over a period, with idle weeks as zero.

The rules below reproduce how the organisation has always computed these
figures, including a few surprising ones, because published numbers must
stay comparable: a midweek SLA change credits the whole week to both
versions; a version with no end date matches no day; weeks are keyed on the
fiscal label alone; a property withdrawn after the period is left out.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fieldops.config import DEFAULT_BOROUGH, DEFAULT_END, DEFAULT_START
from fieldops.functions.dates import (
    check_period, date_in, date_lit, day_of_timestamp_in, interval_touches, midnight,
    timestamp_between_midnights)
from fieldops.functions.text import WORK, equals_ignoring_case
from fieldops.operators.calendar import (
    calendar_weeks, fiscal_week_days, period_days)
from fieldops.operators.intervals import (
    effective_dated_join, expand_to_groups, interval_groups_or_none, intervals_without_days,
    pair_intervals_with_days)

SUM_HOURS = T.DecimalType(20, 2)
# Exact intermediate for averages: enough scale that rounding to two places
# afterwards is a single, correct half-up rounding.
AVG_INPUT = T.DecimalType(28, 6)
REPORT_DECIMAL = T.DecimalType(10, 2)

SLA_COLUMNS = ["unit_id", "borough", "district", "sla_id", "sla_min_days", "sla_max_days",
               "effective_start_adj", "effective_end_adj"]


# --- tasks --------------------------------------------------------------------------------

def work_tasks_in_period(daily_tasks: DataFrame, start: date = DEFAULT_START,
                         end: date = DEFAULT_END) -> DataFrame:
    """Work-activity task rows dated within the period, repeats kept, unchanged."""
    check_period(start, end)
    return daily_tasks.filter(date_in(F.col("date_worked"), start, end)
                              & equals_ignoring_case(F.col("activity"), WORK))


def worked_span(daily_tasks: DataFrame) -> tuple[date, date]:
    """First and last date of the task log; today if it is empty."""
    first, last = daily_tasks.agg(F.min("date_worked"), F.max("date_worked")).first()
    return first or date.today(), last or date.today()


def unit_visit_days(daily_tasks: DataFrame, start: date = DEFAULT_START,
                    end: date = DEFAULT_END) -> DataFrame:
    """Distinct property-days with work; a NULL property is its own value.

    Columns: omppropid, date_worked, visit (always 1).
    """
    return (work_tasks_in_period(daily_tasks, start, end)
            .select("omppropid", "date_worked").distinct()
            .withColumn("visit", F.lit(1)))


def weekly_visit_days(calendar: DataFrame, daily_tasks: DataFrame, start: date = DEFAULT_START,
                      end: date = DEFAULT_END) -> DataFrame:
    """Distinct work days per property and calendar week of the period.

    Columns: omppropid, week_start, visits.
    """
    weeks = F.broadcast(
        calendar_weeks(calendar, start, end).select("ref_date", "week_start"))
    days = unit_visit_days(daily_tasks, start, end).select("omppropid", "date_worked")
    return (days.join(weeks, days["date_worked"] == weeks["ref_date"], "left")
            .groupBy("omppropid", "week_start")
            .agg(F.count(F.lit(1)).cast("int").alias("visits")))


def daily_service(daily_tasks: DataFrame, start: date = DEFAULT_START,
                  end: date = DEFAULT_END) -> DataFrame:
    """Per property and day: visits, a visit-day flag, hours and crew hours.

    Tasks without a property are left out; repeated rows count each time.
    Sums skip NULLs and are NULL when every term is.

    Columns: omppropid, date_worked, nvisits, visited, hours, crew_hours.
    """
    tasks = work_tasks_in_period(daily_tasks, start, end).filter(F.col("omppropid").isNotNull())
    return (tasks.groupBy("omppropid", "date_worked")
            .agg(F.count(F.lit(1)).cast("int").alias("nvisits"),
                 F.sum("nhours").cast(SUM_HOURS).alias("hours"),
                 F.sum(F.col("nhours") * F.col("ncrew")).cast(SUM_HOURS).alias("crew_hours"))
            .select("omppropid", "date_worked", "nvisits", F.lit(1).alias("visited"),
                    "hours", "crew_hours"))


# --- SLA versions -------------------------------------------------------------------------

def borough_versions(sla_history: DataFrame, start: date, end: date,
                     borough: str | None = DEFAULT_BOROUGH) -> DataFrame:
    """SLA versions of one borough (or of every non-NULL borough) touching the period."""
    check_period(start, end)
    in_borough = (F.col("borough") == F.lit(borough)) if borough is not None \
        else F.col("borough").isNotNull()
    return sla_history.filter(in_borough & interval_touches(
        F.col("effective_start_adj"), F.col("effective_end_adj"), start, end))


def _period_versions(sla_history: DataFrame, start: date, end: date) -> DataFrame:
    """Versions that can be valid on a day of the period, for effective-dated joins.

    A version touching no day of the period can never satisfy the join's
    range test, so dropping it first changes no result; the filter reaches
    the scan and keeps decades of history out of the join.
    """
    return (sla_history.filter(interval_touches(F.col("effective_start_adj"),
                                                F.col("effective_end_adj"), start, end))
            .select("unit_id", "sla_id", "sla_min_days", "effective_start_adj",
                    "effective_end_adj"))


def reportable_sla_versions(sla_history: DataFrame, start: date = DEFAULT_START,
                            end: date = DEFAULT_END,
                            borough: str | None = DEFAULT_BOROUGH) -> DataFrame:
    """Versions of a borough touching the period with a reportable level.

    Level ``N`` (none) and a NULL level are not reportable. Rows unchanged.
    """
    return (borough_versions(sla_history, start, end, borough)
            .filter(F.col("unit_id").isNotNull()
                    & (F.col("sla_id") != F.lit("N")))
            .select(*SLA_COLUMNS))


def property_descriptions(sla_history: DataFrame, properties: DataFrame) -> DataFrame:
    """Each SLA version with its property's description (NULL if unknown).

    Columns: unit_id, sla_id, effective_start_adj, description.
    """
    desc = properties.select(F.col("omppropid").alias("_prop"), "description")
    return (sla_history.join(desc, sla_history["unit_id"] == desc["_prop"], "left")
            .select("unit_id", "sla_id", "effective_start_adj", "description"))


def calendar_sla_full_join(calendar: DataFrame, sla_history: DataFrame,
                           start: date = DEFAULT_START, end: date = DEFAULT_END,
                           borough: str | None = DEFAULT_BOROUGH) -> DataFrame:
    """Full pairing of the period's days with a borough's versions by date range.

    Each (day, version) with ``start <= day <= end``, plus every day without
    a version and every version without a day, with the other side NULL.

    Columns: ref_date, unit_id, sla_id, sla_min_days, effective_start_adj,
    effective_end_adj.
    """
    days = F.broadcast(period_days(calendar, start, end).select("ref_date"))
    versions = borough_versions(sla_history, start, end, borough).select(*SLA_COLUMNS)
    pairs = pair_intervals_with_days(versions, days, "effective_start_adj",
                                     "effective_end_adj", start, end)
    cols = ["ref_date", "unit_id", "sla_id", "sla_min_days", "effective_start_adj",
            "effective_end_adj"]
    lonely_versions = intervals_without_days(versions, pairs, SLA_COLUMNS).select(
        F.lit(None).cast("date").alias("ref_date"), *cols[1:])
    lonely_days = days.join(pairs.select("ref_date").distinct(), "ref_date", "left_anti").select(
        "ref_date", F.lit(None).cast("string").alias("unit_id"),
        F.lit(None).cast("string").alias("sla_id"), F.lit(None).cast("int").alias("sla_min_days"),
        F.lit(None).cast("date").alias("effective_start_adj"),
        F.lit(None).cast("date").alias("effective_end_adj"))
    return pairs.select(*cols).unionByName(lonely_versions).unionByName(lonely_days)


# --- weekly SLA report --------------------------------------------------------------------

def unit_week_targets(calendar: DataFrame, sla_history: DataFrame, properties: DataFrame,
                      start: date = DEFAULT_START, end: date = DEFAULT_END,
                      borough: str | None = DEFAULT_BOROUGH, beside: DataFrame | None = None) -> DataFrame:
    """Distinct SLA terms in force per unit and calendar week of the period.

    A version pairs with every week holding a selected day inside its
    interval; a version pairing with no day yields one row with a NULL
    ``week_start``. No level is filtered out here.

    The versions of equal terms are gathered first and expand to their weeks
    last, so no row per unit and week is shuffled or sorted. ``beside``, with
    at most one row per ``unit_id``, is joined in between; its other columns
    come last.

    Columns: week_start, unit_id, unit_desc, borough, district, sla_id,
    sla_min_days, sla_max_days.
    """
    weeks = calendar_weeks(calendar, start, end).select("ref_date", "week_start")
    versions = borough_versions(sla_history, start, end, borough).select(*SLA_COLUMNS)
    terms = ["unit_id", "borough", "district", "sla_id", "sla_min_days", "sla_max_days"]
    lo, hi = F.col("effective_start_adj"), F.col("effective_end_adj")
    first, last = F.greatest(lo, date_lit(start)), F.least(hi, date_lit(end))
    in_force = (versions.filter(lo.isNotNull() & hi.isNotNull() & (first <= last)).groupBy(*terms)
                .agg(F.collect_set(F.struct(first.alias("first"), last.alias("last"))).alias("_spans")))
    # Only a version that does not begin on a selected day can be without any. Identical
    # versions behave identically, so a version is identified by its columns.
    days = F.broadcast(period_days(calendar, start, end).select("ref_date"))
    unsure = versions.join(days, (F.col("ref_date") == first) & F.col("ref_date").between(lo, hi), "left_anti")
    lonely = (interval_groups_or_none(unsure, weeks, "effective_start_adj", "effective_end_adj",
                                      start, end, "week_start")
              .groupBy(*SLA_COLUMNS).agg(F.max(F.col("week_start").isNotNull()).alias("_any_week"))
              .filter(~F.col("_any_week")).select(*terms).distinct())
    desc = properties.select(F.col("omppropid").alias("_prop"),
                             F.col("description").alias("unit_desc"))
    rows = in_force.unionByName(lonely, allowMissingColumns=True)
    rows = rows.join(desc, rows["unit_id"] == desc["_prop"], "left")
    more = []
    if beside is not None:
        more = [c for c in beside.columns if c != "unit_id"]
        rows = rows.join(beside, "unit_id", "left")
    return (expand_to_groups(rows, weeks, "_spans", start, "week_start")
            .select("week_start", "unit_id", "unit_desc", *terms[1:], *more))


def _progress(visits: F.Column, target: F.Column) -> F.Column:
    """Percentage of the weekly minimum reached, capped at 100.

    A missing or zero target has no percentage.
    """
    return (F.when(target.isNull() | (target == 0), F.lit(None).cast("double"))
            .when(visits > target, F.lit(100.0))
            .otherwise(visits * F.lit(100) / target))


def sla_progress(calendar: DataFrame, sla_history: DataFrame, daily_tasks: DataFrame,
                 properties: DataFrame, start: date = DEFAULT_START, end: date = DEFAULT_END,
                 borough: str | None = DEFAULT_BOROUGH, with_desc: bool = False) -> DataFrame:
    """Each unit-week target with its visit days and percentage reached.

    Every target row gives one row, duplicates kept; a week without visits,
    or a version without a week, has 0 visits.

    Columns: week_start, unit_id, borough, district, sla_id, sla_min_days,
    sla_max_days, visits, progress.
    """
    visits = (weekly_visit_days(calendar, daily_tasks, start, end)
              .filter(F.col("omppropid").isNotNull() & F.col("week_start").isNotNull())
              .groupBy(F.col("omppropid").alias("unit_id"))
              .agg(F.map_from_entries(F.collect_list(F.struct("week_start", "visits"))).alias("_visits")))
    targets = unit_week_targets(calendar, sla_history, properties, start, end, borough, visits)
    n = F.coalesce(F.col("_visits")[F.col("week_start")], F.lit(0))
    cols = ["week_start", "unit_id"] + (["unit_desc"] if with_desc else []) + [
        "borough", "district", "sla_id", "sla_min_days", "sla_max_days"]
    return (targets.withColumn("visits", n)
            .select(*cols, "visits", _progress(F.col("visits"), F.col("sla_min_days")).alias("progress")))


def weekly_sla_report(calendar: DataFrame, sla_history: DataFrame, daily_tasks: DataFrame,
                      properties: DataFrame, start: date = DEFAULT_START,
                      end: date = DEFAULT_END, borough: str | None = DEFAULT_BOROUGH,
                      ordered: bool = True) -> DataFrame:
    """Weekly SLA progress per property for one borough (or all with ``None``).

    Rows for level ``N`` or no level are dropped; repeated rows stay. Sorted
    by district, sla, week_start and property_number, NULLs first.

    Columns: week_start, Boro_Code, district, sla, property_number,
    property_name, visits, SLAProgress.
    """
    reportable = sla_history.filter(F.col("unit_id").isNotNull() & (F.col("sla_id") != F.lit("N")))
    rows = (sla_progress(calendar, reportable, daily_tasks, properties, start, end, borough,
                         with_desc=True)
            .select("week_start", F.col("borough").alias("Boro_Code"), "district",
                    F.col("sla_id").alias("sla"), F.col("unit_id").alias("property_number"),
                    F.col("unit_desc").alias("property_name"), "visits",
                    F.col("progress").alias("SLAProgress")))
    if not ordered:
        return rows
    return rows.orderBy(F.col("district").asc_nulls_first(), F.col("sla").asc_nulls_first(),
                        F.col("week_start").asc_nulls_first(),
                        F.col("property_number").asc_nulls_first())


def district_weekly_sla_attainment(calendar: DataFrame, sla_history: DataFrame,
                                   daily_tasks: DataFrame, properties: DataFrame,
                                   start: date = DEFAULT_START, end: date = DEFAULT_END,
                                   borough: str | None = DEFAULT_BOROUGH) -> DataFrame:
    """Per district and week: how many properties reached their SLA target.

    Built on the weekly SLA report's rows that have a week: ``nproperties``
    counts distinct properties, ``nrows`` the report rows, ``nmet`` the rows
    at 100 percent, and ``avg_progress`` averages the rows' percentages
    (rows without one are skipped). Rows are reduced per property first, so
    the district totals come from a two-level aggregation.

    Columns: Boro_Code, district, week_start, nproperties, nrows, nmet,
    avg_progress.
    """
    rows = weekly_sla_report(calendar, sla_history, daily_tasks, properties, start, end,
                             borough, ordered=False).filter(F.col("week_start").isNotNull())
    keys = ["Boro_Code", "district", "week_start"]
    per_property = rows.groupBy(*keys, "property_number").agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(F.col("SLAProgress") == 100, F.lit(1))).alias("met"),
        F.sum("SLAProgress").alias("progress"),
        F.count("SLAProgress").alias("scored"))
    return per_property.groupBy(*keys).agg(
        F.count(F.lit(1)).cast("int").alias("nproperties"),
        F.sum("n").cast("int").alias("nrows"),
        F.sum("met").cast("int").alias("nmet"),
        (F.sum("progress") / F.sum("scored")).alias("avg_progress"))


def sla_shortfall_streaks(calendar: DataFrame, sla_history: DataFrame, daily_tasks: DataFrame,
                          properties: DataFrame, start: date = DEFAULT_START,
                          end: date = DEFAULT_END,
                          borough: str | None = DEFAULT_BOROUGH) -> DataFrame:
    """Runs of consecutive weeks in which a property stayed below its SLA target.

    Built on the weekly SLA report's rows that have a week. A week of a
    property and level is short when any of its rows is below 100 percent
    (a NULL percentage is not). A short week continues the streak of the
    short week that ended the day before; a week at target, or a week
    without a report row, ends it. The two parts of a week split at New Year
    are two weeks of one streak. Each property-level's weeks are bounded by
    the period, so the window over them never gathers more than that.

    Columns: Boro_Code, district, property_number, property_name, sla,
    streak_start (first day of its first week), streak_end (last day of its
    last week), weeks, min_progress.
    """
    week_ends = F.broadcast(
        calendar_weeks(calendar, start, end).groupBy("week_start")
        .agg(F.max("ref_date").alias("week_end")))
    keys = ["Boro_Code", "district", "property_number", "property_name", "sla"]
    rows = weekly_sla_report(calendar, sla_history, daily_tasks, properties, start, end,
                             borough, ordered=False).filter(F.col("week_start").isNotNull())
    short = (rows.groupBy(*keys, "week_start")
             .agg(F.max(F.coalesce(F.col("SLAProgress") < 100, F.lit(False))).alias("_short"),
                  F.min("SLAProgress").alias("_worst"))
             .filter(F.col("_short"))
             .join(week_ends, "week_start"))
    order = Window.partitionBy(*keys).orderBy("week_start")
    follows = F.lag("week_end").over(order) == F.date_sub(F.col("week_start"), 1)
    marked = short.withColumn("_head", F.when(follows, F.lit(0)).otherwise(F.lit(1)))
    streaks = marked.withColumn(
        "_streak", F.sum("_head").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return (streaks.groupBy(*keys, "_streak")
            .agg(F.min("week_start").alias("streak_start"),
                 F.max("week_end").alias("streak_end"),
                 F.count(F.lit(1)).cast("int").alias("weeks"),
                 F.min("_worst").alias("min_progress"))
            .drop("_streak"))


# --- site review --------------------------------------------------------------------------

def eligible_properties(properties: DataFrame, start: date = DEFAULT_START,
                        end: date = DEFAULT_END) -> DataFrame:
    """Properties never withdrawn, or withdrawn between start and end midnight.

    A property withdrawn after the period is left out although it was active
    throughout, and so is one withdrawn on the last day after midnight.
    """
    check_period(start, end)
    w = F.col("obj_withdraw")
    return properties.filter(w.isNull() | timestamp_between_midnights(w, start, end))


def _review_properties(properties: DataFrame, start: date, end: date,
                       include_withdrawn_later: bool) -> DataFrame:
    """Properties kept by the review: by the date of withdrawal.

    By default a withdrawal date inside the period keeps the property; with
    ``include_withdrawn_later`` any withdrawal on or after the start does.
    """
    check_period(start, end)
    w = F.col("obj_withdraw")
    kept = (w >= midnight(start)) if include_withdrawn_later \
        else day_of_timestamp_in(w, start, end)
    return properties.filter(w.isNull() | kept)


def property_day_spine(properties: DataFrame, calendar: DataFrame, start: date = DEFAULT_START,
                       end: date = DEFAULT_END, include_withdrawn_later: bool = False,
                       with_desc: bool = False, year_unique_weeks: bool = False) -> DataFrame:
    """Every reviewed property paired with every calendar day of the period.

    ``ndays`` counts the period's days sharing the day's fiscal-week label;
    ``borough`` is the first character of the district. The days are a
    bounded broadcast table and each property expands to them with a
    generator and a hash join, so the cost is the size of the grid itself.

    Columns: omppropid, district, borough, ref_date, fiscal_week, ndays
    (with ``year_unique_weeks``, fiscal_year before ndays, and weeks are
    counted per fiscal year).
    """
    props = _review_properties(properties, start, end, include_withdrawn_later)
    extra = ["description"] if with_desc else []
    days = F.broadcast(fiscal_week_days(calendar, start, end, year_unique_weeks))
    week_year = ["fiscal_year"] if year_unique_weeks else []
    grid = props.select(
        "omppropid", "district", F.substring("district", 1, 1).alias("borough"), *extra,
        F.explode(F.sequence(F.lit(start), F.lit(end))).alias("_day"))
    return (grid.join(days, grid["_day"] == days["ref_date"], "inner")
            .select("omppropid", "district", "borough", *extra, "ref_date", "fiscal_week",
                    *week_year, "ndays"))


def fiscal_week_totals(calendar: DataFrame, properties: DataFrame, daily_tasks: DataFrame,
                       start: date = DEFAULT_START, end: date = DEFAULT_END) -> DataFrame:
    """Each property-day of the period with its fiscal week's service totals.

    Totals are aggregated per property and fiscal label first and then
    joined to the grid, so no window runs over the grid.

    Columns: omppropid, ref_date, fiscal_week, week_visits, week_visit_days,
    week_hours, week_crew_hours.
    """
    spine = property_day_spine(properties, calendar, start, end)
    days = F.broadcast(period_days(calendar, start, end).select("ref_date", "fiscal_week"))
    service = daily_service(daily_tasks, start, end)
    weekly = (service.join(days, service["date_worked"] == days["ref_date"], "inner")
              .groupBy(F.col("omppropid").alias("_w_prop"), F.col("fiscal_week").alias("_w_week"))
              .agg(F.sum("nvisits").alias("_v"), F.sum("visited").alias("_d"),
                   F.sum("hours").alias("_h"), F.sum("crew_hours").alias("_c")))
    joined = spine.join(weekly, (spine["omppropid"] == weekly["_w_prop"])
                        & (spine["fiscal_week"] == weekly["_w_week"]), "left")
    zero = F.lit(0)
    return joined.select(
        "omppropid", "ref_date", "fiscal_week",
        F.coalesce("_v", zero).cast("bigint").alias("week_visits"),
        F.coalesce("_d", zero).cast("bigint").alias("week_visit_days"),
        F.coalesce("_h", zero).cast(SUM_HOURS).alias("week_hours"),
        F.coalesce("_c", zero).cast(SUM_HOURS).alias("week_crew_hours"))


def _target(ndays: F.Column, min_days: F.Column) -> F.Column:
    """Weekly visit target, prorated when the selected week is shorter."""
    return (F.when(ndays < min_days, ndays / F.lit(7.0))
            .otherwise(min_days / F.lit(7.0)))


def prorated_target(calendar: DataFrame, properties: DataFrame, sla_history: DataFrame,
                    start: date = DEFAULT_START, end: date = DEFAULT_END) -> DataFrame:
    """Weekly target per property, fiscal week and every version covering a day.

    Columns: omppropid, fiscal_week, sla_id, sla_min_days, ndays, target.
    """
    spine = property_day_spine(properties, calendar, start, end)
    versions = _period_versions(sla_history, start, end)
    joined = effective_dated_join(spine, versions, "omppropid", "unit_id", "ref_date",
                                  "effective_start_adj", "effective_end_adj", "inner")
    return (joined.select("omppropid", "fiscal_week", "sla_id", "sla_min_days", "ndays")
            .distinct()
            .withColumn("target", _target(F.col("ndays"), F.col("sla_min_days"))))


def _levels_of_week(versions: F.Column, days: F.Column, ndays: F.Column) -> F.Column:
    """The distinct (sla_id, target) in force on a day of ``days``, with a NULL one if no version covers some day."""
    covers = lambda v, day: F.coalesce(day.between(v["effective_start_adj"], v["effective_end_adj"]), F.lit(False))
    level = lambda sla_id, min_days: F.struct(sla_id.alias("sla_id"), _target(ndays, min_days).alias("target"))
    in_force = F.transform(F.filter(versions, lambda v: F.exists(days, lambda day: covers(v, day))),
                           lambda v: level(v["sla_id"], v["sla_min_days"]))
    uncovered = F.exists(days, lambda day: ~F.exists(versions, lambda v: covers(v, day)))
    none = level(F.lit(None).cast("string"), F.lit(None).cast("int"))
    return F.array_distinct(F.when(uncovered, F.concat(in_force, F.array(none))).otherwise(in_force))


def _compliance(calendar, properties, daily_tasks, sla_history, start, end,
                include_withdrawn_later, with_desc=False, year_unique_weeks=False):
    """Every reviewed property's weeks and levels with the week's totals.

    A property's versions and weekly totals are gathered beside it, both bounded by the period, and only then
    does it expand to its weeks. So what is shuffled grows with the tables, not with properties times days.
    """
    label = ["fiscal_week"] + (["fiscal_year"] if year_unique_weeks else [])
    days = fiscal_week_days(calendar, start, end, year_unique_weeks)
    weeks = days.groupBy(*label, "ndays").agg(F.min("ref_date").alias("_week"), F.collect_set("ref_date").alias("_days"))
    week_of = days.join(F.broadcast(weeks.select(*label, "_week")), label).select("ref_date", "_week")
    versions = _period_versions(sla_history, start, end)

    # A day covered by two versions counts twice in the week, as it always has.
    totals = ["nvisits", "visited", "hours", "crew_hours"]
    served = (effective_dated_join(daily_service(daily_tasks, start, end), versions, "omppropid", "unit_id", "date_worked",
                                   "effective_start_adj", "effective_end_adj", "left")
              .join(F.broadcast(week_of), F.col("date_worked") == F.col("ref_date"))
              .groupBy("omppropid", "_week").agg(*(F.sum(c).alias(c) for c in totals))
              .groupBy(F.col("omppropid").alias("_s_prop"))
              .agg(F.map_from_entries(F.collect_list(F.struct("_week", F.struct(
                  "nvisits", "visited", *(F.col(c).cast(SUM_HOURS).alias(c) for c in totals[2:]))))).alias("_served")))
    levels = versions.groupBy("unit_id").agg(F.collect_set(F.struct(
        "sla_id", "sla_min_days", "effective_start_adj", "effective_end_adj")).alias("_versions"))

    # Rows that repeat a property's id add to each other's totals.
    named = ["omppropid", *(["description"] if with_desc else []), "district"]
    props = (_review_properties(properties, start, end, include_withdrawn_later).groupBy(*named).agg(F.count("*").alias("_n"))
             .withColumn("_n", F.sum("_n").over(Window.partitionBy("omppropid")).cast("int"))
             .join(levels, F.col("omppropid") == F.col("unit_id"), "left")
             .join(served, F.col("omppropid") == F.col("_s_prop"), "left"))

    # Each week has one first day, so a property meets it in one seven-day bucket.
    bucket = F.floor(F.datediff("_week", F.lit(start)) / 7).cast("int")
    grid = (props.withColumn("_bucket", F.explode(F.sequence(F.lit(0), F.lit((end - start).days // 7))))
            .join(F.broadcast(weeks.withColumn("_bucket", bucket)), "_bucket")
            .withColumn("_total", F.col("_served")[F.col("_week")])
            .withColumn("_versions", F.coalesce("_versions", F.array().cast(levels.schema["_versions"].dataType))))
    total = lambda c, kind: F.coalesce(F.col("_total")[c] * F.col("_n"), F.lit(0)).cast(kind)
    return (grid.select(
        *named, "fiscal_week", "ndays", F.inline(_levels_of_week(F.col("_versions"), F.col("_days"), F.col("ndays"))),
        total("nvisits", "bigint").alias("visits"), total("visited", "bigint").alias("visit_days"),
        total("hours", SUM_HOURS).alias("hours"), total("crew_hours", SUM_HOURS).alias("crew_hours"))
        .withColumn("idle", F.when(F.col("visit_days") == 0, 1).otherwise(0)))


def weekly_compliance(calendar: DataFrame, properties: DataFrame, daily_tasks: DataFrame,
                      sla_history: DataFrame, start: date = DEFAULT_START,
                      end: date = DEFAULT_END, include_withdrawn_later: bool = False) -> DataFrame:
    """Zero-filled weekly totals, prorated target and idle flag per property,
    fiscal week and service level.

    Totals ignore the level: a week split between two versions counts in
    full under each, and a day covered by overlapping versions counts twice.

    Columns: omppropid, district, fiscal_week, ndays, sla_id, target, visits,
    visit_days, hours, crew_hours, idle.
    """
    return _compliance(calendar, properties, daily_tasks, sla_history, start, end,
                       include_withdrawn_later)


def unit_week_idle_flags(calendar: DataFrame, properties: DataFrame, daily_tasks: DataFrame,
                         start: date = DEFAULT_START, end: date = DEFAULT_END) -> DataFrame:
    """Per reviewed property and fiscal week: 1 when no day had a visit.

    Properties meet one day of each week only, and the weeks with work, so no
    property-day grid is shuffled.

    Columns: omppropid, fiscal_week, ndays, idle.
    """
    days = fiscal_week_days(calendar, start, end)
    weeks = days.groupBy("fiscal_week", "ndays").agg(F.min("ref_date").alias("day"))
    grid = (_review_properties(properties, start, end, False)
            .select("omppropid", F.explode(F.sequence(F.lit(start), F.lit(end))).alias("day"))
            .join(F.broadcast(weeks), "day"))
    served = (work_tasks_in_period(daily_tasks, start, end)
              .join(F.broadcast(days.select(F.col("ref_date").alias("date_worked"), "fiscal_week")), "date_worked")
              .select("omppropid", "fiscal_week", F.lit(0).alias("idle")).distinct())
    return (grid.join(served, ["omppropid", "fiscal_week"], "left")
            .select("omppropid", "fiscal_week", "ndays", F.coalesce("idle", F.lit(1)).alias("idle")))


def task_day_sla_versions(daily_tasks: DataFrame, sla_history: DataFrame,
                          start: date = DEFAULT_START, end: date = DEFAULT_END) -> DataFrame:
    """Every SLA version valid on each property-day of service.

    Columns: omppropid, date_worked, nvisits, sla_id, sla_min_days,
    effective_start_adj.
    """
    service = daily_service(daily_tasks, start, end)
    versions = _period_versions(sla_history, start, end)
    return (effective_dated_join(service, versions, "omppropid", "unit_id", "date_worked",
                                 "effective_start_adj", "effective_end_adj", "left")
            .select("omppropid", "date_worked", "nvisits", "sla_id", "sla_min_days",
                    "effective_start_adj"))


def site_review_report(calendar: DataFrame, properties: DataFrame, daily_tasks: DataFrame,
                       sla_history: DataFrame, start: date = DEFAULT_START,
                       end: date = DEFAULT_END, include_withdrawn_later: bool = False,
                       ordered: bool = True, year_unique_weeks: bool = False) -> DataFrame:
    """Average weekly service per property and service level over a period.

    Weeks without a visit weigh the same as busy ones. Averages are exact
    decimals rounded half up to two places; ``ndays`` sums the weeks'
    lengths. Sorted by omppropid. A week is its fiscal label alone, as the
    report has always counted it; ``year_unique_weeks`` keys weeks on
    (fiscal_year, fiscal_week) so periods over a year do not merge them.

    Columns: omppropid, description, sla_id, district, ndays, avgvisits,
    avgvisitsunq, avghours, avgcrewhours.
    """
    weeks = _compliance(calendar, properties, daily_tasks, sla_history, start, end,
                        include_withdrawn_later, with_desc=True,
                        year_unique_weeks=year_unique_weeks)

    def avg2(c: str) -> F.Column:
        return F.round(F.avg(F.col(c).cast(AVG_INPUT)), 2).cast(REPORT_DECIMAL)

    out = (weeks.groupBy("omppropid", "description", "sla_id", "district")
           .agg(F.sum("ndays").cast("int").alias("ndays"),
                avg2("visits").alias("avgvisits"), avg2("visit_days").alias("avgvisitsunq"),
                avg2("hours").alias("avghours"), avg2("crew_hours").alias("avgcrewhours")))
    return out.orderBy(F.col("omppropid").asc_nulls_first()) if ordered else out
