"""The rodent programme over time: monthly scorecards, and what baiting achieves."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldops.functions.dates import first_of_month
from fieldops.functions.text import code_key
from fieldops.plans.pest import (
    BAITING_ACTIVITY, COUNT_MEASURES, DATE_MEASURES, HOUR_MEASURES, SCORECARD_COLUMNS, SUM_HOURS,
    baiting_of_orders, comment_totals, credited_baiting, hazard_totals, inspected_days, labour_totals,
    order_min_level_objects, rodent_work_orders, rollup_measures, work_totals)


def _inspected_and_baited(sites: DataFrame, inspections: DataFrame, work_orders: DataFrame, booked_hours: DataFrame,
                          order_objects: DataFrame, activity: int) -> DataFrame:
    """Each site's days with a completed inspection (``burrows``) or credited baiting (``hours``), else NULL."""
    inspected = (inspected_days(inspections.filter(F.col("inspection_date").isNotNull()))
                 .join(sites.select("omppropid"), "omppropid", "left_semi")
                 .select("omppropid", "day", "burrows"))
    orders = rodent_work_orders(work_orders).select(
        F.col("evt_code").alias("boo_event"), code_key(F.col("evt_code")).alias("event"))
    credited = order_min_level_objects(order_objects, sites).select("event", "omppropid").distinct()
    baited = (labour_totals(booked_hours, "boo_event", "day", activity=activity)
              .join(orders, "boo_event").join(credited, "event")
              .groupBy("omppropid", "day").agg(F.sum(F.coalesce("hours", F.lit(0))).alias("hours")))
    return (inspected.unionByName(baited, allowMissingColumns=True)
            .groupBy("omppropid", "day").agg(F.max("burrows").alias("burrows"), F.max("hours").alias("hours")))


def baiting_outcomes(sites: DataFrame, inspections: DataFrame, work_orders: DataFrame,
                     booked_hours: DataFrame, order_objects: DataFrame,
                     activity: int = BAITING_ACTIVITY) -> DataFrame:
    """Burrows at each site's successive inspection days, with the baiting in between.

    One row per site and pair of neighbouring days with a completed inspection.
    Baiting is labour of ``activity`` on rodent work orders credited to the site,
    from the first day on and before the second; each booking counts once. A
    site's window holds at most one row per calendar day.

    Columns: omppropid, inspected_on, next_inspected_on, burrows_before,
    burrows_after, days_baited, hours_baited.
    """
    days = _inspected_and_baited(sites, inspections, work_orders, booked_hours, order_objects, activity)
    so_far = Window.partitionBy("omppropid").orderBy("day")
    since = F.last(F.when(F.col("burrows").isNotNull(), F.col("day")), ignorenulls=True).over(so_far)
    spells = (days.withColumn("inspected_on", since).groupBy("omppropid", "inspected_on")
              .agg(F.max("burrows").alias("burrows_before"), F.count("hours").cast("int").alias("days_baited"),
                   F.coalesce(F.sum("hours"), F.lit(0)).cast(SUM_HOURS).alias("hours_baited"))
              .filter(F.col("inspected_on").isNotNull()))
    following = Window.partitionBy("omppropid").orderBy("inspected_on")
    return (spells.withColumns({"next_inspected_on": F.lead("inspected_on").over(following),
                                "burrows_after": F.lead("burrows_before").over(following)})
            .filter(F.col("next_inspected_on").isNotNull())
            .select("omppropid", "inspected_on", "next_inspected_on", "burrows_before", "burrows_after",
                    "days_baited", "hours_baited"))


def rodent_return_curve(sites: DataFrame, inspections: DataFrame, work_orders: DataFrame,
                        booked_hours: DataFrame, order_objects: DataFrame,
                        activity: int = BAITING_ACTIVITY) -> DataFrame:
    """How long baited sites stay free of burrows, per mitigation zone (a Kaplan-Meier estimate).

    A spell runs from a baiting day to the first later inspection that finds burrows, as long as the
    site is not baited again before it. If no inspection up to the next baiting day finds any, the
    last one ends the spell as censored: the site was free for at least that long. Baiting without
    a later inspection says nothing and is left out.

    One row per zone and length at which a spell ended in a return. ``at_risk`` counts the spells at
    least that long, ``burrow_free`` is the estimated share of sites still free after ``days``.

    Columns: nrr_name, days, at_risk, returned, burrow_free.
    """
    days = _inspected_and_baited(sites, inspections, work_orders, booked_hours, order_objects, activity)
    earlier = Window.partitionBy("omppropid").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    baited_on = F.last(F.when(F.col("hours").isNotNull(), F.col("day")), ignorenulls=True).over(earlier)
    back = F.min(F.when(F.col("burrows") > 0, F.col("day")))
    spells = (days.withColumn("baited_on", baited_on).filter("burrows IS NOT NULL AND baited_on IS NOT NULL")
              .groupBy("omppropid", "baited_on")
              .agg(F.datediff(F.coalesce(back, F.max("day")), F.col("baited_on")).alias("days"), back.isNotNull().alias("back")))
    lengths = (spells.join(sites.select("omppropid", "nrr_name"), "omppropid").groupBy("nrr_name", "days")
               .agg(F.count("*").alias("spells"), F.count_if("back").alias("returned")))
    as_long = Window.partitionBy("nrr_name").orderBy(F.desc("days"))
    up_to = Window.partitionBy("nrr_name").orderBy("days")
    return (lengths.withColumn("at_risk", F.sum("spells").over(as_long)).filter("returned > 0")
            .withColumn("burrow_free", F.product(1 - F.col("returned") / F.col("at_risk")).over(up_to))
            .select("nrr_name", "days", "at_risk", "returned", "burrow_free"))


def _before_last_day_ends(stamp: Column) -> Column:
    """False for times after midnight on the last day of a month, which the scorecard leaves out."""
    day = F.to_date(stamp)
    return (day < F.last_day(day)) | (stamp == day.cast("timestamp_ntz"))


def monthly_site_scorecard(sites: DataFrame, daily_tasks: DataFrame, inspections: DataFrame,
                           audits: DataFrame, audit_hazards: DataFrame, work_orders: DataFrame,
                           booked_hours: DataFrame, order_comments: DataFrame,
                           order_objects: DataFrame) -> DataFrame:
    """The scorecard of every site and parent for each calendar month of the facts.

    Counts and hours are those of ``site_scorecard`` for the month, its published
    rules included. The latest entry, inspection and audit are the last ones up to
    the month's end, so a month's row never changes with later facts. Idle months
    have rows too.

    Every fact is reduced to one row per property and month; these are brought
    together by one grouping.

    Columns: month, then those of ``site_scorecard``.
    """
    month_of = lambda column: first_of_month(F.to_date(column)).alias("month")
    dates = [daily_tasks.select(F.col("date_worked").alias("day")),
             *(df.select(F.to_date(c).alias("day")) for df, c in [
                 (inspections, "inspection_date"), (audits, "audit_date"), (audit_hazards, "audit_date"),
                 (booked_hours, "boo_date")])]
    first, last = reduce(DataFrame.unionAll, dates).agg(
        F.min(first_of_month(F.col("day"))), F.max(first_of_month(F.col("day")))).first()
    months = F.sequence(F.lit(first).cast("date"), F.lit(last).cast("date"), F.expr("INTERVAL 1 MONTH"))
    grid = sites.select("omppropid", "gispropnum", F.lit(True).alias("is_site"),
                        F.explode(months).alias("month"))

    work = (work_totals(daily_tasks, "gisobjid", month_of("date_worked"), objects=sites)
            .withColumnRenamed("last_day", "last_entry")
            .join(sites.select("gisobjid", "omppropid"), "gisobjid"))
    inspected = inspected_days(inspections).groupBy("omppropid", month_of("day")).agg(
        F.count(F.lit(1)).alias("ninspections"), F.sum("rodents").alias("nrodents"),
        F.sum("burrows").alias("nburrows"), F.max("day").alias("last_inspection"))
    hazards = hazard_totals(audit_hazards.withColumn("month", month_of("audit_date")), "month")
    audited = audits.groupBy(F.col("prop_id").alias("omppropid"), month_of("audit_date")).agg(
        F.max(F.to_date("audit_date")).alias("last_audit"))
    labour = (labour_totals(booked_hours.filter(_before_last_day_ends(F.col("boo_date"))),
                            F.col("boo_event").alias("evt_code"), month_of("day"))
              .join(rodent_work_orders(work_orders).select("evt_code"), "evt_code"))
    comments = comment_totals(order_comments.filter(_before_last_day_ends(F.col("add_created"))),
                              F.col("add_code").alias("evt_code"), month_of("add_created"))
    baited = credited_baiting(baiting_of_orders(labour, comments, "evt_code", "month"),
                              order_objects, sites, "month")

    facts = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True),
                   [grid, work, inspected, hazards, audited, baited])
    by_month = (facts.groupBy("omppropid", "month")
                .agg(F.max("gispropnum").alias("gispropnum"), F.max("is_site").alias("is_site"),
                     F.max("ntasks").alias("ntasks"),
                     *(F.max(c).alias(c) for c in COUNT_MEASURES + HOUR_MEASURES + DATE_MEASURES))
                .filter("is_site"))
    so_far = Window.partitionBy("omppropid").orderBy("month")
    zero = F.lit(0)
    measures = by_month.select(
        "month", "gispropnum", "omppropid",
        F.when(F.col("ntasks").isNull(), 1).otherwise(F.coalesce("ncleaning_visits", zero)).alias("ncleaning_visits"),
        *(F.coalesce(c, zero).alias(c) for c in COUNT_MEASURES + HOUR_MEASURES if c != "ncleaning_visits"),
        *(F.max(c).over(so_far).alias(c) for c in DATE_MEASURES))
    return rollup_measures(measures, "month").select("month", *SCORECARD_COLUMNS)
