"""What the task log holds, beyond the reports' own figures.

* ``work_report_coverage`` -- which reports count which work, and why not.
* ``weekly_entry_nowcast`` -- recent weeks' entries with the late ones still to come.
* ``frequent_note_phrases`` -- what crews keep writing in their notes.
* ``route_entry_sessions`` -- the sittings in which a route's entries were typed in.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldops.functions.dates import first_of_month, midnight
from fieldops.functions.text import WORK, code_key, equals_ignoring_case
from fieldops.operators.calendar import calendar_weeks
from fieldops.plans.quality import DEFAULT_CUTOFF

WORD = r"[\p{L}\p{M}\p{Nd}]+"
SHARE_OF_NOTES = 0.01
SESSION_GAP = timedelta(hours=2)


def _work(daily_tasks: DataFrame) -> DataFrame:
    return daily_tasks.filter(equals_ignoring_case(F.col("activity"), WORK))


def work_report_coverage(daily_tasks: DataFrame, calendar: DataFrame, properties: DataFrame,
                         sla_history: DataFrame, sites: DataFrame) -> DataFrame:
    """Per month, how much work each of the three reports counts when run for that month.

    The weekly SLA report counts work in a week in which the property has a reportable service level, the site
    review that of properties it considers eligible, and the pest report that of programme sites' objects.
    ``register`` tells whether the property register holds the id: ``registered``, ``case`` (only if case is ignored),
    ``unknown``, or ``none`` for work without an id. Repeated entries count in ``nrows`` and ``hours``, as in the reports.

    The log is reduced to one row per property, object and day before it meets any other table.

    Columns: month, register, in_weekly_sla, in_site_review, in_pest_report, nrows, ntasks, hours.
    """
    keys = ["omppropid", "gisobjid", "date_worked"]
    work = (_work(daily_tasks).groupBy(*keys, "task_id").agg(F.count("*").alias("nrows"), F.sum("nhours").alias("hours"))
            .groupBy(*keys).agg(F.sum("nrows").alias("nrows"), F.count("*").alias("ntasks"), F.sum("hours").alias("hours"))
            .withColumn("month", first_of_month(F.col("date_worked"))))

    week = ["month", "calndr_year", "calndr_week"]
    days = calendar.withColumn("month", first_of_month(F.col("ref_date")))
    weeks = days.groupBy(*week).agg(F.min("ref_date").alias("week_start"), F.collect_list("ref_date").alias("_days"))
    dated = work.join(F.broadcast(days.join(weeks, week).select("ref_date", "week_start", "_days")),      # a row per calendar day
                      F.col("date_worked") == F.col("ref_date"), "left")
    levels = sla_history.filter((F.col("sla_id") != "N") & F.col("borough").isNotNull()).select(
        F.col("unit_id").alias("omppropid"), "effective_start_adj", "effective_end_adj").distinct()
    inside = F.exists("_days", lambda d: d.between(F.col("effective_start_adj"), F.col("effective_end_adj")))
    reported = (dated.filter("week_start IS NOT NULL").groupBy("omppropid", "week_start").agg(F.first("_days").alias("_days"))
                .join(levels, "omppropid").filter(inside).select("omppropid", "week_start").distinct()
                .withColumn("in_weekly_sla", F.lit(True)))

    registered = properties.select("omppropid", "obj_withdraw", F.lit(True).alias("_registered"))
    same_letters = properties.select(F.lower("omppropid").alias("_lower")).distinct().withColumn("_case", F.lit(True))
    objects = sites.filter("gisobjid IS NOT NULL").select("gisobjid").distinct().withColumn("in_pest_report", F.lit(True))
    withdrawn = F.col("obj_withdraw")
    eligible = F.col("_registered") & F.col("ref_date").isNotNull() & (
        withdrawn.isNull() | withdrawn.between(F.col("month").cast("timestamp_ntz"), F.last_day("month").cast("timestamp_ntz")))
    known = (F.when(F.col("omppropid").isNull(), "none").when(F.col("_registered"), "registered")
             .when(F.col("_case"), "case").otherwise("unknown"))
    judged = (dated.join(reported, ["omppropid", "week_start"], "left").join(registered, "omppropid", "left")
              .join(same_letters, F.lower("omppropid") == F.col("_lower"), "left").join(objects, "gisobjid", "left"))
    yes = lambda c: F.coalesce(c, F.lit(False))
    return (judged.groupBy("month", known.alias("register"), yes(F.col("in_weekly_sla")).alias("in_weekly_sla"),
                           yes(eligible).alias("in_site_review"), yes(F.col("in_pest_report")).alias("in_pest_report"))
            .agg(F.sum("nrows").alias("nrows"), F.sum("ntasks").alias("ntasks"),
                 F.coalesce(F.sum("hours"), F.lit(0)).cast("decimal(20,2)").alias("hours")))


def weekly_entry_nowcast(daily_tasks: DataFrame, properties: DataFrame, calendar: DataFrame,
                         cutoff: datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Work entries of each district's weeks as of ``cutoff`` (a midnight), with an estimate of those still to come.

    Entries often arrive days or weeks late. How much the number known grows between k-1 and k days after
    the work is measured over all districts on the days old enough to tell (the chain-ladder method). A day's entries
    are then multiplied by the growth still ahead of it. ``final`` counts what arrived later as well, to judge the estimate.

    Columns: district, week_start, received, estimate, final.
    """
    cut = cutoff.date()
    entries = (_work(daily_tasks).filter(F.col("date_worked") < F.lit(cut)).groupBy("task_id")
               .agg(F.min(F.struct("date_worked", "omppropid", "entered_at")).alias("_entry")).select("_entry.*"))
    known = F.col("entered_at") < midnight(cut)
    delay = F.greatest(F.datediff(F.to_date("entered_at"), F.col("date_worked")), F.lit(0))
    per_day = (entries.groupBy("omppropid", "date_worked", F.when(known, delay).alias("delay")).agg(F.count("*").alias("n"))
               .withColumn("age", F.datediff(F.lit(cut), "date_worked")))

    # An entry of a day of this age, known after this delay, is among the earlier ones for each k from delay + 1 to age - 1.
    cells = per_day.filter("delay IS NOT NULL").groupBy("age", "delay").agg(F.sum("n").alias("n"))
    steps = (cells.select(F.explode(F.array(
        F.struct(F.col("delay").alias("k"), F.col("n").alias("new"), F.lit(0).cast("long").alias("more")),
        F.struct((F.col("delay") + 1).alias("k"), F.lit(0).cast("long").alias("new"), F.col("n").alias("more")),
        F.struct(F.col("age").alias("k"), F.lit(0).cast("long").alias("new"), (-F.col("n")).alias("more")))).alias("step"))
        .select("step.*").groupBy("k").agg(F.sum("new").alias("new"), F.sum("more").alias("more")))
    # At most one row per day of the log from here on, so these windows need no partitions.
    earlier = F.sum("more").over(Window.orderBy("k"))
    growth = steps.withColumn("earlier", earlier).select(
        "k", F.when((F.col("k") > 0) & (F.col("earlier") > 0), 1 + F.col("new") / F.col("earlier")).otherwise(1.0).alias("growth"))
    ahead = growth.select(F.col("k").alias("age"), F.product("growth").over(Window.orderBy(F.desc("k"))).alias("growth"))

    weeks = calendar_weeks(calendar).select(F.col("ref_date").alias("date_worked"), "week_start")
    received = F.when(F.col("delay").isNotNull(), F.col("n")).otherwise(0)
    return (per_day.join(F.broadcast(ahead), "age", "left").join(F.broadcast(weeks), "date_worked", "left")
            .groupBy("omppropid", "week_start")
            .agg(F.sum(received).alias("received"), F.sum(received * F.coalesce("growth", F.lit(1.0))).alias("estimate"),
                 F.sum("n").alias("final"))
            .join(properties.select("omppropid", "district"), "omppropid", "left").groupBy("district", "week_start")
            .agg(F.sum("received").alias("received"), F.sum("estimate").alias("estimate"), F.sum("final").alias("final")))


def _phrases(words: Column, n: int) -> Column:
    """Every ``n`` successive words, joined by single spaces."""
    starts = F.when(F.size(words) >= n, F.sequence(F.lit(1), F.size(words) - n + 1)).otherwise(F.array().cast("array<int>"))
    return F.transform(starts, lambda at: F.array_join(F.slice(words, at, n), " "))


def frequent_note_phrases(daily_tasks: DataFrame, properties: DataFrame, share: float = SHARE_OF_NOTES) -> DataFrame:
    """Phrases of two or three words in at least ``share`` of a district's task notes.

    A note counts once per phrase. Case, punctuation and spacing make no difference. The counts are exact: each
    task adds up its own part of the log before anything is shuffled, and common phrases are few.

    Columns: district, phrase, nnotes, total_notes.
    """
    notes = (_work(daily_tasks).filter("notes IS NOT NULL").groupBy("task_id")
             .agg(F.min(F.struct("omppropid", "notes")).alias("_note")).select("_note.*")
             .join(properties.select("omppropid", "district"), "omppropid", "left"))
    words = F.transform(F.regexp_extract_all("notes", F.lit(WORD), F.lit(0)), F.lower)
    split = notes.select("district", words.alias("words"))
    phrases = F.array_distinct(F.concat(_phrases(F.col("words"), 2), _phrases(F.col("words"), 3)))
    found = split.select("district", F.explode(phrases).alias("phrase")).groupBy("district", "phrase").agg(F.count("*").alias("nnotes"))
    totals = notes.groupBy(F.col("district").alias("_district")).agg(F.count("*").alias("total_notes"))
    return (found.join(F.broadcast(totals), F.col("district").eqNullSafe(F.col("_district")))      # a row per district
            .filter(F.col("nnotes") >= share * F.col("total_notes")).drop("_district"))


def route_entry_sessions(daily_tasks: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """The sittings in which each route's entries reached the system, with the work days they cover.

    A sitting ends when nothing arrives for longer than ``gap``. One that covers many days shows work written down from
    memory. All activities count, a re-sent entry once. Case and trailing spaces of the route make no
    difference; entries without a route are left out.

    A few routes hold most of the log, so sittings are first found within each route's days and then joined across
    midnight. That last step sees at most one row per route, day and ``gap``.

    Columns: route, first_entered_at, last_entered_at, nentries, first_day, last_day.
    """
    seconds = int(gap.total_seconds())
    entries = (daily_tasks.filter("route_name IS NOT NULL")
               .select("task_id", code_key(F.col("route_name")).alias("route"), "entered_at", "date_worked").distinct())
    within_days = (entries.groupBy("route", F.to_date("entered_at").alias("_day"), F.session_window("entered_at", f"{seconds} seconds"))
                   .agg(F.min("entered_at").alias("first_entered_at"), F.max("entered_at").alias("last_entered_at"),
                        F.count("*").alias("nentries"), F.min("date_worked").alias("first_day"), F.max("date_worked").alias("last_day")))
    in_order = Window.partitionBy("route").orderBy("first_entered_at")
    goes_on = F.col("first_entered_at") <= F.lag("last_entered_at").over(in_order) + F.make_dt_interval(secs=F.lit(seconds))
    return (within_days.withColumn("_new", F.when(goes_on, 0).otherwise(1))
            .withColumn("_sitting", F.sum("_new").over(in_order)).groupBy("route", "_sitting")
            .agg(F.min("first_entered_at").alias("first_entered_at"), F.max("last_entered_at").alias("last_entered_at"),
                 F.sum("nentries").alias("nentries"), F.min("first_day").alias("first_day"), F.max("last_day").alias("last_day"))
            .drop("_sitting"))
