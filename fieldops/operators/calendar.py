"""Calendar slices for a report period.

Weeks and fiscal weeks come from the calendar table, never from date
arithmetic: the organisation's weeks start on Sunday, split at New Year, and
its fiscal labels repeat every year. The calendar holds one row per day, so a
period's slice of it is small enough to broadcast.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldops.functions.dates import check_period, date_in


def period_days(calendar: DataFrame, start: date, end: date) -> DataFrame:
    """Calendar rows with ``ref_date`` in ``start..end``."""
    check_period(start, end)
    return calendar.filter(date_in(F.col("ref_date"), start, end))


def calendar_weeks(calendar: DataFrame, start: date | None = None,
                   end: date | None = None) -> DataFrame:
    """Label each selected day with its week's first selected day and size.

    A week is the selected days sharing ``(calndr_year, calndr_week)``, so a
    week cut by the period start or by New Year begins on its first selected
    day rather than on a Sunday. Without a period the whole calendar is used.

    Columns: ref_date, calndr_year, calndr_week, fiscal_week, week_start,
    week_days.
    """
    days = calendar if start is None else period_days(calendar, start, end)
    week = Window.partitionBy("calndr_year", "calndr_week")
    return days.select(
        "ref_date", "calndr_year", "calndr_week", "fiscal_week",
        F.min("ref_date").over(week).alias("week_start"),
        F.count("ref_date").over(week).cast("int").alias("week_days"),
    )


def fiscal_week_days(calendar: DataFrame, start: date, end: date,
                     by_year: bool = False) -> DataFrame:
    """Selected days with the number of selected days sharing their fiscal week.

    By default a week is its label alone, so over a period longer than a
    year the same label gathers days of several years; with ``by_year`` a
    week is (fiscal_year, fiscal_week) and the output carries fiscal_year.

    Columns: ref_date, fiscal_week, [fiscal_year,] ndays.
    """
    days = period_days(calendar, start, end)
    keys = ["fiscal_year", "fiscal_week"] if by_year else ["fiscal_week"]
    week = Window.partitionBy(*keys)
    return days.select(
        "ref_date", "fiscal_week", *(["fiscal_year"] if by_year else []),
        F.count("ref_date").over(week).cast("int").alias("ndays"),
    )
