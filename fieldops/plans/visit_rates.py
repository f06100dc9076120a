"""When a property's weekly visits changed for good."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import date, timedelta

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldops.functions.dates import date_in, date_lit
from fieldops.functions.text import WORK, equals_ignoring_case

DEFAULT_PENALTY = 5.0
SAME_COST = 1e-9
CELLS_AT_ONCE = 4_000_000      # weeks of properties compared together, which bounds a task's memory


def whole_weeks(first: date | None, last: date | None) -> tuple[date, int]:
    """The first Sunday, and the number of Sunday-to-Saturday weeks, wholly within ``first..last``."""
    if first is None:
        return date.min, 0
    sunday = first + timedelta(days=(6 - first.weekday()) % 7)
    return sunday, max(0, ((last - sunday).days + 1) // 7)


def best_cuts(series: np.ndarray, penalty: float) -> np.ndarray:
    """For each row and week, where the segment that starts there ends if the weeks from there on are cut best.

    The best cut has the least sum of squared distances from the segments' means plus
    ``penalty`` per segment, then the fewest segments, then the earliest starts. It is found from the last week
    backwards, for all rows at once.
    """
    rows, weeks = series.shape
    sums = np.concatenate([np.zeros((rows, 1)), np.cumsum(series, axis=1)], axis=1)
    squares = np.concatenate([np.zeros((rows, 1)), np.cumsum(series ** 2, axis=1)], axis=1)
    cost, segments = np.zeros((rows, weeks + 1)), np.zeros((rows, weeks + 1), np.int64)
    ends, every = np.zeros((rows, weeks), np.int64), np.arange(rows)
    for start in range(weeks - 1, -1, -1):
        later = slice(start + 1, weeks + 1)
        mean_part = (sums[:, later] - sums[:, [start]]) ** 2 / np.arange(1, weeks - start + 1)
        total = squares[:, later] - squares[:, [start]] - mean_part + penalty + cost[:, later]
        good = total < total.min(axis=1, keepdims=True) + SAME_COST
        end = np.where(good, segments[:, later], weeks + 1).argmin(axis=1)
        cost[:, start], segments[:, start] = total[every, end], segments[every, start + 1 + end] + 1
        ends[:, start] = start + 1 + end
    return ends


def _segments(sunday: date, weeks: int, penalty: float):
    origin = (sunday - date(1970, 1, 1)).days

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            step = max(1, CELLS_AT_ONCE // weeks)
            for part in (batch.slice(i, step) for i in range(0, batch.num_rows, step)):
                series = np.zeros((part.num_rows, weeks))
                of = np.repeat(np.arange(part.num_rows), part["weeks"].value_lengths().to_numpy())
                series[of, part["weeks"].flatten().to_numpy()] = part["visits"].flatten().to_numpy()
                ends = best_cuts(series, penalty)
                who, start = np.arange(part.num_rows), np.zeros(part.num_rows, np.int64)
                sums = np.concatenate([np.zeros((part.num_rows, 1)), np.cumsum(series, axis=1)], axis=1)
                while len(who):
                    end = ends[who, start]
                    day = lambda week: pa.array((origin + 7 * week).astype(np.int32)).cast(pa.date32())
                    yield pa.RecordBatch.from_arrays(
                        [part["omppropid"].take(pa.array(who)), day(start), pa.array((origin + 7 * end - 1).astype(np.int32)).cast(pa.date32()),
                         pa.array((end - start).astype(np.int32)), pa.array((sums[who, end] - sums[who, start]) / (end - start))],
                        names=["omppropid", "first_day", "last_day", "nweeks", "visit_days"])
                    who, start = who[end < weeks], end[end < weeks]
    return run


def visit_rate_changes(daily_tasks: DataFrame, penalty: float = DEFAULT_PENALTY) -> DataFrame:
    """Each property's weeks cut into segments of steady visits.

    The weeks run from Sunday to Saturday and lie wholly within the log's dates. A week's value is its number
    of distinct days with work, 0 if none. A change is reported only if it explains more than ``penalty`` in squared
    visit days, so a single odd week does not count as one. Properties without work in these weeks are left out.

    Spark reduces the log to one row per property; the driver only learns the log's first and last day.

    Columns: omppropid, first_day, last_day, nweeks, visit_days (the segment's mean per week).
    """
    sunday, weeks = whole_weeks(*daily_tasks.agg(F.min("date_worked"), F.max("date_worked")).first())
    schema = "omppropid string, first_day date, last_day date, nweeks int, visit_days double"
    if not weeks:
        return daily_tasks.sparkSession.createDataFrame([], schema)
    days = (daily_tasks.filter(equals_ignoring_case(F.col("activity"), WORK) & F.col("omppropid").isNotNull()
                               & date_in(F.col("date_worked"), sunday, sunday + timedelta(days=7 * weeks - 1)))
            .select("omppropid", "date_worked").distinct())
    week = F.floor(F.datediff("date_worked", date_lit(sunday)) / 7).alias("week")
    series = (days.groupBy("omppropid", week).agg(F.count("*").alias("visits")).groupBy("omppropid")
              .agg(F.collect_list(F.struct("week", "visits")).alias("_weeks"))
              .select("omppropid", F.col("_weeks.week").alias("weeks"), F.col("_weeks.visits").alias("visits")))
    return series.mapInArrow(_segments(sunday, weeks, penalty), schema)
