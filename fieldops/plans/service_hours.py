"""How many hours of work a visit day takes, by district and service level."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldops.config import DEFAULT_END, DEFAULT_START
from fieldops.operators.intervals import effective_dated_join
from fieldops.plans.quality import sla_resolved_periods
from fieldops.plans.service import daily_service

SKETCH_K = 2048        # ranks are off by about 0.1 %; a sketch takes tens of kilobytes


def service_hour_percentiles(daily_tasks: DataFrame, sla_history: DataFrame, start: date = DEFAULT_START,
                             end: date = DEFAULT_END, sketch_k: int = SKETCH_K) -> DataFrame:
    """Median, 90th and 99th percentile of the hours worked on a property's visit day.

    A day counts under the district and service level in force for the property then. Days without one, and days on
    which no entry states its hours, are left out. The percentiles are values of the data, found with quantile
    sketches: each task summarises its own rows, so only sketches are shuffled to a district however large it is.

    Columns: district, sla_id, visit_days, median_hours, p90_hours, p99_hours.
    """
    served = daily_service(daily_tasks, start, end).filter("hours IS NOT NULL").select("omppropid", "date_worked", "hours")
    levels = sla_resolved_periods(sla_history).filter("sla_id IS NOT NULL")
    found = effective_dated_join(served, levels, "omppropid", "unit_id", "date_worked", "first_day", "last_day", "inner")
    at = lambda rank: F.kll_sketch_get_quantile_double("_sketch", F.lit(rank))
    return (found.groupBy("district", "sla_id")
            .agg(F.count("*").alias("visit_days"), F.kll_sketch_agg_double(F.col("hours").cast("double"), sketch_k).alias("_sketch"))
            .select("district", "sla_id", "visit_days", at(0.5).alias("median_hours"), at(0.9).alias("p90_hours"),
                    at(0.99).alias("p99_hours")))
