"""A task table in folders of single days, of which a merge writes only those it changes.

A small table, the manifest, lists the folder that holds each day's current rows. A merge writes the changed days
to new folders and then a new manifest. Nothing is overwritten or removed: until the new manifest is
complete, readers follow the old one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldops.plans.curation import TASK_COLUMNS, merge_task_batch
from fieldops.sources.schemas import DAILY_TASKS
from fieldops.sources.storage import latest_run, new_run, run_output_path, write_table

NO_DAY = "none"


def _manifest(spark: SparkSession, table: str) -> dict[str, str]:
    """The folder of each day's rows; a line per day, so it fits the driver."""
    parts = ("day_tables", table, "manifest")
    run = latest_run(spark, parts)
    if run is None:
        return {}
    return {r.day: r.folder for r in spark.read.parquet(run_output_path(spark, *parts, run=run)).collect()}


def _rows(spark: SparkSession, folders: list[str]) -> DataFrame:
    if not folders:
        return spark.createDataFrame([], DAILY_TASKS)
    return spark.read.schema(DAILY_TASKS).parquet(*folders)


def _day() -> F.Column:
    return F.coalesce(F.col("date_worked").cast("string"), F.lit(NO_DAY))


def read_day_table(spark: SparkSession, table: str) -> DataFrame:
    """The current rows of all days; none if nothing was merged yet."""
    return _rows(spark, sorted(_manifest(spark, table).values()))


def merge_by_day(spark: SparkSession, table: str, batch: DataFrame) -> DataFrame:
    """Merge task entries into ``table`` and return its current rows; the latest entry of each task id wins.

    The days written are those of the batch and those that hold an earlier entry of one of its tasks, which may have been
    made for another day. To find the latter, the ids and days of the table are read, two narrow columns. All other
    days keep their folders. Merging a batch again changes no row. One merge runs at a time.
    """
    folders, batch = _manifest(spark, table), batch.select(*TASK_COLUMNS)
    earlier = _rows(spark, sorted(folders.values())).join(batch.select("task_id").distinct(), "task_id", "left_semi")
    touched = {r.day for r in earlier.select(_day().alias("day")).unionAll(batch.select(_day().alias("day"))).distinct().collect()}
    current = _rows(spark, sorted(folders[day] for day in touched if day in folders))
    merged = merge_task_batch(current, batch, curated_is_unique=True).withColumn("day", _day())
    run = new_run()
    path = run_output_path(spark, "day_tables", table, "rows", run=run)
    write_table(merged.hint("rebalance", "day"), path, ["day"])
    written = [] if not touched else [r.day for r in spark.read.schema("day string").parquet(path).distinct().collect()]
    now = {day: folder for day, folder in folders.items() if day not in touched} | {day: f"{path}/day={day}" for day in written}
    write_table(spark.createDataFrame(sorted(now.items()), "day string, folder string").coalesce(1),
                run_output_path(spark, "day_tables", table, "manifest", run=run))
    return _rows(spark, sorted(now.values()))
