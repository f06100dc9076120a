"""The last activity of every site, kept current from new files only.

The pest report shows when a site was last worked on, inspected and audited, however long ago that is. Finding
these dates means reading all history. Here they are kept in a table, and an update reads only the files that were
written since the last one.
"""

from __future__ import annotations

from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldops.functions.text import COMPLETED, WORK, equals_ignoring_case
from fieldops.sources.schemas import SCHEMAS
from fieldops.sources.storage import latest_run, read_back, run_output_path, write_table
from fieldops.sources.tables import Tables

SOURCES = ["daily_tasks", "inspections", "audits"]
STATE_COLUMNS = ["source", "id", "last_day", "read_up_to"]


def _last_days(rows: DataFrame, source: str) -> DataFrame:
    """The latest day of each id in ``rows`` of ``source``, and when the newest file with the id was written."""
    if source == "daily_tasks":
        key, day = F.col("gisobjid"), F.when(equals_ignoring_case(F.col("activity"), WORK), F.col("date_worked"))
    elif source == "inspections":
        key, day = F.col("omppropid"), F.when(equals_ignoring_case(F.col("inspection_status"), COMPLETED), F.to_date("inspection_date"))
    else:
        key, day = F.col("prop_id"), F.to_date("audit_date")
    return rows.groupBy(F.lit(source).alias("source"), key.cast("string").alias("id")).agg(
        F.max(day).alias("last_day"), F.max("_metadata.file_modification_time").alias("read_up_to"))


def _newer(tables: Tables, source: str, mark: datetime | None) -> DataFrame:
    """Rows of the files written after ``mark``, and those of its own second again, which changes no maximum."""
    reader = tables.spark.read.schema(SCHEMAS[source])
    if mark is not None:
        since = mark.replace(microsecond=0) - timedelta(seconds=1)
        reader = reader.option("modifiedAfter", since.isoformat()).option("timeZone", tables.spark.conf.get("spark.sql.session.timeZone"))
    return reader.parquet(tables.path(source))


def update_last_activity(spark: SparkSession, tables_dir: str, state: str = "last_activity") -> DataFrame:
    """Bring the state named ``state`` up to date with the files below ``tables_dir`` and return it.

    The first update reads all files. Each update writes a new version of the state below the shared folder, so
    a failed one leaves the last version valid, and a repeated one finds the same dates. The driver learns
    one time per source. Files that replace others must be newer; what a removed file held stays in the state.

    Columns: source, id (``gisobjid`` for tasks, else the property's id), last_day, read_up_to.
    """
    tables, parts = Tables(spark, tables_dir), ("state", state)
    run = latest_run(spark, parts)
    known, marks = [], {}
    if run:
        known = [read_back(spark, run_output_path(spark, *parts, run=run), STATE_COLUMNS)]
        # As text, so that the driver's own time zone plays no part.
        marks = {r.source: datetime.fromisoformat(r.mark) for r in
                 known[0].groupBy("source").agg(F.max("read_up_to").cast("string").alias("mark")).collect()}
    new = [_last_days(_newer(tables, source, marks.get(source)), source) for source in SOURCES]
    merged = reduce(DataFrame.unionByName, known + new).groupBy("source", "id").agg(
        F.max("last_day").alias("last_day"), F.max("read_up_to").alias("read_up_to"))
    path = run_output_path(spark, *parts)
    write_table(merged, path)
    return read_back(spark, path, STATE_COLUMNS)


def last_activity_of_sites(sites: DataFrame, state: DataFrame) -> DataFrame:
    """Each site's last dates from the kept state, as ``site_last_activity`` finds them in all history.

    Columns: omppropid, last_entry, last_inspection, last_audit.
    """
    found = sites.select("omppropid", F.col("gisobjid").cast("string").alias("_object"))
    for source, key, name in zip(SOURCES, ["_object", "omppropid", "omppropid"], ["last_entry", "last_inspection", "last_audit"]):
        last = state.filter(F.col("source") == source).select(F.col("id").alias("_id"), F.col("last_day").alias(name))
        found = found.join(last, F.col(key) == F.col("_id"), "left").drop("_id")
    return found.drop("_object")
