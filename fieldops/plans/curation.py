"""Curation jobs that turn raw source rows into written tables.

* ``ingest_daily_tasks`` -- typed, deduplicated task table partitioned by
  day, with malformed rows set aside in a quarantine table.
* ``merge_task_batch`` -- upsert a batch of entries into the curated table;
  the latest entry per task id wins, so re-sent and late entries replace
  older ones and merging a batch twice changes nothing.
* ``flatten_inspection_findings`` -- one row per feature finding.

Every write creates a new table and refuses an existing path, so nothing
written before is removed; a rerun into a new path -- also after a run
stopped midway -- produces the same table without duplicates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldops.functions.text import strip_whitespace
from fieldops.sources.schemas import DAILY_TASKS
from fieldops.sources.storage import read_back, write_table

TASK_COLUMNS = DAILY_TASKS.fieldNames()
CURATED_TASK_COLUMNS = TASK_COLUMNS[:5] + ["activity_norm"] + TASK_COLUMNS[5:]
FINDING_COLUMNS = ["inspection_id", "finding_no", "omppropid", "inspection_date",
                   "inspection_status", "feature", "findings", "comments"]
MAX_HOURS = 24
BROADCAST_IDS = 5_000_000   # repeated task ids sent to every executor at most, some 300 MB there


def is_malformed_task() -> F.Column:
    """A task row is malformed without a day, with hours outside 0..24 or a negative crew."""
    return (F.col("date_worked").isNull()
            | F.coalesce((F.col("nhours") < 0) | (F.col("nhours") > MAX_HOURS), F.lit(False))
            | F.coalesce(F.col("ncrew") < 0, F.lit(False)))


def latest_per_task(tasks: DataFrame) -> DataFrame:
    """One row per task id: the one entered last.

    Ties on ``entered_at`` fall to a comparison of the remaining columns, so
    the choice is deterministic and reruns agree. The pick is a partial
    aggregate with constant state per id, never a gathered group.
    """
    cols = tasks.columns
    others = [c for c in cols if c not in ("task_id", "entered_at")]
    latest = F.max(F.struct(F.col("entered_at"), *[F.col(c) for c in others])).alias("_row")
    return (tasks.groupBy("task_id").agg(latest)
            .select("task_id", *[F.col(f"_row.{c}").alias(c) for c in ["entered_at"] + others])
            .select(*cols))


def latest_where_repeated(tasks: DataFrame, ids: DataFrame, ids_path: str) -> DataFrame:
    """``latest_per_task`` for tasks of which few repeat: only the rows of these are regrouped.

    ``ids`` holds the ``task_id`` of every row that may share it with another. Those that do are
    written to ``ids_path`` and broadcast; if they are too many for that, all rows are regrouped.
    """
    write_table(ids.groupBy("task_id").count().filter("count > 1 AND task_id IS NOT NULL").select("task_id"), ids_path)
    repeated = tasks.sparkSession.read.schema("task_id long").parquet(ids_path)
    if repeated.count() > BROADCAST_IDS:
        return latest_per_task(tasks)
    named = tasks.filter("task_id IS NOT NULL")
    once = named.join(F.broadcast(repeated), "task_id", "left_anti")
    again = named.join(F.broadcast(repeated), "task_id", "left_semi").unionByName(tasks.filter("task_id IS NULL"))
    return once.unionByName(latest_per_task(again)).select(*tasks.columns)


def with_normal_activity(tasks: DataFrame) -> DataFrame:
    """Tasks as the curated table holds them, with ``activity_norm``."""
    normal = F.lower(strip_whitespace(F.col("activity")))
    return tasks.withColumn("activity_norm", normal).select(*CURATED_TASK_COLUMNS)


def curate_tasks(daily_tasks: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw task rows into (curated, quarantined).

    Curated rows are deduplicated per task id and gain ``activity_norm``,
    the activity lower-cased without surrounding white space. Quarantined
    rows are returned unchanged.
    """
    bad = is_malformed_task()
    quarantine = daily_tasks.filter(bad)
    good = latest_per_task(daily_tasks.filter(~bad))
    return with_normal_activity(good), quarantine.select(*TASK_COLUMNS)


def ingest_daily_tasks(spark: SparkSession, daily_tasks: DataFrame, table_path: str,
                       quarantine_path: str) -> DataFrame:
    """Write the curated task table (partitioned by day) and its quarantine.

    Rows are rebalanced on the partition column before writing, so each day
    is written by few tasks while adaptive execution splits a heavy day.
    Returns the written table.
    """
    curated, quarantine = curate_tasks(daily_tasks)
    write_table(quarantine, quarantine_path)
    write_table(curated.hint("rebalance", "date_worked"), table_path, ["date_worked"])
    return read_back(spark, table_path, CURATED_TASK_COLUMNS)


def merge_task_batch(curated: DataFrame, batch: DataFrame,
                     curated_is_unique: bool = False) -> DataFrame:
    """Upsert ``batch`` into ``curated`` by task id; the latest entry wins.

    Exact repeats collapse to one row, so merging the same batch again gives
    the same table. By default every row is regrouped by task id. With
    ``curated_is_unique`` (one row per task id, as ``ingest_daily_tasks``
    writes it) only the rows whose id occurs in the batch are regrouped; the
    rest pass through an anti join on the batch's ids, which adaptive
    execution broadcasts when they measure small, so the table itself is
    neither shuffled nor sorted.
    """
    cols = curated.columns
    batch = batch.select(*cols)
    if not curated_is_unique:
        return latest_per_task(curated.unionByName(batch))
    ids = batch.select("task_id").distinct()
    untouched = curated.join(ids, "task_id", "left_anti").select(*cols)
    touched = curated.join(ids, "task_id", "left_semi").select(*cols)
    return untouched.unionByName(latest_per_task(touched.unionByName(batch)))


def merge_into_table(spark: SparkSession, curated_path: str, batch: DataFrame,
                     output_path: str, curated_is_unique: bool = False) -> DataFrame:
    """Merge ``batch`` into the table at ``curated_path``, writing ``output_path``.

    The merged table is written beside the old one rather than over the
    files being read, so a failure never leaves a half-merged table; readers
    move to ``output_path`` once it is committed. It has the columns and
    partitions that ``ingest_daily_tasks`` writes; the task's own columns are
    returned. Pass ``curated_is_unique``
    for a table written by ``ingest_daily_tasks`` or by an earlier merge.

    Ids are compared first, alone. Whole rows are then shuffled once, by day for writing, except the few whose
    id repeats. Those ids are kept in ``<output_path>-repeated-ids``. The batch is used in several steps, so it is
    computed once and kept in ``<output_path>-batch``.
    """
    output = output_path.rstrip("/")
    if curated_path.rstrip("/") == output:
        raise ValueError("the merged table must be written to a new path")
    curated = spark.read.parquet(curated_path).select(*TASK_COLUMNS)
    write_table(batch.select(*TASK_COLUMNS), f"{output}-batch")
    batch = read_back(spark, f"{output}-batch", TASK_COLUMNS)
    ids, new = curated.select("task_id"), batch.select("task_id")
    if curated_is_unique:
        ids = ids.join(new.distinct(), "task_id", "left_semi")
    merged = with_normal_activity(latest_where_repeated(
        curated.unionByName(batch), ids.unionByName(new), f"{output}-repeated-ids"))
    write_table(merged.hint("rebalance", "date_worked"), output_path, ["date_worked"])
    return read_back(spark, output_path, TASK_COLUMNS)


def flatten_findings(inspections: DataFrame) -> DataFrame:
    """One row per element of each inspection's findings, fields unchanged.

    ``finding_no`` is the 1-based position in the list; inspections with an
    empty list give no row.
    """
    rows = inspections.select("inspection_id", "omppropid", "inspection_date",
                              "inspection_status", F.posexplode("findings").alias("pos", "f"))
    return rows.select("inspection_id", (F.col("pos") + 1).cast("int").alias("finding_no"),
                       "omppropid", "inspection_date", "inspection_status",
                       F.col("f.feature").alias("feature"), F.col("f.findings").alias("findings"),
                       F.col("f.comments").alias("comments"))


def flatten_inspection_findings(spark: SparkSession, inspections: DataFrame,
                                table_path: str) -> DataFrame:
    """Write the flattened findings table and return it."""
    write_table(flatten_findings(inspections), table_path)
    return read_back(spark, table_path, FINDING_COLUMNS)
