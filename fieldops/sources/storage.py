"""Where jobs write their tables, and how they read them back."""

from __future__ import annotations

import os
import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for written tables and streaming checkpoints.

    This is the folder named by ``spark.checkpoint.dir`` (or set with
    ``SparkContext.setCheckpointDir``), storage every executor can reach. A
    session without it is refused rather than given a default, because a
    default such as the local warehouse folder would scatter a job's output
    over the machines' own disks.
    """
    location = spark.conf.get("spark.checkpoint.dir", None)
    if not location:
        location = spark.sparkContext.getCheckpointDir()
    if not location:
        raise ValueError("set spark.checkpoint.dir to a folder every executor can reach; "
                         "jobs write their tables and stream checkpoints below it")
    return location


def output_path(spark: SparkSession, *parts: str) -> str:
    """A path for a job's output below the shared folder."""
    return os.path.join(shared_dir(spark), "fieldops", *parts)


def new_run() -> str:
    """A name for one run of a job, shared by all tables it writes. Names sort by time."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"run-{stamp}-{uuid.uuid4().hex[:8]}"


def run_output_path(spark: SparkSession, *parts: str, run: str | None = None) -> str:
    """A new folder for this run's output table below the shared folder.

    Every run writes a fresh table next to earlier ones instead of replacing
    them, so nothing written before is ever removed; a rerun -- also after a
    run stopped midway -- produces an identical table in its own folder.
    ``latest_run`` finds the newest finished one.
    """
    return output_path(spark, *parts, run or new_run())


def latest_run(spark: SparkSession, *tables: tuple[str, ...]) -> str | None:
    """The newest run that finished writing all ``tables``, or None.

    A table is named by its parts, as for ``run_output_path``. A run stopped
    midway lacks a success marker and is passed over.
    """
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    finished = []
    for parts in tables:
        folder = jvm.org.apache.hadoop.fs.Path(output_path(spark, *parts))
        found = folder.getFileSystem(conf).globStatus(jvm.org.apache.hadoop.fs.Path(folder, "run-*/_SUCCESS"))
        finished.append({f.getPath().getParent().getName() for f in found or []})
    return max(set.intersection(*finished), default=None)


def finished_folders(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """The paths below ``folder`` that match ``pattern``, relative to it, and hold a finished table."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    root = jvm.org.apache.hadoop.fs.Path(folder)
    found = root.getFileSystem(conf).globStatus(jvm.org.apache.hadoop.fs.Path(root, f"{pattern}/_SUCCESS"))
    depth = pattern.count("/") + 1
    return ["/".join(f.getPath().getParent().toString().split("/")[-depth:]) for f in found or []]


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write ``df`` as a new Parquet table at ``path``; an existing path is an error.

    The commit protocol publishes the files only when the job succeeds, so
    an interrupted write leaves no partial table behind a ``_SUCCESS``
    marker, and existing data is never replaced.
    """
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_back(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read a written table with its columns in a fixed order."""
    return spark.read.parquet(path).select(*columns)
