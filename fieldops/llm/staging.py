"""Intermediate tables on the cluster's shared storage."""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from fieldops.sources.storage import shared_dir

DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once below the shared folder and read it back.

    Later steps read the written files, so nothing is computed twice and a
    lost executor costs only its own running tasks.
    """
    spark = df.sparkSession
    path = os.path.join(shared_dir(spark), "llm", f"{name}-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def stage_all(parts: Iterable[DataFrame], name: str) -> DataFrame:
    """Write ``parts`` with the same columns one after the other, and read them back as one table."""
    path = f"{name}-{uuid.uuid4().hex}"
    paths = []
    for i, df in enumerate(parts):
        paths.append(os.path.join(shared_dir(df.sparkSession), "llm", path, str(i)))
        df.write.parquet(paths[-1])
    return df.sparkSession.read.schema(df.schema).parquet(*paths)


@contextmanager
def shuffles_dropped(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete the shuffle files of each query that ends within the block.

    Otherwise they stay until the driver collects its garbage, so the shuffles of all
    steps can be on disk together.
    """
    before = spark.conf.get(DROP_SHUFFLES, None)
    spark.conf.set(DROP_SHUFFLES, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(DROP_SHUFFLES)
        else:
            spark.conf.set(DROP_SHUFFLES, before)


def broadcast_if_small(df: DataFrame, rows: int, max_rows: int) -> DataFrame:
    """Mark ``df`` for broadcast when its counted ``rows`` stay within ``max_rows``.

    Beyond the bound the join stays a shuffle join that adaptive execution
    can split on skewed keys.
    """
    return df.hint("broadcast") if rows <= max_rows else df
