"""Reading the source tables with their declared schemas."""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from fieldops.sources.schemas import SCHEMAS


FOOTERS_AT_ONCE = 16


class SchemaMismatch(ValueError):
    """A stored table does not carry the columns and types it is declared with."""


def _shape(schema: T.StructType) -> list[tuple[str, str]]:
    # Nullability is not compared: Parquet writers differ on it.
    def strip(dt: T.DataType) -> str:
        if isinstance(dt, T.StructType):
            return "struct<" + ",".join(f"{f.name}:{strip(f.dataType)}" for f in dt.fields) + ">"
        if isinstance(dt, T.ArrayType):
            return f"array<{strip(dt.elementType)}>"
        return dt.simpleString()
    return [(f.name, strip(f.dataType)) for f in schema.fields]


def check_schema(df: DataFrame, declared: T.StructType, name: str) -> DataFrame:
    """Return ``df`` with the declared column order, or raise on any drift.

    Every declared column must exist with exactly its declared type; extra
    stored columns are pruned away.
    """
    stored = dict(_shape(df.schema))
    problems = []
    for col_name, col_type in _shape(declared):
        if col_name not in stored:
            problems.append(f"missing column {col_name}")
        elif stored[col_name] != col_type:
            problems.append(f"{col_name} is {stored[col_name]}, declared {col_type}")
    if problems:
        raise SchemaMismatch(f"table {name}: " + "; ".join(problems))
    return df.select(*declared.fieldNames())


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read one Parquet table and hold it to its declared schema.

    Only the Parquet footer is consulted here; rows are read lazily, and
    later filters and projections are pushed into the scan.
    """
    declared = SCHEMAS[name]
    return check_schema(spark.read.parquet(path), declared, name)


def check_every_file(spark: SparkSession, path: str, name: str) -> None:
    """Hold each file of a table to the declared schema, whichever file Spark takes the table's from.

    Reads every file's footer, some at a time, so it suits a check before a
    load rather than every read.
    """
    def check(file: str) -> None:
        check_schema(spark.read.parquet(file), SCHEMAS[name], f"{name}, file {file}")

    with ThreadPoolExecutor(FOOTERS_AT_ONCE) as pool:
        list(pool.map(check, spark.read.parquet(path).inputFiles()))


class Tables:
    """The source tables stored as ``<root>/<name>.parquet``.

    Each attribute is a lazily built ``DataFrame``; nothing is read until an
    action runs.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def path(self, name: str) -> str:
        return os.path.join(self.root, f"{name}.parquet")

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.path(name), name)

    @cached_property
    def calendar(self) -> DataFrame:
        return self.read("calendar")

    @cached_property
    def properties(self) -> DataFrame:
        return self.read("properties")

    @cached_property
    def sla_history(self) -> DataFrame:
        return self.read("sla_history")

    @cached_property
    def daily_tasks(self) -> DataFrame:
        return self.read("daily_tasks")

    @cached_property
    def sites(self) -> DataFrame:
        return self.read("sites")

    @cached_property
    def inspections(self) -> DataFrame:
        return self.read("inspections")

    @cached_property
    def audits(self) -> DataFrame:
        return self.read("audits")

    @cached_property
    def audit_hazards(self) -> DataFrame:
        return self.read("audit_hazards")

    @cached_property
    def work_orders(self) -> DataFrame:
        return self.read("work_orders")

    @cached_property
    def booked_hours(self) -> DataFrame:
        return self.read("booked_hours")

    @cached_property
    def order_comments(self) -> DataFrame:
        return self.read("order_comments")

    @cached_property
    def order_objects(self) -> DataFrame:
        return self.read("order_objects")
