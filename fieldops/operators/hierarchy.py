"""Hierarchy operators: lowest-level selection and site/parent totals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def keep_group_minimum(df: DataFrame, group_cols: list[str], value_col: str) -> DataFrame:
    """Rows whose ``value_col`` equals the minimum non-NULL value of their group.

    Ties all stay and NULL values never do. The minimum is a partial
    aggregate joined back on the group key, so a group holding a large share
    of the rows is still spread over many tasks (the join side carrying the
    minima has one row per group).
    """
    minima = (df.filter(F.col(value_col).isNotNull())
              .groupBy(*group_cols)
              .agg(F.min(value_col).alias("_group_min")))
    return (df.join(minima, group_cols, "inner")
            .filter(F.col(value_col) == F.col("_group_min"))
            .drop("_group_min"))


def site_parent_rollup(df: DataFrame, parent: str, child: str, aggs: list[Column],
                       count_name: str = "nsites", keys: Sequence[str] = ()) -> DataFrame:
    """Totals per (parent, child) and per parent in one pass, no grand total.

    With ``keys``, such as a month, all totals are per value of these as well.

    Parent rows carry a NULL ``child``; ``count_name`` counts the rows
    summarised (1 on child rows, the number of children on parent rows).
    Detail rows must have a non-NULL ``child`` so NULL marks a parent row.
    """
    always = [F.col(k) for k in [*keys, parent]]
    return df.groupingSets(
        [[*always, F.col(child)], always], *always, F.col(child)
    ).agg(F.count(F.lit(1)).cast("int").alias(count_name), *aggs)
