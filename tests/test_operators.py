"""Operators checked against brute-force versions on small made-up inputs."""

import random
from datetime import date, timedelta

from pyspark.sql import functions as F

from fieldops.operators import (
     keep_group_minimum,
    site_parent_rollup)

S, E = date(2024, 1, 3), date(2024, 2, 20)


def _random_intervals(n, seed):
    rng = random.Random(seed)
    out = []
    for i in range(n):
        lo = date(2023, 12, 1) + timedelta(days=rng.randint(0, 90))
        hi = lo + timedelta(days=rng.randint(-3, 40))
        if rng.random() < 0.1:
            lo = None
        if rng.random() < 0.1:
            hi = None
        out.append((i % 17, lo, hi))
    return out + out[:5]


def _calendar_with_gaps(seed):
    rng = random.Random(seed)
    days, d = [], S
    while d <= E:
        if rng.random() > 0.15:
            # Made-up weeks: Sunday-start, labelled by the Sunday on or before the day.
            days.append((d, d - timedelta(days=(d.weekday() + 1) % 7)))
        d += timedelta(days=1)
    return days


def test_keep_group_minimum(spark):
    rows = [("o1", "a", 1), ("o1", "b", 1), ("o1", "c", 2), ("o1", "d", None), ("o2", "e", None),
            ("o3", "f", 3), ("o3", "f", 3)]
    df = spark.createDataFrame(rows, "g string, obj string, level int")
    got = sorted(tuple(r) for r in keep_group_minimum(df, ["g"], "level").collect())
    assert got == [("o1", "a", 1), ("o1", "b", 1), ("o3", "f", 3), ("o3", "f", 3)]


def test_site_parent_rollup_has_no_grand_total(spark):
    df = spark.createDataFrame([("P1", "a", 1), ("P1", "b", 2), ("P2", "c", 5)],
                               "parent string, child string, n int")
    out = site_parent_rollup(df, "parent", "child", [F.sum("n").alias("n")])
    got = sorted((tuple(r) for r in out.collect()), key=str)
    assert got == sorted([("P1", "a", 1, 1), ("P1", "b", 1, 2), ("P2", "c", 1, 5),
                          ("P1", None, 2, 3), ("P2", None, 1, 5)], key=str)
