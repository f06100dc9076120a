"""Supervisor inspections beside the independent audits closest to them."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldops.functions.text import PIP, equals_ignoring_case, hole_count
from fieldops.plans.pest import inspected_days

DEFAULT_GAP = 14


def best_pairs(inspected: list[int], audited: list[int], gap: int) -> list[tuple[int, int]]:
    """Pair sorted days at most ``gap`` apart, each day once.

    The most pairs win, then the fewest days apart in sum, then the earlier days at the first difference. Such
    pairs never cross, so for each number of inspections left only the best pairing with the audits left is kept.
    """
    below = [(0, 0, ())] * (len(audited) + 1)
    for i in range(len(inspected) - 1, -1, -1):
        row = [(0, 0, ())] * (len(audited) + 1)
        for j in range(len(audited) - 1, -1, -1):
            best = min(below[j], row[j + 1])
            apart = abs(inspected[i] - audited[j])
            if apart <= gap:
                pairs, days, rest = below[j + 1]
                best = min(best, (pairs - 1, days + apart, ((inspected[i], audited[j]), *rest)))
            row[j] = best
        below = row
    return list(below[0][2])


def _paired(gap: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for site, days in zip(batch["omppropid"].to_pylist(), batch["days"].to_pylist()):
                burrows = {d["day"].toordinal(): d["burrows"] for d in days if d["burrows"] is not None}
                holes = {d["day"].toordinal(): d["holes"] for d in days if d["holes"] is not None}
                found += [(site, a, b, burrows[a], holes[b]) for a, b in best_pairs(sorted(burrows), sorted(holes), gap)]
            sites, inspected, audited, burrows, holes = map(list, zip(*found)) if found else ([],) * 5
            epoch = 719163     # the ordinal of 1970-01-01
            day = lambda days: pa.array([d - epoch for d in days], pa.int32()).cast(pa.date32())
            yield pa.RecordBatch.from_arrays(
                [pa.array(sites, pa.string()), day(inspected), day(audited), pa.array(burrows, pa.int64()), pa.array(holes, pa.int64())],
                names=["omppropid", "inspected_on", "audited_on", "burrows", "holes"])
    return run


def inspection_audit_pairs(sites: DataFrame, inspections: DataFrame, audits: DataFrame,
                           audit_hazards: DataFrame, gap: int = DEFAULT_GAP) -> DataFrame:
    """Inspection days of programme sites, each beside the audit day that fits it best.

    Both look for rodent holes, independently of each other, so close days should agree. The days are at most
    ``gap`` days apart, either one first, and no day is used twice. ``burrows`` are those of the day's completed
    inspections, ``holes`` those of its PIP audits.

    A site's days fall apart into groups wherever more than ``gap`` days pass without either; each group is paired
    on its own.

    Columns: omppropid, inspected_on, audited_on, burrows, holes.
    """
    inspected = inspected_days(inspections.filter(F.col("inspection_date").isNotNull())).select("omppropid", "day", "burrows")
    holes = audit_hazards.groupBy("audit_id").agg(F.sum(hole_count(F.col("probhaz"), F.col("number"))).alias("holes"))
    audited = (audits.filter(equals_ignoring_case(F.col("inspectiontype"), PIP) & F.col("audit_date").isNotNull())
               .join(holes, "audit_id", "left").groupBy(F.col("prop_id").alias("omppropid"), F.to_date("audit_date").alias("day"))
               .agg(F.coalesce(F.sum("holes"), F.lit(0)).alias("holes")))
    days = (inspected.unionByName(audited, allowMissingColumns=True).join(sites.select("omppropid"), "omppropid", "left_semi")
            .groupBy("omppropid", "day").agg(F.max("burrows").alias("burrows"), F.max("holes").alias("holes")))
    in_order = Window.partitionBy("omppropid").orderBy("day")
    apart = F.coalesce(F.datediff("day", F.lag("day").over(in_order)) > gap, F.lit(True))
    groups = (days.withColumn("_apart", apart.cast("int")).withColumn("_group", F.sum("_apart").over(in_order))
              .groupBy("omppropid", "_group")
              .agg(F.collect_list(F.struct("day", "burrows", "holes")).alias("days"), F.count("burrows").alias("_a"), F.count("holes").alias("_b"))
              .filter("_a > 0 AND _b > 0").select("omppropid", "days"))
    return groups.mapInArrow(_paired(gap), "omppropid string, inspected_on date, audited_on date, burrows long, holes long")
