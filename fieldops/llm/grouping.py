"""Python work on whole groups of rows, many groups at a time.

A grouped Arrow function is called once per group, which costs more than the work
itself when most groups hold a row or two. Here a task gets its groups in order and
hands over as many whole ones as a batch holds.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldops.llm.staging import broadcast_if_small, stage

HOT_GROUPS = 1_000_000      # groups of more than one block that are broadcast at most (24 MB)


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """The rows of ``batches``, sorted by ``keys`` without NULLs, cut only between groups."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        last = batch.num_rows - 1
        is_last = reduce(pc.and_, (pc.equal(batch[k], batch[k][last]) for k in keys))
        start = batch.num_rows - pc.sum(is_last).as_py()
        if held and start == 0 and any(held[0][k][0] != batch[k][0] for k in keys):
            yield pa.Table.from_batches(held)
            held = []
        if start:
            yield pa.Table.from_batches([*held, batch.slice(0, start)])
            held = []
        held.append(batch.slice(start))
    if held:
        yield pa.Table.from_batches(held)


def runs(*keys: np.ndarray) -> list[tuple[int, int]]:
    """Start and end of each run of equal keys."""
    n = len(keys[0])
    new = reduce(np.logical_or, (k[1:] != k[:-1] for k in keys))
    edges = [0, *(np.flatnonzero(new) + 1).tolist(), n] if n else [0]
    return list(zip(edges, edges[1:]))


def map_groups(df: DataFrame, keys: list[str], function: Callable[[pa.Table], pa.Table], schema: str) -> DataFrame:
    """``function`` over tables that hold all rows of each of their groups, the groups in order.

    The keys must not be NULL. A group has to fit into a task; ``in_blocks`` splits those that may not.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, keys):
            yield from function(table.combine_chunks()).to_batches()

    return df.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(run, schema)


def in_blocks(df: DataFrame, key: str, member: str, most: int) -> DataFrame:
    """Split groups of more than ``most`` rows so that any two rows of a group still meet.

    The rows of such a group are dealt into blocks, and each pair of blocks becomes a
    group of its own: ``low`` and ``high`` number the two blocks, ``own`` the row's.
    A row is repeated as often as its group has blocks; smaller groups stay as they are.
    """
    sizes = stage(df.groupBy(key).count().filter(F.col("count") > most)
                  .select(key, F.ceil(F.col("count") / most).alias("blocks")), "hot-groups")
    dealt = (df.join(broadcast_if_small(sizes, sizes.count(), HOT_GROUPS), key, "left")
             .withColumn("blocks", F.coalesce("blocks", F.lit(1)))
             .withColumn("own", F.pmod(F.xxhash64(member), "blocks"))
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))))
    return (dealt.withColumn("low", F.least("own", "other")).withColumn("high", F.greatest("own", "other"))
            .drop("blocks", "other"))


def numbered(df: DataFrame, *order: str) -> DataFrame:
    """``df`` with ``place``: each row's number, from 0, in the order of the whole table.

    The rows are sorted by ranges and numbered within each; only the ranges' sizes come together.
    """
    placed = stage(df.orderBy(*order).withColumn("place", F.monotonically_increasing_id()), "numbered")
    split = placed.withColumns({"part": F.shiftright("place", 33), "place": F.col("place").bitwiseAND((1 << 33) - 1)})
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = split.groupBy("part").count().select("part", F.sum("count").over(earlier).alias("offset"))
    return (split.join(F.broadcast(offsets), "part")       # one row per written part
            .withColumn("place", F.col("place") + F.coalesce("offset", F.lit(0))).drop("part", "offset"))
