"""Packing texts of similar length into batches with little padding.

A batch pads its sequences to one length. Dynamic programming over the global
histogram of lengths finds the bucket boundaries that waste the least padding,
and each bucket is then cut into batches of a fixed token budget.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldops.llm.staging import stage
from fieldops.llm.words import word_count


def bucket_boundaries(lengths: np.ndarray, counts: np.ndarray, buckets: int) -> list[int]:
    """The upper ends of at most ``buckets`` length ranges with the least total padding.

    ``lengths`` ascend and are distinct. Every sequence is padded to the upper end
    of its range; the last one is the greatest length.
    """
    n = len(lengths)
    if n <= buckets:
        return [int(x) for x in lengths]
    rows = np.concatenate([[0.0], np.cumsum(counts, dtype=float)])
    best = np.where(np.arange(n + 1) == 0, 0.0, np.inf)
    came_from = []
    for _ in range(buckets):
        then, source = np.full(n + 1, np.inf), np.zeros(n + 1, np.int64)
        for j in range(1, n + 1):
            # Total padded tokens if the last range holds the lengths i+1 .. j; the tokens themselves are constant.
            cost = best[:j] + (rows[j] - rows[:j]) * lengths[j - 1]
            source[j] = cost.argmin()
            then[j] = cost[source[j]]
        came_from.append(source)
        best = then
    ends, at = [], n
    for step in reversed(came_from):
        ends.append(int(lengths[at - 1]))
        at = int(step[at])
    return ends[::-1]


def pack(docs: DataFrame, length: Column | None = None, max_length: int = 2048, buckets: int = 8,
         tokens_per_batch: int = 65536) -> DataFrame:
    """Assign every document to batches.

    ``length`` counts a document's tokens (by default the words of ``text``). A
    document longer than ``max_length`` is cut into consecutive pieces, none of it
    is lost. Returns one row per piece: ``doc_id``, ``piece`` (from 0), ``start``
    (tokens before it), ``n_tokens``, ``bucket`` (from 0), ``padded_length``,
    ``batch`` (from 0 within its bucket) and ``slot`` (from 0 within its batch).
    Batches hold ``tokens_per_batch // padded_length`` pieces, at least one; the
    last batch of a bucket may hold fewer. A document without tokens keeps one row
    with 0 tokens and no bucket. Rows that repeat an id are packed each, and dealt
    apart, so that copies meet in a batch only by chance.
    """
    length = word_count(F.col("text")) if length is None else length
    pieces = stage(
        docs.select("doc_id", length.cast("long").alias("tokens"))
        .select("doc_id", "tokens", F.explode(F.sequence(
            F.lit(0).cast("long"), F.greatest(F.ceil(F.col("tokens") / max_length) - 1, F.lit(0)))).alias("piece"))
        .select("doc_id", "piece", (F.col("piece") * max_length).alias("start"),
                F.least(F.col("tokens") - F.col("piece") * max_length, F.lit(max_length)).alias("n_tokens"),
                F.monotonically_increasing_id().alias("number")),
        "pieces")
    # At most one row per length up to max_length, whatever the number of documents.
    histogram = pieces.filter("n_tokens > 0").groupBy("n_tokens").count().orderBy("n_tokens").collect()
    if not histogram:
        none = F.lit(None).cast("long")
        return pieces.drop("number").withColumns({"bucket": none, "padded_length": none, "batch": none, "slot": none})
    ends = bucket_boundaries(np.array([r[0] for r in histogram]), np.array([r[1] for r in histogram]), buckets)
    total = sum(r[1] for r in histogram)

    # Number a bucket's pieces in shares of about the square root of all pieces:
    # places within a share, plus the pieces in the shares before it.
    shares = math.ceil(math.sqrt(total))
    upper = F.array(*(F.lit(e).cast("long") for e in ends))
    placed = pieces.withColumn("bucket", F.when(F.col("n_tokens") > 0, sum(
        ((F.col("n_tokens") > e).cast("long") for e in ends), F.lit(0).cast("long")))).withColumn(
        "share", F.pmod(F.xxhash64("number"), F.lit(shares)))
    ahead = Window.partitionBy("bucket").orderBy("share").rowsBetween(Window.unboundedPreceding, -1)
    before = (placed.filter("bucket IS NOT NULL").groupBy("bucket", "share").count()
              .select("bucket", "share", F.coalesce(F.sum("count").over(ahead), F.lit(0)).alias("before")))
    within = Window.partitionBy("bucket", "share").orderBy("number")
    per_batch = F.greatest(F.floor(F.lit(tokens_per_batch) / F.col("padded_length")), F.lit(1))
    place = F.when(F.col("bucket").isNotNull(), F.col("before") + F.col("within") - 1)
    return (placed.withColumn("within", F.row_number().over(within))
            .join(before, ["bucket", "share"], "left")
            .withColumn("padded_length", F.get(upper, F.col("bucket")))
            .select("doc_id", "piece", "start", "n_tokens", "bucket", "padded_length",
                    F.floor(place / per_batch).alias("batch"), (place % per_batch).alias("slot")))
