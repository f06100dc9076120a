"""Mixing sources to target weights by Pareto order sampling.

Every source gets a target in words. A document is copied as often as its
source's target holds the source whole; what remains is a sample. Documents are
ranked by their random odds divided by their inclusion odds, and each source
takes its lowest ranks until the remaining words are reached, so the sample's
size is fixed rather than left to chance.

No source is sorted as a whole: ranks fall into about as many bins as the
square root of its number of documents, bin totals find the one bin in which
the sample ends, and only that bin is put in order. Documents too long for the
room left are passed over, and the search goes on behind that bin, so that a few
very long documents do not keep a source away from its target.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldops.llm.staging import stage
from fieldops.llm.words import bound, word_count

HALF_SIZE = 256     # words: a document of this size is half way from the least to the highest odds
ROUNDS = 4      # searches for documents that fill the room left
PICKS = "array<struct<after:long, limit:double, last_bin:long, fit:double, last:struct<size:long, doc_id:long>>>"


def source_targets(sources: DataFrame, share: float, most: float) -> DataFrame:
    """Add ``target`` to one row per source: ``source``, ``source_size``, ``weight``.

    The targets add up to ``share`` times all sizes, split by weight. No target is
    above ``most`` times its source's size; what a source cannot take is shared
    among the others by weight again. All sources pass through one window, which
    holds one short row for each.
    """
    everything = Window.partitionBy()
    by_need = Window.orderBy(most * F.col("source_size") / F.col("weight"), "source")
    limit = most * F.col("source_size")
    filled = sources.withColumns({
        "limit": limit, "order": F.row_number().over(by_need),
        "left": share * F.sum("source_size").over(everything)
                - F.coalesce(F.sum(limit).over(by_need.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)),
        "open": F.sum("weight").over(by_need.rowsBetween(0, Window.unboundedFollowing)),
    }).withColumn("level", F.col("left") / F.col("open"))
    above = F.when(F.col("limit") > F.col("level") * F.col("weight"), F.struct("order", "level"))
    return (filled.withColumn("first", F.min(above).over(everything))
            .withColumn("target", F.coalesce(F.least("limit", F.col("first.level") * F.col("weight")), "limit")
                        .cast("double"))
            .select(*sources.columns, "target"))


def _lean(size: Column) -> Column:
    """How far a document's size raises its odds, from 0 to 1."""
    return size / (size + HALF_SIZE)


def inclusion_odds(inclusion: Column, mean_lean: Column, size: Column) -> Column:
    """How likely a document is drawn: long ones, which hold more context, likelier than short ones.

    ``inclusion`` is the share of its source's words to draw, and ``mean_lean`` the mean of ``_lean`` over these
    words. So the words expected are that share again, and no odds leave the range from 0 to 1.
    """
    return inclusion * (1 + (1 - inclusion) * (_lean(size) - mean_lean))


def _rank(inclusion: Column, seed: int) -> Column:
    """Random odds over inclusion odds, as a number from 0 to 1 in the same order."""
    u = (F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 11) + 0.5) / F.lit(float(1 << 53))
    # With r = (u / (1 - u)) / (inclusion / (1 - inclusion)) this is r / (1 + r).
    return u * (1 - inclusion) / (u * (1 - inclusion) + (1 - u) * inclusion)


def mix_plan(sized: DataFrame, weights: tuple[int, ...] = (3, 1, 2), share: float = 1.5,
             most: float = 2.0, seed: int = 11) -> DataFrame:
    """One row per source that settles how often each of its documents is taken.

    ``sized`` has ``doc_id``, ``source`` and ``size``. Sources in code-point order,
    NULL last, take the ``weights`` in turn. Feed the result to ``copies``.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    lean = F.coalesce(F.sum(F.col("size") * _lean(F.col("size"))) / F.nullif(F.sum("size"), F.lit(0)), F.lit(0.0))
    sources = (sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("documents"), lean.alias("lean"))
               .withColumn("weight", F.get(F.array(*map(F.lit, weights)),
                                           (F.row_number().over(by_name) - 1) % len(weights))))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    plan = stage(
        source_targets(sources, share, most).withColumn("rate", rate)
        .withColumn("whole", F.floor("rate"))
        .withColumns({"inclusion": F.col("rate") - F.col("whole"), "bins": F.ceil(F.sqrt("documents")),
                      "room": F.col("target") - F.col("whole") * F.col("source_size"),
                      "after": F.lit(-1).cast("long"), "picks": F.array().cast(PICKS), "seed": F.lit(seed)})
        .drop("rate", "documents", "weight"), "mix-plan")
    for _ in range(ROUNDS):
        plan = _filled(sized, plan, seed)
    return plan


def _bin(rank: Column, bins: Column) -> Column:
    return F.floor(rank * bins)


def _filled(sized: DataFrame, plan: DataFrame, seed: int) -> DataFrame:
    """The plan with one more pick per source: documents in rank order that fit into the room left."""
    ranked = (sized.withColumnRenamed("source", "from")
              .join(plan.filter("inclusion > 0 AND room >= 1"), F.col("from").eqNullSafe(F.col("source")))
              .withColumn("bin", _bin(_rank(inclusion_odds(F.col("inclusion"), F.col("lean"), F.col("size")), seed), F.col("bins")))
              .filter("bin > after AND size <= room")
              .select("source", "doc_id", "size", "room", "bin"))
    so_far = Window.partitionBy("source").orderBy("bin")
    last = (ranked.groupBy("source", "bin", "room").agg(F.sum("size").alias("words"))
            .withColumn("before", F.sum("words").over(so_far) - F.col("words"))
            .filter("before <= room")
            .groupBy(F.col("source").alias("in")).agg(F.max("bin").alias("last_bin"), F.max("before").alias("before")))
    # In the last bin the largest documents that fit come first, so that small ones end the sample.
    in_order = Window.partitionBy("source").orderBy(F.desc("size"), "doc_id")
    picked = F.col("total") <= F.col("fit")
    ends = (ranked.join(last, F.col("source").eqNullSafe(F.col("in")) & (F.col("bin") == F.col("last_bin")))
            .withColumn("fit", F.col("room") - F.col("before"))
            .withColumn("total", F.sum(F.when(F.col("size") <= F.col("fit"), F.col("size"))).over(in_order))
            .groupBy(F.col("source").alias("in"), "last_bin", "fit")
            .agg(F.max(F.when((F.col("size") <= F.col("fit")) & picked,
                              F.struct((-F.col("size")).alias("size"), "doc_id"))).alias("last"),
                 F.coalesce(F.max(F.when(picked, F.col("total"))), F.lit(0)).alias("taken")))
    pick = F.struct("after", F.col("room").alias("limit"), "last_bin", "fit", "last")
    found = F.col("last_bin").isNotNull()
    return stage(
        plan.join(ends, F.col("source").eqNullSafe(F.col("in")), "left")
        .withColumn("picks", F.when(found, F.concat("picks", F.array(pick).cast(PICKS))).otherwise(F.col("picks")))
        .withColumn("room", F.when(found, F.col("fit") - F.col("taken")).otherwise(F.lit(0.0)))
        .withColumn("after", F.coalesce("last_bin", "after")).select(plan.columns), "mix-plan")


def with_copies(docs: DataFrame, plan: DataFrame, size: Column) -> DataFrame:
    """Add the plan's source row (``mix``) and how often it takes each document (``copies``)."""
    found = plan.first()
    bin_ = lambda n: _bin(_rank(inclusion_odds(F.col("mix.inclusion"), F.col("mix.lean"), n), found["seed"] if found else 0),
                          F.col("mix.bins"))
    mine = lambda n: F.struct((-n).alias("size"), F.col("doc_id"))
    drawn = bound(size, lambda n: F.struct(bin_(n).alias("bin"), n.alias("size"), mine(n).alias("key")))
    extra = bound(drawn, lambda d: F.exists(
        F.col("mix.picks"), lambda p: (d["bin"] > p["after"]) & (d["size"] <= p["limit"]) & (
            (d["bin"] < p["last_bin"]) | (d["bin"] == p["last_bin"]) & (d["size"] <= p["fit"])
            & F.coalesce(d["key"] <= p["last"], F.lit(False)))))
    return (docs.join(plan.select(F.struct("*").alias("mix")), docs["source"].eqNullSafe(F.col("mix.source")))
            .withColumn("copies", F.col("mix.whole") + F.when(F.col("mix.inclusion") > 0, extra)
                        .otherwise(F.lit(False)).cast("long")))


def sizes(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``source`` and ``size`` (words of the whole text; 0 for NULL) of every document."""
    return stage(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "sizes")


def mixed_sizes(docs: DataFrame, **options) -> DataFrame:
    """What the mix takes of each document, without the texts.

    Returns ``doc_id``, ``size``, ``source_size``, ``target`` (of its source) and
    ``taken`` (words, repeats counted). Reads ``doc_id``, ``source`` and ``text``.
    Equal input gives equal output. Rows that repeat an id share its rank, so the
    sample takes them together or, where it ends, not at all.
    """
    sized = sizes(docs)
    return with_copies(sized, mix_plan(sized, **options), F.col("size")).select(
        "doc_id", "size", "mix.source_size", "mix.target", (F.col("copies") * F.col("size")).alias("taken"))


def mix(docs: DataFrame, **options) -> DataFrame:
    """The mixed corpus: the rows of ``docs``, each as often as the mix takes it, columns as they are."""
    plan = mix_plan(sizes(docs), **options)
    packed = docs.select(F.struct("*").alias("row"), "doc_id", "source")
    return (with_copies(packed, plan, word_count(F.col("row.text"))).filter("copies > 0")
            .select("row", F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int"))))
            .select("row.*"))
