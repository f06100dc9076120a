"""Quality rules: base counts, and divergence from what a language normally looks like.

A text's histograms of character classes and of its language's common words are
compared with those of the whole corpus in that language by Jensen-Shannon
distance. Shouted, symbol-ridden or tabular text and word salad lie far from
their language's reference. Which words are common is learned from the corpus, so
any language is compared by words, and every text has the same weight in a
reference, however long it is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldops.llm.staging import stage
from fieldops.llm.words import WORD_CHAR, bound, words

WORD_BINS = 16      # the common words and all others
CHAR_BINS = 6       # capitals, digits, symbols, other marks, white space, all else

MAX_CHAR_DISTANCE = 0.25
MAX_WORD_DISTANCE = 0.25
MIN_WORDS = 50              # shorter texts fail the base rules
MIN_WORDS_IN_CORPUS = 3     # a short text is no bad one, but fewer words say nothing
MIN_WORDS_COMPARED = 100    # word histograms of shorter texts say too little
MAX_REPEATED_PERCENT = 50


def _repeated_words(w: Column) -> Column:
    """How many words lie in three-word windows that occur at least twice."""
    windows = F.when(F.size(w) >= 3, F.transform(F.sequence(F.lit(0), F.size(w) - 3), lambda i: F.struct(
        F.xxhash64(F.get(w, i), F.get(w, i + 1), F.get(w, i + 2)).alias("key"), i.alias("at"))))
    sames = lambda s, x, i: F.coalesce(F.get(s, i)["key"] == x["key"], F.lit(False))
    starts = bound(F.sort_array(windows), lambda s: F.sort_array(F.transform(
        F.filter(s, lambda x, i: sames(s, x, i - 1) | sames(s, x, i + 1)), lambda x: x["at"])))
    covered = bound(starts, lambda p: F.aggregate(
        F.transform(p, lambda at, i: F.least(F.coalesce(F.get(p, i + 1) - at, F.lit(3)), F.lit(3))),
        F.lit(0), lambda total, n: total + n))
    return F.coalesce(covered, F.lit(0)).cast("long")


def common_words(docs: DataFrame) -> DataFrame:
    """Per ``lang`` of ``docs`` the words of letters only that most of its texts hold, whatever their case.

    Returns ``of`` (the language, also NULL) and ``common_words``, up to ``WORD_BINS`` - 1 of them
    in alphabetical order. Of equally widespread words the first in that order count.
    """
    held = docs.select("lang", F.explode(F.array_distinct(words(F.lower("text")))).alias("word"))
    widest = Window.partitionBy("lang").orderBy(F.desc("count"), "word")
    return (held.groupBy("lang", "word").count().filter(F.col("word").rlike("^\\p{L}+$"))
            .withColumn("place", F.row_number().over(widest)).filter(F.col("place") < WORD_BINS)
            .groupBy(F.col("lang").alias("of")).agg(F.sort_array(F.collect_list("word")).alias("common_words")))


def _measured(text: Column, common: Column) -> Column:
    """All counts of one text, as a struct."""
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_CHAR))
    count = lambda pattern: F.regexp_count(text, F.lit(pattern)).cast("long")

    def of(w: Column) -> Column:
        return F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
            F.length(text).cast("long").alias("n_chars"),
            count("[#*$%&|<>]").alias("n_symbols"),
            count("\\p{Lu}").alias("n_capitals"),
            count("\\p{Nd}").alias("n_digits"),
            count("[\\p{P}\\p{S}&&[^#*$%&|<>]]").alias("n_marks"),
            bound(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
            _repeated_words(w).alias("n_repeat_words"),
            bound(F.transform(w, F.lower), lambda x: F.transform(
                common, lambda c: (F.size(x) - F.size(F.array_remove(x, c))).cast("long"))).alias("common"))
    return bound(words(text), of)


def _shares(h: Column) -> Column:
    """The bins of a histogram as shares of its total; NULL if it is empty."""
    return bound(F.aggregate(h, F.lit(0.0), lambda total, x: total + x), lambda total: F.when(
        total > 0, F.transform(h, lambda x: x / total)))


def js_distance(p: Column, q: Column) -> Column:
    """Jensen-Shannon distance (0 to 1) of two histograms of equally many bins; NULL if one is empty."""
    part = lambda x, y: F.when(x > 0, x * F.log2(2 * x / (x + y))).otherwise(0.0)
    terms = F.zip_with(_shares(p), _shares(q), lambda x, y: (part(x, y) + part(y, x)) / 2)
    return bound(F.aggregate(terms, F.lit(0.0), lambda total, x: total + x),
                 lambda d: F.sqrt(F.when(d < 0, 0.0).otherwise(d)))      # rounding can fall below 0


def judge_quality(docs: DataFrame, carry: list[str], min_words: int = MIN_WORDS) -> DataFrame:
    """Measure and judge every text of ``docs`` (``text``, ``lang``).

    Returns a struct ``row`` with the columns named in ``carry``, and a struct
    ``quality``: ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words``, ``base_failed``, ``char_distance``, ``word_distance``,
    ``kept``. A text fails the base rules with fewer than ``min_words`` words, or if over half
    of them lie in repeated three-word windows. One that passes is kept unless it
    lies too far from its language's reference, the mean over all texts of that
    language that pass. Texts of no language share a reference of their own. A NULL
    text has no words and fails. Rows that repeat are judged, and count, one by one.
    """
    # Written out, its size is known, so the join need not shuffle the texts by language.
    common = stage(common_words(docs.select("lang", "text")), "common-words")
    measured = stage(
        docs.select(F.struct(*(F.col(f"`{c}`") for c in carry)).alias("row"), "lang", "text")
        .join(common, F.col("lang").eqNullSafe(F.col("of")), "left")
        .select("row", "lang", _measured(F.coalesce("text", F.lit("")), F.col("common_words")).alias("m"))
        .select("row", "lang", "m.*"), "measured")
    blank = F.col("n_chars") - F.col("word_chars")
    chars = [F.col("n_capitals"), F.col("n_digits"), F.col("n_symbols"), F.col("n_marks"), blank]
    chars.append(F.greatest(F.col("word_chars") - sum(chars[:4], F.lit(0)), F.lit(0)))
    known = bound(F.aggregate("common", F.lit(0).cast("long"), lambda total, x: total + x), lambda total: F.concat(
        "common", F.array(F.greatest(F.col("n_words") - total, F.lit(0)))))
    failed = ((F.col("n_words") < min_words)
              | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")))
    counted = measured.withColumns({"chars": F.array(*chars), "known": known, "base_failed": failed})

    # A language of fewer words than bins leaves the last sums NULL.
    mean = lambda column, n: F.array_compact(F.array(*(F.avg(F.get(F.col(column), F.lit(i))) for i in range(n))))
    normal = stage(
        counted.filter(~F.col("base_failed"))
        .select(F.col("lang").alias("of"), _shares(F.col("chars")).alias("chars"), _shares(F.col("known")).alias("known"))
        .groupBy("of").agg(mean("chars", CHAR_BINS).alias("normal_chars"), mean("known", WORD_BINS).alias("normal_known")),
        "language-references")
    compared = counted.join(normal, F.col("lang").eqNullSafe(F.col("of")), "left").withColumns({
        "char_distance": js_distance(F.col("chars"), F.col("normal_chars")),
        "word_distance": F.when(F.col("n_words") >= MIN_WORDS_COMPARED,
                                js_distance(F.col("known"), F.col("normal_known")))})
    kept = (~F.col("base_failed") & (F.coalesce("char_distance", F.lit(0.0)) <= MAX_CHAR_DISTANCE)
            & (F.coalesce("word_distance", F.lit(0.0)) <= MAX_WORD_DISTANCE))
    return compared.select("row", F.struct(
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        "char_distance", "word_distance", kept.alias("kept")).alias("quality"))


def keep_good(docs: DataFrame, min_words: int = MIN_WORDS_IN_CORPUS) -> DataFrame:
    """The rows of ``docs`` that the quality rules keep, with their columns as they are.

    Short texts stay if they read like others of their language, unlike with ``judge_quality``'s own minimum.
    """
    return judge_quality(docs, docs.columns, min_words=min_words).filter("quality.kept").select("row.*")
