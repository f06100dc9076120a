"""Each operator of this package applied to the tables of one folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldops.llm.language_id import language_of, train_language_model
from fieldops.llm.lattice_duplicates import similar_vectors
from fieldops.llm.licences import scan_licences
from fieldops.llm.near_duplicates import Threshold, near_duplicate_groups
from fieldops.llm.packing import pack
from fieldops.llm.perplexity import judge_perplexity
from fieldops.llm.source_mixing import mixed_sizes
from fieldops.llm.text_quality import judge_quality
from fieldops.llm.url_rules import host_of, path_of, url_judge
from fieldops.llm.vector_search import scaled, top_k


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(tables_dir, f"{name}.parquet"))


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and quality verdict of every document."""
    return judge_quality(_table(spark, tables_dir, "documents"), ["doc_id"]).select("row.doc_id", "quality.*")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bucket, batch and slot of every document or piece of one."""
    return pack(_table(spark, tables_dir, "documents"))


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document a mix of all sources takes."""
    return mixed_sizes(_table(spark, tables_dir, "documents"))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document: 85 % of four-word runs in common."""
    return near_duplicate_groups(_table(spark, tables_dir, "documents"), Threshold(percent=85, n=4))


def languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted language of every document.

    A third of the ids, by checksum, is held out of the training, so the
    predictions for these measure the model.
    """
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    model = train_language_model(docs.filter(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"), language_of(F.col("text"), model).alias("found"))
            .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five highest inner products of every fiftieth vector with all others."""
    vectors = _table(spark, tables_dir, "embeddings").select("vec_id", scaled(F.col("embedding")).alias("vector"))
    return top_k(vectors, F.col("vec_id") % 50 == 0)


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of every vector among those of its label with a cosine of at least 0.98."""
    return similar_vectors(_table(spark, tables_dir, "embeddings").select("vec_id", "label", F.col("embedding").alias("vector")))


# What the crawl takes in: English pages of example.com only below www, no Spanish or French ones of .net hosts.
CRAWL_RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}


def judged_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Host, path and verdict of every page's url."""
    judge = url_judge(spark, CRAWL_RULES)
    parts = _table(spark, tables_dir, "pages").select(
        "page_id", F.coalesce(host_of(F.col("url")), F.lit("")).alias("host"),
        F.coalesce(path_of(F.col("url")), F.lit("")).alias("path"))
    return parts.withColumn("found", judge("host", "path")).select("page_id", "host", "path", "found.*")


def perplexity_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Perplexity and verdict of every document, by a model of the ones labelled good."""
    trusted = _table(spark, tables_dir, "labels").filter("quality = 1 AND toxic = 0")
    return judge_perplexity(_table(spark, tables_dir, "documents"), trusted)


def declared_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences that every document declares."""
    return scan_licences(_table(spark, tables_dir, "documents"))
