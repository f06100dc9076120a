"""From raw documents to packed training batches.

``run`` passes the ``documents`` table of a folder through the stages in order. Each
stage's result is written to the cluster's shared folder and read again by the
next, so a failure repeats one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from fieldops.llm.language_id import keep_identified, train_language_model
from fieldops.llm.near_duplicates import keep_one_per_group
from fieldops.llm.packing import pack
from fieldops.llm.source_mixing import mix
from fieldops.llm.staging import stage
from fieldops.llm.text_quality import keep_good


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in no recognisable language."""
    return keep_identified(docs, train_language_model(docs))


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    return keep_good(docs)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return keep_one_per_group(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents until every source has its share."""
    return mix(docs)


def pack_batches(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every document to training batches of similar lengths."""
    return pack(docs)


STAGES = [
    ("language ID", identify_language),
    ("quality rules", apply_quality_rules),
    ("n-gram Jaccard join", remove_near_duplicates),
    ("mixing sources to target weights", mix_sources),
    ("packing", pack_batches),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` of ``sf_dir``; returns the last one's result."""
    docs = spark.read.parquet(os.path.join(sf_dir, "documents.parquet"))
    for _, function in STAGES:
        docs = stage(function(spark, docs, sf_dir), "corpus")
    return docs
