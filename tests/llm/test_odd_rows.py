"""Every operator over empty tables, NULL and repeated ids, and columns named like the ones operators make."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from fieldops.llm.licences import scan_licences
from fieldops.llm.near_duplicates import keep_one_per_group, near_duplicate_groups
from fieldops.llm.packing import pack
from fieldops.llm.perplexity import judge_perplexity
from fieldops.llm.source_mixing import mixed_sizes
from fieldops.llm.text_quality import judge_quality
from fieldops.llm.vector_search import top_k
from fieldops.llm.warc_derivatives import derive_records
from made_up import ODD_TEXTS, prose

CLASHING = ["a", "after", "b", "bin", "bucket", "component_id", "copies", "count", "draw", "dropped_id", "found", "from",
            "hub", "in", "m", "mix", "node", "of", "perplexity", "picked", "piece", "place", "quality", "row", "share",
            "signature", "size", "start", "threshold", "tokens"]
TEXTS = {i: prose("en" if i % 2 else "es", 150, i) for i in range(12)}


@pytest.fixture(scope="module")
def odd(spark):
    rows = [(i, text, "en" if i % 2 else "es", "s") for i, text in TEXTS.items()]
    rows += [(3, TEXTS[3], "en", "s")] * 2 + [(None, TEXTS[5], "en", None), (None, None, None, None)]
    rows += [(100 + i, text, None, None) for i, text in enumerate(ODD_TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    return docs.withColumns({name: F.lit("x") for name in CLASHING})


def test_one_row_for_each_document(spark, odd):
    trusted = odd.filter("doc_id < 12").select("doc_id")
    for found in (near_duplicate_groups(odd), scan_licences(odd), mixed_sizes(odd), judge_quality(odd, odd.columns),
                  judge_perplexity(odd, trusted), pack(odd, max_length=10_000)):
        assert found.count() == odd.count()


def test_stages_keep_columns_and_good_documents(spark, odd):
    docs = odd
    for _, function in corpus_pipeline.STAGES[:3]:
        docs = function(spark, docs, "")
        assert docs.columns == odd.columns
    assert sorted((r.doc_id is None, r.doc_id or 0) for r in docs.collect()) == [
        *((False, i) for i in TEXTS), (True, 0)]
    mixed = corpus_pipeline.mix_sources(spark, docs, "")
    assert mixed.columns == odd.columns
    assert corpus_pipeline.pack_batches(spark, mixed, "").count() == mixed.count()


def test_an_id_with_several_texts_stays_once(spark):
    rows = [(1, TEXTS[1]), (1, TEXTS[2]), (1, None), (2, TEXTS[2]), (3, None), (3, None), (4, TEXTS[4])]
    kept = keep_one_per_group(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(r.doc_id for r in kept.collect()) == [1, 3, 4]


def test_empty_tables(spark, odd):
    none = odd.limit(0)
    for _, function in corpus_pipeline.STAGES:
        assert function(spark, none, "").count() == 0
    assert scan_licences(none).count() == judge_perplexity(none, none).count() == 0
    vectors = spark.createDataFrame([], "vec_id long, vector array<long>")
    assert top_k(vectors, F.col("vec_id") == 0).count() == 0
    responses = spark.createDataFrame([], "source_id long, headers map<string,string>, block binary")
    assert derive_records(responses).count() == 0
