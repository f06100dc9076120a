"""The staged pipeline keeps good prose once and packs it."""

import corpus_pipeline
from made_up import ODD_TEXTS, documents, prose


def test_pipeline(spark, tmp_path):
    langs = ["en", "es"] * 30
    texts = [prose(lang, 150, i) for i, lang in enumerate(langs)]
    texts += [texts[0], texts[1] + " end"] + ODD_TEXTS
    docs = documents(spark, texts, langs + ["en", "es"] + [None] * len(ODD_TEXTS), ["a", "b"] * 31 + [None] * len(ODD_TEXTS))
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    for _, function in corpus_pipeline.STAGES[:-1]:
        docs = function(spark, docs, str(tmp_path))
        assert docs.columns[:3] == ["doc_id", "text", "lang"] and len(docs.columns) == 7
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in packed} <= set(range(60))
    assert sum(r.n_tokens for r in packed) > 60 * 150
