"""The stages of the corpus pipeline on rows made up for the test."""

from __future__ import annotations

from collections import Counter

from helpers import documents, made_up_texts, odd_texts

import corpus_pipeline


def test_stages_keep_columns_and_take_effect(spark):
    texts = made_up_texts(30)
    texts += [texts[0], texts[1] + " x", *odd_texts()]
    rows = [(i, t, "en" if i % 2 else None, f"s{i % 3}", len(t or "")) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows + rows[:2], "doc_id long, text string, lang string, source string, n_chars long")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        after = spark.createDataFrame(stage(spark, docs, "").collect(), docs.schema)
        assert after.columns == docs.columns and after.count() > 0
        docs = after
    ids = Counter(r.doc_id for r in docs.collect())
    assert 30 not in ids and max(ids.values()) <= 2
    tokens = corpus_pipeline.STAGES[-1][1](spark, docs, "").collect()
    assert len(tokens) == sum(ids.values())
    assert all(r.decodes_to_text == ("▁" not in texts[r.doc_id]) for r in tokens)  # the model's sign for a space
    assert corpus_pipeline.STAGES[0][1](spark, docs.limit(0), "").count() == 0


def test_documents_with_shared_or_missing_ids_stay(spark):
    texts = made_up_texts(12)
    rows = [(None if i < 4 else 7 if i < 8 else i, t, "en", "s", len(t)) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows + rows[:6], "doc_id long, text string, lang string, source string, n_chars long")
    for stage in (corpus_pipeline.without_near_duplicates, corpus_pipeline.without_repeated_passages):
        docs = spark.createDataFrame(stage(spark, docs, "").collect(), docs.schema)
        assert sorted(docs.collect(), key=lambda r: r.text) == sorted(rows, key=lambda r: r[1])
    mixed = Counter((r.doc_id, r.text) for r in corpus_pipeline.mixed_sources(spark, docs, "").collect())
    assert set(mixed) == {r[:2] for r in rows} and max(mixed.values()) <= 2


def test_languages_are_predicted_once_a_row(spark):
    docs = documents(spark, made_up_texts(20), lang=["en"] * 20)
    kept = corpus_pipeline.in_known_language(spark, docs, "")
    assert kept._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython") == 1
