"""The corpus pipeline over tables with nulls, repeated rows and repeated keys."""

import corpus_pipeline
from lakeforge.llm.common import stored


def test_stages_hand_documents_on(spark, odd_root):
    source = docs = spark.read.parquet(f"{odd_root}/documents.parquet")
    sizes = {"documents": docs.count()}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == source.columns
        docs = stored(stage(spark, docs, odd_root), f"test_{name}")
        sizes[name] = docs.count()
    assert sizes["documents"] > sizes["toxicity"] >= sizes["language"] > sizes["near_duplicates"] > 0
    assert sizes["tokens"] == sizes["mixing"] > 0
    assert docs.join(source, "doc_id", "left_anti").count() == 0
    assert docs.where("n_tokens <> size(token_ids) or n_tokens = 0").count() == 0


def test_documents_without_language_labels_stay(spark):
    docs = spark.createDataFrame([(1, "some words", None), (2, "12 !", None), (3, None, None)], "doc_id bigint, text string, lang string")
    assert [r.doc_id for r in corpus_pipeline.drop_unidentified(spark, docs, "").collect()] == [1]


def test_documents_without_id_stay(spark):
    text = "one two three four five six"
    docs = spark.createDataFrame([(1, text), (2, text), (None, text), (None, text)], "doc_id bigint, text string")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()
    assert sorted(r.doc_id or 0 for r in kept) == [0, 0, 1]
    classes = corpus_pipeline.near_duplicates.near_duplicate_classes(docs)
    assert classes.count() == 4 and classes.where("doc_id is null and kept and class_rows = 1").count() == 2


def test_repeated_rows_leave(spark):
    text = "one two three four five six"
    docs = spark.createDataFrame([(1, text), (1, text), (2, text), (3, "other words"), (3, "other words")], "doc_id bigint, text string")
    assert sorted(r.doc_id for r in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()) == [1, 3]
