"""Stages of the corpus pipeline on small rows."""

from __future__ import annotations

import corpus_pipeline


def test_repeated_rows_and_rows_without_an_id(spark):
    words = [f"word{i}" for i in range(60)]
    text, near, other = " ".join(words), " ".join([*words, "more"]), " ".join(reversed(words))
    rows = [(1, text), (2, near), (3, other), (4, None)]
    docs = spark.createDataFrame([*rows, *rows, (None, "a text without an id"), (None, "and one more of these")], "doc_id long, text string")
    kept = corpus_pipeline.drop_near_copies(spark, docs, "").collect()
    assert sorted((r["doc_id"] or 0, r["text"] or "") for r in kept) == [
        (0, "a text without an id"), (0, "and one more of these"), (1, text), (3, other), (4, "")]


def test_texts_are_judged_before_any_is_dropped(spark, tmp_path):
    spark.createDataFrame([(1, 0), (2, 0)], "doc_id long, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    rows = [(1, "one"), (1, "one"), (2, None), (None, "no id")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.drop_toxic(spark, docs, str(tmp_path))
    assert "MapInArrow" not in kept._jdf.queryExecution().toString()
    assert sorted(map(str, kept.collect())) == sorted(map(str, docs.collect()))


def test_repeated_and_missing_ids_of_dropped_documents(spark):
    docs = spark.createDataFrame([(1, "one"), (2, "two"), (2, "too"), (None, "no id")], "doc_id long, text string")
    dropped = spark.createDataFrame([(2,), (2,), (None,)], "doc_id long")
    assert {r["text"] for r in corpus_pipeline.without(docs, dropped).collect()} == {"one", "no id"}
