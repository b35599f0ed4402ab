"""Stages of the corpus pipeline over small made-up tables."""

from pyspark.sql import functions as F

import corpus_pipeline
from logslice.llm.storage import saved
from logslice.llm.toxicity import THRESHOLD


def test_one_row_of_repeated_documents_is_left(spark, docs):
    # Made-up texts without shared passages.
    texts = [" ".join(f"{name}{k}" for k in range(80)) for name in ("a", "b", "c", "d")]
    rows = [(1, texts[0]), (1, texts[0]), (None, texts[1]), (None, texts[1]), (3, texts[2]), (2, texts[2]), (None, texts[2]), (5, texts[3]), (5, "other"), (6, None), (6, None)]
    table = spark.createDataFrame([(i, t, None, "made up", len(t or "")) for i, t in rows], docs.schema)
    left = saved(corpus_pipeline.drop_near_duplicates(spark, table, ""), "test-left")
    got = corpus_pipeline.drop_repeated_passages(spark, left, "").select("doc_id", "text").collect()
    want = [(1, texts[0]), (None, texts[1]), (2, texts[2]), (5, texts[3]), (5, "other"), (6, None), (6, None)]
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)


def test_every_document_called_toxic_goes(spark, docs, sf01, monkeypatch):
    # Made-up scores: hundredths of the ids.
    monkeypatch.setattr(corpus_pipeline, "toxicity_scores", lambda docs, labels: docs.withColumn("score", F.col("doc_id") / 100))
    left = corpus_pipeline.drop_toxic(spark, docs, sf01)
    assert {r["doc_id"] for r in left.collect()} == {r["doc_id"] for r in docs.collect() if r["doc_id"] / 100 < THRESHOLD}


def test_contaminated_rows_go_and_no_others(spark, docs, tmp_path):
    # Made-up benchmark passage; rows share an id or have none, and have a column of their own named like the key of the rows.
    item = " ".join(f"word{k}" for k in range(30))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    rows = [(None, f"before {item}"), (None, "clean"), (4, item), (4, "clean too"), (5, None)]
    table = spark.createDataFrame([(i, t, None, "made up", len(t or ""), "own") for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long, row_key string")
    left = corpus_pipeline.drop_contaminated(spark, table, str(tmp_path))
    assert left.columns == table.columns
    assert sorted(map(str, ((r["doc_id"], r["text"], r["row_key"]) for r in left.collect()))) == sorted(map(str, [(None, "clean", "own"), (4, "clean too", "own"), (5, None, "own")]))
