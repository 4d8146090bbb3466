"""Stages of the corpus pipeline on rows that share an id or have none."""

import corpus_pipeline


def _long(word: str) -> str:
    return " ".join(f"{word}{i}" for i in range(200))


def test_near_copies_with_null_and_repeated_ids(documents, spark):
    rows = [(None, _long("alone")), (None, _long("copied")), (1, _long("copied")), (2, _long("twice")), (2, _long("twice")), (3, _long("once"))]
    left = corpus_pipeline.without_near_copies(spark, documents(rows), "")
    assert left.columns == ["doc_id", "text", "component"]
    expected = [(None, _long("alone")), (1, _long("copied")), (2, _long("twice")), (3, _long("once"))]
    assert sorted(((r["doc_id"], r["text"]) for r in left.collect()), key=str) == sorted(expected, key=str)


def test_benchmark_items_in_documents_without_an_id(documents, spark, tmp_path):
    # A made-up benchmark item.
    item = "which of these rivers crosses the largest desert"
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = [(None, f"so {item} then"), (None, _long("clean")), (7, _long("clean")), (8, item)]
    left = corpus_pipeline.without_benchmark_items(spark, documents(rows), str(tmp_path))
    assert sorted(((r["doc_id"], r["text"]) for r in left.collect()), key=str) == sorted([(None, _long("clean")), (7, _long("clean"))], key=str)
