"""The corpus pipeline on rows whose doc_id is missing or repeated."""

import random

import corpus_pipeline


def test_every_row_is_a_document(spark, tmp_path):
    rng = random.Random(6)
    text = lambda: " ".join(f"w{rng.randrange(10**6)}" for _ in range(80))
    same, first, second, unnamed, other = (text() for _ in range(5))
    # made-up documents: two equal rows, two texts with one doc_id, two rows without any
    rows = [(1, same), (1, same), (2, first), (2, second), (None, unnamed), (None, other), (3, text())]
    spark.createDataFrame([(i, t, "en", "a", len(t)) for i, t in rows], "doc_id bigint, text string, lang string, source string, n_chars bigint").write.parquet(
        f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(2, 1, 0)], "doc_id bigint, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, "not in any text")], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert result.columns == ["doc_id", "text", "lang", "source", "n_chars", "taken"]
    assert sorted((r.doc_id or 0, r.text) for r in result.collect()) == sorted((i or 0, t) for i, t in rows[1:])
