"""Stages decide about rows, whatever their ids."""

import random

import corpus_pipeline


def test_missing_and_repeated_ids_do_not_blur_decisions(spark, tmp_path):
    rng = random.Random(6)
    a, b, c, item = (" ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(60)) for _ in range(4))
    rows = [(1, a), (2, a), (2, b), (None, b), (3, c), (3, c), (None, f"{c} {item}"), (4, item)]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t)) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    found = corpus_pipeline.one_of_each(spark, docs, str(tmp_path))
    once = [(1, a), (2, b), (3, c), (None, f"{c} {item}"), (4, item)]
    assert sorted(((r.doc_id, r.text) for r in found.collect()), key=repr) == sorted(once, key=repr)
    found = corpus_pipeline.unleaked(spark, docs, str(tmp_path))
    assert sorted(((r.doc_id, r.text) for r in found.collect()), key=repr) == sorted(rows[:6], key=repr)


def test_leaked_documents_are_found_without_storing_texts(spark, tmp_path, monkeypatch):
    stored = []
    monkeypatch.setattr(corpus_pipeline, "materialize", lambda df: stored.append(df.columns) or df)
    docs = spark.createDataFrame([(1, "a b c", "en", "s", 5)], "doc_id long, text string, lang string, source string, n_chars long")
    spark.createDataFrame([(1, "a b c d e f")], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    corpus_pipeline.unleaked(spark, docs, str(tmp_path))
    assert stored == [["row_id"]]
