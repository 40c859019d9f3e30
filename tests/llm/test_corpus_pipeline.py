"""Stages of the corpus pipeline on rows that share an id or have none.  All texts are made up for the tests."""

from __future__ import annotations

from corpus import SCHEMA, prose

import corpus_pipeline as cp


def table(spark, rows):
    return spark.createDataFrame([(i, t, "en", "src", len(t), "") for i, t in rows], SCHEMA)


def test_only_near_copies_are_dropped_whatever_their_ids(spark):
    texts = [prose(k, 200) for k in range(7)]
    rows = [(None, texts[0]), (None, texts[1]), (None, texts[1]), (5, texts[2]), (5, texts[3]), (7, texts[4])]
    rows += [(6, texts[4]), (None, texts[4]), (5, texts[5]), (5, texts[5]), (8, texts[6])]
    kept = cp.drop_near_duplicates(spark, table(spark, rows), "")
    assert sorted(r.text for r in kept.collect()) == sorted(texts)
    assert [r.doc_id for r in kept.where(kept.text == texts[4]).collect()] == [6]


def test_a_leaked_row_removes_only_itself(spark, tmp_path):
    leak = prose(50, 12)
    spark.createDataFrame([("q", leak)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    clean = [prose(k, 40) for k in range(4)]
    rows = [(None, clean[0]), (None, clean[1] + leak), (None, clean[1]), (3, clean[2]), (3, leak), (4, clean[3])]
    kept = cp.drop_contaminated(spark, table(spark, rows), str(tmp_path))
    assert sorted(r.text for r in kept.collect()) == sorted(clean)
