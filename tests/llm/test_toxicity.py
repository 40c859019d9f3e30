"""Toxicity scores on held-out made-up texts."""

from __future__ import annotations

import numpy as np
from corpus import documents, prose

from paysift.llm import toxicity as tx


def test_held_out_texts_are_told_apart(spark):
    texts = [prose(k, 40) + (("gnarf", "blorp")[k % 2] + " you " if k % 3 == 0 else "") + prose(k + 5000, 40) for k in range(900)]
    docs = documents(spark, texts)
    labels = spark.createDataFrame([(10 + k, int(k % 3 == 0)) for k in range(600)] + [(None, 1), (5, None)], "doc_id long, toxic int")
    weights = tx.train_toxicity(docs, labels)
    assert 0 < np.count_nonzero(weights) < 2000
    rest = tx.score_toxicity(docs.where("doc_id >= 610"), weights).collect()
    assert len(rest) == 300
    assert all((r.toxicity >= 0.7) == (r.doc_id % 3 == 1) for r in rest)


def test_odd_texts_and_missing_labels(spark):
    docs = documents(spark, [None, "", "a", "a"])
    none = tx.train_toxicity(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert not none.any()
    scored = tx.score_toxicity(docs, none, score="lang")
    assert scored.columns.count("lang") == 1 and [r.lang for r in scored.collect()] == [0.5] * 4


def test_all_words_count_however_long_the_text():
    assert set(tx.features(b"last")) <= set(tx.features(b"filler " * 200_000 + b"last"))
