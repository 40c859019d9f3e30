"""Language model against plain counting, and its coded sequences against sorted lists."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest
from corpus import documents, odd_texts, prose

from paysift.llm import language_model as lm
from paysift.llm.elias_fano import Sorted, mapped


def ring(text):
    words = (text or "").encode().lower().split()
    return list(zip([b"", *words], [*words, b""]))


@pytest.mark.parametrize("shard_bytes", [1 << 25, 20_000])
def test_scores_match_plain_counts(spark, monkeypatch, shard_bytes):
    monkeypatch.setattr(lm, "SHARD_BYTES", shard_bytes)
    texts = odd_texts() + [prose(k, 300) for k in range(40)] + ["unseen wörds only"]
    docs = documents(spark, texts)
    model = lm.train_language_model(docs.where("doc_id % 5 <> 0 and doc_id < 58"))
    train = [t for k, t in enumerate(texts) if (10 + k) % 5 and 10 + k < 58]
    pairs = Counter(p for t in train for p in ring(t))
    words = Counter(w for t in train for _, w in ring(t))
    total = sum(words.values())
    assert (model.tokens, model.words) == (total, len(words))
    assert model.shards > 1 or shard_bytes > 20_000
    got = lm.score_texts(docs, model).collect()
    assert len(got) == len(texts)
    for r in got:
        tokens = ring(texts[r.doc_id - 10])
        assert (r.n_tokens, r.n_known) == (len(tokens), sum(words[w] > 0 for _, w in tokens))
        assert r.base_score == pytest.approx(sum(math.log10((words[w] + 1) / (total + len(words) + 1)) for _, w in tokens))
        exact = sum(
            math.log10((pairs[p, w] + lm.PRIOR * max(words[w], 1) / (total + 1)) / (words[p] + lm.PRIOR)) for p, w in tokens
        )
        assert abs(r.score - exact) <= len(tokens) * lm.STEP / 2 / math.log(10) + 1e-6


def test_terms_of_very_frequent_pairs_are_not_cut_off():
    counts = np.array([1, 10**6, 10**9, 10**12])
    words = np.arange(4)
    row = lm._trie(0, words, words, counts, 10**13, {})
    exact = np.log(counts + lm.PRIOR * counts / (10**13 + 1))
    assert np.abs(lm.LOWEST + lm.STEP * mapped(row["terms"]) - exact).max() <= lm.STEP / 2 + 1e-9


def test_repeated_rows_and_empty_tables(spark):
    docs = documents(spark, ["a b a", "c"])
    model = lm.train_language_model(docs)
    twice = sorted(map(tuple, lm.score_texts(docs.union(docs), model).collect()))
    once = sorted(map(tuple, lm.score_texts(docs, model).collect()))
    assert twice[::2] == twice[1::2] == once
    untrained = lm.train_language_model(docs.where("false"))
    assert [r.n_known for r in lm.score_texts(docs, untrained).collect()] == [0, 0]
    assert lm.score_texts(docs.where("false"), model).count() == 0


@pytest.mark.parametrize("n", [0, 1, 7, 5000])
def test_successor_search(n):
    rng = np.random.default_rng(n)
    values = np.sort(rng.integers(0, 1 << 40, n))
    width, low, high = Sorted.encode(values, 1 << 40)
    coded = Sorted.load(n, width, mapped(low), mapped(high))
    targets = np.concatenate([values, values + 1, rng.integers(0, 1 << 40, 50)])
    targets = targets[targets < 1 << 40]
    place, equal = coded.successor(targets)
    assert place.tolist() == np.searchsorted(values, targets).tolist()
    assert equal.tolist() == np.isin(targets, values).tolist()
    assert len(low) * 8 <= n * (width + 1) + 80
