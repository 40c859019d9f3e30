"""Repeated passages against looking up every window of every text."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from corpus import documents, odd_texts, prose
from pyspark.sql import functions as F

from paysift.llm import repeated_passages as rp


def plain_spans(texts, length):
    """Spans per text, from a table of all windows."""
    seen = Counter(t[k : k + length] for t in texts for k in range(len(t) - length + 1))
    out = []
    for t in texts:
        hit = bytearray(len(t))
        for k in range(len(t) - length + 1):
            if seen[t[k : k + length]] > 1:
                hit[k : k + length] = b"\1" * length
        edges = [k for k in range(len(t) + 1) if (hit[k - 1] if k else 0) != (hit[k] if k < len(t) else 0)]
        out.append(list(zip(edges[::2], edges[1::2])))
    return out


def passages(seed):
    """Texts that share passages of many lengths, near copies, exact copies and periodic text; made up for the test."""
    rng = random.Random(seed)
    shared = [prose(100 + k, 60) for k in range(4)]
    texts = [prose(200 + k, 20) + shared[k % 4][: rng.randrange(100, 400)] + prose(300 + k, 20) for k in range(30)]
    long = prose(7, 900)
    texts += [long, long.replace("7", "8", 3), long[:3000] + "!" + long[3000:], shared[1] + shared[2] + shared[1]]
    # The last part of this one repeats after 11 bytes, and nowhere else.
    texts.append(prose(8, 40) + "eleven chr " * 20 + prose(9, 3))
    return texts + ["ab" * 900, "xy" + "ab" * 120, "a" * 199, "a" * 200, "é" * 99 + "a" * 200, *odd_texts()[:-1]]


@pytest.mark.parametrize("crowd", [3, rp.CROWD])
def test_spans_match_a_table_of_all_windows(spark, monkeypatch, crowd):
    monkeypatch.setattr(rp, "INDEX_BYTES", 5000)
    texts = passages(1)
    rows = rp.remove_repeats(documents(spark, texts).repartition(3), crowd=crowd).collect()
    got = {r.doc_id: r for r in rows}
    raw = [(t or "").encode() for t in texts]
    for k, spans in enumerate(plain_spans(raw, 200)):
        row = got[10 + k]
        assert [tuple(s) for s in row.spans] == spans, k
        gone = {p for a, b in spans for p in range(a, b)}
        assert row.kept == bytes(c for p, c in enumerate(raw[k]) if p not in gone)
        assert row.n_bytes == len(raw[k])


def test_windows_cut_at_any_place_keep_their_marks(monkeypatch):
    import numpy as np

    data = np.frombuffer("".join(prose(k, 80) for k in range(9)).encode(), np.uint8)
    bounds = np.array([0, 0, 700, 950, len(data)])

    def marks():
        runs = [r for part in rp.WindowMarks(200).runs(data, bounds) for r in zip(*(c.tolist() for c in part))]
        return {(t, w): m for t, a, b, m, _ in runs for w in range(a, b + 1)}

    whole = marks()
    assert set(whole) == {(t, w) for t in range(4) for w in range(bounds[t + 1] - bounds[t] - 199)}
    monkeypatch.setattr(rp, "WINDOWS_AT_ONCE", 333)
    assert marks() == whole


@pytest.mark.parametrize("letters", [1, 2, 20])
def test_run_ends_find_every_repeat(letters):
    rng = random.Random(letters)
    strings = [bytes(rng.randrange(letters) for _ in range(rng.randrange(1, 90))) for _ in range(25)] + [b"\xff" * 30] * 2
    assert rp.repeated_within(strings, 6) == plain_spans(strings, 6)


def test_empty_table(spark):
    assert rp.remove_repeats(documents(spark, ["x"]).where(F.lit(False))).count() == 0
