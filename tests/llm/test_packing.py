"""Packing: nothing lost, nothing over capacity, no conflicts, and the tightest bin wins."""

from __future__ import annotations

from collections import defaultdict

from corpus import documents, odd_texts, prose

from paysift.llm.packing import Bins, pack_documents, pieces


def test_round_trip_and_constraints(spark):
    texts = odd_texts() + [prose(k, 5 + 37 * k % 300) for k in range(200)] + [prose(400, 100)] * 30
    docs = documents(spark, texts)
    rows = pack_documents(docs, capacity=256, block_rows=60).collect()
    whole, bins = defaultdict(list), defaultdict(list)
    for r in rows:
        whole[r.doc_id].append(r)
        bins[r.bin_id].append(r)
    for k, text in enumerate(texts):
        parts = sorted(whole[10 + k], key=lambda r: r.piece)
        assert "".join(p.text or "" for p in parts) == (text or "")
        assert sum(p.n_tokens for p in parts) == len((text or "").split()) + 1
    by_id = dict(zip(range(10, 10 + len(texts)), texts))
    for held in bins.values():
        held.sort(key=lambda r: r.bin_start)
        assert held[0].bin_start == 0 and held[-1].bin_start + held[-1].n_tokens <= 256
        assert all(a.bin_start + a.n_tokens == b.bin_start for a, b in zip(held, held[1:]))
        assert len({r.source for r in held}) == len(held)
        named = [by_id[r.doc_id] for r in held if by_id[r.doc_id] is not None]
        assert len(set(named)) == len(named)
    assert pack_documents(docs.where("false")).count() == 0


def test_tightest_compatible_bin_is_found():
    bins = Bins(100)
    assert [bins.place(60, "a", 1), bins.place(70, "b", 2), bins.place(50, "c", 3)] == [(0, 0), (1, 0), (2, 0)]
    assert bins.place(25, "d", 4) == (1, 70)
    assert bins.place(30, "a", 5) == (2, 50)
    assert bins.place(30, "e", 1) == (3, 0)


def test_pieces_fill_sequences_exactly():
    assert pieces("a b c d", 4) == [("a b c d", 4), ("", 1)]
    assert pieces(" a b  c d e", 4) == [(" a b  c d ", 4), ("e", 2)]
    assert pieces(None, 4) == [(None, 1)]
