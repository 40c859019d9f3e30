"""Benchmark passages against a window-by-window search."""

from __future__ import annotations

import re

import pyarrow.parquet as pq
from corpus import documents, odd_texts, prose

from paysift.llm import decontamination as dc

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def plain(text, items, size=10):
    """Hit words and matched items of one text, by brute force."""
    have, hit, found = words(text), set(), set()
    for item, body in items:
        want = words(body)
        for k in range(max(1, len(want) - size + 1) if want else 0):
            window = want[k : k + size]
            for at in range(len(have) - len(window) + 1):
                if have[at : at + len(window)] == window:
                    hit |= set(range(at, at + len(window)))
                    found.add(str(item))
    return len(have), len(hit), sorted(found)


def test_matches_equal_brute_force(spark):
    leak = prose(20, 25)
    items = [(1, leak), (2, prose(21, 12)), (3, "Short item"), (4, None), (5, " ,"), (30, leak), (6, prose(22, 40))]
    middle = " ".join(leak.split()[3:20])
    texts = odd_texts()[:-1] + [prose(23, 500) + middle.upper() + " " + prose(24, 9), "a short ITEM, short item!", leak + leak]
    texts += [" ".join(leak.split()[:9]), prose(21, 12)[:-8], prose(25, 3000) + leak]
    table = spark.createDataFrame(items, "item_id long, text string")
    got = {r.doc_id: r for r in dc.find_passages(documents(spark, texts), table).collect()}
    assert len(got) == len(texts)
    for k, text in enumerate(texts):
        r = got[10 + k]
        assert (r.n_words, sum(s.last - s.first for s in r.spans), r["items"]) == plain(text, items), k


def test_blocks_of_the_benchmark_give_the_same(spark, monkeypatch):
    items = spark.createDataFrame([(k, prose(k, 15)) for k in range(12)], "item_id long, text string")
    docs = documents(spark, [prose(90, 40) + prose(k, 15) + prose(k + 1, 15) for k in range(11)])
    once = sorted(map(tuple, dc.find_passages(docs, items).collect()))
    monkeypatch.setattr(dc, "BLOCK_BYTES", 400)
    assert sorted(map(tuple, dc.find_passages(docs, items).collect())) == once


def test_the_index_is_stored_in_small_groups(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(dc, "SEGMENT_WORDS", 500)
    monkeypatch.setattr(dc, "GROUP_BYTES", 10_000)
    docs = documents(spark, [prose(k, 100) for k in range(80)]).coalesce(1)
    assert dc.build_index(docs, f"{tmp_path}/index", 12).count() > 10
    (file,) = (tmp_path / "index").glob("*.parquet")
    stored = pq.ParquetFile(file).metadata
    assert max(stored.row_group(k).num_rows for k in range(stored.num_row_groups)) <= 5


def test_near_matches_allow_displaced_words(spark):
    passage = "one two three four five six seven eight nine ten"
    items = spark.createDataFrame([(1, passage)], "item_id long, text string")
    docs = documents(spark, [passage.replace("five", "five extra"), passage.replace("five", ""), passage[::-1]])
    got = {r.doc_id: (r["items"], r.near_items) for r in dc.find_passages(docs, items).collect()}
    assert got == {10: ([], ["1"]), 11: ([], []), 12: ([], [])}


def test_empty_tables(spark):
    items = spark.createDataFrame([], "item_id long, text string")
    docs = documents(spark, ["some words here"])
    assert [r["items"] for r in dc.find_passages(docs, items).collect()] == [[]]
    assert dc.find_passages(docs.where("false"), items).count() == 0
