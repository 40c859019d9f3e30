"""Repetition measures against comparing all runs of words."""

from __future__ import annotations

import random
import re

from corpus import documents, odd_texts, prose

from paysift.llm.repetition import judge_repetition, measure_repetition


def plain(text, least=10):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)

    def inside(n):
        seen, hit = {}, set()
        for k in range(len(words) - n + 1):
            seen.setdefault(tuple(words[k : k + n]), []).append(k)
        for places in seen.values():
            if len(places) > 1:
                hit.update(p + j for p in places for j in range(n))
        return len(hit)

    longest = next((n for n in range(len(words) - 1, 0, -1) if inside(n)), 0)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    symbols = sum(c in "#*$%&|<>" for c in text)
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), inside(3), inside(least), longest


def test_measures_match_brute_force(spark):
    rng = random.Random(2)
    texts = odd_texts()[:-1] + ["a " * 300, "a b " * 40 + "c", "ñ ñ ñ\nñ ñ ñ\n#*$%&|<>", prose(3, 50) * 3 + "end"]
    texts += [" ".join(rng.choice("abc") for _ in range(n)) for n in (5, 30, 90, 150)]
    texts += [prose(8, 30) + "x " + prose(8, 30) + prose(9, 10)]
    names = "n_words word_chars n_symbols n_dup_lines n_repeat_words covered_words longest_repeat".split()
    got = {r.doc_id: tuple(r[n] for n in names) for r in measure_repetition(documents(spark, texts)).collect()}
    for k, text in enumerate(texts):
        assert got[10 + k] == plain(text), (k, text)


def test_only_repetitive_texts_are_rejected(spark):
    passage = prose(4, 260)
    docs = documents(spark, [prose(1, 2000), passage + prose(2, 3000) + passage, (prose(3, 12) + "\n") * 9, None, ""])
    got = [r.repetitive for r in judge_repetition(docs).orderBy("doc_id").collect()]
    assert got == [False, True, True, False, False]
    assert judge_repetition(docs.where("false")).count() == 0
