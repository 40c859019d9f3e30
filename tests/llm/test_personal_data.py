"""Personal data against plain regular expressions.  All addresses and numbers are made up for the tests."""

from __future__ import annotations

import re

from corpus import documents, odd_texts

from paysift.llm import personal_data as pd_

PATTERNS = (
    r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    r"[0-9]([\x20-]?[0-9])+",
    r"\+[0-9][\x20().0-9-]+[0-9]",
)


def luhn(digits):
    total = 0
    for k, c in enumerate(reversed(digits)):
        d = int(c) * (1 + k % 2)
        total += d - 9 * (d > 9)
    return total % 10 == 0


def accepted(kind, match):
    digits = re.sub("[^0-9]", "", match)
    return (
        True,
        kind == 1 and all(int(p) <= 255 for p in match.split(".")),
        14 <= len(digits) <= 19 and luhn(digits or "1"),
        10 <= len(digits) <= 15,
    )[kind]


def plain(text):
    return sorted(
        (m.start(), k, m.end()) for k, p in enumerate(PATTERNS) for m in re.finditer(p, text or "") if accepted(k, m[0])
    )


TEXTS = [
    "Write to joé.first+tag@mail.example.com, or a@b.c%d@e.f; not x@y or @host.com.",
    "Hosts 10.0.0.1 and 256.1.1.1, 1.2.3.4.5.6.7.8, 0001.2.3.004, 99999999999999999999999999999999999999999.1.1.1",
    "Cards 4111 1111 1111 1111, 4111-1111-1111-1112 and 5500000000000004 4111111111111111",
    "Call +1 (017) 555-7713 or +49.30.1234567, +1 2, ++12345678901, +1234567890123456 now",
    "Ünïcode ☂ 😀 +1 (974) 555-3436 😀 mail@example.org",
    "9" * 5000 + " " + "a" * 20000 + "@" + "b." * 3000 + "c",
]


#: Long tables of numbers.
TABLES = [sep.join(str(10 + k * k % 90) for k in range(n)) for sep, n in ((",", 100_000), (", ", 20_000), (" ", 5_000))]


def test_strict_spans_match_regular_expressions(spark):
    texts = odd_texts() + TEXTS + TABLES
    docs = documents(spark, texts)
    found = pd_.find_personal_data(docs, pd_.Selector()).collect()
    assert len(found) == len(texts)
    for r in found:
        assert [(s.start, s.kind, s.stop) for s in r.pii] == plain(r.text)


def test_redaction_leaves_no_span_and_keeps_the_rest(spark):
    docs = documents(spark, TEXTS[:1] + TEXTS[4:5] + [None, "nothing here"])
    cleaned = [r.text for r in pd_.redact(pd_.find_personal_data(docs, pd_.Selector())).orderBy("doc_id").collect()]
    assert cleaned == [
        "Write to joé[email], or [email][email]; not x@y or @host.com.",
        "Ünïcode ☂ 😀 [phone] 😀 [email]",
        None,
        "nothing here",
    ]


def test_trees_add_loosely_written_numbers_and_skip_failed_cards(spark):
    texts = []
    for k in range(120):
        texts.append(f"please call +1 ({200 + k}) 555-{1000 + k} today")
        texts.append(f"order 4000 0000 0000 {1000 + 7 * k} was sent, item {k}")
    selector = pd_.fit_selector(documents(spark, texts))
    assert selector.trees and set(selector.thresholds) >= {pd_.PHONE}
    probe = documents(spark, ["please call 1 (212) 555-0100 today", "order 4000 0000 0000 1001 was sent", "in 1999 and 2004"])
    added = [[(s.kind, s.strict) for s in r.pii] for r in pd_.find_personal_data(probe, selector).orderBy("doc_id").collect()]
    assert added == [[(pd_.PHONE, False)], [], []]

    rows = [
        ("call 212-555-0100 415-555-0199 now", ["212-555-0100", "415-555-0199"]),
        ("call 212-555-0100 10.0.0.1", ["212-555-0100", "10.0.0.1"]),
        ("call 212-555-0100x12", ["212-555-0100"]),
        ("call 1 (212) 555-0100 today", ["1 (212) 555-0100"]),
    ]
    found = pd_.find_personal_data(documents(spark, [text for text, _ in rows]), selector).orderBy("doc_id").collect()
    assert [[r.text[s.start : s.stop] for s in r.pii] for r in found] == [numbers for _, numbers in rows]


def test_kinds_outside_the_fitted_sample_get_a_threshold(spark):
    texts = [f"call +1 ({200 + k}) 555-{1000 + k} for order 4000 0000 0000 {1000 + 7 * k}" for k in range(200)]
    docs = documents(spark, texts + ["host 10.0.0.1", "write to mail@example.org"])
    assert set(pd_.fit_selector(docs, max_docs=20).thresholds) >= {pd_.EMAIL, pd_.IP, pd_.PHONE}


def test_numbers_written_alike_are_proposed_one_by_one(spark):
    docs = documents(spark, ["call 212 555 0100 415 555 0199 now", "4000 0000 0000 1001", "1 2 3 4 5 6 7 8 9 " * 200])
    rows = pd_.with_candidates(docs, "text").orderBy("doc_id").collect()
    found = [[s.found for group in r._loose for s in group] for r in rows]
    assert found == [["212 555 0100", "415 555 0199"], ["4000 0000 0000 1001"], []]


def test_no_examples_give_an_empty_selector(spark):
    assert pd_.fit_selector(documents(spark, ["plain words"])) == pd_.Selector()
    assert pd_.fit_selector(documents(spark, ["x"]).where("false")) == pd_.Selector()
