"""License notices against comparing every line and every run of words with every template."""

from __future__ import annotations

import math

from corpus import documents, odd_texts, prose

from paysift.llm import licenses as li
from paysift.llm.words import letter_words


def test_join_loses_no_block(spark):
    half = "Redistribution and use in source and binary forms, with or without changes, are permitted"
    texts = odd_texts() + [prose(k, 30) + "\n" + t + "\n" + prose(k, 9) for k, t in enumerate(li.TEMPLATES.values())]
    texts += [half, "licensed the under mit", "General Public\nLicense; all rights reserved, All rights reserved CC-BY"]
    for threshold in (0.9, 0.5):
        for r in li.find_licenses(documents(spark, texts), threshold=threshold).collect():
            text = texts[r.doc_id - 10] or ""
            words = letter_words(text.encode())
            expected = set()
            for label, template in li.TEMPLATES.items():
                want = set(letter_words(template.encode()))
                shares = [len(want & set(letter_words(line.encode()))) / len(want) for line in text.split("\n")]
                width = math.ceil(len(letter_words(template.encode())) / threshold - 1e-9)
                shares += [len(want & set(words[k : k + width])) / len(want) for k in range(len(words))]
                if max(shares) >= threshold - 1e-9:
                    expected.add(label)
            assert set(r.templates) == expected
            phrases = [p.encode().split() for p in li.PHRASES.values()]
            assert r.places == sorted(k for p in phrases for k in range(len(words)) if words[k : k + len(p)] == p)
            assert r.n_words == len(words) and 0 <= r.score <= 1
    assert li.find_licenses(documents(spark, texts).where("false")).count() == 0


def test_notices_wrapped_over_lines_are_found(spark):
    texts = [
        "# Redistribution and use in source and binary forms, with or without\n# modification, are permitted provided that",
        " * This Source Code Form is subject to the terms of the Mozilla Public\n * License, v. 2.0. If a copy of the MPL",
    ]
    found = li.find_licenses(documents(spark, texts)).orderBy("doc_id").collect()
    assert [r.templates for r in found] == [["bsd"], ["mpl-2.0"]]
