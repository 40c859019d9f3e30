"""The filter audit against applying the filters one by one, in every order."""

from __future__ import annotations

import re
from collections import Counter
from itertools import permutations

from corpus import documents, odd_texts, prose
from pyspark.sql import functions as F

from paysift.llm.filter_audit import audit_filters


def failures(text, smaller_texts):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return {
        "A": len(words) < 50,
        "B": 100 * len(set(words)) < 65 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
        "D": bool(re.search(r"[#$%&*|]", text)),
        "E": text in smaller_texts,
    }


def plain_audit(rows, quality, toxic):
    """Rows of (doc_id, text, source), filtered step by step."""
    parts, out = {}, {}
    for doc_id, text, source in rows:
        smaller = {t or "" for i, t, _ in rows if doc_id is not None and i is not None and i < doc_id}
        parts.setdefault(source or "", []).append((doc_id, failures(text or "", smaller)))
    for part, docs in parts.items():
        shapley = Counter()
        for order in permutations("ABCDE"):
            left = docs
            for step, name in enumerate(order, 1):
                gone = [d for d in left if d[1][name]]
                left = [d for d in left if not d[1][name]]
                shapley[name] += len(gone)
                out[part, "".join(order), step] = [
                    len(left),
                    len(gone),
                    sum(f[name] for _, f in docs) - len(gone),
                    sum(f[name] and sum(f.values()) == 1 for _, f in docs),
                    sum(i in quality for i, _ in gone),
                    sum(i in toxic for i, _ in gone),
                    name,
                ]
        for key, row in out.items():
            if key[0] == part:
                row[-1] = shapley[row[-1]]
    return out


def test_audit_matches_filters_applied_in_order(spark):
    varied = " ".join(f"w{k}" for k in range(70))
    texts = odd_texts()[:-1] + [varied, varied, varied + " #", varied.upper(), "no " * 80, "NO$ " * 9, "é|É", prose(3, 90)]
    rows = [(k, t, [None, "", "web", "books"][k % 4]) for k, t in enumerate(texts)]
    rows += [(None, varied, "web"), (None, varied, "web"), (6, varied, "web"), (6, varied, "books")]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, source string, part int")
    tags = [(7, 1, 0), (7, 0, 1), (8, 1, None), (3, None, 1), (None, 1, 1), (99, 1, 1), (0, 0, 0), (10, 0, 1)]
    labels = spark.createDataFrame(tags, "doc_id long, quality int, toxic int")
    got = {(r[0], r[1], r[2]): list(r[3:]) for r in audit_filters(docs, labels).collect()}
    assert got == plain_audit(rows, {7, 8}, {7, 3, 10})


def test_empty_table_gives_an_empty_report(spark):
    docs = documents(spark, ["x"]).where(F.lit(False))
    assert audit_filters(docs, spark.createDataFrame([], "doc_id long, quality int, toxic int")).count() == 0
