"""Near duplicates against comparing every pair of fingerprints."""

from __future__ import annotations

import random

import numpy as np
import pytest
from corpus import documents, odd_texts, prose
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from paysift.llm import near_duplicates as nd
from paysift.operators.components import connected_components


def plain_fingerprint(text, k=3):
    words = (text or "").encode().lower().split()
    runs = [b" ".join(words[i : i + k]) for i in range(max(1, len(words) - k + 1))] if words else []
    hashes = [xxh64_intdigest(r, 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(marks, bits):
    """Smallest key reachable over links of at most ``bits`` bits, by brute force."""
    best = {k: k for k in marks}
    changed = True
    while changed:
        changed = False
        for a in marks:
            for b in marks:
                if bin(marks[a] ^ marks[b]).count("1") <= bits and best[b] < best[a]:
                    best[a], changed = best[b], True
    return best


def signed(mark):
    return mark - (1 << 64) if mark >> 63 else mark


def test_fingerprints_and_components_match_all_pairs(spark):
    base = prose(5, 400)
    texts = odd_texts()[:-1] + [base, base + " tail", base.replace("river", "brook", 1), prose(6, 80), prose(7, 2)]
    got = {r.doc_id: r for r in nd.near_duplicates(documents(spark, texts), 3).collect()}
    marks = {10 + k: plain_fingerprint(t) for k, t in enumerate(texts)}
    assert {k: r.fingerprint for k, r in got.items()} == {k: signed(m) for k, m in marks.items()}
    assert {k: r.component_id for k, r in got.items()} == groups(marks, 2)


@pytest.mark.parametrize("bits", [1, 2])
@pytest.mark.parametrize("crowd", [2, 500])
def test_links_connect_all_close_fingerprints(spark, bits, crowd):
    rng = random.Random(3)
    centres = [rng.getrandbits(64) for _ in range(6)]
    marks = {c ^ sum(1 << b for b in rng.sample(range(64), rng.randrange(5))) for c in centres for _ in range(40)}
    table = spark.createDataFrame([(signed(m),) for m in marks], "mark long")
    links = nd.close_fingerprints(table, bits, crowd).collect()
    assert all(bin((a ^ b) & (1 << 64) - 1).count("1") <= bits for a, b in links)
    joined = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()} if links else {}
    expected = groups({signed(m): m for m in marks}, bits)
    assert {m: joined.get(m, m) for m in expected} == expected


def test_every_value_has_one_codeword_within_three_bits():
    values = np.random.default_rng(1).integers(0, 1 << 23, 500)
    numbers = nd.codeword_numbers(values, 23)
    assert {len(set(row)) for row in numbers.tolist()} <= {1, 6}
    flipped = values ^ 0b1000000000000000001
    assert all(set(a) & set(b) for a, b in zip(numbers.tolist(), nd.codeword_numbers(flipped, 23).tolist()))


def test_chain_and_empty_table(spark):
    chain = spark.createDataFrame([(k, k + 1) for k in range(1, 60)] + [(100, 99), (7, 7)], "a long, b long")
    got = {r.node: r.component for r in connected_components(chain).collect()}
    assert got == {**{k: 1 for k in range(1, 61)}, 99: 99, 100: 99}
    assert nd.near_duplicates(documents(spark, ["x"]).where(F.lit(False)), 3).count() == 0
    with pytest.raises(ValueError):
        nd.near_duplicates(documents(spark, ["x"]), 3, max_bits=3)
