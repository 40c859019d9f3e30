"""Vector codes against comparing every part with every entry."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from paysift.llm import vector_codes as vc

SCHEMA = "vec_id long, embedding array<float>, label int, error string"


def plain_codes(rows, parts, entries, rounds):
    """The same codes in plain Python integers."""
    rows = sorted((i, v, tag) for i, v, tag in rows if v and all(x is not None and math.isfinite(x) for x in v))
    cells = [[math.floor(1024 * x) for x in v] for _, v, _ in rows]
    width = len(cells[0]) // parts
    cut = [[c[k * width : (k + 1) * width] for c in cells] for k in range(parts)]
    books = [points[:entries] for points in cut]

    def nearest(point, book):
        gaps = [sum((a - b) ** 2 for a, b in zip(point, entry)) for entry in book]
        return min(gaps), gaps.index(min(gaps))

    for _ in range(rounds):
        for k, points in enumerate(cut):
            of = [nearest(p, books[k])[1] for p in points]
            groups = [[p for p, e in zip(points, of) if e == entry] for entry in range(len(books[k]))]
            books[k] = [[sum(c) // len(g) for c in zip(*g)] if g else old for g, old in zip(groups, books[k])]
    found = [[nearest(p, books[k]) for p in points] for k, points in enumerate(cut)]
    return {r[0]: ([f[n][1] for f in found], sum(f[n][0] for f in found)) for n, r in enumerate(rows)}, books


def test_codes_match_comparing_everything(spark):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(9, 8))
    vectors = np.float32(centres[rng.integers(0, 9, 400)] + rng.normal(size=(400, 8)) * 0.05)
    rows = [(k, [float(x) for x in v], int(k % 3) or None) for k, v in enumerate(vectors)]
    rows += [(500 + k, rows[7][1], None) for k in range(150)]
    rows += [(-1, None, 1), (-2, [], 1), (-3, [float("nan")] * 8, 1), (-4, [None] + [1.0] * 7, 1), (-5, [math.inf] * 8, 1)]
    table = spark.createDataFrame([(*r, "x") for r in rows], SCHEMA).repartition(3)
    coded, books = vc.compress_vectors(table, parts=4, entries=12, rounds=3)
    expected, plain_books = plain_codes(rows, 4, 12, 3)
    got = {r.vec_id: r for r in coded.collect()}
    assert books.tolist() == plain_books
    assert {k: (r.codes, r.error) for k, r in got.items()} == expected
    for label in (None, 1, 2):
        assert {r.label_error for r in got.values() if r.label == label} == {
            sum(r.error for r in got.values() if r.label == label)
        }


@pytest.mark.parametrize("size", [3, 1 << 26])
def test_assignment_is_exact_with_ties_and_large_numbers(size):
    rng = np.random.default_rng(size)
    points, entries = rng.integers(-size, size, (700, 3)), rng.integers(-size, size, (40, 3))
    entries[30] = entries[2]
    gaps = np.square(points[:, None] - entries).sum(axis=2)
    nearest, sums, sizes = vc.assign(points, entries)
    assert nearest.tolist() == gaps.argmin(axis=1).tolist()
    assert sizes.tolist() == np.bincount(nearest, minlength=40).tolist()
    assert all(sums[e].tolist() == points[nearest == e].sum(axis=0).tolist() for e in range(40))


def test_odd_lengths_few_vectors_and_an_empty_table(spark):
    rows = [(1, [0.5, 1.0, 2.0], 1, ""), (1, [0.5, 1.0, 3.0], None, ""), (None, [9.0, 9.0, 9.0], 1, ""), (0, [1.0], 1, "")]
    table = spark.createDataFrame(rows, SCHEMA)
    coded, books = vc.compress_vectors(table, parts=2, entries=256, rounds=2)
    assert sorted((r.vec_id or 0, r.codes, r.error) for r in coded.collect()) == [(0, [2, 2], 0), (1, [0, 0], 0), (1, [0, 1], 0)]
    assert books.shape == (2, 3, 2)
    assert vc.compress_vectors(table.where(F.lit(False)))[0].count() == 0
