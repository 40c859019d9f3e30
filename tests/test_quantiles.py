"""Exact quantiles of many columns against sorting them."""

from __future__ import annotations

import math
import random

import pytest

from paysift.functions.quantiles import exact_column_quantiles

PROBS = [0.0, 0.1, 0.25, 0.5, 0.75, 1.0]


def sorted_quantile(values, p):
    """Smallest value with at least p * n values up to it; NaN is the largest."""
    ordered = sorted((v for v in values if v is not None), key=lambda v: (math.isnan(v), v))
    return ordered[max(math.ceil(p * len(ordered) - 1e-9) - 1, 0)] if ordered else None


@pytest.mark.parametrize("accuracy", [10, 10_000])
def test_quantiles_match_sorting(spark, accuracy):
    rng = random.Random(accuracy)
    columns = {
        "spread": [rng.uniform(-5, 5) for _ in range(3000)],
        "tied": [rng.choice([0.0, 0.0, 0.0, 1.5, 2.5, None]) for _ in range(3000)],
        "skewed": [0.0 if k % 3 else rng.expovariate(1) for k in range(3000)],
        "odd": [rng.choice([math.nan, math.inf, -math.inf, 1.0, None]) for _ in range(3000)],
        "none": [None] * 3000,
    }
    df = spark.createDataFrame(list(zip(*columns.values())), ", ".join(f"{c} double" for c in columns))
    found = exact_column_quantiles(df, list(columns), PROBS, accuracy)
    for name, values in columns.items():
        expected = [sorted_quantile(values, p) for p in PROBS]
        assert [repr(q) for q in found[name]] == [repr(q) for q in expected], name


def test_no_rows(spark):
    assert exact_column_quantiles(spark.createDataFrame([], "a int"), ["a"], [0.5]) == {"a": [None]}
