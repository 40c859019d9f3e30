"""Calibrated probabilities: the defining formula, their laws, and reuse of the stored mapping."""

from __future__ import annotations

import random

import pytest

from paysift.plans import jobs
from paysift.sources.layers import load_model


def scored(spark, rows):
    data = [([1 - s, s] if s is not None else None, y) for s, y in rows]
    return spark.createDataFrame(data, "probability array<double>, isFraud int")


def by_formula(rows):
    """At each score, the largest over starts up to it of the smallest share over ends from it on."""
    scores = sorted({s for s, _ in rows})

    def share(a, b):
        labels = [int(y == 1) for s, y in rows if a <= s <= b]
        return sum(labels) / len(labels)

    return {s: max(min(share(a, b) for b in scores if b >= s) for a in scores if a <= s) for s in scores}


def test_calibration_equals_its_formula(spark, tmp_path):
    rng = random.Random(3)
    rows = [(rng.randrange(25) / 25, int(rng.random() < 0.4)) for _ in range(150)] + [(0.5, None)]
    got = {r["score"]: r for r in jobs.calibrate_scores(scored(spark, [*rows, (None, 1)]), str(tmp_path / "map")).collect()}
    want = by_formula(rows)
    assert {s: r["fraud_probability"] for s, r in got.items()} == pytest.approx(want)
    assert sum(r["scored_rows"] * r["fraud_probability"] for r in got.values()) == pytest.approx(sum(y == 1 for _, y in rows))


def test_stored_mapping_serves_new_scores(spark, tmp_path):
    rows = [(0.1, 0), (0.2, 1), (0.3, 0), (0.4, 1)]
    got = jobs.calibrate_scores(scored(spark, rows), str(tmp_path / "map")).orderBy("score").collect()
    assert [r["fraud_probability"] for r in got] == [0.0, 0.5, 0.5, 1.0]
    new = spark.createDataFrame([(0.05,), (0.25,), (0.9,)], "score double")
    assert [r[1] for r in load_model(str(tmp_path / "map")).transform(new).orderBy("score").collect()] == [0.0, 0.5, 1.0]
    assert jobs.calibrate_scores(scored(spark, []), str(tmp_path / "none")).count() == 0
