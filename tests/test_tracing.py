"""Next cash-outs, alert thresholds and risk periods on small worked tables."""

from __future__ import annotations

import datetime as dt

import pytest

from helpers import typed_rows
from paysift.operators import evaluation, risk, tracing
from paysift.plans import jobs


@pytest.mark.parametrize("parts", [1, 7])
def test_next_cash_out_across_partitions(spark, parts):
    rows = [(7, 5, "TRANSFER", 10.0, "A", "X", 0), (8, None, "TRANSFER", 1.0, "A", "X", 0), (10, 6, "TRANSFER", 1.0, "A", None, 0)]
    rows += [(3, 5, "CASH_OUT", 1.0, "X", "M", 0), (9, 5, "CASH_OUT", None, "X", "M", 0), (1, 8, "CASH_OUT", 4.0, "X", "M", 0)]
    rows += [(20 + k, 10 + k, "TRANSFER", 1.0, "A", "BUSY", 0) for k in range(40)] + [(90, 60, "CASH_OUT", 2.0, "BUSY", "M", 0)]
    got = {r[0]: tuple(r[1:]) for r in tracing.next_cash_outs(typed_rows(spark, rows), parts=parts).collect()}
    assert got[7] == (9, 0, None)
    assert got[8] == got[10] == (None, None, None)
    assert {k: got[20 + k] for k in range(40)} == {k: (90, 50 - k, 2.0) for k in range(40)}
    assert len(got) == 43


def test_alert_thresholds_example(spark):
    rows = [([0.1, 0.9], 1, 5.0), ([0.6, 0.4], 1, 2.5), ([0.6, 0.4], 0, 9.0), ([0.9, 0.1], 0, 1.0)]
    scored = spark.createDataFrame(rows, "probability array<double>, isFraud int, amount double")
    got = sorted(tuple(r) for r in evaluation.alert_thresholds(scored).collect())
    assert got == [(0.1, 4, 2, 7.5, 0.5, 1.0), (0.4, 3, 2, 7.5, 2 / 3, 1.0), (0.9, 1, 1, 5.0, 1.0, 0.5)]


def test_risk_periods_example(spark):
    day = [dt.datetime(2026, 3, d) for d in (1, 2, 3)]
    rows = [("a", n, 0.0, 900.0, 0, t) for n, t in zip((5, 6, 30), day)] * 2 + [(None, 1, 0.0, 1.0, 1, day[0])]
    schema = "user_id string, txn_count bigint, total_amount double, avg_amount double, fraud_count bigint, computed_at timestamp"
    got = sorted(tuple(r) for r in risk.risk_history(spark.createDataFrame(rows, schema)).collect())
    assert got == [("a", day[0], day[2], 0, 0), ("a", day[2], None, 1, 0)]


def test_stage_without_stored_input_fails_and_writes_nothing(spark, tmp_path):
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        jobs.run_stage(spark, "clean", str(tmp_path))
    assert not list(tmp_path.iterdir())
