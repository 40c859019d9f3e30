"""Fraud rings against a plain union of sets."""

from __future__ import annotations

import math

from helpers import typed_rows
from paysift.operators.rings import fraud_rings


def rings_by_hand(rows):
    ring = {}
    for _, _, _, _, a, b, fraud in rows:
        if fraud == 1 and a is not None and b is not None:
            merged = ring.get(a, {a}) | ring.get(b, {b})
            ring.update({account: merged for account in merged})
    out = {}
    for account, members in ring.items():
        inside = [r for r in rows if r[6] == 1 and r[4] in members and r[5] is not None]
        amount = sum(r[3] for r in inside if r[3] is not None)
        out[account] = (min(members), len(members), len(inside), amount)
    return out


def test_rings_equal_merged_sets(spark):
    chain = [(k, 1, "TRANSFER", 0.25 * k, f"N{k:03d}", f"N{k + 1:03d}", 1) for k in range(40)]
    star = [(100 + k, 2, "CASH_OUT", 1.5, f"S{k}", "HUB", 1) for k in range(60)] * 2
    odd = [
        (300, 1, "PAYMENT", None, "D", "D", 1), (301, 1, "TRANSFER", 7.0, None, "N000", 1), (302, 1, "TRANSFER", 7.0, "HUB", None, 1),
        (303, 1, "TRANSFER", 9.0, "N000", "HUB", 0), (304, 1, "TRANSFER", 9.0, "N000", "HUB", None), (305, None, "DEBIT", 2.0, " D", "é", 1),
    ]
    rows = chain + star + odd
    got = {r[0]: tuple(r[1:]) for r in fraud_rings(typed_rows(spark, rows)).collect()}
    assert got == rings_by_hand(rows)
    assert got["D"] == ("D", 1, 1, 0.0)


def test_unknown_amount_and_no_frauds(spark):
    rows = [(1, 1, "TRANSFER", float("nan"), "A", "B", 1), (2, 1, "TRANSFER", 3.0, "B", "C", 1)]
    got = fraud_rings(typed_rows(spark, rows)).collect()
    assert {r["account"] for r in got} == {"A", "B", "C"} and all(math.isnan(r["ring_amount"]) for r in got)
    assert fraud_rings(typed_rows(spark, rows).where("isFraud = 0")).count() == 0
