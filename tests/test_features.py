"""Account history features against hand-worked cases and a brute-force model."""

from __future__ import annotations

import random
from decimal import Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from helpers import typed_rows
from paysift.operators.features import transaction_features
from paysift.operators.history import account_history

WINDOW_CASE = [
    (1, 1, "TRANSFER", 100.0, "A", "X", 1),
    (2, 2, "CASH_OUT", 50.0, "B", "X", 0),
    (3, 2, "CASH_OUT", 25.0, "A", "X", 0),
    (4, 3, "PAYMENT", 999.0, "A", "X", 0),
    (5, 25, "TRANSFER", 10.0, "A", "X", 0),
    (6, 26, "CASH_OUT", 5.0, "B", "X", 0),
    (7, 168, "TRANSFER", 1.0, "C", "Y", 0),
]

# (hour, day, orig prev, orig delta, dest prev, dest delta, past count, past sum, past frauds,
#  1h count, 1h sum, 24h count, 24h sum)
EXPECTED = {
    1: (1, 0, 0, -1, 0, -1, 0, 0.0, 0, 0, 0.0, 0, 0.0),
    2: (2, 0, 0, -1, 1, 1, 1, 100.0, 1, 1, 100.0, 1, 100.0),
    3: (2, 0, 1, 1, 2, 0, 2, 150.0, 1, 1, 100.0, 1, 100.0),
    5: (1, 1, 2, 23, 2, 23, 3, 175.0, 1, 0, 0.0, 3, 175.0),
    6: (2, 1, 2, 24, 25, 1, 4, 185.0, 1, 1, 10.0, 3, 85.0),
    7: (0, 0, 0, -1, 0, -1, 0, 0.0, 0, 0, 0.0, 0, 0.0),
}
COLS = ["hour_of_day", "day_of_week", "orig_prev_step", "orig_delta_step", "dest_prev_step", "dest_delta_step",
        "dest_count_past", "dest_sum_amount_past", "dest_hist_fraud", "dest_tx_count_1h", "dest_amount_sum_1h",
        "dest_tx_count_24h", "dest_amount_sum_24h"]


def test_window_case(spark):
    out = transaction_features(typed_rows(spark, WINDOW_CASE)).collect()
    got = {r["txn_id"]: tuple(r[c] for c in COLS) for r in out}
    assert got == EXPECTED


def brute_force(rows, key_index):
    """History per row straight from the definitions (rows: id, step, type, amount, orig, dest, fraud)."""
    risky = [r for r in rows if r[2] in ("CASH_OUT", "TRANSFER")]
    out = {}
    for r in risky:
        key = r[key_index]
        mine = [x for x in risky if x[key_index] == key]
        order = sorted(mine, key=lambda x: (x[1] is not None, x[1] if x[1] is not None else 0, x[0]))
        pos = order.index(r)
        earlier = order[:pos]
        prev = earlier[-1] if earlier else None
        prev_step = 0 if prev is None or prev[1] is None else prev[1]
        delta = r[1] - prev[1] if prev is not None and prev[1] is not None and r[1] is not None else -1
        cnt = len(earlier)
        amt = float(sum(Decimal(str(x[3])) for x in earlier if x[3] is not None))
        fr = sum(x[6] for x in earlier if x[6] is not None)

        def window(lo, hi):
            if r[1] is None:
                return 0, 0.0
            sel = [x for x in mine if x[1] is not None and r[1] - lo <= x[1] <= r[1] - hi]
            return len(sel), float(sum(Decimal(str(x[3])) for x in sel if x[3] is not None))

        c1, s1 = window(1, 1)
        c24, s24 = window(24, 1)
        out[r[0]] = (prev_step, delta, cnt, amt, fr, c1, s1, c24, s24)
    return out


def random_rows(seed, n=300):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        step = None if rng.random() < 0.05 else rng.randint(1, 60)
        typ = rng.choice(["CASH_OUT", "TRANSFER", "PAYMENT", "cash_out"])
        amount = None if rng.random() < 0.05 else round(rng.uniform(0, 1000), 2)
        orig = None if rng.random() < 0.05 else rng.choice(["A", "B", "C", "HOT", "HOT"])
        dest = None if rng.random() < 0.05 else rng.choice(["X", "Y", "HOT", "HOT", "HOT"])
        fraud = None if rng.random() < 0.05 else rng.choice([0, 0, 0, 1])
        rows.append((1000 + i * 7 % 997 + i * 1000, step, typ, amount, orig, dest, fraud))
    return rows


@pytest.mark.parametrize("seed,spread", [(1, 1), (3, 500)])
@pytest.mark.parametrize("key,prefix,index", [("nameOrig", "orig", 4), ("nameDest", "dest", 5)])
def test_history_matches_brute_force(spark, seed, spread, key, prefix, index):
    """The busy accounts lie in several stretches each."""
    rows = [(r[0] * spread, *r[1:]) for r in random_rows(seed)]
    df = typed_rows(spark, rows).where(F.col("type").isin("CASH_OUT", "TRANSFER"))
    out = account_history(df, key, prefix, recency=True, history=True, fraud_history=True, burst_1h=True,
                          burst_24h=True)
    cols = [f"{prefix}_prev_step", f"{prefix}_delta_step", f"{prefix}_count_past", f"{prefix}_sum_amount_past",
            f"{prefix}_hist_fraud", f"{prefix}_tx_count_1h", f"{prefix}_amount_sum_1h", f"{prefix}_tx_count_24h",
            f"{prefix}_amount_sum_24h"]
    got = {r["txn_id"]: tuple(r[c] for c in cols) for r in out.collect()}
    want = brute_force(rows, index)
    assert got.keys() == want.keys()
    for k in want:
        g, w = got[k], want[k]
        assert g[:3] == w[:3] and g[4:6] == w[4:6] and g[7] == w[7], (k, g, w)
        assert abs(g[3] - w[3]) < 1e-6 and abs(g[6] - w[6]) < 1e-6 and abs(g[8] - w[8]) < 1e-6


def test_later_rows_do_not_change_earlier_features(spark):
    rows = random_rows(3)
    full = transaction_features(typed_rows(spark, rows))
    early = transaction_features(typed_rows(spark, [r for r in rows if r[1] is None or r[1] <= 30]))
    joined = early.alias("e").join(full.alias("f"), "txn_id")
    cols = [c for c in early.columns if c != "txn_id"]
    diff = joined.where(" OR ".join(f"NOT (e.{c} <=> f.{c})" for c in cols)).count()
    assert diff == 0


def test_no_numeric_nulls_and_repartition_invariance(spark, data_dirs):
    typed = spark.read.parquet(f"{data_dirs['odd']}/txn_typed.parquet")
    a = transaction_features(typed)
    numeric = [c for c, t in a.dtypes if t in ("int", "bigint", "double")]
    bad = a.where(" OR ".join(f"{c} IS NULL" for c in numeric) + " OR " + " OR ".join(
        f"isnan({c})" for c, t in a.dtypes if t == "double")).count()
    assert bad == 0
    b = transaction_features(typed.repartition(5, "amount"))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_plan_has_no_python_and_one_big_exchange_per_account(spark, data_dirs):
    typed = spark.read.parquet(f"{data_dirs['sf0.01']}/txn_typed.parquet")
    broadcast = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    # With two tasks, no account is busy enough to be cut; totals of cut accounts take small exchanges of their own.
    parts = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "2")
    try:
        plan = transaction_features(typed)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast)
        spark.conf.set("spark.sql.shuffle.partitions", parts)
    assert plan.count("Exchange hashpartitioning") == 2
    assert "Python" not in plan and "ArrowEval" not in plan
    assert "PushedFilters: [In(type, [CASH_OUT,TRANSFER])]" in plan or "In(type" in plan


def test_silver_tiebreak_equals_ids_in_the_same_order(spark, data_dirs):
    from paysift.operators.clean import conform_transactions, dedupe_transactions
    from paysift.operators.features import SILVER_TIEBREAK

    raw = spark.read.parquet(f"{data_dirs['odd']}/txn_raw.parquet")
    silver = dedupe_transactions(conform_transactions(raw))
    order = Window.orderBy(*[F.col(c).asc_nulls_first() for c in SILVER_TIEBREAK], F.col("step").asc_nulls_first())
    numbered = silver.withColumn("txn_id", F.row_number().over(order).cast("long"))
    by_value = transaction_features(numbered.drop("txn_id"), SILVER_TIEBREAK)
    by_id = transaction_features(numbered).drop("txn_id")
    assert by_value.exceptAll(by_id).count() == 0 and by_id.exceptAll(by_value).count() == 0


def test_balance_error_tolerance_and_state_flags(spark):
    from paysift.operators.features import balance_errors, row_features
    from paysift.schemas import SILVER_SCHEMA

    rows = [
        (1, "TRANSFER", 0.1, "A", 0.3, 0.2, "B", 0.0, 0.1, 0, 0),
        (1, "CASH_OUT", 0.0, "A", 0.0, 0.0, "B", None, 0.0, 0, 0),
    ]
    df = spark.createDataFrame(rows, SILVER_SCHEMA)
    exact = balance_errors(df).collect()
    assert exact[0]["errorBalanceOrig"] != 0 and abs(exact[0]["errorBalanceOrig"]) < 1e-15
    assert exact[0]["is_errorBalanceOrig"] == 1
    assert balance_errors(df, tolerance=0.005).collect()[0]["is_errorBalanceOrig"] == 0
    flags = row_features(df).collect()[1]
    assert flags["is_all_orig_balance"] == 1 and flags["is_org_zero_init"] == 1
    assert flags["is_dest_zero_init"] == 0 and flags["is_errorBalanceDest"] == 0


def test_what_a_row_alone_tells_is_not_exchanged(spark):
    built = transaction_features(typed_rows(spark, WINDOW_CASE))
    plan = built._jdf.queryExecution().optimizedPlan().toString()
    assert "errorBalanceOrig" in plan
    assert "errorBalanceOrig" not in plan.rpartition("Window")[2]
