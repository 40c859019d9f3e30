"""Gold risk table, its data tests, and the latest-snapshot merge."""

from __future__ import annotations

import datetime as dt

from paysift.operators import risk
from paysift.plans import jobs

ROLLUP_SCHEMA = "user_id string, txn_count bigint, total_amount double, avg_amount double, fraud_count bigint, computed_at timestamp"


def test_rule_flag_and_label_examples(spark):
    staged = spark.createDataFrame(
        [("a", 21, 0.0, 500.01, 0), ("b", 20, 0.0, 900.0, 1), ("c", 21, 0.0, 500.0, 0), ("d", None, None, None, None)],
        "user_id string, txn_count bigint, total_amount double, avg_amount double, fraud_count bigint",
    )
    got = {r["user_id"]: (r["rule_risk_flag"], r["label"]) for r in risk.gold_user_risk(staged).collect()}
    assert got == {"a": (1, 0), "b": (0, 1), "c": (0, 0), "d": (0, 0)}


def test_accepted_values_example(spark):
    gold = spark.createDataFrame([("u", 0), ("u", 1), ("u", 2), ("u", 2), ("u", None)], "user_id string, rule_risk_flag int")
    rows = risk.test_gold_user_risk(gold).collect()
    assert [(r["test"], r["value"], r["failures"]) for r in rows] == [("accepted_values_rule_risk_flag", "2", 2)]
    with_null = gold.union(spark.createDataFrame([(None, 0)], gold.schema))
    tests = {r["test"]: r["failures"] for r in risk.test_gold_user_risk(with_null).collect()}
    assert tests["not_null_user_id"] == 1


def test_latest_snapshot_wins_and_is_idempotent(spark):
    t1, t2 = dt.datetime(2026, 4, 1), dt.datetime(2026, 4, 2)
    rows = [
        ("a", 5, 10.0, 2.0, 0, t1), ("a", 3, 9.0, 3.0, 1, t2), ("a", 4, 8.0, 2.0, 0, t2),
        ("a", 4, 8.0, 2.0, 0, t2), (" a", 1, 1.0, 1.0, 0, t1), (None, 9, 9.0, 1.0, 0, t2),
        ("b", None, 5.0, None, None, t1), ("b", 2, None, None, None, t1),
    ]
    df = spark.createDataFrame(rows, ROLLUP_SCHEMA)
    once = risk.latest_user_features(df)
    got = {r["user_id"]: (r["txn_count"], r["total_amount"]) for r in once.collect()}
    assert got == {"a": (4, 8.0), " a": (1, 1.0), "b": (2, None)}
    twice = risk.latest_user_features(once.select(*df.columns))
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0


def test_latest_query_upserts_idempotently(spark, data_dirs):
    from paysift.plans import queries

    first = queries.latest_user_features(spark, data_dirs["odd"]).collect()
    second = queries.latest_user_features(spark, data_dirs["odd"]).collect()
    assert sorted(first, key=str) == sorted(second, key=str)
    assert len({r["user_id"] for r in first}) == len(first)


def test_snapshots_are_merged_into_the_published_table(spark, data_dirs, tmp_path):
    rollups = spark.read.parquet(f"{data_dirs['odd']}/account_rollups.parquet")
    want = sorted(map(str, risk.latest_user_features(rollups).collect()))
    for part in (rollups.where("txn_count % 2 = 0"), rollups.where("txn_count % 2 = 0 IS NOT TRUE"), rollups):
        table = jobs.upsert_user_features(part, "merged_snapshots", str(tmp_path / "merged"))
    assert sorted(map(str, table.collect())) == want
