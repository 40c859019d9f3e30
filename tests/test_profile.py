"""Profiling reports: hand-worked edges, rank errors of approximations, written outputs."""

from __future__ import annotations

import json
import math
from pathlib import Path

from pyspark.sql import functions as F

from paysift.operators import profile
from paysift.plans import jobs, queries
from paysift.schemas import BUSINESS_COLUMNS, OUTLIER_COLUMNS


def silver_of(spark, values, column="amount"):
    rows = [(1, "CASH_OUT", 1.0, "A", 0.0, 0.0, "B", 0.0, 0.0, 0, 0) for _ in values]
    df = spark.createDataFrame(rows, ",".join(f"{c} {t}" for c, t in [
        ("step", "int"), ("type", "string"), ("amount", "double"), ("nameOrig", "string"),
        ("oldbalanceOrg", "double"), ("newbalanceOrig", "double"), ("nameDest", "string"),
        ("oldbalanceDest", "double"), ("newbalanceDest", "double"), ("isFraud", "int"), ("isFlaggedFraud", "int")]))
    with_id = df.withColumn("_i", F.monotonically_increasing_id())
    ordered = with_id.withColumn("_r", F.row_number().over(__import__("pyspark.sql").sql.Window.orderBy("_i")) - 1)
    vals = spark.createDataFrame([(i, float(v)) for i, v in enumerate(values)], "_r int, _v double")
    return ordered.join(vals, "_r").withColumn(column, F.col("_v")).select(*BUSINESS_COLUMNS)


def test_iqr_example_exact_and_approx(spark):
    df = silver_of(spark, [1, 2, 3, 4, 5, 6, 7, 100])
    for exact in (True, False):
        row = profile.iqr_outliers(df, ["amount"], exact=exact).first()
        assert (row["q1"], row["q3"], row["iqr"], row["lower_bound"], row["upper_bound"]) == (2, 6, 4, -4, 12)
        assert row["outlier_count"] == 1.0 and row["percentage"] == 12.5


def test_exact_quartiles_example(spark):
    df = silver_of(spark, [1, 2, 3, 4, 5, 6, 7, 8])
    row = profile.value_behavior(df, exact=True).first()
    assert (row["q1_25pct"], row["median_50pct"], row["q3_75pct"]) == (2, 4, 6)


def test_single_row_group_has_null_deviation(spark):
    row = profile.value_behavior(silver_of(spark, [5.0]), exact=True).first()
    assert row["std_dev"] is None and row["q1_25pct"] == 5.0


def test_constant_column_correlation_is_null(spark):
    df = silver_of(spark, [3.0, 3.0, 3.0])
    m = {(r["feature_1"], r["feature_2"]): r["correlation"] for r in profile.correlation_matrix(df).collect()}
    assert m[("amount", "amount")] == 1.0
    assert m[("amount", "step")] is None and m[("step", "amount")] is None


def test_rate_text(spark):
    df = silver_of(spark, [1.0] * 10).withColumn("isFraud", F.when(F.col("amount") > 0, 1))
    assert profile.general_stats(df).first()["fraud_rate_percentage"] == "100.0 %"
    df2 = silver_of(spark, [1.0] * 8).withColumn(
        "isFraud", F.when(F.monotonically_increasing_id() % 8 == 0, 1).otherwise(0))
    assert profile.general_stats(df2).first()["fraud_rate_percentage"] == "12.5 %"


def _rank_ok(values, q, p, tol=0.01):
    values = sorted(values, key=lambda v: (math.isnan(v), v))
    n = len(values)
    lo = sum(1 for v in values if (v < q) if not math.isnan(v))
    hi = sum(1 for v in values if (not math.isnan(v) and v <= q)) if not math.isnan(q) else n
    target = p * n
    return lo - tol * n <= target <= hi + tol * n


def test_approximate_quartiles_within_rank_error(spark, data_dirs):
    silver = spark.read.parquet(f"{data_dirs['sf0.01']}/txn_typed.parquet").select(*BUSINESS_COLUMNS)
    approx = {r["isFraud"]: r for r in profile.value_behavior(silver).collect()}
    groups = {}
    for r in silver.select("isFraud", "amount").where(F.col("amount").isNotNull()).collect():
        groups.setdefault(r["isFraud"], []).append(r["amount"])
    for label, values in groups.items():
        for p, c in ((0.25, "q1_25pct"), (0.5, "median_50pct"), (0.75, "q3_75pct")):
            assert _rank_ok(values, approx[label][c], p)
    rows = {r["column"]: r for r in profile.iqr_outliers(silver).collect()}
    for c in OUTLIER_COLUMNS:
        values = [v[0] for v in silver.select(F.col(c).cast("double")).where(F.col(c).isNotNull()).collect()]
        assert _rank_ok(values, rows[c]["q1"], 0.25) and _rank_ok(values, rows[c]["q3"], 0.75)


def test_distinct_estimates_within_bound(spark, data_dirs):
    silver = spark.read.parquet(f"{data_dirs['sf0.01']}/txn_typed.parquet").select(*BUSINESS_COLUMNS)
    exact = {r["column"]: r for r in profile.column_profile(silver).collect()}
    approx = {r["column"]: r for r in profile.column_profile(silver, exact=False).collect()}
    for c in BUSINESS_COLUMNS:
        assert abs(approx[c]["distinct_count"] - exact[c]["distinct_count"]) <= 0.15 * exact[c]["distinct_count"]
        assert approx[c]["null_count"] == exact[c]["null_count"]
        assert approx[c]["data_type"] == exact[c]["data_type"]


def test_profile_suite_writes_every_output(spark, data_dirs, tmp_path):
    silver = spark.read.parquet(f"{data_dirs['sf0.001']}/txn_typed.parquet").select(*BUSINESS_COLUMNS)
    out = {r["report"]: r["rows"] for r in jobs.profile_silver(silver, str(tmp_path)).collect()}
    assert list(out)[:8] == ["general_stats", "null_metrics", "type_stats", "value_behavior_stats",
                             "fraud_by_hour", "fraud_by_day", "outlier_analysis", "correlation_matrix"]
    assert out["correlation_matrix"] == 49 and out["outlier_analysis"] == 8 and out["eda_summary"] == 1
    header = next(Path(tmp_path, "type_stats").glob("part-*.csv")).read_text().splitlines()[0]
    assert header == "type,total_count,fraud_count,mean_amount"
    doc = json.loads(next(Path(tmp_path, "eda_summary").glob("part-*.json")).read_text())
    assert doc["dataset_shape"][1] == 11 and doc["data_types"] == {"int": 3, "string": 3, "double": 5}
    assert doc["processing_time_sec"] >= 0 and len(doc["execution_date"]) == 19


def test_fraud_by_step_rolls_up_to_hours(spark, data_dirs):
    steps = queries.fraud_by_step(spark, data_dirs["odd"]).collect()
    hours = {r["hour_of_day"]: r["fraud_count"] for r in queries.fraud_by_hour(spark, data_dirs["odd"]).collect()}
    rolled = {}
    for r in steps:
        h = None if r["step"] is None else r["step"] % 24
        rolled[h] = rolled.get(h, 0) + r["fraud_count"]
    assert rolled == hours


def test_ordered_reports(spark, data_dirs):
    ts = queries.type_stats(spark, data_dirs["sf0.01"]).collect()
    assert all((a["fraud_count"] or -1) >= (b["fraud_count"] or -1) for a, b in zip(ts, ts[1:]))
    tc = [r["correlation"] for r in queries.target_correlation(spark, data_dirs["sf0.01"]).collect()]
    finite = [c for c in tc if c is not None]
    assert finite == sorted(finite, reverse=True)


def test_missing_and_nan_amounts_count_in_neither_sum_nor_mean(spark):
    from helpers import typed_rows
    from paysift.operators import profile
    from paysift.operators.risk import user_features

    amounts = [float("nan"), 10.0, None, 20.5]
    rows = typed_rows(spark, [(k, 1, "TRANSFER", a, "C1", "C2", 1) for k, a in enumerate(amounts)])
    assert profile.general_stats(rows).first()["avg_amount"] == 15.25
    assert profile.type_stats(rows).first()["mean_amount"] == 15.25
    assert profile.value_behavior(rows).first()["mean_amount"] == 15.25
    assert profile.fraud_by_hour(rows).first()["avg_fraud_amount"] == 15.25
    user = user_features(rows).first()
    assert (user["txn_count"], user["total_amount"], user["avg_amount"]) == (4, 30.5, 15.25)


def test_quartiles_rank_nan_above_every_number(spark):
    import math

    from helpers import typed_rows
    from paysift.operators import profile

    amounts = [float(k) for k in range(1, 9)] + [float("nan")] * 8
    rows = typed_rows(spark, [(k, 1, "TRANSFER", a, "C1", "C2", 0) for k, a in enumerate(amounts)])
    for exact in (False, True):
        r = profile.value_behavior(rows, exact=exact).first()
        assert (r["q1_25pct"], r["median_50pct"]) == (4.0, 8.0) and math.isnan(r["q3_75pct"])
