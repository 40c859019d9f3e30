"""Model preparation and training laws."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F
from paysift.operators import drift, model
from paysift.plans import jobs, queries
from paysift.schemas import MODEL_INPUTS


def test_exact_split_example(spark):
    df = spark.createDataFrame([(i, i) for i in range(1, 11)], "txn_id bigint, step int")
    got = {r["txn_id"]: r["split"] for r in model.split_by_time(df, exact=True).collect()}
    assert sum(1 for v in got.values() if v == "train") == 8 and got[8] == "train" and got[9] == "test"


def test_chi_square_leaves_wide_inputs_out(spark):
    rows = spark.range(3000).selectExpr("id AS wide", "id % 3 AS narrow", "CAST(id % 3 = 0 AS int) AS isFraud")
    assert [r["feature"] for r in model.chi_square_scores(rows, ["wide", "narrow"]).collect()] == ["narrow"]
    assert model.chi_square_scores(rows, ["wide"]).count() == 0


def test_class_weight_example(spark):
    df = spark.createDataFrame([(i, 1 if i < 2 else 0) for i in range(10)], "txn_id bigint, isFraud int")
    w = {r["isFraud"]: r["weight"] for r in model.class_weights(df).collect()}
    assert w == {0: 1.0, 1: 4.0}
    only_pos = spark.createDataFrame([(1, 1)], "txn_id bigint, isFraud int")
    assert model.class_weights(only_pos).first()["weight"] == 1.0


@pytest.fixture(scope="module")
def feature_table(spark, data_dirs):
    return queries._features(spark, data_dirs["sf0.01"], "model_tests")


def test_approx_split_laws(spark, feature_table):
    split = model.split_by_time(feature_table).select("step", "split")
    edges = split.groupBy("split").agg(F.min("step").alias("lo"), F.max("step").alias("hi")).collect()
    e = {r["split"]: r for r in edges}
    assert e["train"]["hi"] < e["test"]["lo"]
    n = feature_table.count()
    cut = e["train"]["hi"]
    below = feature_table.where(F.col("step") < cut).count()
    upto = feature_table.where(F.col("step") <= cut).count()
    assert below - 0.01 * n <= 0.8 * n <= upto + 0.01 * n


def test_training_rows_balance(spark, feature_table):
    train = model.training_set(feature_table)
    totals = {r["isFraud"]: r["w"] for r in train.groupBy("isFraud").agg(F.sum("weight").alias("w")).collect()}
    assert abs(totals[0] - totals[1]) < 1e-6


def test_feature_kinds_laws(spark, feature_table):
    train = model.training_set(feature_table)
    kinds = {r["feature"]: r for r in model.feature_kinds(train).collect()}
    exact = train.agg(*[F.count_distinct(c).alias(c) for c in MODEL_INPUTS]).first()
    for c in MODEL_INPUTS:
        k = kinds[c]
        assert abs(k["distinct_count"] - exact[c]) <= 0.15 * exact[c]
        assert k["kind"] == ("continuous" if k["distinct_count"] > 100 else "categorical")
        if exact[c] <= 85:
            assert k["kind"] == "categorical"
        if exact[c] >= 118:
            assert k["kind"] == "continuous"


def test_quantile_bins_laws(spark, feature_table):
    bins = model.quantile_bins(feature_table)
    joined = bins.join(feature_table.select("txn_id", "amount", "hour_of_day"), "txn_id")
    pdf = joined.select("amount", "amount_bin").toPandas().sort_values("amount")
    assert pdf["amount_bin"].is_monotonic_increasing
    counts = pdf["amount_bin"].value_counts()
    assert counts.max() <= 0.12 * len(pdf) and counts.size == 10


@pytest.fixture(scope="module")
def small_train(spark, data_dirs):
    feats = queries._features(spark, data_dirs["sf0.001"], "model_tests_small")
    return model.training_set(feats).persist()


def test_fit_classifier_laws(spark, small_train):
    fitted = model.fit_classifier(small_train)
    coef = {r["feature"]: r["coefficient"] for r in model.coefficients(fitted).collect()}
    assert set(coef) == set(MODEL_INPUTS) | {"(intercept)"}
    assert all(math.isfinite(v) for v in coef.values())
    again = {r["feature"]: r["coefficient"] for r in model.coefficients(model.fit_classifier(small_train)).collect()}
    assert all(math.isclose(coef[k], again[k], rel_tol=1e-6, abs_tol=1e-9) for k in coef)
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    auc = BinaryClassificationEvaluator(labelCol="isFraud", weightCol="weight").evaluate(fitted.transform(small_train))
    assert auc > 0.5


def test_tune_and_train_laws(spark, data_dirs, tmp_path):
    feats = queries._features(spark, data_dirs["sf0.001"], "model_tests_train")
    result, fitted = jobs.train_fraud_model(feats, str(tmp_path / "model"), str(tmp_path / "metrics"))
    row = result.first()
    for c in ["Accuracy", "Prec_Normal", "Rec_Normal", "Prec_Fraud", "Rec_Fraud", "Macro_Recall", "F1_Score", "AUC"]:
        assert row[c] is None or 0.0 <= row[c] <= 1.0
    assert row["regParam"] in model.REG_PARAMS and row["elasticNetParam"] in model.ELASTIC_NET_PARAMS
    from paysift.sources.layers import load_model

    test = model.split_by_time(feats).where(F.col("split") == "test")
    reloaded = load_model(str(tmp_path / "model"))
    a = model.score(fitted, test).collect()
    assert a == model.score(reloaded, test).collect()
    # The stored cut keeps training rows out of the scores.
    assert sorted(a) == sorted(model.score(reloaded, feats, later_only=True).collect())
    for r in a:
        assert abs(sum(r["probability"]) - 1.0) < 1e-9 and r["prediction"] == (1.0 if r["probability"][1] > 0.5 else 0.0)


def test_alert_reasons_add_up_to_the_margin(spark):
    values = {c: f"CAST((id * {k + 3}) % {k + 5} AS double) AS {c}" for k, c in enumerate(MODEL_INPUTS)}
    rows = spark.range(200).selectExpr("id AS txn_id", "CAST(id AS int) AS step", *values.values()).withColumn("weight", F.lit(1.0))
    used = MODEL_INPUTS[:4]
    rows = rows.withColumn("isFraud", (F.col(used[0]) + F.col(used[1]) + F.col("txn_id") % 3 > 5).cast("int"))
    fitted = model.with_time_cut(model.fit_classifier(rows.where("step <= 120"), 0.01, inputs=used), 120.0)
    alerts = {r["txn_id"]: r for r in model.score(fitted, rows, later_only=True).collect() if r["prediction"] == 1.0}
    reasons = {}
    for r in model.explain_alerts(fitted, rows).collect():
        reasons.setdefault(r["txn_id"], []).append(r)
    assert alerts and set(reasons) == set(alerts) and min(alerts) > 120
    rests = []
    for txn, found in reasons.items():
        found.sort(key=lambda r: r["reason_rank"])
        assert [r["reason_rank"] for r in found] == list(range(1, 14))
        order = [(-r["contribution"], MODEL_INPUTS.index(r["feature"])) for r in found]
        assert order == sorted(order) and all(r["contribution"] == 0 for r in found if r["feature"] not in used)
        assert found[0]["margin"] == alerts[txn]["rawPrediction"][1] > 0
        rests.append(found[0]["margin"] - sum(r["contribution"] for r in found))
    assert rests == pytest.approx([rests[0]] * len(rests))


def test_tune_table_laws(spark, small_train):
    cv_model, grid = model.tune_classifier(small_train)
    rows = grid.collect()
    assert len(rows) == 9 and sum(1 for r in rows if r["chosen"]) == 1
    assert {(r["regParam"], r["elasticNetParam"]) for r in rows} == {
        (a, b) for a in model.REG_PARAMS for b in model.ELASTIC_NET_PARAMS
    }
    assert all(0.0 <= r["avg_auc"] <= 1.0 for r in rows)
    best = max(rows, key=lambda r: r["avg_auc"])
    assert [r for r in rows if r["chosen"]][0]["avg_auc"] == best["avg_auc"]


def test_held_out_aucs_of_all_settings_in_one_pass(spark):
    """They equal Spark's own evaluation of one model at a time, also for a fold without frauds."""
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    rows = spark.range(240).selectExpr(
        "CAST(id % 3 AS int) AS fold", "CAST(id * 7 % 11 AS double) AS a", "CAST(id * 5 % 13 AS double) AS b", "1.0D AS weight",
        "CAST(id % 3 < 2 AND id * 7 % 11 + id % 4 > 8 AS int) AS isFraud",
    )
    assembler, regression = model.assembled_classifier(["a", "b"]).getStages()
    rows = assembler.transform(rows).persist()
    grid = [{regression.regParam: 0.01, regression.elasticNetParam: 0.0}, {regression.regParam: 1.0, regression.elasticNetParam: 1.0}]
    one = BinaryClassificationEvaluator(labelCol="isFraud", numBins=0)
    expected = [
        sum(one.evaluate(regression.fit(rows.where(F.col("fold") != k), p).transform(rows.where(F.col("fold") == k))) for k in range(3)) / 3
        for p in grid
    ]
    assert model.held_out_aucs(rows, regression, grid, 3) == pytest.approx(expected, abs=1e-12)
    rows.unpersist()


def test_folds_do_not_depend_on_partitioning(spark, small_train):
    a = model.fold_column(small_train).select("txn_id", "fold")
    b = model.fold_column(small_train.repartition(7)).select("txn_id", "fold")
    assert a.exceptAll(b).count() == 0
    counts = [r["count"] for r in a.groupBy("fold").count().collect()]
    assert len(counts) == 3 and min(counts) > 0


def test_drift_example(spark, tmp_path):
    """Ten training values give nine boundaries; all later rows lie above the last one."""
    rows = [(float(v), 1, "train") for v in range(1, 11)] + [(10.0, 1, "test"), (99.0, 0, "test")]
    split = spark.createDataFrame(rows, "a double, b int, split string")
    drift.fit_boundaries(split.where("split = 'train'"), ["a", "b"]).write.parquet(str(tmp_path / "bins"))
    boundaries = drift.load_boundaries(spark, str(tmp_path / "bins"))
    assert boundaries == {"a": [float(v) for v in range(1, 10)], "b": [1.0]}
    got = sorted(map(tuple, drift.drift_report(split, boundaries).collect()), key=lambda r: r[:2])
    a, b = got[:10], got[10:]
    assert [r[4] for r in a] == [0] + [1] * 8 + [2] and [r[5] for r in a] == [0] * 9 + [2]
    assert a[0][2:4] == (None, 1.0) and a[9][2:4] == (9.0, None) and all(math.isclose(r[6], 0.8) for r in a)
    assert b == [("b", 0, None, 1.0, 0, 1, 0.5), ("b", 1, 1.0, None, 10, 1, 0.5)]
    alone = drift.drift_report(split.where("split = 'train'"), boundaries)
    assert alone.where("shift is not null").count() == 0 and alone.count() == 12


def test_drift_report_covers_all_rows(spark, data_dirs, feature_table):
    report = queries.input_drift_report(spark, data_dirs["sf0.01"]).toPandas()
    sides = report.groupby("feature")[["train_rows", "test_rows"]].sum()
    assert set(sides.index) == set(MODEL_INPUTS) and (sides.sum(axis=1) == feature_table.count()).all()
    assert report["shift"].between(0, 1).all()


def test_backtest_weeks(spark, data_dirs):
    feats = queries._features(spark, data_dirs["sf0.001"]).where("step < 400")
    rows = jobs.walk_forward_backtest(feats).orderBy("week").collect()
    assert [r.week for r in rows] == [1, 2]
    assert rows[0].train_rows + rows[0].test_rows == rows[1].train_rows
    assert rows[1].train_rows + rows[1].test_rows == feats.count()
    assert all(v is None or 0 <= v <= 1 for r in rows for v in r[4:])
    honest = jobs.walk_forward_backtest(feats.withColumn("isFraud", F.lit(0))).collect()
    assert len(honest) == 2 and all(v is None for r in honest for v in r[4:])
