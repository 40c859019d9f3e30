"""Evaluation metrics against worked examples and MLlib's evaluators."""

from __future__ import annotations

from pyspark.sql import functions as F

from paysift.operators import evaluation
from paysift.plans import queries
from paysift.sources.layers import append_csv_history

SCORED = "isFraud int, prediction double, probability array<double>, rawPrediction array<double>"


def scored(spark, rows):
    return spark.createDataFrame(
        [(y, p, [1 - s, s], [-(s - 0.5), s - 0.5]) for y, p, s in rows], SCORED
    )


def test_auc_example(spark):
    df = scored(spark, [(1, 1.0, 0.9), (1, 0.0, 0.4), (0, 0.0, 0.4), (0, 0.0, 0.1)])
    assert evaluation.roc_auc(df).first()["auc"] == 0.875
    assert evaluation.roc_auc(df, F.col("rawPrediction")[1]).first()["auc"] == 0.875


def test_auc_null_without_both_classes(spark):
    df = scored(spark, [(1, 1.0, 0.9), (1, 0.0, 0.4)])
    assert evaluation.roc_auc(df).first()["auc"] is None
    assert evaluation.roc_auc_binned(df).first()["auc"] is None


def test_summary_example(spark):
    rows = [(0, 0.0, 0.1)] * 6 + [(0, 1.0, 0.8)] * 2 + [(1, 0.0, 0.2)] + [(1, 1.0, 0.9)]
    s = evaluation.evaluation_summary(scored(spark, rows)).first()
    assert abs(s["Accuracy"] - 0.7) < 1e-12
    assert abs(s["Prec_Normal"] - 6 / 7) < 1e-12 and abs(s["Rec_Normal"] - 0.75) < 1e-12
    assert abs(s["Prec_Fraud"] - 1 / 3) < 1e-12 and abs(s["Rec_Fraud"] - 0.5) < 1e-12
    assert abs(s["Macro_Recall"] - 0.625) < 1e-12 and abs(s["F1_Score"] - 0.72) < 1e-12
    per = {r["label"]: r for r in evaluation.class_metrics(scored(spark, rows)).collect()}
    assert abs(per[0]["f1"] - 0.8) < 1e-12 and abs(per[1]["f1"] - 0.4) < 1e-12


def test_binned_auc_close_to_exact(spark, data_dirs):
    df = spark.read.parquet(f"{data_dirs['sf0.01']}/scored_txns.parquet")
    exact = evaluation.roc_auc(df).first()["auc"]
    binned = evaluation.roc_auc_binned(df).first()["auc"]
    assert abs(exact - binned) <= 0.005
    assert evaluation.roc_auc(df, F.col("rawPrediction")[1]).first()["auc"] == exact
    assert evaluation.roc_auc(df.repartition(3), ranges=3).first()["auc"] == exact


def test_metrics_history_appends(spark, data_dirs, tmp_path):
    df = spark.read.parquet(f"{data_dirs['sf0.001']}/scored_txns.parquet")
    row = evaluation.evaluation_summary(df)
    path = str(tmp_path / "history")
    first = append_csv_history(row, path).collect()
    assert first == row.collect()
    second = append_csv_history(row, path).collect()
    assert len(second) == 2 and second[0] == second[1]


def test_metrics_history_grows_by_one_row_a_run(spark, data_dirs, tmp_path):
    runs = [queries.append_metrics_history(spark, data_dirs["odd"], str(tmp_path / "history")).collect() for _ in range(2)]
    assert [len(rows) for rows in runs] == [1, 2] and runs[1] == runs[0] * 2
