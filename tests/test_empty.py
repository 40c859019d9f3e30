"""Operators on empty input return empty or well-defined rows instead of failing."""

from __future__ import annotations

from helpers import typed_rows
from paysift.operators import evaluation, profile
from paysift.operators.features import transaction_features
from paysift.operators.model import split_by_time
from paysift.schemas import BUSINESS_COLUMNS


def test_empty_inputs(spark):
    typed = typed_rows(spark, [])
    assert transaction_features(typed).count() == 0
    assert split_by_time(transaction_features(typed), exact=True).count() == 0
    silver = typed.select(*BUSINESS_COLUMNS)
    stats = profile.general_stats(silver).first()
    assert stats["total_rows"] == 0 and stats["fraud_rate_percentage"] is None
    rows = {r["column"]: r for r in profile.iqr_outliers(silver, exact=True).collect()}
    assert rows["amount"]["q1"] == 0.0 and rows["amount"]["outlier_count"] == 0.0
    assert profile.value_behavior(silver, exact=True).count() == 0
    assert len(profile.correlation_matrix(silver).collect()) == 49
    scored = spark.createDataFrame([], "isFraud int, prediction double, probability array<double>")
    assert evaluation.roc_auc(scored).first()["auc"] is None
    summary = evaluation.evaluation_summary(scored).first()
    assert summary["Accuracy"] == 0.0 and summary["AUC"] is None
