"""The profiling suite's shared scans give the same reports as each report alone."""

from __future__ import annotations

import pytest

from compare import assert_same_rows
from paysift.operators import profile, suite


@pytest.mark.parametrize("folder, rows", [("odd", None), ("sf0.001", None), ("sf0.001", 0)])
def test_shared_scans_equal_single_reports(spark, data_dirs, folder, rows):
    silver = profile.silver_columns(spark.read.parquet(f"{data_dirs[folder]}/txn_typed.parquet"))
    silver = silver if rows is None else silver.limit(rows)
    alone = {
        "general_stats": profile.general_stats,
        "null_metrics": profile.null_counts,
        "type_stats": profile.type_stats,
        "value_behavior_stats": profile.value_behavior,
        "fraud_by_hour": profile.fraud_by_hour,
        "fraud_by_day": profile.fraud_by_day,
        "outlier_analysis": profile.iqr_outliers,
        "correlation_matrix": profile.correlation_matrix,
    }
    measured, reports = suite.profile_reports(silver)
    assert [name for name, _ in reports] == list(alone)
    for name, report in reports:
        single = alone[name](silver)
        assert report.dtypes == single.dtypes, name
        assert_same_rows(report.collect(), single.collect())
    assert measured.first()["total_rows"] == silver.count()
