"""Cross-validation of all settings together."""

from __future__ import annotations

import numpy as np
import pytest

from paysift.operators import model


@pytest.fixture(scope="module")
def rows(spark):
    plain = spark.range(600).selectExpr(
        "CAST(id % 3 AS int) AS fold", "CAST(id * 7 % 11 AS double) AS a", "CAST(id * 5 % 13 AS double) AS b", "4.0D AS same",
        "1.0D + id % 2 AS weight", "CAST(id * 7 % 11 + id % 4 > 8 AS int) AS isFraud",
    )
    return model.assembled_classifier(["a", "b", "same"]).getStages()[0].transform(plain).persist()


def test_passes_do_not_grow_with_the_grid(spark, rows):
    regression = model.assembled_classifier(["a", "b", "same"]).getStages()[1]
    grid = [{regression.regParam: r, regression.elasticNetParam: e} for r in model.REG_PARAMS for e in model.ELASTIC_NET_PARAMS]
    spark.sparkContext.setJobGroup("all settings", "")
    try:
        aucs = model.held_out_aucs(rows, regression, grid, 3)
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert len(aucs) == 9 and max(aucs) > 0.8
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("all settings")) < 80
