"""Fraud probabilities from fraud scores.

Class weights make a classifier's scores far larger than the share of frauds
among the rows that get them.  The calibration is the never falling function of
the score that is closest to the labels (isotonic regression), so the order of
the scores stays.

Rows are counted per distinct score first.  Spark then pools the scores of each
range inside a task and gathers only the pooled blocks.  Their fraud shares
rise strictly, so n rows give fewer than n ** (2 / 3) blocks a range however
the scores fall, and usually a few hundred.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysift.operators.evaluation import class_probability
from paysift.schemas import LABEL


def count_scores(scored: DataFrame, score: Column | None = None, label: str = LABEL) -> DataFrame:
    """Per distinct score: ``scored_rows`` and the ``fraud_rows`` among them.  Rows without a score are left out."""
    score = class_probability() if score is None else score
    counts = scored.groupBy(score.cast("double").alias("score")).agg(
        F.count(F.lit(1)).alias("scored_rows"), F.count_if(F.col(label) == 1).alias("fraud_rows")
    )
    return counts.where(F.col("score").isNotNull() & ~F.isnan("score"))


def fit_calibration(counts: DataFrame) -> PipelineModel:
    """The mapping from ``score`` to ``fraud_probability``, fitted on the rows of ``count_scores``.

    It can be stored like any model, and applies to scores it has not seen.
    """
    shares = counts.select(
        "score", (F.col("fraud_rows") / F.col("scored_rows")).alias("share"), F.col("scored_rows").cast("double").alias("weight")
    )
    rising = IsotonicRegression(featuresCol="score", labelCol="share", weightCol="weight", predictionCol="fraud_probability")
    return Pipeline(stages=[rising]).fit(shares)
