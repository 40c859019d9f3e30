"""Reusable bins of model inputs, and how far later rows drift from the rows they were fitted on.

Boundaries are fitted once and stored; any later table can be binned with them
without refitting.  There are at most ``buckets`` - 1 per input, so they travel
as plain numbers inside the expressions.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paysift.functions.quantiles import approx_quantiles
from paysift.schemas import MODEL_INPUTS

BOUNDARIES_SCHEMA = "feature string, boundaries array<double>"


def fit_boundaries(rows: DataFrame, cols: Sequence[str] = MODEL_INPUTS, buckets: int = 10) -> DataFrame:
    """Per input: the values that cut ``rows`` into about equal parts, ascending and without repeats.

    NULLs are left out; an input without values has no boundaries.
    """
    probs = [k / buckets for k in range(1, buckets)]
    one = rows.agg(*[approx_quantiles(F.col(c), probs).alias(c) for c in cols])
    cuts = [
        F.struct(
            F.lit(c).alias("feature"),
            F.coalesce(F.array_distinct(c), F.array().cast("array<double>")).alias("boundaries"),
        )
        for c in cols
    ]
    return one.select(F.inline(F.array(*cuts)))


def load_boundaries(spark: SparkSession, path: str) -> dict[str, list[float]]:
    """Stored boundaries by input."""
    return {r.feature: r.boundaries for r in spark.read.schema(BOUNDARIES_SCHEMA).parquet(path).collect()}


def bin_of(value: Column, boundaries: Sequence[float]) -> Column:
    """Number of the bin, from 0, that holds a value: how many boundaries it reaches.  NULL for NULL."""
    reached = F.when(value.isNotNull(), F.lit(0))
    for boundary in boundaries:
        reached = reached + (value.cast("double") >= F.lit(boundary)).cast("int")
    return reached


def drift_report(split: DataFrame, boundaries: Mapping[str, Sequence[float]]) -> DataFrame:
    """Per input and bin: the rows of each side of ``split`` ('train' or 'test'), and the input's shift.

    ``shift`` is half the summed difference between the two sides' shares:
    0 when they are spread alike, 1 when they share no bin.  It is NULL when a
    side has no rows.  A bin holds the values from ``lower`` up to, but without,
    ``upper``; NULL means no limit.
    """
    spark = split.sparkSession
    bins = spark.createDataFrame(
        [
            (feature, k, lower, upper)
            for feature, cuts in boundaries.items()
            for k, (lower, upper) in enumerate(zip([None, *cuts], [*cuts, None]))
        ],
        "feature string, bin int, lower double, upper double",
    )
    binned = [F.struct(F.lit(c).alias("feature"), bin_of(F.col(c), cuts).alias("bin")) for c, cuts in boundaries.items()]
    counts = split.select("split", F.inline(F.array(*binned))).groupBy("feature", "bin").agg(
        F.count_if(F.col("split") == "train").alias("train_rows"), F.count_if(F.col("split") == "test").alias("test_rows")
    )
    # One row per bin of each input: a few hundred at most.
    report = bins.join(F.broadcast(counts), ["feature", "bin"], "left").na.fill(0, ["train_rows", "test_rows"])
    whole = Window.partitionBy("feature")
    gap = F.abs(
        F.try_divide("train_rows", F.sum("train_rows").over(whole)) - F.try_divide("test_rows", F.sum("test_rows").over(whole))
    )
    shift = F.least(F.sum("_gap").over(whole) / 2, F.lit(1.0))
    return report.withColumn("_gap", gap).select(
        "feature", "bin", "lower", "upper", "train_rows", "test_rows", F.when(F.col("_gap").isNotNull(), shift).alias("shift")
    )
