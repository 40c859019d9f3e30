"""All profiling reports of silver from three scans.

1. One row of measures over all rows: headline numbers, NULL counts, quartiles
   and covariances.
2. The amount distribution per label.
3. Counts and exact totals per (type, label, step), with the rows outside the
   fences that the first scan gave.  Every report by type, hour or day is a sum
   over these cells, of which there are a few per hour of data.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysift.functions.numeric import day_of_week, hour_of_day, money_count, money_sum
from paysift.operators import profile
from paysift.operators.joins import with_scalars
from paysift.schemas import CORRELATION_COLUMNS, LABEL, OUTLIER_COLUMNS
from paysift.session import lineage_cut


def _complete(cols) -> Column:
    """No column is NULL or NaN."""
    return reduce(Column.__and__, [F.col(c).isNotNull() & ~F.isnan(F.col(c).cast("double")) for c in cols])


def measure(silver: DataFrame) -> DataFrame:
    """One row: everything the reports need that is not grouped."""
    row = silver.agg(
        *profile.general_measures(),
        *[F.count_if(F.col(c).isNull()).alias(f"{c}__null") for c in silver.columns],
        *profile.quartile_measures(),
        *profile.correlation_measures(valid=_complete(CORRELATION_COLUMNS)),
    )
    return silver.sparkSession.createDataFrame([row.first()], row.schema)


def count_cells(silver: DataFrame, fences: DataFrame) -> DataFrame:
    """Per (type, label, step): rows, frauds, exact amounts and rows outside the fences."""
    cells = with_scalars(silver, fences).groupBy("type", LABEL, "step").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(LABEL).cast("bigint").alias("frauds"),
        money_sum(F.col("amount")).alias("total"),
        money_count(F.col("amount")).alias("paid"),
        *profile.outlier_measures(),
    )
    return lineage_cut(cells)


def profile_reports(silver: DataFrame) -> tuple[DataFrame, list[tuple[str, DataFrame]]]:
    """The row of measures, and the eight reports by name in run order."""
    measured = measure(silver)
    fences = profile.iqr_fences(measured)
    cells = count_cells(silver, fences)
    amounts = [F.sum("total").alias("_total"), F.sum("paid").alias("_n")]
    by_type = cells.groupBy("type").agg(F.sum("rows").alias("total_count"), F.sum("frauds").alias("fraud_count"), *amounts)
    frauds = profile.filter_fraud(cells)
    frauds_per = {
        name: frauds.groupBy(unit(F.col("step")).alias(name)).agg(F.sum("rows").alias("fraud_count"), *amounts)
        for name, unit in (("hour_of_day", hour_of_day), ("day_of_week", day_of_week))
    }
    outside = cells.agg(F.sum("rows").alias("_rows"), *[F.sum(f"{c}__o").alias(f"{c}__o") for c in OUTLIER_COLUMNS])
    return measured, [
        ("general_stats", profile.general_stats_table(measured)),
        ("null_metrics", measured.select(*[F.col(f"{c}__null").alias(c) for c in silver.columns])),
        ("type_stats", profile.type_stats_table(by_type)),
        ("value_behavior_stats", profile.value_behavior(silver)),
        ("fraud_by_hour", profile.fraud_by_hour_table(frauds_per["hour_of_day"])),
        ("fraud_by_day", profile.fraud_by_day_table(frauds_per["day_of_week"])),
        ("outlier_analysis", profile.outlier_table(with_scalars(fences, outside))),
        ("correlation_matrix", profile.correlation_table(measured)),
    ]
