"""Profiling reports over silver: counts, distributions, outliers, correlations.

Each report is one aggregation (or a fixed, small number of them) over the
whole table; nothing is collected to the driver and per-column loops become
one pass with many aggregate expressions.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysift.functions.numeric import day_of_week, exact_mean, hour_of_day, money_count, money_sum, percent_text
from paysift.functions.quantiles import approx_quantiles, exact_column_quantiles, exact_quantiles
from paysift.operators.joins import join_small, with_scalars
from paysift.schemas import BUSINESS_COLUMNS, CORRELATION_COLUMNS, LABEL, OUTLIER_COLUMNS, RISKY_TYPES

QUARTILES = (0.25, 0.5, 0.75)


def silver_columns(df: DataFrame) -> DataFrame:
    """The eleven business columns only (drops ids and landing metadata)."""
    return df.select(*BUSINESS_COLUMNS)


def general_stats(df: DataFrame, label: str = LABEL, value: str = "amount") -> DataFrame:
    """One row of headline statistics: rows, frauds, fraud rate text, amount mean/min/max/std."""
    return general_stats_table(df.agg(*general_measures(label, value)))


def general_measures(label: str = LABEL, value: str = "amount") -> list[Column]:
    """The aggregates that ``general_stats_table`` needs."""
    v = F.col(value)
    return [
        F.count(F.lit(1)).alias("total_rows"),
        F.sum(label).cast("bigint").alias("fraud_rows"),
        money_sum(v).alias("_total"),
        money_count(v).alias("_n"),
        F.min(v).alias("min_amount"),
        F.max(v).alias("max_amount"),
        F.stddev_samp(v).alias("_std"),
    ]


def general_stats_table(measured: DataFrame) -> DataFrame:
    """The headline statistics from a row of ``general_measures``."""
    return measured.select(
        "total_rows",
        "fraud_rows",
        percent_text(F.col("fraud_rows"), F.col("total_rows")).alias("fraud_rate_percentage"),
        exact_mean(F.col("_total"), F.col("_n"), 3).alias("avg_amount"),
        F.col("min_amount").cast("double"),
        F.col("max_amount").cast("double"),
        F.round(F.col("_std"), 3).alias("std_amount"),
    )


def data_type_counts(df: DataFrame) -> dict[str, int]:
    """Number of columns per type name, read from the schema (no data is touched)."""
    counts: dict[str, int] = {}
    for _, dtype in df.dtypes:
        counts[dtype] = counts.get(dtype, 0) + 1
    return counts


def dataset_summary(df: DataFrame, execution_date: str, processing_time_sec: float, label: str = LABEL) -> DataFrame:
    """Shape, column types and fraud share of a table, stamped with run date and duration."""
    counted = df.agg(F.count(F.lit(1)).alias("total_rows"), F.sum(label).cast("bigint").alias("fraud_rows"))
    return dataset_summary_table(counted, df, execution_date, processing_time_sec)


def dataset_summary_table(
    counted: DataFrame, df: DataFrame, execution_date: str, processing_time_sec: float
) -> DataFrame:
    """The summary of ``df``, of which only the schema is read, from its ``total_rows`` and ``fraud_rows``."""
    types = data_type_counts(df)
    type_map = F.create_map(*[x for k, n in sorted(types.items()) for x in (F.lit(k), F.lit(n).cast("int"))])
    return counted.select(
        F.array(F.col("total_rows").cast("bigint"), F.lit(len(df.columns)).cast("bigint")).alias("dataset_shape"),
        type_map.alias("data_types"),
        F.try_divide(F.col("fraud_rows").cast("double") * F.lit(100.0), F.col("total_rows").cast("double")).alias("fraud_percentage"),
        F.lit(execution_date).alias("execution_date"),
        F.lit(round(max(processing_time_sec, 0.0), 4)).cast("double").alias("processing_time_sec"),
    )


def null_counts(df: DataFrame) -> DataFrame:
    """One wide row: the NULL count of every column under its own name (NaN is not NULL)."""
    return df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns])


def _exact_profile(df: DataFrame, column: str, dtype: str) -> DataFrame:
    values = df.groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("rows"))
    nulls = F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("rows"))), F.lit(0))
    return values.agg(F.count("value").alias("distinct_count"), nulls.alias("null_count")).select(
        F.lit(column).alias("column"), F.lit(dtype).alias("data_type"), "distinct_count", "null_count"
    )


def column_profile(df: DataFrame, exact: bool = True, rsd: float = 0.02) -> DataFrame:
    """Per column: type name, distinct non-NULL values (exact or estimated) and NULL count.

    Exact counts take one narrow aggregation per column: each reads its own
    column only and collapses repeated values before they are exchanged, so no
    row is copied and all columns together are read once.
    """
    dtypes = dict(df.dtypes)
    if exact:
        return reduce(DataFrame.unionAll, [_exact_profile(df, c, dtypes[c]) for c in df.columns])
    aggs = []
    for c in df.columns:
        aggs += [F.approx_count_distinct(F.col(c), rsd).alias(f"{c}__d"), F.count_if(F.col(c).isNull()).alias(f"{c}__n")]
    one = df.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("column"),
                F.lit(dtypes[c]).alias("data_type"),
                F.col(f"{c}__d").cast("bigint").alias("distinct_count"),
                F.col(f"{c}__n").cast("bigint").alias("null_count"),
            )
            for c in df.columns
        ]
    )
    return one.select(F.inline(rows))


def type_stats(df: DataFrame, key: str = "type", label: str = LABEL, value: str = "amount") -> DataFrame:
    """Per type: rows, frauds and mean amount, most fraud first."""
    agg = df.groupBy(key).agg(
        F.count(F.lit(1)).alias("total_count"),
        F.sum(label).cast("bigint").alias("fraud_count"),
        money_sum(F.col(value)).alias("_total"),
        money_count(F.col(value)).alias("_n"),
    )
    return type_stats_table(agg, key)


def type_stats_table(agg: DataFrame, key: str = "type") -> DataFrame:
    """The report of ``type_stats`` from counts and exact totals per type."""
    return agg.select(
        key, "total_count", "fraud_count", exact_mean(F.col("_total"), F.col("_n")).alias("mean_amount")
    ).orderBy(F.col("fraud_count").desc_nulls_last(), F.col(key).asc_nulls_first())


def value_behavior(df: DataFrame, label: str = LABEL, value: str = "amount", exact: bool = False) -> DataFrame:
    """Per label: count, extremes, quartiles (approximate or exact), mean and sample deviation."""
    v = F.col(value)
    base = df.groupBy(label).agg(
        F.count(F.lit(1)).alias("count"),
        F.min(v).cast("double").alias("min_amount"),
        F.max(v).cast("double").alias("max_amount"),
        money_sum(v).alias("_total"),
        money_count(v).alias("_n"),
        F.stddev_samp(v).alias("std_dev"),
        *([] if exact else [approx_quantiles(v, QUARTILES).alias("_q")]),
    )
    if exact:
        q = exact_quantiles(df, value, QUARTILES, [label])
        wide = q.groupBy(label).agg(
            *[F.max(F.when(F.col("prob_index") == i, F.col("quantile"))).alias(f"_q{i}") for i in range(3)]
        )
        base = join_small(base, wide, [label], "left")
        qcols = [F.col("_q0"), F.col("_q1"), F.col("_q2")]
    else:
        qcols = [F.col("_q")[i] for i in range(3)]
    return base.select(
        label,
        "count",
        "min_amount",
        qcols[0].cast("double").alias("q1_25pct"),
        qcols[1].cast("double").alias("median_50pct"),
        qcols[2].cast("double").alias("q3_75pct"),
        "max_amount",
        exact_mean(F.col("_total"), F.col("_n")).alias("mean_amount"),
        "std_dev",
    ).orderBy(F.col(label).asc_nulls_first())


def filter_fraud(df: DataFrame, label: str = LABEL, value: int = 1) -> DataFrame:
    """Keep rows whose label equals ``value`` (fraud by default)."""
    return df.where(F.col(label) == value)


def _fraud_rows(df: DataFrame, label: str) -> DataFrame:
    return filter_fraud(df, label)


def fraud_by_hour(df: DataFrame, label: str = LABEL) -> DataFrame:
    """Fraud rows per hour of day: count, total and mean amount (2 places), busiest first."""
    agg = (
        _fraud_rows(df, label)
        .groupBy(hour_of_day(F.col("step")).alias("hour_of_day"))
        .agg(F.count(F.lit(1)).alias("fraud_count"), money_sum(F.col("amount")).alias("_total"), money_count(F.col("amount")).alias("_n"))
    )
    return fraud_by_hour_table(agg)


def fraud_by_hour_table(agg: DataFrame) -> DataFrame:
    """The report of ``fraud_by_hour`` from counts and exact totals per hour."""
    return agg.select(
        "hour_of_day",
        "fraud_count",
        F.round(F.col("_total"), 2).cast("double").alias("total_fraud_amount"),
        exact_mean(F.col("_total"), F.col("_n"), 2).alias("avg_fraud_amount"),
    ).orderBy(F.col("fraud_count").desc(), F.col("hour_of_day").asc_nulls_first())


def fraud_by_day(df: DataFrame, label: str = LABEL) -> DataFrame:
    """Fraud rows per simulated day of week: count and total amount (2 places), by day."""
    agg = (
        _fraud_rows(df, label)
        .groupBy(day_of_week(F.col("step")).alias("day_of_week"))
        .agg(F.count(F.lit(1)).alias("fraud_count"), money_sum(F.col("amount")).alias("_total"))
    )
    return fraud_by_day_table(agg)


def fraud_by_day_table(agg: DataFrame) -> DataFrame:
    """The report of ``fraud_by_day`` from counts and exact totals per day."""
    return agg.select(
        "day_of_week", "fraud_count", F.round(F.col("_total"), 2).cast("double").alias("total_fraud_amount")
    ).orderBy(F.col("day_of_week").asc_nulls_first())


def fraud_by_type_hour(df: DataFrame, label: str = LABEL) -> DataFrame:
    """Fraud rows per (type, hour of day): count and total amount (2 places), by type then hour."""
    agg = (
        _fraud_rows(df, label)
        .groupBy("type", hour_of_day(F.col("step")).alias("hour_of_day"))
        .agg(F.count(F.lit(1)).alias("fraud_count"), money_sum(F.col("amount")).alias("_total"))
    )
    return agg.select(
        "type", "hour_of_day", "fraud_count", F.round(F.col("_total"), 2).cast("double").alias("total_fraud_amount")
    ).orderBy(F.col("type").asc_nulls_first(), F.col("hour_of_day").asc_nulls_first())


def fraud_by_step(df: DataFrame, label: str = LABEL) -> DataFrame:
    """Fraud rows per step: count, total and mean amount (unrounded), busiest first."""
    agg = (
        _fraud_rows(df, label)
        .groupBy(F.col("step").cast("int").alias("step"))
        .agg(F.count(F.lit(1)).alias("fraud_count"), money_sum(F.col("amount")).alias("_total"), money_count(F.col("amount")).alias("_n"))
    )
    return agg.select(
        "step",
        "fraud_count",
        F.col("_total").cast("double").alias("total_fraud_amount"),
        exact_mean(F.col("_total"), F.col("_n")).alias("avg_fraud_amount"),
    ).orderBy(F.col("fraud_count").desc(), F.col("step").asc_nulls_first())


def iqr_outliers(df: DataFrame, cols: Sequence[str] = OUTLIER_COLUMNS, k: float = 1.5, exact: bool = False) -> DataFrame:
    """Per numeric column: quartiles, IQR fences, and the count and share of rows outside them.

    Quartiles come from one sketch pass, and if they are to be exact from one
    counting pass more; the fences then meet the data in a pass that counts all
    columns at once.
    """
    cols = list(cols)
    if exact:
        found = exact_column_quantiles(df, cols, (0.25, 0.75))
        one = df.sparkSession.range(1).select(
            *[F.struct(*[F.lit(q).cast("double").alias(n) for n, q in zip(("q1", "q3"), found[c])]).alias(f"{c}__q") for c in cols]
        )
    else:
        one = df.agg(*quartile_measures(cols))
    fences = iqr_fences(one, cols, k)
    counts = with_scalars(df.select(*cols), fences).agg(F.count(F.lit(1)).alias("_rows"), *outlier_measures(cols))
    return outlier_table(with_scalars(fences, counts), cols)


def quartile_measures(cols: Sequence[str] = OUTLIER_COLUMNS) -> list[Column]:
    """Approximate quartiles of each column, as the aggregates that ``iqr_fences`` needs."""
    found = [(c, approx_quantiles(F.col(c), [0.25, 0.75])) for c in cols]
    return [F.struct(q[0].alias("q1"), q[1].alias("q3")).alias(f"{c}__q") for c, q in found]


def iqr_fences(quartiles: DataFrame, cols: Sequence[str] = OUTLIER_COLUMNS, k: float = 1.5) -> DataFrame:
    """One row with the quartiles and fences of each column; quartiles that are missing count as 0."""
    fences = quartiles.select(
        *[
            F.struct(
                F.coalesce(F.col(f"{c}__q.q1"), F.lit(0.0)).alias("q1"),
                F.coalesce(F.col(f"{c}__q.q3"), F.lit(0.0)).alias("q3"),
            ).alias(f"{c}__q")
            for c in cols
        ]
    )
    return fences.select(
        *[
            F.struct(
                F.col(f"{c}__q.q1").alias("q1"),
                F.col(f"{c}__q.q3").alias("q3"),
                (F.col(f"{c}__q.q3") - F.col(f"{c}__q.q1")).alias("iqr"),
                (F.col(f"{c}__q.q1") - F.lit(k) * (F.col(f"{c}__q.q3") - F.col(f"{c}__q.q1"))).alias("lo"),
                (F.col(f"{c}__q.q3") + F.lit(k) * (F.col(f"{c}__q.q3") - F.col(f"{c}__q.q1"))).alias("hi"),
            ).alias(f"{c}__f")
            for c in cols
        ]
    )


def outlier_measures(cols: Sequence[str] = OUTLIER_COLUMNS) -> list[Column]:
    """Per column: rows outside its fences, which ``iqr_fences`` gives."""
    return [
        F.count_if((F.col(c) < F.col(f"{c}__f.lo")) | (F.col(c) > F.col(f"{c}__f.hi"))).alias(f"{c}__o") for c in cols
    ]


def outlier_table(counted: DataFrame, cols: Sequence[str] = OUTLIER_COLUMNS) -> DataFrame:
    """The report of ``iqr_outliers`` from one row of fences, outlier counts and ``_rows``."""
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("column"),
                F.col(f"{c}__f.q1").alias("q1"),
                F.col(f"{c}__f.q3").alias("q3"),
                F.col(f"{c}__f.iqr").alias("iqr"),
                F.col(f"{c}__f.lo").alias("lower_bound"),
                F.col(f"{c}__f.hi").alias("upper_bound"),
                F.coalesce(F.col(f"{c}__o"), F.lit(0)).cast("double").alias("outlier_count"),
                F.coalesce(
                    F.try_divide(F.col(f"{c}__o").cast("double") * F.lit(100.0), F.col("_rows").cast("double")),
                    F.lit(0.0),
                ).alias("percentage"),
            )
            for c in cols
        ]
    )
    return counted.select(F.inline(rows))


def correlation_matrix(df: DataFrame, cols: Sequence[str] = CORRELATION_COLUMNS) -> DataFrame:
    """Pearson correlation of every ordered column pair, long form, diagonal 1.0.

    Rows with NULL or NaN in any chosen column are dropped first.  One pass
    computes each pair's sample covariance and each column's variance; an
    undefined correlation (constant column, fewer than 2 rows) is NULL.
    """
    cols = list(cols)
    clean = df.select(*[F.col(c).cast("double").alias(c) for c in cols])
    for c in cols:
        clean = clean.where(F.col(c).isNotNull() & ~F.isnan(F.col(c)))
    return correlation_table(clean.agg(*correlation_measures(cols)), cols)


def correlation_measures(cols: Sequence[str] = CORRELATION_COLUMNS, valid: Column | None = None) -> list[Column]:
    """The variance of each column and the covariance of each pair, over all rows or the ``valid`` ones."""
    values = {c: F.col(c).cast("double") if valid is None else F.when(valid, F.col(c).cast("double")) for c in cols}
    return [F.var_samp(v).alias(f"{c}__var") for c, v in values.items()] + [
        F.covar_samp(values[a], values[b]).alias(f"{a}__{b}__cov") for a, b in combinations(cols, 2)
    ]


def correlation_table(measured: DataFrame, cols: Sequence[str] = CORRELATION_COLUMNS) -> DataFrame:
    """The report of ``correlation_matrix`` from a row of ``correlation_measures``."""

    def corr(a: str, b: str):
        if a == b:
            return F.lit(1.0)
        x, y = (a, b) if cols.index(a) < cols.index(b) else (b, a)
        den = F.sqrt(F.col(f"{x}__var") * F.col(f"{y}__var"))
        return F.when(den > 0, F.try_divide(F.col(f"{x}__{y}__cov"), den))

    rows = F.array(
        *[
            F.struct(F.lit(a).alias("feature_1"), F.lit(b).alias("feature_2"), corr(a, b).cast("double").alias("correlation"))
            for a in cols
            for b in cols
        ]
    )
    return measured.select(F.inline(rows))


def target_correlation(matrix: DataFrame, label: str = LABEL) -> DataFrame:
    """Correlation of every column with the label, highest (signed) first."""
    return matrix.where(F.col("feature_2") == label).orderBy(
        F.col("correlation").desc_nulls_last(), F.col("feature_1").asc()
    )


def balance_error_summary(df: DataFrame, label: str = LABEL) -> DataFrame:
    """Per risky type and label: rows, and rows breaking the sender or receiver balance."""
    from paysift.operators.features import balance_errors

    risky = df.where(F.col("type").isin(*RISKY_TYPES))
    flagged = balance_errors(risky)
    return (
        flagged.groupBy("type", label)
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.sum("is_errorBalanceOrig").cast("bigint").alias("orig_error_rows"),
            F.sum("is_errorBalanceDest").cast("bigint").alias("dest_error_rows"),
        )
        .orderBy(F.col("type").asc_nulls_first(), F.col(label).asc_nulls_first())
    )

