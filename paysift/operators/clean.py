"""Typing, trimming and de-duplicating transactions (raw text to silver)."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysift.functions.parsing import parse_double, parse_int, trim_spaces
from paysift.operators.joins import join_small
from paysift.schemas import BUSINESS_COLUMNS, DOUBLE_COLUMNS, INT_COLUMNS, NUMERIC_RAW_COLUMNS

#: All transaction types that the feed knows.
TYPES = ("CASH_OUT", "PAYMENT", "CASH_IN", "TRANSFER", "DEBIT")


def typed_column(c: str):
    """The silver value of raw business column ``c``."""
    col = F.col(c)
    if c in INT_COLUMNS:
        return parse_int(col)
    if c in DOUBLE_COLUMNS:
        return parse_double(col)
    return trim_spaces(col)


def conform_transactions(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Type the eleven business columns of raw text lines, keeping every row.

    Ints and doubles parse strictly (junk becomes NULL, 'NaN' stays NaN);
    text loses surrounding spaces only.  Columns named in ``keep`` pass
    through unchanged after the business columns.
    """
    return raw.select(*[typed_column(c).alias(c) for c in BUSINESS_COLUMNS], *[F.col(c) for c in keep])


def bad_columns(types: Sequence[str] = TYPES) -> Column:
    """Names of a raw line's business columns that hold no usable value, in column order.

    Numbers must parse and not be NaN, the type must be one of ``types``, and
    accounts must be a C or M followed by digits.
    """

    def usable(c: str) -> Column:
        value = typed_column(c)
        if c == "type":
            return value.isin(*types)
        if c in ("nameOrig", "nameDest"):
            return value.rlike(r"\A[CM][0-9]+\z")
        return value.isNotNull() & (~F.isnan(value) if c in DOUBLE_COLUMNS else F.lit(True))

    return F.array_compact(F.array(*[F.when(~F.coalesce(usable(c), F.lit(False)), F.lit(c)) for c in BUSINESS_COLUMNS]))


def dedupe_transactions(df: DataFrame, id_col: str | None = None) -> DataFrame:
    """One row per distinct business row; NULL matches NULL and NaN matches NaN.

    With ``id_col`` the smallest id of each group is kept; without it the
    rows are simply made distinct.  Both are partial aggregations, so
    repeated rows collapse before the shuffle.
    """
    if id_col is None:
        return df.select(*BUSINESS_COLUMNS).dropDuplicates()
    return (
        df.groupBy(*BUSINESS_COLUMNS)
        .agg(F.min(id_col).alias(id_col))
        .select(id_col, *BUSINESS_COLUMNS)
    )


def cast_failure_counts(raw: DataFrame) -> DataFrame:
    """Per numeric raw column: empty lines, text that fails to parse, and NaN results.

    One pass over the lines; the eight rows come from one aggregate row.
    """
    aggs = []
    for c in NUMERIC_RAW_COLUMNS:
        typed = typed_column(c)
        raw_col = F.col(c)
        aggs += [
            F.count_if(raw_col.isNull()).alias(f"{c}__nulls"),
            F.count_if(raw_col.isNotNull() & typed.isNull()).alias(f"{c}__fail"),
            F.count_if(F.isnan(typed)).alias(f"{c}__nan") if c in DOUBLE_COLUMNS else F.lit(0).cast("bigint").alias(f"{c}__nan"),
        ]
    one = raw.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("column"),
                F.col(f"{c}__nulls").alias("raw_nulls"),
                F.col(f"{c}__fail").alias("cast_failures"),
                F.col(f"{c}__nan").alias("nan_values"),
            )
            for c in NUMERIC_RAW_COLUMNS
        ]
    )
    return one.select(F.inline(rows))



#: When the hour of step 1 begins.
CLOCK_START = datetime(2026, 3, 1, tzinfo=timezone.utc)


def landing_file_audit(raw: DataFrame, clock_start: datetime = CLOCK_START) -> DataFrame:
    """Per landing file: arrival, lines, transactions it brought first, repeats, parse failures and delay.

    A transaction counts for the file in which it landed first (ties go to the
    file that sorts first).  ``max_delay_hours`` runs from the start of a line's
    step to its landing, rounded down; lines without a step have no delay.
    """
    failed = reduce(lambda a, b: a | b, [F.col(c).isNotNull() & typed_column(c).isNull() for c in NUMERIC_RAW_COLUMNS])
    lines = conform_transactions(raw.withColumn("failed", failed), keep=("src_file", "landed_at", "failed"))
    hours = (F.unix_micros("landed_at") - F.lit(int(clock_start.timestamp()) * 1_000_000)) / F.lit(3_600_000_000)
    files = lines.groupBy("src_file").agg(
        F.min("landed_at").alias("first_landed_at"),
        F.max("landed_at").alias("last_landed_at"),
        F.count(F.lit(1)).alias("lines"),
        F.count_if("failed").alias("failed_lines"),
        F.max(F.floor(hours - (F.col("step").cast("bigint") - 1))).alias("max_delay_hours"),
    )
    first = lines.groupBy(*BUSINESS_COLUMNS).agg(F.min(F.struct("landed_at", "src_file")).alias("first"))
    new = first.groupBy(F.col("first.src_file").alias("src_file")).agg(F.count(F.lit(1)).alias("new"))
    added = F.coalesce(F.col("new"), F.lit(0).cast("bigint"))
    return join_small(files, new, ["src_file"], "left").select(
        "src_file",
        "first_landed_at",
        "last_landed_at",
        "lines",
        added.alias("new_transactions"),
        (F.col("lines") - added).alias("repeated_lines"),
        "failed_lines",
        "max_delay_hours",
    )
