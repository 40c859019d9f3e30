"""Per-account summaries, the gold risk table and its data tests."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paysift.functions.numeric import flag, money_count, money_sum
from paysift.schemas import LABEL, USER_FEATURE_COLUMNS


def user_features(silver: DataFrame, key: str = "nameOrig", label: str = LABEL, value: str = "amount") -> DataFrame:
    """Per sending account: transactions, exact total and mean amount, frauds.

    A partial aggregation, so busy senders collapse before the shuffle.
    """
    agg = silver.groupBy(F.col(key).alias("user_id")).agg(
        F.count(F.lit(1)).alias("txn_count"),
        money_sum(F.col(value)).alias("_total"),
        money_count(F.col(value)).alias("_n"),
        F.sum(label).cast("bigint").alias("fraud_count"),
    )
    total = F.col("_total").cast("double")
    return agg.select(
        "user_id",
        "txn_count",
        total.alias("total_amount"),
        F.when(F.col("_n") > 0, total / F.col("_n")).alias("avg_amount"),
        "fraud_count",
    )


def stage_user_features(rollups: DataFrame) -> DataFrame:
    """The five columns the gold model reads, every row kept as it is."""
    return rollups.select(*USER_FEATURE_COLUMNS)


def rule_risk_flag(min_count: int = 20, min_avg: float = 500.0) -> F.Column:
    """1 when ``txn_count > min_count`` and ``avg_amount > min_avg`` (both strict), else 0."""
    return flag((F.col("txn_count") > min_count) & (F.col("avg_amount") > min_avg))


def user_label() -> F.Column:
    """1 when the account has any fraud, else 0 (also for NULL)."""
    return flag(F.col("fraud_count") > 0)


def gold_user_risk(staged: DataFrame, min_count: int = 20, min_avg: float = 500.0) -> DataFrame:
    """The gold per-account risk rows: counts, rule flag and fraud label."""
    return staged.select(
        "user_id",
        "txn_count",
        "avg_amount",
        "fraud_count",
        rule_risk_flag(min_count, min_avg).cast("int").alias("rule_risk_flag"),
        user_label().cast("int").alias("label"),
    )


def check_not_null(df: DataFrame, col: str, test: str | None = None) -> DataFrame:
    """Violations of a not-null test: one row with the count when any value is NULL."""
    name = test or f"not_null_{col}"
    return (
        df.where(F.col(col).isNull())
        .agg(F.count(F.lit(1)).alias("failures"))
        .where(F.col("failures") > 0)
        .select(F.lit(name).alias("test"), F.lit(None).cast("string").alias("value"), "failures")
    )


def check_accepted_values(df: DataFrame, col: str, values: Sequence, test: str | None = None) -> DataFrame:
    """Violations of an accepted-values test: one row per offending value (NULL passes)."""
    name = test or f"accepted_values_{col}"
    return (
        df.where(F.col(col).isNotNull() & ~F.col(col).isin(*values))
        .groupBy(F.col(col).cast("string").alias("value"))
        .agg(F.count(F.lit(1)).alias("failures"))
        .select(F.lit(name).alias("test"), "value", "failures")
    )


def test_gold_user_risk(gold: DataFrame) -> DataFrame:
    """The gold table's data tests; no rows means every test passes."""
    return check_not_null(gold, "user_id").unionByName(
        check_accepted_values(gold, "rule_risk_flag", [0, 1])
    )


def latest_user_features(rollups: DataFrame) -> DataFrame:
    """One current row per account: the latest snapshot wins.

    Ties on ``computed_at`` go to the larger ``txn_count``, then the larger
    ``total_amount`` (NULL lowest).  A max over a struct is a partial
    aggregation, so accounts seen in many snapshots never gather in one task.
    """
    pick = F.max(
        F.struct(
            F.col("computed_at"),
            F.col("txn_count"),
            F.col("total_amount"),
            F.col("avg_amount"),
            F.col("fraud_count"),
        )
    ).alias("_row")
    return (
        rollups.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(pick)
        .select(
            "user_id",
            F.col("_row.txn_count").alias("txn_count"),
            F.col("_row.total_amount").alias("total_amount"),
            F.col("_row.avg_amount").alias("avg_amount"),
            F.col("_row.fraud_count").alias("fraud_count"),
            F.col("_row.computed_at").alias("computed_at"),
        )
    )


def upsert_latest(current: DataFrame | None, changes: DataFrame) -> DataFrame:
    """Merge new snapshot rows into the current per-account table by the latest-wins rule."""
    cols = ["user_id", "txn_count", "total_amount", "avg_amount", "fraud_count", "computed_at"]
    both = changes.select(*cols) if current is None else current.select(*cols).unionByName(changes.select(*cols))
    return latest_user_features(both)


def risk_history(rollups: DataFrame) -> DataFrame:
    """Periods in which an account's risk flag and fraud label stayed the same.

    An account's state at a snapshot time is its largest row of that time, by
    ``txn_count``, ``total_amount``, ``avg_amount`` and ``fraud_count``.  The
    last period of an account has no ``valid_to``.  Rows without an account
    are dropped.
    """
    largest = F.max(F.struct("txn_count", "total_amount", "avg_amount", "fraud_count")).alias("row")
    states = rollups.where(F.col("user_id").isNotNull()).groupBy("user_id", "computed_at").agg(largest)
    flags = states.select("user_id", "computed_at", "row.*").select(
        "user_id", "computed_at", rule_risk_flag().alias("rule_risk_flag"), user_label().alias("label")
    )
    by_time = Window.partitionBy("user_id").orderBy("computed_at")
    state = F.struct("rule_risk_flag", "label")
    starts = flags.withColumn("before", F.lag(state).over(by_time)).where(~F.col("before").eqNullSafe(state))
    return starts.select(
        "user_id",
        F.col("computed_at").alias("valid_from"),
        F.lead("computed_at").over(by_time).alias("valid_to"),
        "rule_risk_flag",
        "label",
    )
