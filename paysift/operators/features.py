"""Per-transaction fraud features: balance errors, flags, time, and account history."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysift.functions.numeric import day_of_week, flag, hour_of_day
from paysift.operators.history import account_history
from paysift.schemas import BUSINESS_COLUMNS, FEATURE_COLUMNS, RISKY_TYPES

# Tie-break for silver without an id: the other business columns, in order.
SILVER_TIEBREAK = [c for c in BUSINESS_COLUMNS if c != "step"]


def filter_types(df: DataFrame, types: Sequence[str] = RISKY_TYPES, column: str = "type") -> DataFrame:
    """Keep rows whose type is one of ``types`` (exact, case-sensitive)."""
    return df.where(F.col(column).isin(*types))


def risky_only(df: DataFrame) -> DataFrame:
    """Keep CASH_OUT and TRANSFER rows; history sees only these."""
    return filter_types(df, RISKY_TYPES)


def balance_errors(df: DataFrame, tolerance: float = 0.0) -> DataFrame:
    """Sender and receiver balance errors and their 0/1 flags.

    A flag is 1 when the error is not 0 (beyond ``tolerance``; NaN counts as
    not 0) and 0 when the error is NULL.
    """
    err_o = (F.col("oldbalanceOrg") - F.col("amount")) - F.col("newbalanceOrig")
    err_d = (F.col("oldbalanceDest") + F.col("amount")) - F.col("newbalanceDest")

    def off(e: Column) -> Column:
        return flag(F.isnan(e) | (F.abs(e) > F.lit(tolerance)))

    return df.withColumns(
        {
            "errorBalanceOrig": err_o,
            "errorBalanceDest": err_d,
            "is_errorBalanceOrig": off(err_o),
            "is_errorBalanceDest": off(err_d),
        }
    )


def type_flags(df: DataFrame) -> DataFrame:
    """One-hot ``is_transfer`` and ``is_cash_out`` (0 for any other or NULL type)."""
    return df.withColumns(
        {"is_transfer": flag(F.col("type") == "TRANSFER"), "is_cash_out": flag(F.col("type") == "CASH_OUT")}
    )


def time_context(df: DataFrame, step: str = "step") -> DataFrame:
    """``hour_of_day`` and ``day_of_week`` of the simulated clock (NULL for a NULL step)."""
    return df.withColumns({"hour_of_day": hour_of_day(F.col(step)), "day_of_week": day_of_week(F.col(step))})


def account_state_flags(df: DataFrame) -> DataFrame:
    """Whole balance sent, receiver and sender starting from zero (0 when a value is NULL)."""
    return df.withColumns(
        {
            "is_all_orig_balance": flag(F.col("amount") == F.col("oldbalanceOrg")),
            "is_dest_zero_init": flag(F.col("oldbalanceDest") == 0),
            "is_org_zero_init": flag(F.col("oldbalanceOrg") == 0),
        }
    )


def row_features(df: DataFrame, tolerance: float = 0.0) -> DataFrame:
    """All features that need only the row itself (added after the input columns)."""
    return account_state_flags(time_context(type_flags(balance_errors(df, tolerance))))


def fill_numeric_defaults(df: DataFrame) -> DataFrame:
    """Every NULL or NaN in a numeric column becomes 0; text keeps its NULLs."""
    fixes = {}
    for name, dtype in df.dtypes:
        if dtype in ("double", "float"):
            fixes[name] = F.coalesce(F.nanvl(F.col(name), F.lit(None).cast(dtype)), F.lit(0).cast(dtype))
        elif dtype in ("int", "bigint", "smallint", "tinyint") or dtype.startswith("decimal"):
            fixes[name] = F.coalesce(F.col(name), F.lit(0).cast(dtype))
    return df.withColumns(fixes)


def transaction_features(silver: DataFrame, order_cols: Sequence[str] = ("txn_id",), tolerance: float = 0.0) -> DataFrame:
    """The feature table: risky rows with their columns followed by the 22 features.

    Only CASH_OUT and TRANSFER rows are kept, before any history.  Flags are
    computed before the final zero fill.  ``order_cols`` break ties inside one
    step (an id, or the other business columns when there is none).
    """
    risky = risky_only(silver)
    with_orig = account_history(risky, "nameOrig", "orig", order_cols, recency=True)
    with_dest = account_history(
        with_orig, "nameDest", "dest", order_cols,
        recency=True, history=True, fraud_history=True, burst_1h=True, burst_24h=True, source=risky,
    )
    keep = list(silver.columns) + [name for name, _ in FEATURE_COLUMNS]
    # What a row alone tells is added last, so that it is not exchanged between accounts.
    typed = row_features(with_dest, tolerance).select(*[F.col(c) for c in keep])
    return fill_numeric_defaults(typed)


def feature_order_columns(df: DataFrame) -> list[str]:
    """Tie-break columns for account history: ``txn_id`` when present, else the silver columns."""
    return ["txn_id"] if "txn_id" in df.columns else list(SILVER_TIEBREAK)
