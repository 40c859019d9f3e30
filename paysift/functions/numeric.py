"""Exact money arithmetic, flags, time context and safe ratios."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Money is held with two decimals; sums run in decimals so they are exact and
# independent of partitioning, then turn back into doubles.
MONEY_TYPE = "decimal(38,2)"
# Scale used for exact means before rounding: far beyond any rounding place.
MEAN_NUMERATOR_TYPE = "decimal(30,10)"


def money(c: Column) -> Column:
    """A money value as an exact decimal (NULL for NULL or NaN)."""
    return F.when(~F.isnan(c), c).try_cast(MONEY_TYPE)


def money_sum(c: Column) -> Column:
    """Exact sum of non-NULL amounts, as a decimal aggregate."""
    return F.sum(money(c))


def money_count(c: Column) -> Column:
    """Number of amounts that ``money_sum`` adds up, as an aggregate: neither NULL nor NaN."""
    return F.count(money(c))


def exact_mean(total: Column, n: Column, places: int | None = None) -> Column:
    """``total / n`` from an exact decimal total, optionally rounded half up, as a double."""
    q = total.cast(MEAN_NUMERATOR_TYPE) / n.cast("decimal(20,0)")
    if places is not None:
        q = F.round(q, places)
    return F.when(n > 0, q.cast("double"))


def flag(cond: Column) -> Column:
    """1 when the condition holds, else 0 (also when it is NULL)."""
    return F.when(cond, F.lit(1)).otherwise(F.lit(0))


def hour_of_day(step: Column) -> Column:
    """Hour of the simulated day: ``step mod 24`` (step 24 is hour 0)."""
    return F.pmod(step, F.lit(24)).cast("int")


def day_of_week(step: Column) -> Column:
    """Day of the simulated week: ``floor(step / 24) mod 7``; not a calendar weekday."""
    return F.pmod(F.floor(step / F.lit(24)), F.lit(7)).cast("int")


def ratio_or_zero(num: Column, den: Column) -> Column:
    """``num / den`` as a double, 0 when the denominator is 0."""
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def percent_text(num: Column, den: Column, places: int = 3) -> Column:
    """``100 * num / den`` rounded half up, as the shortest decimal text plus ``' %'``.

    Examples: ``'0.129 %'``, ``'1.0 %'``.
    """
    pct = F.round(num.cast("decimal(20,0)") * F.lit(100) / den.cast("decimal(20,0)"), places)
    text = pct.cast(f"decimal(38,{places})").cast("string")
    trimmed = F.regexp_replace(text, r"0+$", "")
    with_digit = F.when(trimmed.endswith("."), F.concat(trimmed, F.lit("0"))).otherwise(trimmed)
    return F.when(den > 0, F.concat(with_digit, F.lit(" %")))
