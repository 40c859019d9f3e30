"""Joins against small side tables.

Side tables here are aggregates (one row per group or per probability).  A
keyless side table is a global aggregate of exactly one row per entry, so it
is broadcast outright.  A keyed side table is left to adaptive execution: once
its shuffle stage has run, Spark knows its real size and turns the join into a
broadcast join only when that size is under ``autoBroadcastJoinThreshold``;
beyond it the join stays a shuffle join whose skewed partitions AQE splits.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_small(big: DataFrame, small: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join ``big`` to an aggregate side table on null-safe equal ``keys``."""
    keys = list(keys)
    if not keys:
        return big.crossJoin(F.broadcast(small))
    renamed = small
    for c in keys:
        renamed = renamed.withColumnRenamed(c, f"__r_{c}")
    cond = None
    for c in keys:
        term = big[c].eqNullSafe(renamed[f"__r_{c}"])
        cond = term if cond is None else cond & term
    return big.join(renamed, cond, how).drop(*[f"__r_{c}" for c in keys])


def with_scalars(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Attach the columns of a one-row aggregate to every row of ``df``."""
    return df.crossJoin(F.broadcast(one_row))
