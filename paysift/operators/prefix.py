"""Running totals over an ordering, without putting a whole group in one task.

A window ``partitionBy(group).orderBy(order)`` holds each group in a single
task.  Here rows are range-partitioned on (group, order) instead, so a large
group spans many consecutive partitions; each partition's totals are summed
over the partitions before it (a table of at most one row per partition and
group), and only the rows inside one partition are ordered by a window.  The
range-partitioned rows are checkpointed so every use sees the same ranges,
also after a retried task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paysift.session import lineage_cut


def running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column],
    sums: Mapping[str, str],
    inclusive: bool = True,
    parts: int | None = None,
    few_groups: bool = False,
) -> DataFrame:
    """Add ``sums[c]``: the sum of ``c`` over the rows of the same group up to this row.

    Rows are ordered by ``order`` (sort expressions); ``inclusive`` counts the
    row itself.  ``parts`` defaults to the session's shuffle partitions.
    With ``few_groups`` the per-partition offsets (at most ``parts`` plus the
    number of groups rows) are broadcast.
    """
    groups = list(group_cols)
    spark = df.sparkSession
    parts = parts or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(parts, *[F.col(c).asc_nulls_first() for c in groups], *order)
    ranged = lineage_cut(ranged.withColumn("_pid", F.spark_partition_id()))
    totals = ranged.groupBy("_pid", *groups).agg(*[F.sum(c).alias(f"_t_{c}") for c in sums])
    before = Window.partitionBy(*groups).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "_pid", *groups, *[F.coalesce(F.sum(f"_t_{c}").over(before), F.lit(0)).alias(f"_o_{c}") for c in sums]
    )
    if few_groups:
        offsets = F.broadcast(offsets)
    on = [ranged["_pid"] == offsets["_pid"]] + [ranged[c].eqNullSafe(offsets[c]) for c in groups]
    cond = on[0]
    for term in on[1:]:
        cond = cond & term
    joined = ranged.join(offsets, cond).drop(offsets["_pid"])
    for c in groups:
        joined = joined.drop(offsets[c])
    frame = Window.partitionBy("_pid", *groups).orderBy(*order).rowsBetween(
        Window.unboundedPreceding, 0 if inclusive else -1
    )
    out = joined.withColumns(
        {name: F.col(f"_o_{c}") + F.coalesce(F.sum(c).over(frame), F.lit(0)) for c, name in sums.items()}
    )
    return out.drop("_pid", *[f"_o_{c}" for c in sums])
