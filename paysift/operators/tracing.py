"""Following money from account to account.

A busy account may hold a large share of all rows, so its rows are not
gathered in one task: events are range-partitioned by account and time, each
partition finds the next cash-out among its own rows, and only where an
account continues in later partitions is the first cash-out there carried back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paysift.session import lineage_cut


def next_cash_outs(txns: DataFrame, parts: int | None = None) -> DataFrame:
    """Per TRANSFER row: the receiver's next CASH_OUT by step, then txn_id.

    Returns txn_id, cash_out_txn_id, hours_to_cash_out and cash_out_amount; the
    last three are NULL when no cash-out follows, or the receiver or step is
    missing.  ``parts`` defaults to the session's shuffle partitions.
    """
    parts = parts or int(txns.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    is_transfer = F.col("type") == "TRANSFER"
    account = F.when(is_transfer, F.col("nameDest")).otherwise(F.col("nameOrig"))
    cash_out = F.when(~is_transfer, F.struct("step", "txn_id", "amount"))
    events = txns.where(F.col("type").isin("TRANSFER", "CASH_OUT")).select(
        account.alias("account"), "step", "txn_id", is_transfer.alias("is_transfer"), cash_out.alias("cash_out")
    )
    traceable = F.col("account").isNotNull() & F.col("step").isNotNull()

    # At equal step and id a transfer sorts behind the cash-out, which therefore does not follow it.
    order = ["step", "txn_id", "is_transfer", "cash_out"]
    ranged = events.where(traceable).repartitionByRange(parts, "account", *order)
    ranged = lineage_cut(ranged.withColumn("part", F.spark_partition_id()))
    latest_first = Window.partitionBy("part", "account").orderBy(*[F.col(c).desc() for c in order])
    near = F.last("cash_out", ignorenulls=True).over(latest_first.rowsBetween(Window.unboundedPreceding, -1))

    later_parts = Window.partitionBy("account").orderBy("part").rowsBetween(1, Window.unboundedFollowing)
    firsts = ranged.groupBy("part", "account").agg(F.min("cash_out").alias("first"))
    carried = firsts.select("part", "account", F.min("first").over(later_parts).alias("far")).where("far is not null")
    # Only the last account of a partition continues in later ones: one row per partition at most.
    found = ranged.withColumn("near", near).where("is_transfer").join(F.broadcast(carried), ["part", "account"], "left")
    following = found.select("txn_id", "step", F.coalesce("near", "far").alias("next"))
    untraced = events.where(F.col("is_transfer") & ~traceable).select(
        "txn_id", "step", F.lit(None).cast(following.schema["next"].dataType).alias("next")
    )
    return following.unionByName(untraced).select(
        "txn_id",
        F.col("next.txn_id").alias("cash_out_txn_id"),
        (F.col("next.step") - F.col("step")).cast("int").alias("hours_to_cash_out"),
        F.col("next.amount").alias("cash_out_amount"),
    )
