"""Rings of accounts that fraudulent transactions connect."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysift.functions.numeric import money_sum
from paysift.operators.components import connected_components
from paysift.schemas import LABEL
from paysift.session import lineage_cut


def fraud_rings(txns: DataFrame, label: str = LABEL) -> DataFrame:
    """Per account with a fraudulent transaction: its ring, and the ring's accounts, frauds and money.

    A ring holds all accounts that such transactions connect, directly or
    through others, and is named after its smallest account.  Rows that lack an
    account connect nothing and are left out.  ``ring_amount`` is exact, leaves
    out missing amounts, and is NaN when one of the amounts is.

    Frauds are added up per sender before they meet the rings, so a busy
    account or a repeated pair adds one row.
    """
    frauds = txns.where((F.col(label) == 1) & F.col("nameOrig").isNotNull() & F.col("nameDest").isNotNull())
    sums = {"_frauds": F.count(F.lit(1)), "_total": money_sum(F.col("amount")), "_nan": F.count_if(F.isnan("amount"))}
    links = frauds.groupBy(F.col("nameOrig").alias("a"), F.col("nameDest").alias("b"))
    links = lineage_cut(links.agg(*[total.alias(name) for name, total in sums.items()]))
    sent = links.groupBy(F.col("a").alias("account")).agg(*[F.sum(name).alias(name) for name in sums])
    received = links.select(F.col("b").alias("account")).distinct()
    accounts = received.join(sent, "account", "full")
    # An account that only pays itself has no component: it is a ring of its own.
    found = connected_components(links).withColumnRenamed("node", "account")
    members = lineage_cut(
        accounts.join(found, "account", "left").withColumn("ring_id", F.coalesce("component", "account")).drop("component")
    )
    rings = members.groupBy("ring_id").agg(F.count(F.lit(1)).alias("ring_accounts"), *[F.sum(n).alias(n) for n in sums])
    amount = F.when(F.col("_nan") > 0, F.lit(float("nan"))).otherwise(F.coalesce(F.col("_total").cast("double"), F.lit(0.0)))
    rings = rings.select("ring_id", "ring_accounts", F.col("_frauds").alias("ring_transactions"), amount.alias("ring_amount"))
    return members.select("account", "ring_id").join(rings, "ring_id").select("account", *rings.columns)
