"""Builders of small test tables."""

from __future__ import annotations

from paysift.schemas import SILVER_SCHEMA
from pyspark.sql import types as T

TYPED_SCHEMA = T.StructType([T.StructField("txn_id", T.LongType())] + list(SILVER_SCHEMA.fields))


def typed_rows(spark, rows):
    """Typed transactions from tuples (txn_id, step, type, amount, nameOrig, nameDest, isFraud);
    balances are 0 and the older flag is 0."""
    full = [(i, s, t, a, o, 0.0, 0.0, d, 0.0, 0.0, f, 0) for i, s, t, a, o, d, f in rows]
    return spark.createDataFrame(full, TYPED_SCHEMA)
