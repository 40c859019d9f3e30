"""Extend the feature table one step range at a time, carrying account history forward.

Each range's risky rows get exactly the features a full rebuild would give
them, from a compact state kept between runs: per sender and per receiver
the last step, running count, amount and fraud total, plus the receivers'
per-step totals of the last 24 hours for the burst windows.  Feature rows of
a range are appended and never rewritten; a range is finished once its
record is written, and running a finished range again changes nothing.

Layout under the root: ``features/range=<id>``, ``state/range=<id>/{orig,dest,recent}``
and ``ranges/range=<id>`` (the record).  Ranges must follow each other in
step order; rows with a NULL step belong to the first range.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysift.functions.numeric import money_sum
from paysift.operators.features import fill_numeric_defaults, risky_only, row_features
from paysift.operators.history import account_history
from paysift.schemas import FEATURE_COLUMNS, LABEL
from paysift.streaming.fs import has_data_files

RANGE_SCHEMA = "lo int, hi int, range string"


class FeatureAppender:
    """Appends feature rows range by range from a transactions table with ``txn_id``."""

    def __init__(self, spark: SparkSession, root: str, order_cols=("txn_id",)):
        self.spark = spark
        self.root = root.rstrip("/")
        self.order_cols = list(order_cols)

    @staticmethod
    def range_id(lo: int | None, hi: int | None) -> str:
        lo_txt = "min" if lo is None else f"{lo:010d}"
        hi_txt = "max" if hi is None else f"{hi:010d}"
        return f"{lo_txt}_{hi_txt}"

    def last_finished(self) -> tuple[str, int | None] | None:
        """Id and last step of the finished range that reaches furthest (None: to the end)."""
        path = f"{self.root}/ranges"
        if not has_data_files(self.spark, path):
            return None
        df = self.spark.read.schema(RANGE_SCHEMA).option("basePath", path).parquet(path)
        last = df.orderBy(F.col("hi").desc_nulls_first()).first()
        return last["range"], last["hi"]

    def _state(self, range_id: str | None, part: str) -> DataFrame | None:
        if range_id is None:
            return None
        return self.spark.read.parquet(f"{self.root}/state/range={range_id}/{part}")

    def features(self) -> DataFrame:
        """Every feature row appended so far."""
        path = f"{self.root}/features"
        return self.spark.read.option("basePath", path).parquet(path).drop("range")

    def append(self, transactions: DataFrame, lo: int | None, hi: int | None) -> None:
        """Add the feature rows of steps in (lo, hi] (lo None: from the start, with NULL steps; hi None: no end).

        Steps that finished ranges cover are left out, however those ranges were cut.
        """
        last = self.last_finished()
        previous, covered = last or (None, None)
        if last is not None:
            if covered is None or (hi is not None and hi <= covered):
                return
            lo = covered if lo is None else max(lo, covered)
        rid = self.range_id(lo, hi)
        step = F.col("step")
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (step > lo)
        if hi is not None:
            cond = cond & (step <= hi)
        if lo is None:
            cond = cond | step.isNull()
        rows = risky_only(transactions).where(cond)
        rf = row_features(rows)
        orig_prior = self._state(previous, "orig")
        dest_prior = self._state(previous, "dest")
        recent = self._state(previous, "recent")
        with_orig = account_history(rf, "nameOrig", "orig", self.order_cols, recency=True, prior=orig_prior)
        with_dest = account_history(
            with_orig, "nameDest", "dest", self.order_cols, recency=True, history=True, fraud_history=True,
            burst_1h=True, burst_24h=True, source=rf, prior=dest_prior, prior_steps=recent,
        )
        keep = list(transactions.columns) + [name for name, _ in FEATURE_COLUMNS]
        out = fill_numeric_defaults(with_dest.select(*keep))
        out.write.mode("overwrite").parquet(f"{self.root}/features/range={rid}")

        state_root = f"{self.root}/state/range={rid}"
        self._next_summary(rows, "nameOrig", orig_prior).write.mode("overwrite").parquet(f"{state_root}/orig")
        self._next_summary(rows, "nameDest", dest_prior).write.mode("overwrite").parquet(f"{state_root}/dest")
        self._next_recent(rows, recent, hi).write.mode("overwrite").parquet(f"{state_root}/recent")
        self.spark.createDataFrame([(lo, hi, rid)], RANGE_SCHEMA).coalesce(1).write.mode("overwrite").parquet(
            f"{self.root}/ranges/range={rid}"
        )

    @staticmethod
    def _next_summary(rows: DataFrame, key: str, prior: DataFrame | None) -> DataFrame:
        now = rows.groupBy(key).agg(
            F.lit(True).alias("has_rows"),
            F.max("step").cast("int").alias("last_step"),
            F.count(F.lit(1)).alias("cnt"),
            money_sum(F.col("amount")).alias("amt"),
            F.coalesce(F.sum(LABEL), F.lit(0)).cast("bigint").alias("fr"),
        )
        if prior is None:
            return now
        both = prior.unionByName(now.select(*prior.columns))
        return both.groupBy(key).agg(
            F.lit(True).alias("has_rows"),
            F.max("last_step").alias("last_step"),
            F.sum("cnt").alias("cnt"),
            F.sum("amt").cast("decimal(38,2)").alias("amt"),
            F.sum("fr").alias("fr"),
        )

    @staticmethod
    def _next_recent(rows: DataFrame, recent: DataFrame | None, hi: int | None) -> DataFrame:
        now = rows.where(F.col("step").isNotNull()).groupBy("nameDest", F.col("step").cast("int").alias("step")).agg(
            F.count(F.lit(1)).alias("n"), money_sum(F.col("amount")).alias("amt")
        )
        both = now if recent is None else recent.unionByName(now)
        if hi is None:
            return both.where(F.lit(False))
        return both.where(F.col("step") > F.lit(hi - 24))
