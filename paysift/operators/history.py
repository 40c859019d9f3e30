"""Account history: what a row's sender or receiver did before, in one exchange.

Rows are brought together by account, and windows run inside an account, so no
row has to be joined back to a table of totals.  An account with more rows than
a task should hold is cut into stretches of its order (step, tie-break), which
spread over many tasks.

An account that continues in the next stretch takes its state along: a few
extra rows that stand for everything before, with the totals, the last step
seen, and the amounts of the last 24 hours.  There are no more stretches than
tasks, so the state is small whatever the size of the table.  History from
earlier runs enters the same way, as rows that stand for many.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paysift.functions.numeric import money
from paysift.schemas import LABEL

#: Sampled rows per task; an account with more of them is cut after each such number.
SAMPLES = 50
HOURS = 24
#: What a row adds to later ones: counts, amounts and frauds of the history, and counts and amounts of the bursts.
WEIGHTS = {"_n": "bigint", "_amt": "decimal(38,2)", "_fr": "bigint", "_bn": "bigint", "_bamt": "decimal(38,2)"}


def _weighted(df: DataFrame, key: str, amount: str, label: str) -> DataFrame:
    """``df`` with its weights, its place in the order, and ``_at``, the step that the next row sees as the last."""
    paid = money(F.col(amount))
    step = F.col("step").cast("int")
    return df.withColumns(
        {
            "_acct": F.col(key).cast("string"),
            "_step": step,
            "_live": F.lit(True),
            "_at": F.struct(F.lit(True).alias("live"), step.alias("step")),
            "_n": F.lit(1).cast("bigint"),
            "_amt": paid,
            "_fr": F.col(label).cast("bigint"),
            "_bn": F.lit(1).cast("bigint"),
            "_bamt": paid,
        }
    )


def _state_rows(df: DataFrame, step: Column, at: Column | None, **weights: Column | str) -> DataFrame:
    """Rows that stand for many earlier ones; weights that are not given count nothing."""
    seen = F.struct(F.lit(False).alias("live"), at.cast("int").alias("step")) if at is not None else F.lit(None)
    return df.select(
        *[c for c in ("_part", "_acct") if c in df.columns],
        step.cast("int").alias("_step"),
        F.lit(False).alias("_live"),
        seen.cast("struct<live:boolean,step:int>").alias("_at"),
        *[(F.col(weights[w]) if w in weights else F.lit(0)).cast(t).alias(w) for w, t in WEIGHTS.items()],
    )


def _earlier_runs(key: str, prior: DataFrame | None, prior_steps: DataFrame | None) -> DataFrame | None:
    """History from earlier runs as rows before all others of their accounts."""
    rows = None
    if prior is not None:
        totals = prior.where("has_rows").withColumn("_acct", F.col(key).cast("string"))
        rows = _state_rows(totals, F.lit(None), F.col("last_step"), _n="cnt", _amt="amt", _fr="fr")
    if prior_steps is not None:
        steps = prior_steps.withColumn("_acct", F.col(key).cast("string"))
        steps = _state_rows(steps, F.col("step"), None, _bn="n", _bamt="amt")
        rows = steps if rows is None else rows.union(steps)
    return rows


def _place(order_cols: Sequence[str]) -> Column:
    return F.struct("_step", "_live", *order_cols)


def _borders(rows: DataFrame, order_cols: Sequence[str], parts: int) -> DataFrame | None:
    """(_name, _borders): the accounts that are cut, and the first places of their stretches but the first, in order.

    These are at most as many places as ``parts``; None if no account is that busy.
    """
    n = rows.count()
    sample = rows.select(F.col("_acct").alias("_name"), _place(order_cols).alias("place"))
    if n > SAMPLES * parts:
        sample = sample.sample(SAMPLES * parts / n, seed=1)
    places = sample.groupBy("_name").agg(F.sort_array(F.collect_list("place")).alias("places"))
    chosen = F.array_distinct(F.filter("places", lambda _, k: (k > 0) & (k % SAMPLES == 0)))
    busy = places.where(F.size("places") > SAMPLES).select("_name", chosen.alias("_borders"))
    found = busy.collect()
    return rows.sparkSession.createDataFrame(found, busy.schema) if found else None


def _in_stretches(rows: DataFrame, borders: DataFrame, order_cols: Sequence[str], how: str = "left") -> DataFrame:
    """``rows`` with ``_part``, the number of borders of their account at or before their place."""
    rows = rows.join(F.broadcast(borders), F.col("_acct").eqNullSafe(F.col("_name")), how)
    passed = F.filter("_borders", lambda border: border <= _place(order_cols))
    part = F.when(F.col("_borders").isNull(), 0).otherwise(F.size(passed))
    return rows.withColumn("_part", part).drop("_name", "_borders")


def _carried(rows: DataFrame, bursts: bool) -> DataFrame:
    """State that accounts take across borders, as rows of the stretch they continue in; ``rows`` are those of cut accounts."""
    cells = rows.groupBy("_acct", "_part", "_step").agg(F.max("_at").alias("_at"), *[F.sum(w).alias(w) for w in WEIGHTS])
    in_order = Window.partitionBy("_acct").orderBy("_part", F.col("_step").asc_nulls_first())
    before = in_order.rowsBetween(Window.unboundedPreceding, -1)
    same_step = Window.partitionBy("_acct", "_step").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = cells.select(
        "_acct",
        "_part",
        F.col("_step").alias("_first"),
        F.lag("_part").over(in_order).alias("_from"),
        F.last("_at", ignorenulls=True).over(before).alias("_seen"),
        *[F.sum(w).over(before).alias(w) for w in ("_n", "_amt", "_fr")],
        *[F.sum(w).over(same_step).alias(w) for w in ("_bn", "_bamt")],
    ).where("_from < _part")
    totals = _state_rows(starts, F.lit(None), F.col("_seen.step"), _n="_n", _amt="_amt", _fr="_fr")
    if not bursts:
        return totals
    timed = starts.where("_first is not null")
    this_hour = _state_rows(timed.where("_bn > 0"), F.col("_first"), None, _bn="_bn", _bamt="_bamt")
    hours = timed.select("_acct", "_part", F.explode(F.sequence(F.col("_first") - HOURS, F.col("_first") - 1)).alias("_hour"))
    by_hour = cells.groupBy(F.col("_acct").alias("_name"), F.col("_step").alias("_hour")).agg(
        *[F.sum(w).alias(w) for w in ("_bn", "_bamt")]
    )
    on = F.col("_acct").eqNullSafe(F.col("_name")) & (hours["_hour"] == by_hour["_hour"])
    earlier = hours.join(by_hour, on).select("_acct", "_part", hours["_hour"], "_bn", "_bamt")
    return totals.union(this_hour).union(_state_rows(earlier, F.col("_hour"), None, _bn="_bn", _bamt="_bamt"))


def account_history(
    df: DataFrame,
    key: str,
    prefix: str,
    order_cols: Sequence[str] = ("txn_id",),
    recency: bool = True,
    history: bool = False,
    fraud_history: bool = False,
    burst_1h: bool = False,
    burst_24h: bool = False,
    amount: str = "amount",
    label: str = LABEL,
    source: DataFrame | None = None,
    prior: DataFrame | None = None,
    prior_steps: DataFrame | None = None,
) -> DataFrame:
    """Add per-account history columns to every row of ``df``.

    Rows of one ``key`` are ordered by step (NULL first) then ``order_cols``;
    rows with a NULL key form one account.  Columns added, by switch:

    * recency: ``{prefix}_prev_step`` (step of the previous row, 0 when none or
      NULL) and ``{prefix}_delta_step`` (step minus it, -1 when undefined);
    * history: ``{prefix}_count_past``, ``{prefix}_sum_amount_past`` over all
      earlier rows; fraud_history: ``{prefix}_hist_fraud``;
    * burst_1h / burst_24h: ``{prefix}_tx_count_1h``, ``{prefix}_amount_sum_1h``,
      ``{prefix}_tx_count_24h``, ``{prefix}_amount_sum_24h`` over rows with
      step in [s-1, s-1] and [s-24, s-1]; the row's own step never counts.

    Money sums are exact decimal sums returned as doubles.  ``source`` holds
    the same rows as ``df`` (by default ``df`` itself); the stretches are
    planned from it, so passing the rows before earlier windows saves running
    those twice.

    ``prior`` and ``prior_steps`` carry history from rows processed earlier
    (all of them at earlier steps): ``prior`` has one row per account
    (``key``, ``has_rows``, ``last_step``, ``cnt``, ``amt``, ``fr``) and
    ``prior_steps`` the per-step totals (``key``, ``step``, ``n``, ``amt``)
    of the last hours, for the bursts.
    """
    order_cols = list(order_cols)
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bursts = [hours for on, hours in ((burst_1h, 1), (burst_24h, HOURS)) if on]
    planned = _weighted(df if source is None else source, key, amount, label)
    borders = _borders(planned, order_cols, parts)

    earlier = _earlier_runs(key, prior, prior_steps)

    def complete(rows: DataFrame) -> DataFrame:
        return rows if earlier is None else rows.unionByName(earlier, allowMissingColumns=True)

    rows = complete(_weighted(df, key, amount, label))
    if borders is None:
        rows = rows.withColumn("_part", F.lit(0))
    else:
        rows = _in_stretches(rows, borders, order_cols)
        cut = _in_stretches(complete(planned), borders, order_cols, "inner")
        rows = rows.unionByName(_carried(cut, bool(bursts)), allowMissingColumns=True)

    account = Window.partitionBy("_part", "_acct")
    step = F.col("_step")
    before = account.orderBy(
        step.asc_nulls_first(), "_live", *[F.col(c).asc_nulls_first() for c in order_cols]
    ).rowsBetween(Window.unboundedPreceding, -1)
    out: dict[str, Column] = {}
    if recency:
        last = F.last("_at", ignorenulls=True).over(before).step
        out[f"{prefix}_prev_step"] = F.coalesce(last, F.lit(0))
        out[f"{prefix}_delta_step"] = F.coalesce(step - last, F.lit(-1))
    if history:
        out[f"{prefix}_count_past"] = F.coalesce(F.sum("_n").over(before), F.lit(0))
        out[f"{prefix}_sum_amount_past"] = F.coalesce(F.sum("_amt").over(before).cast("double"), F.lit(0.0))
    if fraud_history:
        out[f"{prefix}_hist_fraud"] = F.coalesce(F.sum("_fr").over(before), F.lit(0))
    rows = rows.withColumns(out)

    # Spark adds up such a range once per step, not once per row, so busy hours cost no more than their rows times 24.
    by_step = account.orderBy(step.asc_nulls_first())
    spans = {}
    for hours in bursts:
        for name, weight, kind in (("tx_count", "_bn", "bigint"), ("amount_sum", "_bamt", "double")):
            within = F.coalesce(F.sum(weight).over(by_step.rangeBetween(-hours, -1)), F.lit(0))
            spans[f"{prefix}_{name}_{hours}h"] = F.when(step.isNotNull(), within).otherwise(0).cast(kind)
    rows = rows.withColumns(spans) if spans else rows
    return rows.where("_live").select(*df.columns, *out, *spans)
