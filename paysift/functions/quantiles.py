"""Exact and approximate quantiles that scale with the data.

An exact quantile normally needs every value of a group in one place.  Here a
sketch first brackets each target rank tightly (``percentile_approx`` with a
known rank error), then only the few distinct values inside the bracket are
counted exactly.  Both passes are partial aggregations, so a group holding a
third of all rows still spreads over every task.  The lower quantile follows
the rule "smallest x such that at least p * n values are <= x", with NaN
sorting above every number.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysift.session import lineage_cut

INF = float("inf")


def _null_safe_on(left: DataFrame, right: DataFrame, cols: Sequence[str]) -> Column | None:
    cond = None
    for c in cols:
        term = left[c].eqNullSafe(right[c])
        cond = term if cond is None else cond & term
    return cond


def exact_quantiles(
    df: DataFrame,
    value_col: str,
    probs: Sequence[float],
    group_cols: Sequence[str] = (),
    accuracy: int = 10_000,
    bounded_groups: bool = False,
) -> DataFrame:
    """Exact lower quantiles of ``value_col`` per group.

    Returns one row per (group, probability): the group columns, ``prob_index``
    (position in ``probs``), ``n`` (non-NULL values in the group) and
    ``quantile``.  Groups without non-NULL values are absent.  A group key may
    be NULL; it is one group.  The bracket table holds one row per group and
    probability; it is broadcast only where the caller vouches for few groups
    (``bounded_groups``), otherwise adaptive execution picks the join.
    """
    g = list(group_cols)
    data = (
        df.select(*[F.col(c) for c in g], F.col(value_col).cast("double").alias("_v"))
        .where(F.col("_v").isNotNull())
        .withColumn("_t", F.nanvl(F.col("_v"), F.lit(INF)))
    )
    eps = 1.0 / accuracy
    lo_p = [max(p - 2 * eps, 0.0) for p in probs]
    hi_p = [min(p + 2 * eps, 1.0) for p in probs]
    k = len(probs)
    sketch = data.groupBy(*g).agg(
        F.count(F.lit(1)).alias("_n"),
        F.percentile_approx("_t", lo_p + hi_p, accuracy).alias("_q"),
    )
    brackets = sketch.select(
        *g,
        "_n",
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(i).alias("_i"),
                        F.lit(float(p)).alias("_p"),
                        F.col("_q")[i].alias("_lo"),
                        F.col("_q")[k + i].alias("_hi"),
                    )
                    for i, p in enumerate(probs)
                ]
            )
        ),
    )
    from paysift.operators.joins import join_small

    bounded = not g or bounded_groups
    joined = join_small(data, F.broadcast(brackets) if bounded else brackets, g)
    cand = joined.where(F.col("_t") <= F.col("_hi")).select(
        *g, "_i", "_p", "_n", F.when(F.col("_t") >= F.col("_lo"), F.col("_v")).alias("_cv")
    )
    counts = cand.groupBy(*g, "_i", "_p", "_n", "_cv").agg(F.count(F.lit(1)).alias("_c"))
    # The in-bracket values grow with n / accuracy, so their running count is taken over
    # range-partitioned pieces rather than one task per (group, probability).
    from paysift.operators.prefix import running_totals

    ranked = running_totals(counts, [*g, "_i"], [F.col("_cv").asc_nulls_first()], {"_c": "_cum"}, few_groups=bounded)
    target = F.col("_p") * F.col("_n")
    out = ranked.groupBy(*g, "_i", "_n", "_p").agg(
        F.min(F.when((F.col("_cum") >= target) & F.col("_cv").isNotNull(), F.col("_cv"))).alias("_q"),
        F.coalesce(F.max(F.when(F.col("_cv").isNull(), F.col("_c"))), F.lit(0)).alias("_below"),
        F.max("_cum").alias("_upto"),
    )
    ok = (F.col("_below") < target) | (F.col("_p") == 0)
    ok = ok & (F.col("_upto") >= target)
    return out.select(
        *g,
        F.col("_i").alias("prob_index"),
        F.col("_n").alias("n"),
        F.when(ok, F.col("_q")).otherwise(F.raise_error(F.lit("quantile bracket missed its target rank"))).cast("double").alias("quantile"),
    )


def approx_quantiles(values: Column, probs: Sequence[float], accuracy: int = 10_000) -> Column:
    """Array of approximate quantiles; rank error at most ``n / accuracy``, NaN above every number."""
    found = F.percentile_approx(F.nanvl(values.cast("double"), F.lit(INF)), list(probs), accuracy)
    return F.transform(found, lambda q: F.when(q == INF, F.lit(float("nan"))).otherwise(q))


def exact_column_quantiles(
    df: DataFrame, cols: Sequence[str], probs: Sequence[float], accuracy: int = 10_000
) -> dict[str, list[float | None]]:
    """Exact lower quantiles of several columns, from one sketch pass and one counting pass over all of them.

    Each quantile lies between two values of the sketch.  The second pass
    counts the rows up to the lower one and, of all others, looks only at the
    few values strictly between the two; a value shared by many rows, such as
    a balance of 0, is one of the two sooner or later and costs nothing more.
    A column without values gives None; NaN sorts above every number.
    """
    from paysift.operators.prefix import running_totals

    cols, k, eps = list(cols), len(probs), 1.0 / accuracy
    around = [max(p - 2 * eps, 0.0) for p in probs] + [min(p + 2 * eps, 1.0) for p in probs]
    values = {c: F.nanvl(F.col(c).cast("double"), F.lit(INF)) for c in cols}
    sketch = df.agg(
        *[
            F.struct(
                F.count(c).alias("n"),
                F.count_if(F.isnan(F.col(c).cast("double"))).alias("nan"),
                F.percentile_approx(values[c], around, accuracy).alias("q"),
            ).alias(c)
            for c in cols
        ]
    ).first()
    found: dict[tuple[str, int], float] = {}
    open_brackets = []
    for c in cols:
        for i in range(k if sketch[c].n else 0):
            low, high = sketch[c].q[i], sketch[c].q[k + i]
            found[c, i] = high
            if low < high:
                open_brackets.append((c, i, low, high, probs[i] * sketch[c].n))

    if open_brackets:
        between = [
            F.when((values[c] > low) & (values[c] < high), F.struct(F.lit(j).alias("bracket"), values[c].alias("value")))
            for j, (c, _, low, high, _) in enumerate(open_brackets)
        ]
        # A row appears once, or once per value inside a bracket; only its first appearance counts below.
        cells = df.select(*cols, F.posexplode_outer(F.array_compact(F.array(*between))).alias("at", "cell"))
        below = [
            F.count_if(F.coalesce(F.col("at"), F.lit(0)).eqNullSafe(0) & (values[c] <= low)).alias(f"below_{j}")
            for j, (c, _, low, _, _) in enumerate(open_brackets)
        ]
        counted = lineage_cut(cells.groupBy("cell.bracket", "cell.value").agg(F.count("*").alias("n"), *below))
        ranks = counted.agg(*[F.sum(f"below_{j}") for j in range(len(open_brackets))]).first()
        left = [target - below for (*_, target), below in zip(open_brackets, ranks)]
        inside = counted.where("bracket is not null").select("bracket", "value", "n")
        ranked = running_totals(inside, ["bracket"], [F.col("value").asc()], {"n": "upto"}, few_groups=True)
        reached = ranked.where(F.col("upto") >= F.get(F.array(*map(F.lit, left)), F.col("bracket")))
        for j, value in reached.groupBy("bracket").agg(F.min("value")).collect():
            found[open_brackets[j][:2]] = value
        for (c, i, low, _, _), rest in zip(open_brackets, left):
            if rest <= 0:
                found[c, i] = low

    def named(c: str, i: int) -> float | None:
        value = found.get((c, i))
        return math.nan if value == INF and sketch[c].n - sketch[c].nan < probs[i] * sketch[c].n else value

    return {c: [named(c, i) for i in range(k)] for c in cols}
