"""How text filters interact: what each one removes, in every order they could run.

A document's failed filters form a small mask, and the mask settles at which
step of every order the document leaves.  All those outcomes are packed into
one big integer per mask, a 64-bit field per (order, step).  Adding integers
adds all fields at once, so a part of the corpus needs one sum over its masks,
and no field can overflow, as no count reaches 2^63.  Every other figure of the
report follows from the unpacked sums.

Spark counts the documents per (part, mask) before the sums, so a part of any
size reaches its task as at most 2^filters rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysift.session import lineage_cut

SPACE = r"[ \t\n\x0B\f\r]+"
REPORT = (
    "part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, "
    "good_lost long, toxic_lost long, shapley long"
)


def packed_outcomes(filters: int) -> list[int]:
    """Per mask of failed filters: a 64-bit field per (order, step), 1 where such a document is removed."""
    orders = np.array(list(permutations(range(filters))), np.int64)
    packed = []
    for mask in range(1 << filters):
        fails = mask >> orders & 1
        removed = fails * (np.cumsum(fails, axis=1) == 1)
        packed.append(int.from_bytes(removed.astype("<i8").tobytes(), "little"))
    return packed


def unpack(total: int, filters: int) -> np.ndarray:
    """The fields of a sum of packed outcomes: one row per order, one column per step."""
    fields = len(list(permutations(range(filters)))) * filters
    return np.frombuffer(total.to_bytes(8 * fields, "little"), "<i8").reshape(-1, filters)


def interaction_report(counts: DataFrame, names: str) -> DataFrame:
    """One row per part, order of the filters and step.

    ``counts`` has the columns part, fails (mask; bit k stands for the k-th
    letter of ``names``), n, good and toxic (numbers of documents), and one row
    per part and mask at most.
    """
    size = len(names)
    def report(rows: pd.DataFrame) -> pd.DataFrame:
        packed = packed_outcomes(size)
        orders = np.array(list(permutations(range(size))), np.int64)
        masks = [int(m) for m in rows["fails"]]

        def lost(column: str) -> np.ndarray:
            return unpack(sum(int(n) * packed[m] for m, n in zip(masks, rows[column])), size)

        n = np.zeros(1 << size, np.int64)
        n[masks] = rows["n"]
        failing = np.array([sum(n[m] for m in range(1 << size) if m >> k & 1) for k in range(size)])
        alone = n[1 << np.arange(size)]
        removed = lost("n")
        shapley = np.array([removed[orders == k].sum() for k in range(size)])
        return pd.DataFrame(
            {
                "part": rows["part"].iloc[0],
                "filter_order": np.repeat(["".join(names[k] for k in order) for order in orders], size),
                "step": np.tile(np.arange(1, size + 1, dtype=np.int32), len(orders)),
                "kept": (n.sum() - np.cumsum(removed, axis=1)).ravel(),
                "removed": removed.ravel(),
                "redundant": (failing[orders] - removed).ravel(),
                "unique_fails": alone[orders].ravel(),
                "good_lost": lost("good").ravel(),
                "toxic_lost": lost("toxic").ravel(),
                "shapley": shapley[orders].ravel(),
            }
        )

    return counts.groupBy("part").applyInPandas(report, REPORT)


def _mask(*failed: Column) -> Column:
    bits = [F.when(f, F.lit(1 << k)).otherwise(F.lit(0)) for k, f in enumerate(failed)]
    return sum(bits[1:], bits[0])


def text_failures(text: Column) -> Column:
    """Mask of failed text rules: few words (1), few distinct words (2), many capitals (4), symbols (8)."""
    words = F.filter(F.split(text, SPACE), lambda w: w != "")
    return F.transform(
        F.array(F.struct(F.size(words).alias("all"), F.size(F.array_distinct(words)).alias("distinct"))),
        lambda n: _mask(
            n.all < 50,
            100 * n.distinct.cast("long") < 65 * n.all.cast("long"),
            100 * F.length(F.regexp_replace(text, "[^A-Z]+", "")).cast("long") > 5 * F.length(text).cast("long"),
            text.rlike("[#$%&*|]"),
        ),
    )[0]


def audit_filters(docs: DataFrame, labels: DataFrame, part: str = "source") -> DataFrame:
    """Audit of five filters over ``docs`` (doc_id, text and ``part``), a row per part, order and step.

    The filters are A to D of ``text_failures`` and E, a text equal to that of
    a smaller doc_id.  ``labels`` (doc_id, quality, toxic) tells good and
    toxic documents.  A missing text counts as empty and a missing part as
    ''.  Rows without an id are no copies of others and have no labels; rows
    that repeat both id and text are judged alike.  If labels repeat an id,
    any 1 among them counts.  Other columns are ignored, and an empty table
    gives an empty report.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    marks = lineage_cut(
        docs.select(
            "doc_id",
            F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"),
            text_failures(text).alias("fails"),
            F.unhex(F.sha2(text.cast("binary"), 256)).alias("digest"),
        )
    )
    named = marks.where("doc_id is not null")
    firsts = named.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    tags = labels.where("doc_id is not null and (quality = 1 or toxic = 1)").groupBy("doc_id")
    tags = tags.agg(*[F.max(F.when(F.col(c) == 1, 1).otherwise(0)).alias(c) for c in ("quality", "toxic")])
    copy = F.when(F.col("first").isNull(), 16).otherwise(0)
    judged = named.join(firsts, ["digest", "doc_id"], "left").join(tags, "doc_id", "left").select(
        "part", (F.col("fails") + copy).alias("fails"), "quality", "toxic"
    )
    nothing = F.lit(None).cast("int")
    judged = judged.union(marks.where("doc_id is null").select("part", "fails", nothing, nothing))
    counts = judged.groupBy("part", "fails").agg(
        F.count("*").alias("n"), *[F.coalesce(F.sum(c), F.lit(0)).alias(t) for c, t in (("quality", "good"), ("toxic", "toxic"))]
    )
    return interaction_report(counts, "ABCDE")
