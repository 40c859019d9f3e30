"""Sharding: guaranteed loads, gapless slots, and little movement when a shard is added."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import functions as F

from paysift.llm.sharding import assign_shards


def test_counts_differ_by_one_and_slots_have_no_gaps(spark):
    rows = spark.range(1003).select(F.when(F.col("id") > 20, F.col("id")).alias("doc_id"), F.lit("x").alias("shard"))
    placed = defaultdict(list)
    for r in assign_shards(rows, 8).collect():
        placed[r.shard].append(r.slot)
    assert sorted(map(len, placed.values())) == [125] * 5 + [126] * 3
    assert all(sorted(slots) == list(range(len(slots))) for slots in placed.values())
    assert assign_shards(rows.where("false"), 8).count() == 0


def test_slack_bounds_loads_and_movement(spark):
    rows = spark.range(20_000).withColumnRenamed("id", "doc_id")
    before, after = ({r.doc_id: r.shard for r in assign_shards(rows, n, slack=0.25).collect()} for n in (8, 9))
    for n, placed in ((8, before), (9, after)):
        loads = [list(placed.values()).count(s) for s in range(n)]
        assert sum(loads) == 20_000 and max(loads) <= 1.25 * 20_000 / n + 1
    moved = sum(before[k] != after[k] for k in before)
    assert moved < 2 * 20_000 / 9
