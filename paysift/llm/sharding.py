"""Dealing rows to shards by a consistent-hash ring with virtual nodes and bounded loads.

Every shard owns many points on a ring, and a row belongs to the first point
at or after the hash of its key.  No shard takes more than its quota: rows
that find their shard full continue clockwise to the next shard with room.
So loads are guaranteed, and adding a shard moves few rows.

The ring is divided into a fixed number of cells.  One narrow aggregation
counts the rows of each cell, the quotas are settled on those counts alone,
and each row then finds its place from its rank within its cell.
"""

from __future__ import annotations

from hashlib import blake2b

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CELL_BITS = 16
CELLS = 1 << CELL_BITS


def ring_points(shards: int, virtual_nodes: int) -> tuple[np.ndarray, np.ndarray]:
    """Cells of all virtual nodes in clockwise order, and the shard of each."""

    def cell(shard: int, copy: int) -> int:
        return int.from_bytes(blake2b(f"{shard}/{copy}".encode(), digest_size=8).digest(), "big") >> (64 - CELL_BITS)

    points = sorted((cell(shard, copy), shard) for shard in range(shards) for copy in range(virtual_nodes))
    return np.array([p for p, _ in points]), np.array([s for _, s in points])


def quotas(rows: int, shards: int, slack: float) -> np.ndarray:
    """The most rows each shard may take; without slack they add up to all rows and differ by one at most."""
    if slack:
        return np.full(shards, int(np.ceil((1 + slack) * rows / shards)))
    return np.array([rows // shards + (shard < rows % shards) for shard in range(shards)])


def settle(counts: np.ndarray, shards: int, virtual_nodes: int = 128, slack: float = 0.0) -> pd.DataFrame:
    """Who takes which rows of each cell, as columns cell, first_rank, end_rank, shard and slot.

    ``counts`` holds the rows of each cell.  ``slot`` is the place of the
    first of these rows within its shard.
    """
    points, owners = ring_points(shards, virtual_nodes)
    room = quotas(int(counts.sum()), shards, slack)
    used = np.flatnonzero(counts)
    nodes = np.searchsorted(points, used) % len(points)
    taken, overflow = [], []
    for cell, node in zip(used.tolist(), nodes.tolist()):
        shard, n = owners[node], int(counts[cell])
        fits = min(n, int(room[shard]))
        room[shard] -= fits
        if fits:
            taken.append((cell, 0, fits, shard))
        if fits < n:
            overflow.append((cell, fits, n, node))
    for cell, first, n, node in overflow:
        while first < n:
            node = (node + 1) % len(points)
            fits = min(n - first, int(room[owners[node]]))
            if fits:
                room[owners[node]] -= fits
                taken.append((cell, first, first + fits, owners[node]))
                first += fits
    plan = pd.DataFrame(taken, columns=["cell", "first_rank", "end_rank", "shard"]).astype("int64")
    plan = plan.sort_values(["shard", "cell", "first_rank"], ignore_index=True)
    size = plan["end_rank"] - plan["first_rank"]
    plan["slot"] = size.groupby(plan["shard"]).cumsum() - size
    return plan


def assign_shards(
    rows: DataFrame, shards: int, key: str = "doc_id", virtual_nodes: int = 128, slack: float = 0.0, ties: tuple = ()
) -> DataFrame:
    """``rows`` with columns ``shard`` (from 0) and ``slot`` (place within the shard, without gaps).

    No shard gets more than (1 + slack) times its even share; without slack
    the shards' row counts differ by one at most.  ``key`` should tell rows
    apart.  Rows that share a key, a missing one included, stand side by side
    on the ring, ordered by the columns in ``ties``.  An empty table comes back
    empty.  Existing columns named shard or slot are replaced.
    """
    spark = rows.sparkSession
    rows = rows.drop("shard", "slot").withColumn("_place", F.xxhash64(F.col(key)))
    rows = rows.withColumn("_cell", F.shiftrightunsigned("_place", 64 - CELL_BITS))
    found = rows.groupBy("_cell").count().toPandas()
    counts = np.zeros(CELLS, np.int64)
    counts[found["_cell"].to_numpy(np.int64)] = found["count"]
    columns = "cell long, first_rank long, end_rank long, shard long, first_slot long"
    plan = spark.createDataFrame(settle(counts, shards, virtual_nodes, slack), columns)
    order = Window.partitionBy("_cell").orderBy("_place", key, *ties)
    ranked = rows.withColumn("_rank", F.row_number().over(order) - 1)
    in_range = (F.col("_rank") >= F.col("first_rank")) & (F.col("_rank") < F.col("end_rank"))
    placed = ranked.join(F.broadcast(plan), (F.col("_cell") == F.col("cell")) & in_range)
    slot = F.col("first_slot") + F.col("_rank") - F.col("first_rank")
    return placed.withColumns({"shard": F.col("shard").cast("int"), "slot": slot}).drop(
        "_place", "_cell", "_rank", "cell", "first_rank", "end_rank", "first_slot"
    )
