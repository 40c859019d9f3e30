"""Short codes for vectors: product quantisation, trained by Lloyd's rounds over two trees.

Vectors become integers and are cut into equal parts; each part position has a
codebook, and a vector's code names the nearest entry for each part.  To find
the nearest entries, a task builds a tree of balls over the parts of a batch
and another over the entries, and walks both at once: the distance of two
balls bounds every distance between their members, so most combinations are
never looked at.  Where one entry is left for a whole ball of parts, the
ball's cached sum goes to that entry in one step.  Parts in uncertain leaves
are compared with the remaining entries in exact integer arithmetic, so the
result equals that of comparing everything.

Spark adds up the sums of all tasks per entry.  Only the codebooks, whose size
does not depend on the number of vectors, pass through the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysift.session import lineage_cut

SCALE = 1024
LEAF_PARTS = 64
#: Integers up to this size are exact in double precision.
EXACT = 1 << 53
#: Distances within this share of each other are left to integer arithmetic.
SLACK = 1e-9


@dataclass
class BallTree:
    """Balls over points; the children of ball k are 2k + 1 and 2k + 2, and the deepest balls are leaves."""

    order: np.ndarray
    start: np.ndarray
    stop: np.ndarray
    centre: np.ndarray
    radius: np.ndarray
    leaves_from: int

    @classmethod
    def over(cls, points: np.ndarray, leaf: int) -> BallTree:
        """Halve every ball along its widest side until none has more than ``leaf`` points."""
        order, bounds = np.arange(len(points)), np.array([0, len(points)])
        starts, stops, centres, radii = [], [], [], []
        while True:
            low, size = bounds[:-1], np.diff(bounds)
            inside = points[order]
            centre = np.add.reduceat(inside, low, dtype=np.float64) / size[:, None]
            ball = np.repeat(np.arange(len(size)), size)
            away = np.sqrt(np.square(inside - centre[ball]).sum(axis=1))
            starts.append(low)
            stops.append(bounds[1:])
            centres.append(centre)
            radii.append(np.maximum.reduceat(away, low))
            if size.max() <= leaf or size.min() < 2:
                break
            widest = (np.maximum.reduceat(inside, low) - np.minimum.reduceat(inside, low)).argmax(axis=1)
            order = order[np.lexsort((inside[np.arange(len(order)), widest[ball]], ball))]
            bounds = np.append(np.stack([low, low + size // 2], axis=1).ravel(), len(points))
        return cls(order, *map(np.concatenate, (starts, stops, centres, radii)), sum(map(len, starts[:-1])))

    def leaf_sizes(self) -> np.ndarray:
        """Number of points in every leaf."""
        return (self.stop - self.start)[self.leaves_from :]

    def below(self, balls: np.ndarray) -> np.ndarray:
        """Both children of each ball; a leaf stands for itself, twice."""
        leaf = (balls >= self.leaves_from)[:, None]
        return np.where(leaf, balls[:, None], 2 * balls[:, None] + [1, 2])


def _possible(parts: BallTree, entries: BallTree) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (leaf or settled ball of parts, leaf of entries) that may hold a nearest entry, by ball of parts."""
    ball, group = np.zeros(1, np.int64), np.zeros(1, np.int64)
    done = []
    while len(ball):
        apart = np.sqrt(np.square(parts.centre[ball] - entries.centre[group]).sum(axis=1))
        reach = parts.radius[ball] + entries.radius[group]
        head = np.flatnonzero(np.diff(ball, prepend=-1))
        count = np.diff(np.append(head, len(ball)))
        surely = np.repeat(np.minimum.reduceat(apart + reach, head), count)
        near = apart - reach <= surely + SLACK * (apart + reach + surely)
        ball, group = ball[near], group[near]
        left = np.bincount(ball, minlength=len(parts.start))[ball]
        single = (group >= entries.leaves_from) & (entries.stop[group] - entries.start[group] == 1)
        settled = (left == 1) & single | (ball >= parts.leaves_from) & (group >= entries.leaves_from)
        # The balls of one leaf reach the bottom of the entries together, as all entry leaves are equally deep.
        done.append((ball[settled], group[settled]))
        ball, group = ball[~settled], group[~settled]
        down, across = parts.below(ball), entries.below(group)
        pairs = np.unique(np.repeat(down, 2, axis=1).ravel() << 32 | np.tile(across, (1, 2)).ravel())
        ball, group = pairs >> 32, pairs & 0xFFFFFFFF
    return tuple(map(np.concatenate, zip(*done)))


def assign(points: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Nearest entry of every integer point (ties: the first), and the sum and number of points per entry."""
    parts, groups = BallTree.over(points, LEAF_PARTS), BallTree.over(entries, 1)
    inside = points[parts.order]
    before = np.concatenate([np.zeros((1, points.shape[1]), np.int64), np.cumsum(inside, axis=0)])
    nearest = np.empty(len(points), np.int64)
    sums, sizes = np.zeros_like(entries), np.zeros(len(entries), np.int64)
    balls, leaves = _possible(parts, groups)
    sort = np.argsort(balls, kind="stable")
    head = np.flatnonzero(np.diff(balls[sort], prepend=-1))
    leaf_of = np.empty(len(entries), np.int64)
    leaf_of[groups.order] = np.repeat(np.arange(groups.leaves_from, len(groups.start)), groups.leaf_sizes())
    uncertain = np.zeros(len(points), bool)
    # Whole numbers in double precision while they are small enough to stay exact: same result, faster products.
    largest = max(int(np.abs(points).max()), int(np.abs(entries).max()))
    number = np.float64 if 4 * points.shape[1] * largest**2 < EXACT else np.int64
    doubled, targets = 2 * inside.astype(number), entries.astype(number)
    lengths = np.square(targets).sum(axis=1)
    for ball, at in zip(balls[sort][head], np.split(leaves[sort], head[1:])):
        start, stop = parts.start[ball], parts.stop[ball]
        open_leaf = np.zeros(len(groups.start), bool)
        open_leaf[at] = True
        left = np.flatnonzero(open_leaf[leaf_of])
        if len(left) == 1:
            nearest[start:stop] = left[0]
            sums[left[0]] += before[stop] - before[start]
            sizes[left[0]] += stop - start
        else:
            gaps = lengths[left] - doubled[start:stop] @ targets[left].T
            nearest[start:stop] = left[gaps.argmin(axis=1)]
            uncertain[start:stop] = True
    by_entry = np.flatnonzero(uncertain)[np.argsort(nearest[uncertain], kind="stable")]
    if len(by_entry):
        used, first, n = np.unique(nearest[by_entry], return_index=True, return_counts=True)
        sums[used] += np.add.reduceat(inside[by_entry], first)
        sizes[used] += n
    out = np.empty_like(nearest)
    out[parts.order] = nearest
    return out, sums, sizes


def to_integers(vectors: pa.Array, parts: int) -> np.ndarray:
    """Vectors of equal length as integers, (part, vector, component); zeros fill up the last part.

    Components are scaled and rounded down.  They are held to a size at which
    a vector's squared distances still fit 64 bits (beyond 16,000 before
    scaling, at 1,000 components or fewer).
    """
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)
    width = -(-values.shape[1] // parts)
    limit = isqrt((1 << 62) // (width * parts)) // 2
    cells = np.zeros((len(values), width * parts), np.int64)
    cells[:, : values.shape[1]] = np.clip(np.floor(values * SCALE), -limit, limit)
    return np.ascontiguousarray(cells.reshape(len(values), parts, width).transpose(1, 0, 2))


def _round(vectors: DataFrame, books: np.ndarray) -> np.ndarray:
    """The codebooks after one round: every used entry becomes the mean of its parts, rounded down."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, sizes = np.zeros_like(books), np.zeros(books.shape[:2], np.int64)
        for batch in batches:
            if len(batch):
                for k, points in enumerate(to_integers(batch.column(0), len(books))):
                    _, total, n = assign(points, books[k])
                    sums[k] += total
                    sizes[k] += n
        part, entry = np.nonzero(sizes)
        columns = [pa.array(part), pa.array(entry), pa.array(sizes[part, entry]), pa.array(list(sums[part, entry]), pa.list_(pa.int64()))]
        yield pa.RecordBatch.from_arrays(columns, ["part", "entry", "n", "total"])

    sums = vectors.select("vector").mapInArrow(run, "part long, entry long, n long, total array<long>")
    totals = [F.sum(F.col("total")[i]) for i in range(books.shape[2])]
    books = books.copy()
    for row in sums.groupBy("part", "entry").agg(F.sum("n").alias("n"), F.array(*totals).alias("total")).collect():
        books[row.part, row.entry] = np.array(row.total, np.int64) // row.n
    return books


def encode(vectors: DataFrame, books: np.ndarray) -> DataFrame:
    """(vec_id, label, codes, error) per row of ``vectors`` (vec_id, label, vector)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            codes, error = [], np.zeros(len(batch), np.int64)
            for book, points in zip(books, to_integers(batch.column(2), len(books))):
                nearest, _, _ = assign(points, book)
                codes.append(nearest)
                error += np.square(points - book[nearest]).sum(axis=1)
            codes = pa.array(list(np.stack(codes, axis=1)), pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), codes, pa.array(error)], names)

    names = ["vec_id", "label", "codes", "error"]
    types = dict(vectors.dtypes)
    schema = f"vec_id {types['vec_id']}, label {types['label']}, codes array<long>, error long"
    return vectors.select("vec_id", "label", "vector").mapInArrow(run, schema)


def usable_vectors(table: DataFrame, vector: str) -> DataFrame:
    """(vec_id, label, vector) of the rows whose vector is complete, finite and of the most common length."""
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    rows = table.where(F.col(vector).isNotNull() & (F.size(vector) > 0) & finite)
    rows = rows.select("vec_id", "label", F.col(vector).alias("vector"))
    lengths = rows.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").head(1)
    return rows.where(F.size("vector") == (lengths[0].length if lengths else 0))


def compress_vectors(
    table: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4, vector: str = "embedding"
) -> tuple[DataFrame, np.ndarray]:
    """Codes of all usable vectors of ``table`` (vec_id, label, vector), and the codebooks.

    The first result has vec_id, label, codes (an entry number per part),
    error (squared distance to the coded vector, in scaled integers) and
    label_error (its sum over the rows of the same label; missing labels count
    as one).  The codebooks are integers, (part, entry, component).

    Training starts from the vectors with the smallest ids (of a repeated id,
    from the smallest vectors) and runs over all vectors in every round; fewer
    vectors than ``entries`` give smaller codebooks.  Vectors that are missing,
    hold a missing or non-finite component, or differ from the most common
    length are left out; repeated rows count each time.  Other columns are
    ignored, and an empty table gives an empty result.
    """
    rows = usable_vectors(table, vector)
    first = rows.orderBy(F.col("vec_id").asc_nulls_last(), "vector").limit(entries).select("vector").toArrow()
    seeds = first.column(0).combine_chunks()
    books = to_integers(seeds, parts) if len(seeds) else np.zeros((parts, 0, 0), np.int64)
    if len(seeds):
        books = reduce(lambda b, _: _round(rows, b), range(rounds), books)
    coded = lineage_cut(encode(rows, books))
    errors = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return coded.join(errors, F.col("label").eqNullSafe(F.col("of"))).drop("of"), books
