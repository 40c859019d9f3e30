"""Benchmark passages in training documents, by a distributed positional inverted index.

The documents are cut into segments of about half a million words.  Each segment
stores, for every word in it, the sorted positions where the word stands
(its postings).  A benchmark passage is looked up like a phrase in a search
engine: take the passage's rarest word, shift its positions back to where the
passage would have to start, and keep the starts that the next rarest words
confirm.  Most passages are dismissed after one or two short lists.  Segments
are independent, so a longer corpus means more segments, never a longer list.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysift.llm.words import letter_words
from paysift.session import fresh_dir

SEGMENT_WORDS = 1 << 19
#: Stored index that is written or read at once.  A segment takes megabytes, so Parquet's usual groups would hold hundreds.
GROUP_BYTES = 16 << 20
#: Benchmark text looked up at once; a longer benchmark is looked up block by block.
BLOCK_BYTES = 16 << 20
INDEX_SCHEMA = (
    "segment long, doc_ids array<long>, starts array<int>, terms array<binary>, counts array<int>, positions binary"
)
MATCH_ARROW = pa.schema(
    [
        ("segment", pa.int64()),
        ("row", pa.int32()),
        ("doc_id", pa.int64()),
        ("n_words", pa.int64()),
        ("spans", pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())]))),
        ("items", pa.list_(pa.string())),
        ("near_items", pa.list_(pa.string())),
    ]
)
MATCH_SCHEMA = (
    "segment long, row int, doc_id long, n_words long, spans array<struct<first:int,last:int>>, "
    "items array<string>, near_items array<string>"
)


def _segment(number: int, ids: list, texts: list[np.ndarray], terms: list[bytes], gap: int) -> pa.RecordBatch:
    """One index row, from texts as term numbers.

    Documents lie ``gap`` positions apart, so no passage reaches from one into the next.
    """
    lengths = np.array([len(words) for words in texts], np.int64)
    numbers = np.concatenate(texts)
    starts = np.concatenate([[0], np.cumsum(lengths + gap)])
    places = np.arange(len(numbers)) + np.repeat(np.arange(len(texts)) * gap, lengths)
    postings = np.sort(numbers << 32 | places)
    return pa.RecordBatch.from_arrays(
        [
            pa.array([number], pa.int64()),
            pa.array([ids], pa.list_(pa.int64())),
            pa.array([starts.astype(np.int32)], pa.list_(pa.int32())),
            pa.array([terms], pa.list_(pa.binary())),
            pa.array([np.bincount(numbers, minlength=len(terms)).astype(np.int32)], pa.list_(pa.int32())),
            pa.array([(postings & 0xFFFFFFFF).astype(np.int32).tobytes()], pa.binary()),
        ],
        ["segment", "doc_ids", "starts", "terms", "counts", "positions"],
    )


def build_index(docs: DataFrame, path: str, gap: int, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Write the positional index of all documents to ``path`` and return it, one row per segment."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, ids, texts, size = TaskContext.get().partitionId() << 32, [], [], 0
        terms: dict[bytes, int] = {}
        for batch in batches:
            for key, body in zip(batch.column(0), batch.column(1)):
                words = [terms.setdefault(word, len(terms)) for word in letter_words(body.as_py())]
                ids.append(key.as_py())
                texts.append(np.array(words, np.int64))
                size += len(words) + gap
                if size >= SEGMENT_WORDS:
                    yield _segment(number, ids, texts, list(terms), gap)
                    number, ids, texts, size, terms = number + 1, [], [], 0, {}
        if ids:
            yield _segment(number, ids, texts, list(terms), gap)

    columns = docs.select(F.col(doc_id).cast("long"), F.col(text).cast("binary"))
    # Parquet looks at the size of a group only after so many rows, by default after a hundred.
    sizes = {"parquet.block.size": GROUP_BYTES, "parquet.page.size.row.check.min": 1, "parquet.page.size.row.check.max": 1}
    columns.mapInArrow(run, INDEX_SCHEMA).write.options(**sizes).parquet(path)
    return docs.sparkSession.read.schema(INDEX_SCHEMA).parquet(path)


@dataclass(frozen=True)
class Passages:
    """Windows of benchmark words, as term numbers, and the items they stand in."""

    terms: list[bytes]
    #: Per window its (offset, term) pairs, rarest term first, and its length.
    windows: list[tuple[tuple[tuple[int, int], ...], int]]
    #: Per window the items that hold it.
    items: list[tuple[str, ...]]


def passages(items: Iterable[tuple[str | None, bytes | None]], size: int, frequency: Counter) -> Passages:
    """All runs of ``size`` words of the items; an item of fewer words is one window, one without words has none."""
    where: dict[tuple[bytes, ...], set[str]] = {}
    for item, body in items:
        words = letter_words(body)
        for start in range(max(1, len(words) - size + 1) if words else 0):
            where.setdefault(tuple(words[start : start + size]), set()).add(item or "")
    numbers: dict[bytes, int] = {}
    windows = []
    for window in where:
        order = sorted(range(len(window)), key=lambda k: (frequency[window[k]], k))
        windows.append((tuple((k, numbers.setdefault(window[k], len(numbers))) for k in order), len(window)))
    return Passages(list(numbers), windows, [tuple(sorted(found)) for found in where.values()])


def _near(starts: np.ndarray, places: np.ndarray, slack: int) -> np.ndarray:
    """The starts with one of the sorted ``places`` at most ``slack`` away."""
    at = np.searchsorted(places, starts - slack)
    found = at < len(places)
    found[found] = places[at[found]] <= starts[found] + slack
    return starts[found]


def passage_starts(lists: Sequence[tuple[int, np.ndarray]], slack: int = 0) -> np.ndarray:
    """Starts where each word stands in its place, or at most ``slack`` words from it.

    ``lists`` holds each word's offset in the passage and its sorted
    positions, rarest word first.
    """
    starts = lists[0][1] - lists[0][0]
    for offset, places in lists[1:]:
        if not len(starts):
            break
        starts = _near(starts, places - offset, slack)
    return starts


def _look_up(row: dict, wanted: Passages, slack: int, gap: int) -> Iterator[dict]:
    """Matches of all passages in one segment, a row per document."""
    places = np.frombuffer(row["positions"].as_py(), np.int32).astype(np.int64)
    counts, starts, ids = (row[name].values.to_numpy(zero_copy_only=False) for name in ("counts", "starts", "doc_ids"))
    ends = np.cumsum(counts)
    number = pc.index_in(pa.array(wanted.terms, pa.binary()), value_set=row["terms"].values)
    number = number.fill_null(-1).to_numpy(zero_copy_only=False)
    postings = {t: places[ends[k] - counts[k] : ends[k]] for t, k in enumerate(number) if k >= 0}
    spans: dict[int, list] = {}
    exact: dict[int, set] = {}
    near: dict[int, set] = {}
    for (window, length), items in zip(wanted.windows, wanted.items):
        if not all(term in postings for _, term in window):
            continue
        lists = [(offset, postings[term]) for offset, term in window]
        about = passage_starts(lists, slack)
        if not len(about):
            continue
        for k in np.unique(np.searchsorted(starts, about + window[0][0], "right") - 1).tolist():
            near.setdefault(k, set()).update(items)
        hits = passage_starts([(0, about), *lists])
        for start, k in zip(hits.tolist(), (np.searchsorted(starts, hits, "right") - 1).tolist()):
            spans.setdefault(k, []).append((start - int(starts[k]), start - int(starts[k]) + length))
            exact.setdefault(k, set()).update(items)
    for k, doc_id in enumerate(row["doc_ids"].values.to_pylist()):
        yield {
            "segment": row["segment"].as_py(),
            "row": k,
            "doc_id": doc_id,
            "n_words": int(starts[k + 1] - starts[k]) - gap,
            "spans": [{"first": a, "last": b} for a, b in joined_spans(spans.get(k, ()))],
            "items": sorted(exact.get(k, ())),
            "near_items": sorted(near.get(k, set()) - exact.get(k, set())),
        }


def joined_spans(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """The union of half-open spans, as sorted spans that neither touch nor overlap."""
    out: list[tuple[int, int]] = []
    for first, last in sorted(spans):
        if out and first <= out[-1][1]:
            out[-1] = (out[-1][0], max(last, out[-1][1]))
        else:
            out.append((first, last))
    return out


def _frequencies(index: DataFrame, terms: set[bytes]) -> Counter:
    """Occurrences of the given terms in the whole index."""
    wanted = pa.array(sorted(terms), pa.binary())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, n = pc.list_flatten(batch.column(0)), pc.list_flatten(batch.column(1))
            mask = pc.is_in(found, value_set=wanted)
            yield pa.RecordBatch.from_arrays([found.filter(mask), n.filter(mask)], ["term", "n"])

    counts = index.select("terms", "counts").mapInArrow(run, "term binary, n int").groupBy("term").agg(F.sum("n"))
    return Counter({bytes(term): n for term, n in counts.collect()})


def _union(spans: str) -> Column:
    """The union of an array of sorted half-open spans, as spans that do not overlap."""
    def add(out: Column, span: Column) -> Column:
        end = F.get(out, F.size(out) - 1)
        longer = F.struct(end["first"].alias("first"), F.greatest(end["last"], span["last"]).alias("last"))
        apart = (F.size(out) == 0) | (span["first"] > end["last"])
        return F.when(apart, F.concat(out, F.array(span))).otherwise(
            F.concat(F.slice(out, 1, F.greatest(F.size(out) - 1, F.lit(0))), F.array(longer))
        )

    return F.aggregate(spans, F.slice(spans, 1, 0), add)


def find_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    slack: int = 2,
    doc_id: str = "doc_id",
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
) -> DataFrame:
    """Benchmark passages in each document: exact phrase matches and near ones.

    A passage is a run of ``window`` words of a benchmark item, or the whole
    item if it is shorter.  Returns one row per row of ``docs``: doc_id,
    n_words, ``spans`` (the words inside exact matches, as sorted half-open
    word ranges), ``items`` (ids of the items matched exactly) and
    ``near_items`` (ids of further items with a passage whose words all stand
    within ``slack`` words of their place).

    Missing and empty texts have no words and match nothing, on either side.
    Repeated documents get a row each; items that share an id count as one,
    and a missing item id reads ''.  An empty benchmark leaves every document
    without matches.  Other columns are ignored.
    """
    spark = docs.sparkSession
    gap = window + slack
    index = build_index(docs, fresh_dir(spark, "positional-index"), gap, doc_id, text)
    items = benchmark.select(
        F.col(item_id).cast("string").alias("item"), F.col(item_text).cast("binary").alias("body")
    ).where("body is not null")
    size = items.agg(F.coalesce(F.sum(F.octet_length("body")), F.lit(0))).first()[0]
    blocks = 1 + size // BLOCK_BYTES
    found = []
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("body"), F.lit(blocks)) == block).collect()
        terms = {word for _, body in part for word in letter_words(body)}
        wanted = spark.sparkContext.broadcast(passages(part, window, _frequencies(index, terms)))

        def run(batches: Iterator[pa.RecordBatch], wanted=wanted) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for k in range(batch.num_rows):
                    row = {name: batch.column(name)[k] for name in batch.schema.names}
                    yield pa.RecordBatch.from_pylist(list(_look_up(row, wanted.value, slack, gap)), MATCH_ARROW)

        found.append(index.mapInArrow(run, MATCH_SCHEMA))
    if blocks == 1:
        return found[0].select("doc_id", "n_words", "spans", "items", "near_items")
    every = found[0]
    for more in found[1:]:
        every = every.unionByName(more)
    together = every.groupBy("segment", "row").agg(
        F.first("doc_id").alias("doc_id"),
        F.first("n_words").alias("n_words"),
        F.array_sort(F.flatten(F.collect_list("spans"))).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
        F.array_distinct(F.flatten(F.collect_list("near_items"))).alias("near_items"),
    )
    return together.select(
        "doc_id",
        "n_words",
        _union("spans").alias("spans"),
        "items",
        F.array_sort(F.array_except("near_items", "items")).alias("near_items"),
    )
