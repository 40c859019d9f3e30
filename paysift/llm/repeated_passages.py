"""Long passages that occur more than once anywhere in a corpus, found with run-length indexes.

A byte is repeated if it lies in a string of ``length`` bytes that also starts
somewhere else, in another text or the same one.  Three steps find them:

* Every window of ``length`` bytes takes its mark, the smallest hash among its
  short strings.  Equal windows have equal marks, and neighbouring windows
  mostly share theirs, so a text gives one row per run of windows, about one
  for 80 bytes.  Only marks found at two places can belong to a repeat.
* Runs with equal bytes are repeats as a whole.  This settles the inside of
  shared passages, however many texts hold them.
* The rest, where passages begin and end, goes to run-length indexes: the
  bytes of runs with equal marks are sorted into a Burrows-Wheeler transform.
  Within one of its runs, the match of a position with its neighbour in the
  suffix order is that of the previous position less one byte, so matches are
  measured only at the ends of runs and cover all positions after them.

An index holds whole marks and a bounded number of bytes.  Marks with more
variants than fit are settled by counting equal windows, which Spark combines
before the shuffle; the result is the same.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from paysift.session import fresh_dir

#: Bytes of the short strings whose smallest hash marks a window.
MARK_BYTES = 40
WINDOWS_AT_ONCE = 1 << 20
INDEX_BYTES = 1 << 20
#: Variants of one mark that an index takes.
CROWD = 1 << 13
FACTOR = 0x9E3779B97F4A7C15
WORD = 7


def _stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared folder and read back, so that joins know its size."""
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _bytes_of(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a binary column without missing values, and where each value starts (and the last ends)."""
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    return np.frombuffer(data or b"", np.uint8), bounds


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` neighbouring values."""
    blocks = np.pad(values, (0, -len(values) % width), mode="edge").reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[: len(values) - width + 1], ahead[width - 1 : len(values)])


class WindowMarks:
    """Cuts texts into runs of windows with one mark."""

    def __init__(self, length: int):
        self.length, self.short = length, min(MARK_BYTES, length)
        size = WINDOWS_AT_ONCE + length
        self.power = np.cumprod(np.append(np.uint64(1), np.full(size, FACTOR, np.uint64)))
        self.inverse = np.cumprod(np.append(np.uint64(1), np.full(size, pow(FACTOR, -1, 1 << 64), np.uint64)))

    def runs(self, data: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        """(text, first window, last window, mark, hash of the run's bytes) per run, for the texts between ``bounds``."""
        for low in range(int(bounds[0]), int(bounds[-1]) - self.length + 1, WINDOWS_AT_ONCE):
            part = data[low : min(low + WINDOWS_AT_ONCE + self.length - 1, int(bounds[-1]))]
            sums = np.append(np.uint64(0), np.cumsum((part + np.uint64(1)) * self.power[: len(part)]))
            hashes = (sums[self.short :] - sums[: -self.short]) * self.inverse[: len(sums) - self.short]
            hashes ^= hashes >> np.uint64(32)
            hashes *= np.uint64(FACTOR)
            hashes ^= hashes >> np.uint64(29)
            marks = sliding_minimum(hashes, self.length - self.short + 1)
            text = np.repeat(np.arange(len(bounds) - 1), np.diff(np.clip(bounds, low, low + len(marks))))
            inside = np.arange(low, low + len(marks)) + self.length <= bounds[1:][text]
            change = (marks[1:] != marks[:-1]) | (text[1:] != text[:-1]) | (inside[1:] != inside[:-1])
            # A run ends where its marking string does, so windows that repeat within a few bytes lie in different runs.
            change |= hashes[: len(marks) - 1] == marks[:-1]
            first = np.append(0, np.flatnonzero(change) + 1)
            last = np.append(first[1:], len(marks)) - 1
            first, last = first[inside[first]], last[inside[first]]
            body = (sums[last + self.length] - sums[first]) * self.inverse[first]
            start = low - bounds[text[first]]
            yield text[first], first + start, last + start, marks[first].view(np.int64), body.view(np.int64)


def window_runs(texts: DataFrame, length: int) -> DataFrame:
    """(text_key, first, last, mark, body) per run of windows in ``texts`` (text_key, raw)."""
    names = ["text_key", "first", "last", "mark", "body"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marks = WindowMarks(length)
        for batch in batches:
            for text, *numbers in marks.runs(*_bytes_of(batch.column(1))):
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(text)), *map(pa.array, numbers)], names)

    return texts.select("text_key", "raw").mapInArrow(run, "text_key binary, first long, last long, mark long, body long")


def suffix_order(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All suffixes in order, and every position's next seven symbols (0 to 256) as one number."""
    padded = np.append(symbols, np.zeros(WORD, np.int64))
    words = np.zeros(len(symbols), np.int64)
    for k in range(WORD):
        words = words << 9 | padded[k : k + len(symbols)]
    order = np.argsort(words, kind="stable")
    rank = np.empty(len(order), np.int64)
    heads = np.flatnonzero(np.diff(words[order], prepend=-1))
    rank[order] = np.repeat(heads, np.diff(np.append(heads, len(order))))
    tied = order[np.bincount(rank, minlength=len(rank))[rank[order]] > 1]
    known = WORD
    while len(tied):
        ahead = tied + known
        key = rank[tied] << 32 | np.where(ahead < len(rank), rank[np.minimum(ahead, len(rank) - 1)] + 1, 0)
        sort = np.argsort(key, kind="stable")
        key, tied = key[sort], tied[sort]
        group, head = np.diff(key >> 32, prepend=-1) != 0, np.diff(key, prepend=-1) != 0
        at = np.arange(len(key))
        rank[tied] = (key >> 32) + np.maximum.accumulate(at * head) - np.maximum.accumulate(at * group)
        alone = head & np.append(head[1:], True)
        tied = tied[~alone]
        known *= 2
    order[rank] = np.arange(len(rank))
    return order, words


def match_lengths(words: np.ndarray, a: np.ndarray, b: np.ndarray, most: np.ndarray) -> np.ndarray:
    """How many symbols agree from positions ``a`` and ``b`` on, up to ``most``."""
    found = np.zeros(len(a), np.int64)
    open_pairs = np.flatnonzero(most > 0)
    while len(open_pairs):
        at = found[open_pairs]
        differ = words[a[open_pairs] + at] ^ words[b[open_pairs] + at]
        agree = sum((differ < 1 << 9 * k).astype(np.int64) for k in range(WORD))
        found[open_pairs] += agree
        open_pairs = open_pairs[(agree == WORD) & (found[open_pairs] < most[open_pairs])]
    return np.minimum(found, most)


def repeated_within(strings: list[bytes], length: int) -> list[list[tuple[int, int]]]:
    """Per string: the spans covered by substrings of ``length`` bytes that also start elsewhere in ``strings``."""
    sizes = np.array([len(s) + 1 for s in strings])
    stops = np.cumsum(sizes)
    symbols = np.frombuffer(b"\0".join(strings) + b"\0", np.uint8).astype(np.int64) + 1
    symbols[stops - 1] = 0
    order, words = suffix_order(symbols)
    # The transform, its run ends, and the neighbours whose match starts there; a string's first byte starts a run too.
    transform = symbols[order - 1]
    ends = np.flatnonzero((transform[1:] != transform[:-1]) | (transform[1:] == 0))
    a, b = order[ends], order[ends + 1]
    left = np.repeat(stops - 1, sizes) - np.arange(len(symbols))
    matched = match_lengths(words, a, b, np.minimum(left[a], left[b]))
    long = matched >= length
    starts = np.concatenate([a[long], b[long]])
    steps = np.bincount(starts, minlength=len(symbols) + 1)
    steps -= np.bincount(starts + np.tile(matched[long], 2), minlength=len(symbols) + 1)
    edges = np.flatnonzero(np.diff(np.cumsum(steps) > 0, prepend=False)).reshape(-1, 2)
    spans: list[list[tuple[int, int]]] = [[] for _ in strings]
    for owner, (start, stop) in zip(np.searchsorted(stops, edges[:, 0], "right").tolist(), edges.tolist()):
        before = int(stops[owner] - sizes[owner])
        spans[owner].append((start - before, stop - before))
    return spans


SPANS = "text_key binary, start long, stop long"


def _span_rows(rows: list[tuple[bytes, int, int]]) -> pa.RecordBatch:
    keys, starts, stops = zip(*rows) if rows else ((), (), ())
    columns = [pa.array(keys, pa.binary()), pa.array(starts, pa.int64()), pa.array(stops, pa.int64())]
    return pa.RecordBatch.from_arrays(columns, ["text_key", "start", "stop"])


def _index_repeats(pieces: DataFrame, length: int) -> DataFrame:
    """Spans repeated among ``pieces`` (mark, text_key, first, piece) of equal mark, from one index per block of marks."""

    def spans(block: list[tuple[bytes, int, bytes]]) -> pa.RecordBatch:
        found = repeated_within([piece for _, _, piece in block], length)
        return _span_rows([(key, first + a, first + b) for (key, first, _), own in zip(block, found) for a, b in own])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, size, current = [], 0, None
        for batch in batches:
            for mark, *row in zip(*(c.to_pylist() for c in batch.columns)):
                if mark != current and size >= INDEX_BYTES:
                    yield spans(block)
                    block, size = [], 0
                block.append(row)
                size += len(row[-1])
                current = mark
        if block:
            yield spans(block)

    columns = pieces.select("mark", "text_key", "first", "piece")
    return columns.repartition("mark").sortWithinPartitions("mark").mapInArrow(run, SPANS)


def _counted_repeats(pieces: DataFrame, length: int) -> DataFrame:
    """The same spans, from counting the windows of all ``pieces`` by their 128-bit hashes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, first, piece in zip(*(c.to_pylist() for c in batch.columns)):
                n = len(piece) - length + 1
                windows = [xxh3_128_digest(piece[k : k + length]) for k in range(n)]
                columns = [pa.array(windows), pa.array([key] * n, pa.binary()), pa.array(range(first, first + n), pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, ["window", "text_key", "start"])

    columns = pieces.select("text_key", "first", "piece")
    windows = _stored(columns.mapInArrow(run, "window binary, text_key binary, start long"), "crowded-windows")
    several = windows.groupBy("window").count().where("count > 1")
    return windows.join(several, "window", "left_semi").select("text_key", "start", (F.col("start") + length).alias("stop"))


def _pieces(texts: DataFrame, wanted: DataFrame, length: int) -> DataFrame:
    """The bytes of the ``wanted`` runs (text_key, first, last, mark, crowded)."""
    lists = wanted.groupBy("text_key").agg(F.collect_set(F.struct("first", "last", "mark", "crowded")).alias("runs"))
    runs = texts.join(_stored(lists, "wanted-runs"), "text_key").select("text_key", "raw", F.explode("runs").alias("run"))
    piece = F.substring("raw", F.col("run.first").cast("int") + 1, (F.col("run.last") - F.col("run.first")).cast("int") + length)
    return runs.select("text_key", "run.*", piece.alias("piece")).dropDuplicates(["text_key", "first"])


def repeated_spans(texts: DataFrame, length: int, crowd: int = CROWD) -> DataFrame:
    """(text_key, start, stop) of repeated bytes in ``texts`` (text_key, raw); spans may overlap.

    Rows with equal ``text_key`` must hold equal texts.
    """
    place = F.xxhash64("text_key", "first")
    runs = _stored(window_runs(texts, length), "window-runs")
    places = runs.groupBy("mark").agg(F.min(place).alias("one"), F.max(place).alias("other"))
    shared = _stored(places.where("one <> other").select("mark"), "shared-marks")
    runs = _stored(runs.join(shared, "mark", "left_semi"), "shared-runs")

    # Stored first, as Spark splits a crowded key of a join only if no aggregation stands between it and the shuffle.
    bodies = _stored(runs.groupBy("mark", "body").agg(F.min(place).alias("one"), F.max(place).alias("other")), "run-bodies")
    variants = _stored(bodies.groupBy("mark").agg(F.count("*").alias("variants")), "mark-variants")
    judged = runs.join(bodies, ["mark", "body"]).join(variants, "mark")
    judged = _stored(judged.withColumn("place", place), "judged-runs")
    whole = judged.where("one <> other").select("text_key", F.col("first").alias("start"), (F.col("last") + length).alias("stop"))

    wanted = judged.where("variants > 1 and place = one").withColumn("crowded", F.col("variants") > crowd)
    pieces = _stored(_pieces(texts, wanted, length), "run-bytes")
    copies = texts.groupBy("text_key").agg(F.count("*").alias("n"), F.max(F.octet_length("raw")).cast("long").alias("stop"))
    copies = copies.where((F.col("n") > 1) & (F.col("stop") >= length)).select("text_key", F.lit(0).cast("long").alias("start"), "stop")
    found = _index_repeats(pieces.where("not crowded"), length).union(_counted_repeats(pieces.where("crowded"), length))
    return whole.union(found).union(copies)


def remove_repeats(docs: DataFrame, length: int = 200, crowd: int = CROWD, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, n_bytes, spans, kept) per row of ``docs``: repeated byte spans, and the text without them.

    ``spans`` holds the maximal runs (start, stop) of bytes covered by a string
    of ``length`` bytes that also starts elsewhere in the corpus; ``kept``
    joins the other bytes and may cut characters.  All copies of a passage
    go, the first included.  A missing text counts as empty; texts shorter
    than ``length`` are kept whole.  Repeated rows are copies of each other,
    whatever their ids; other columns are ignored, and an empty table gives
    an empty result.
    """
    raw = F.coalesce(F.col(text), F.lit("")).cast("binary")
    texts = docs.select(F.col(doc_id).alias("doc_id"), raw.alias("raw")).withColumn("text_key", F.unhex(F.md5("raw")))
    found = repeated_spans(texts.select("text_key", "raw"), length, crowd)
    lists = _stored(found.groupBy("text_key").agg(F.collect_set(F.struct("start", "stop")).alias("found")), "repeated-spans")
    names = ["doc_id", "n_bytes", "spans", "kept"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans, kept = [], []
            for value, own in zip(batch.column(1), batch.column(2).to_pylist()):
                value, merged = value.as_py(), []
                for start, stop in sorted((s["start"], s["stop"]) for s in own or ()):
                    if merged and start <= merged[-1][1]:
                        merged[-1][1] = max(stop, merged[-1][1])
                    else:
                        merged.append([start, stop])
                gaps = zip([0, *(b for _, b in merged)], [*(a for a, _ in merged), len(value)])
                spans.append([{"start": a, "stop": b} for a, b in merged])
                kept.append(b"".join(value[a:b] for a, b in gaps))
            kind = pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))
            sizes = pa.array([len(v.as_py()) for v in batch.column(1)], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), sizes, pa.array(spans, kind), pa.array(kept, pa.binary())], names)

    joined = texts.join(lists, "text_key", "left").select("doc_id", "raw", "found")
    kind = dict(docs.dtypes)[doc_id]
    return joined.mapInArrow(run, f"doc_id {kind}, n_bytes long, spans array<struct<start: long, stop: long>>, kept binary")
