"""Packing documents into fixed-length training sequences by conflict-constrained best fit.

A sequence ("bin") never holds two documents of one source or of one cluster
of copies, so that a model sees varied text side by side.  Bins are kept in
order of the room left; each bin carries the sources and clusters it holds as
bitmaps.  A document goes to the bin with the least sufficient room, or, on a
conflict, to the next larger one, until one is compatible.

Documents are dealt by a hash of their id into blocks of bounded size that
are packed independently, longest texts first.  Each block streams through
its task, which keeps only the state of its bins, never the texts.
"""

from __future__ import annotations

import re
from bisect import bisect_left, insort
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Mean number of documents packed together; blocks grow in number with the table, not in size.
BLOCK_ROWS = 2_000
_WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = (
    "doc_id long, source string, piece int, text string, n_tokens int, bin_id long, bin_start int"
)


class Bins:
    """The sequences of one block."""

    def __init__(self, capacity: int) -> None:
        self.capacity = capacity
        self.by_room: list[tuple[int, int]] = []
        self.sources: list[int] = []
        self.clusters: list[int] = []
        self._bits: dict[tuple[str, object], int] = {}

    def _bit(self, sort: str, value: object) -> int:
        """Bitmap with the bit of a source or cluster; a missing one conflicts with nothing."""
        return 0 if value is None else 1 << self._bits.setdefault((sort, value), len(self._bits))

    def place(self, length: int, source: object, cluster: object) -> tuple[int, int]:
        """Put a piece into the tightest compatible bin: (bin number, where it starts)."""
        source_bit, cluster_bit = self._bit("source", source), self._bit("cluster", cluster)
        for at in range(bisect_left(self.by_room, (length, -1)), len(self.by_room)):
            room, number = self.by_room[at]
            if not self.sources[number] & source_bit and not self.clusters[number] & cluster_bit:
                del self.by_room[at]
                break
        else:
            room, number = self.capacity, len(self.sources)
            self.sources.append(0)
            self.clusters.append(0)
        self.sources[number] |= source_bit
        self.clusters[number] |= cluster_bit
        if room > length:
            insort(self.by_room, (room - length, number))
        return number, self.capacity - room


def pieces(text: str | None, capacity: int) -> list[tuple[str | None, int]]:
    """A text cut into pieces of at most ``capacity`` tokens, with their lengths.

    Tokens are the words and one end mark.  Joined, the pieces give the text.
    """
    body = text or ""
    n = len(body.encode().split()) + 1
    if n <= capacity:
        return [(text, n)]
    starts = [m.start() for k, m in enumerate(_WORD.finditer(body)) if k % capacity == 0]
    starts = [0, *starts[1:], len(body)]
    out = [(body[a:b], capacity) for a, b in zip(starts, starts[1:])]
    last = n - 1 - capacity * (len(out) - 1)
    if last == capacity:
        return [*out, ("", 1)]
    return [*out[:-1], (out[-1][0], last + 1)]


def pack_documents(
    docs: DataFrame,
    capacity: int = 2048,
    block_rows: int = BLOCK_ROWS,
    doc_id: str = "doc_id",
    text: str = "text",
    source: str = "source",
    cluster: str | None = None,
) -> DataFrame:
    """Pack all documents into sequences of ``capacity`` tokens, one row per piece.

    Returns doc_id, source, piece (from 0), its text and n_tokens, bin_id, and
    bin_start (where it begins in the sequence).  Tokens are words, plus one
    end mark per document.  Longer documents are cut at word borders into
    pieces that fill a sequence each, and a rest.  ``cluster`` names the column
    with the document's group of copies; without it, equal texts form a group.

    Missing and empty texts take one token.  A missing source conflicts with
    nothing.  Repeated rows are packed as often as they occur, never together.
    Other columns are ignored, and an empty table gives no sequences.
    """
    copies = F.xxhash64(F.col(text)) if cluster is None else F.xxhash64(F.col(cluster))
    blocks = 1 + docs.count() // block_rows
    rows = docs.select(
        F.pmod(F.xxhash64(F.col(doc_id)), F.lit(blocks)).alias("block"),
        F.col(doc_id).cast("long").alias("doc_id"),
        F.col(source).cast("string").alias("source"),
        F.when(F.col(text if cluster is None else cluster).isNotNull(), copies).alias("copies"),
        F.col(text).alias("text"),
    )
    dealt = rows.repartition(blocks, "block").sortWithinPartitions(
        "block", F.octet_length("text").desc_nulls_last(), "doc_id", "copies", "source"
    )

    def pack(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, bins = None, Bins(capacity)
        for frame in frames:
            out = []
            for row in frame.astype(object).where(frame.notna(), None).itertuples(index=False):
                if row.block != current:
                    current, bins = row.block, Bins(capacity)
                for k, (part, length) in enumerate(pieces(row.text, capacity)):
                    number, start = bins.place(length, row.source, row.copies)
                    out.append((row.doc_id, row.source, k, part, length, (int(current) << 32) + number, start))
            yield pd.DataFrame(out, columns=[field.split()[0] for field in SCHEMA.split(", ")])

    return dealt.mapInPandas(pack, SCHEMA)
