"""Repetition inside documents, found with suffix arrays.

All words of a batch of documents form one sequence, and its suffixes are
sorted by prefix doubling: suffixes that agree on their first word are told
apart by the next, then by the next two, the next four and so on.  Only
suffixes that still agree stay in the race, so ordinary prose is settled after
two or three rounds.  Neighbours in the sorted order share the longest common
prefixes; where a prefix is long, it is a repeated passage, and the union of
all such passages is the repeated part of the document.  Suffixes of different
documents never compare equal, so a passage counts only within its document.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Words sorted together; a longer document forms a batch alone.
BATCH_WORDS = 1 << 19
SYMBOLS = b"#*$%&|<>"
SPACES = b" \t\n\v\f\r"
SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "covered_words long, longest_repeat long"
)


def suffix_ranks(first: np.ndarray) -> list[np.ndarray]:
    """Ranks of all suffixes by their first 1, 2, 4, ... items, the last list without ties.

    ``first`` ranks the items themselves; its last item must be unique.
    """
    order = np.argsort(first, kind="stable")
    heads = np.flatnonzero(np.diff(first[order], prepend=first[order[0]] - 1))
    rank = np.empty(len(first), np.int64)
    rank[order] = np.repeat(heads, np.diff(np.append(heads, len(first))))
    ranks, length = [rank.astype(np.int32)], 1
    tied = np.sort(order[np.bincount(rank, minlength=len(rank))[rank[order]] > 1])
    while len(tied):
        following = tied + length
        key = rank[tied] << 32 | rank[np.minimum(following, len(rank) - 1)]
        sort = np.argsort(key, kind="stable")
        key, members = key[sort], tied[sort]
        group = np.flatnonzero(np.diff(key >> 32, prepend=-1))
        head = np.flatnonzero(np.diff(key, prepend=-1))
        base = np.repeat(group, np.diff(np.append(group, len(key))))
        start = np.repeat(head, np.diff(np.append(head, len(key))))
        rank = rank.copy()
        rank[members] = (key >> 32) + start - base
        ranks.append(rank.astype(np.int32))
        same = np.diff(key) == 0
        tied = np.sort(members[np.append(same, False) | np.append(False, same)])
        length *= 2
    return ranks


def repeat_lengths(ranks: Sequence[np.ndarray]) -> np.ndarray:
    """Per position: the longest run from there that also starts elsewhere in its document.

    It is the longer of the common prefixes with both neighbours in the suffix
    array.  Common prefixes are measured by descending through the ranks.
    """
    order = np.empty(len(ranks[-1]), np.int64)
    order[ranks[-1]] = np.arange(len(order))
    common = np.zeros(len(order) - 1, np.int64)
    alike = np.flatnonzero(ranks[0][order[:-1]] == ranks[0][order[1:]])
    one, other, end = order[alike], order[alike + 1], len(order) - 1
    shared = np.zeros(len(alike), np.int64)
    for level in range(len(ranks) - 1, -1, -1):
        a, b = np.minimum(one + shared, end), np.minimum(other + shared, end)
        shared += (ranks[level][a] == ranks[level][b]).astype(np.int64) << level
    common[alike] = shared
    out = np.zeros(len(order), np.int64)
    out[order] = np.maximum(np.append(common, 0), np.append(0, common))
    return out


def covered(lengths: np.ndarray, least: int, longest: int | None = None) -> np.ndarray:
    """Which positions lie in a repeated run of at least ``least`` items, runs cut to ``longest``."""
    starts = np.flatnonzero(lengths >= least)
    stops = starts + (lengths[starts] if longest is None else np.minimum(lengths[starts], longest))
    steps = np.bincount(starts, minlength=len(lengths) + 1) - np.bincount(stops, minlength=len(lengths) + 1)
    return np.cumsum(steps[: len(lengths)]) > 0


def repetition(texts: list[list[bytes]], min_repeat: int) -> list[tuple[int, int, int]]:
    """Per document of words: words in repeated 3-word runs, words in long repeats, and the longest repeat."""
    numbers: dict[bytes, int] = {}
    lengths = np.array([len(words) for words in texts], np.int64)
    words = np.fromiter((numbers.setdefault(w, len(numbers)) for words in texts for w in words), np.int64, lengths.sum())
    document = np.repeat(np.arange(len(texts)), lengths)
    first = np.append(document * len(numbers) + words, np.int64(len(texts)) * max(1, len(numbers)))
    runs = repeat_lengths(suffix_ranks(first))[:-1]

    def per_document(values: np.ndarray) -> np.ndarray:
        return np.bincount(document, values, minlength=len(texts)).astype(np.int64)

    longest = np.zeros(len(texts), np.int64)
    np.maximum.at(longest, document[runs > 0], runs[runs > 0])
    return list(
        zip(per_document(covered(runs, 3)).tolist(), per_document(covered(runs, min_repeat)).tolist(), longest.tolist())
    )


def plain_counts(text: bytes) -> tuple[int, int, int]:
    """Characters in words, symbol characters, and lines with a word that equal an earlier line."""
    spaces = sum(map(text.count, (SPACES[k : k + 1] for k in range(len(SPACES)))))
    continuation = len(text) - len(text.decode("utf-8", "replace")) if not text.isascii() else 0
    symbols = sum(map(text.count, (SYMBOLS[k : k + 1] for k in range(len(SYMBOLS)))))
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    return len(text) - continuation - spaces, symbols, len(lines) - len(set(lines))


def measure_repetition(docs: DataFrame, min_repeat: int = 10, text: str = "text") -> DataFrame:
    """``docs`` with repetition measures of each whole text.

    Adds n_words, word_chars (characters in words), n_symbols, n_dup_lines
    (lines equal to an earlier one), n_repeat_words (words in 3-word runs that
    occur twice or more), covered_words (words in repeats of ``min_repeat``
    words or more) and longest_repeat (words in the longest repeat).  Words
    stand between white space and keep their case.  Missing and empty texts
    measure zero throughout.  Existing columns with these names are replaced.
    """
    names = [column.split()[0] for column in SCHEMA.split(", ")]
    others = [name for name in docs.columns if name not in names]
    kept = docs.select(*others, F.coalesce(F.col(text).cast("binary"), F.lit(b"")).alias("_raw"))
    kinds = ", ".join(f"`{name}` {kind}" for name, kind in kept.drop("_raw").dtypes)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            measures, waiting, size = [], [], 0
            counts = []
            for raw in batch.column(batch.num_columns - 1):
                body = raw.as_py()
                words = body.split()
                counts.append((len(words), *plain_counts(body)))
                waiting.append(words)
                size += len(words)
                if size >= BATCH_WORDS:
                    measures += repetition(waiting, min_repeat)
                    waiting, size = [], 0
            measures += repetition(waiting, min_repeat) if waiting else []
            columns = [pa.array(values, pa.int64()) for values in zip(*(a + b for a, b in zip(counts, measures)))]
            if batch.num_rows:
                yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *columns], [*others, *names])

    return kept.mapInArrow(run, f"{kinds}, {SCHEMA}")


def judge_repetition(
    docs: DataFrame, max_covered: float = 0.3, max_repeat: int = 200, min_repeat: int = 10, text: str = "text"
) -> DataFrame:
    """``docs`` with their repetition measures and ``repetitive``.

    A text is repetitive when more than ``max_covered`` of its words lie in
    repeats of ``min_repeat`` words or more, or when one repeat is longer than
    ``max_repeat`` words.  Texts without words are not repetitive.
    """
    too_much = F.col("covered_words") > max_covered * F.col("n_words")
    return measure_repetition(docs, min_repeat, text).withColumn(
        "repetitive", too_much | (F.col("longest_repeat") > max_repeat)
    )
