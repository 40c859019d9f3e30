"""Near-duplicate documents by SimHash fingerprints and Golay-code keys.

A document's 64-bit fingerprint takes the majority bit of its shingles'
hashes.  To find fingerprints at most two bits apart without comparing all
pairs, each is cut into three segments of at most 23 bits:

* Two differing bits leave at least one segment untouched (pigeonhole), so
  candidates agree on one whole segment.
* The next segment may still differ in up to two bits.  Two such values have
  a value in between, at most one bit from each, and the perfect binary Golay
  code assigns every 23-bit value to exactly one codeword.  Decoding a segment
  and all its one-bit neighbours therefore gives a short list of codeword
  numbers (one or six), and any two segments two bits apart share one.

The join on (untouched segment, codeword number) is verified by counting the
differing bits.  Copies share a fingerprint and are joined only once, and a
crowded key never multiplies into all its pairs: its fingerprints are linked
through the values one bit away from each, which is exact as well.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from paysift.operators.components import connected_components
from paysift.llm.words import spaced_words
from paysift.session import lineage_cut

MAX_BITS = 2
HASH_SEED = 42
SHINGLES_AT_ONCE = 1 << 20
#: Width and lowest bit of the three segments of a fingerprint.
SEGMENTS = ((22, 42), (21, 21), (21, 0))
#: Generator polynomial of the perfect (23, 12) Golay code.
GOLAY = 0b110001110101


def fingerprint(text: bytes | None, shingle_words: int) -> int:
    """SimHash of a text: a bit is 1 if it is set in over half the shingle hashes; no words give 0."""
    words = spaced_words(text)
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    ones = np.zeros(64, np.int64)
    for start in range(0, n, SHINGLES_AT_ONCE):
        stop = min(n, start + SHINGLES_AT_ONCE)
        runs = zip(*(words[start + k : stop + k] for k in range(shingle_words))) if n > 1 else [words[:shingle_words]]
        hashes = np.fromiter(map(xxh64_intdigest, map(b" ".join, runs), repeat(HASH_SEED)), np.uint64)
        ones += np.unpackbits(hashes.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > n).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, shingle_words: int, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, fingerprint) per row of ``docs``, the fingerprint as a signed 64-bit number."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = [fingerprint(t.as_py(), shingle_words) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(marks, pa.int64())], ["doc_id", "fingerprint"])

    columns = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("binary").alias("text"))
    return columns.mapInArrow(run, "doc_id long, fingerprint long")


def _remainder(value: int) -> int:
    """Remainder of a 23-bit polynomial by the generator."""
    for bit in range(22, 10, -1):
        if value >> bit & 1:
            value ^= GOLAY << (bit - 11)
    return value


def _decoder() -> tuple[np.ndarray, np.ndarray]:
    """Remainder of each single bit, and the unique error of at most three bits for each remainder."""
    bits = [_remainder(1 << k) for k in range(23)]
    errors = np.zeros(1 << 11, np.int64)
    for a in range(23):
        for b in range(a, 23):
            for c in range(b, 23):
                error = {1 << a, 1 << b, 1 << c}
                syndrome = 0
                for k in {a, b, c}:
                    syndrome ^= bits[k]
                errors[syndrome] = sum(error)
    return np.array(bits, np.int64), errors


def codeword_numbers(values: np.ndarray, width: int) -> np.ndarray:
    """Numbers of the codewords nearest to each value and to its one-bit neighbours; one row of width + 1 per value."""
    bits, errors = _decoder()
    near = values[:, None] ^ np.array([0] + [1 << k for k in range(width)], np.int64)
    syndrome = np.zeros_like(near)
    for k in range(width):
        syndrome ^= (near >> k & 1) * bits[k]
    return (near ^ errors[syndrome]) >> 11


def join_keys(marks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All join keys of signed 64-bit fingerprints: (row of the fingerprint, key), without repeats."""
    value = marks.view(np.uint64)
    parts = [(value >> np.uint64(low) & np.uint64((1 << width) - 1)).astype(np.int64) for width, low in SEGMENTS]
    keys = []
    for k, whole in enumerate(parts):
        following = (k + 1) % len(parts)
        numbers = np.sort(codeword_numbers(parts[following], SEGMENTS[following][0]), axis=1)
        fresh = np.ones(numbers.shape, bool)
        fresh[:, 1:] = numbers[:, 1:] != numbers[:, :-1]
        row, column = np.nonzero(fresh)
        keys.append((row, (k << 34) | (whole[row] << 12) | numbers[row, column]))
    return np.concatenate([r for r, _ in keys]), np.concatenate([k for _, k in keys])


def _keyed(marks: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(0).to_numpy(zero_copy_only=False)
            row, key = join_keys(values)
            yield pa.RecordBatch.from_arrays([pa.array(key), pa.array(values[row])], ["key", "mark"])

    return marks.mapInArrow(run, "key long, mark long")


def close_fingerprints(marks: DataFrame, max_bits: int = MAX_BITS, crowd: int = 500) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints (column ``mark``) at most ``max_bits`` (1 or 2) apart.

    Keys with up to ``crowd`` fingerprints are joined pair by pair and give
    every link among them.  Fingerprints of a more crowded key are linked
    through the values one bit away: all that share one are within two bits
    of each other, so each is linked to the smallest (for a single bit, to
    those of the values that are fingerprints themselves).
    """
    keyed = lineage_cut(_keyed(marks))
    sizes = keyed.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    shared = lineage_cut(keyed.join(sizes, "key"))
    few = shared.where(F.col("n") <= crowd)
    pairs = few.select("key", F.col("mark").alias("a")).join(few.select("key", F.col("mark").alias("b")), "key")
    pairs = pairs.where((F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits))

    crowded = shared.where(F.col("n") > crowd).select("mark").distinct()
    flips = F.array(F.lit(0).cast("long"), *[F.lit(1 << k if k < 63 else -(1 << 63)).cast("long") for k in range(64)])
    around = crowded.select("mark", F.explode(F.transform(flips, lambda f: F.col("mark").bitwiseXOR(f))).alias("near"))
    if max_bits == MAX_BITS:
        smallest = around.groupBy("near").agg(F.min("mark").alias("b"))
    else:
        smallest = crowded.select(F.col("mark").alias("near"), F.col("mark").alias("b"))
    stars = around.join(smallest, "near").where("mark <> b").select(F.col("mark").alias("a"), "b")
    return pairs.select("a", "b").union(stars)


def near_duplicates(
    docs: DataFrame, shingle_words: int, max_bits: int = MAX_BITS, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """(doc_id, fingerprint, component_id) per row of ``docs``.

    Documents are linked when their fingerprints differ in at most
    ``max_bits`` (0 to 2) bits; ``component_id`` is the smallest id reachable
    over links, the row's own included.  Missing and empty texts have
    fingerprint 0 and are linked like any other.  Repeated rows come back as
    often as they went in; rows without an id neither name a component nor
    link others.  Other columns of
    ``docs`` are ignored, and an empty table gives an empty result.
    """
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"the codeword keys find links of at most {MAX_BITS} bits")
    marked = lineage_cut(fingerprints(docs, shingle_words, doc_id, text))
    first = lineage_cut(marked.groupBy(F.col("fingerprint").alias("mark")).agg(F.min("doc_id").alias("first_id")))
    if not max_bits:
        return marked.join(first.toDF("fingerprint", "component_id"), "fingerprint").select(
            "doc_id", "fingerprint", "component_id"
        )
    links = close_fingerprints(first.select("mark"), max_bits)
    named = first.where("first_id is not null")
    ends = links.join(named.toDF("a", "ida"), "a").join(named.toDF("b", "idb"), "b")
    parts = connected_components(ends.select(F.col("ida").alias("a"), F.col("idb").alias("b")))
    classes = first.join(parts, F.col("first_id") == F.col("node"), "left").select(
        F.col("mark").alias("fingerprint"), F.coalesce("component", "first_id").alias("component_id")
    )
    return marked.join(classes, "fingerprint").select("doc_id", "fingerprint", "component_id")
