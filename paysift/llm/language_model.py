"""Bigram language model in sharded Elias-Fano tries, trained and queried at corpus size.

A text is a closed ring of tokens: its words and one end mark, which also
precedes the first word.  With c for counts, N for all tokens, and a prior of
``PRIOR`` tokens, the model is

    P(word | previous) = (c(previous word) + PRIOR * p(word)) / (c(previous) + PRIOR)

where p(word) = c(word) / (N + 1), and all unknown words together count as one.
The logarithm falls apart into a term of the pair and a term of the previous
word alone, so both can be looked up where the *word's* counts lie: each token
adds its own term as a word and its own as the predecessor of the next.

The trie's first level holds the hashed words, the second the words seen before
each of them.  Both are monotone sequences in Elias-Fano form; pointers from
the first level to the second are monotone as well; the smoothed pair terms are
quantised to a byte.  The trie is cut into shards by word.  Very frequent words
are spread over all shards by their predecessors.  Texts send their pairs to
the shards and get partial sums back, so neither the model nor the texts are
ever gathered in one place.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from paysift.llm.elias_fano import Sorted, mapped
from paysift.llm.words import spaced_words
from paysift.session import fresh_dir, lineage_cut

PRIOR = 1000.0
END = b""
#: Text bytes behind one shard of the model.
SHARD_BYTES = 16 << 20
#: Texts and tokens worked on at once.
BATCH_TEXTS, BATCH_TOKENS = 60_000, 1 << 20
#: Words above this share of all tokens are spread over the shards; there are at most 1 / FREQUENT of them.
FREQUENT = 0.002
CONTEXT_BITS = 32
#: Quantised terms: steps of a natural logarithm from that of a single pair on, enough for pairs seen 10^13 times.
STEP, LOWEST = 0.12, 0.0
#: What a shard returns for each text of a request.
SUMS = {"n_tokens": np.int32, "n_known": np.int32, "base": np.float64, "score": np.float64}
MODEL_SCHEMA = (
    "shard int, n_words long, n_pairs long, word_bits int, word_low binary, word_high binary, counts binary, "
    "pointer_bits int, pointer_low binary, pointer_high binary, pair_bits int, pair_low binary, pair_high binary, "
    "terms binary"
)


def word_hash(word: bytes) -> int:
    """63-bit hash of a word."""
    return xxh64_intdigest(word) >> 1


@dataclass(frozen=True)
class LanguageModel:
    """A trained model: where its shards are stored, and the totals they share."""

    path: str
    shards: int
    tokens: int
    words: int
    #: Training counts of the words spread over all shards.
    spread: dict[int, int]


@dataclass(frozen=True)
class Layout:
    """Which shard holds a pair of hashed words."""

    shards: int
    spread: np.ndarray

    def shard(self, word: np.ndarray, previous: np.ndarray) -> np.ndarray:
        everywhere = np.isin(word, self.spread)
        return np.where(everywhere, (previous >> 7) ^ (word >> 7), word >> 7) % self.shards


def _rings(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Large batches of texts as (keys, lengths, words, previous words, hash of each word number)."""
    keys: list = []
    texts: list[np.ndarray] = []
    numbers: dict[bytes, int] = {END: 0}
    size = 0

    def batch() -> tuple:
        words = np.concatenate(texts)
        lengths = np.array([len(t) for t in texts])
        previous = np.empty_like(words)
        previous[1:] = words[:-1]
        previous[np.cumsum(lengths) - lengths] = 0
        return keys, lengths, words, previous, np.fromiter(map(word_hash, numbers), np.int64, len(numbers))

    for rows in batches:
        for key, raw in zip(rows.column(0).to_pylist(), rows.column(1)):
            ids = [numbers.setdefault(word, len(numbers)) for word in spaced_words(raw.as_py())]
            keys.append(key)
            texts.append(np.array([*ids, 0], np.int64))
            size += len(ids) + 1
            if size >= BATCH_TOKENS or len(keys) >= BATCH_TEXTS:
                yield batch()
                keys, texts, numbers, size = [], [], {END: 0}, 0
    if keys:
        yield batch()


def _by_word(word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct values of a sorted array and how often each occurs."""
    heads = np.flatnonzero(np.diff(word, prepend=-1))
    return word[heads], np.diff(np.append(heads, len(word))).astype(np.int32)


def _texts(docs: DataFrame, key, text: str) -> DataFrame:
    return docs.select(key.alias("key"), F.col(text).cast("binary").alias("text"))


def _frequent_words(texts: DataFrame) -> tuple[int, int, dict[int, int]]:
    """Tokens and bytes of all texts, and the very frequent words by hash, with their counts.

    Partitions where such a word is rare may leave it out, so its count can be slightly low.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        tokens = size = 0
        for batch in batches:
            for raw in batch.column(1):
                words = spaced_words(raw.as_py())
                counts.update(words)
                tokens, size = tokens + len(words) + 1, size + len(raw.as_py() or b"") + 1
                counts[END] += 1
            if len(counts) > BATCH_TOKENS:
                counts = Counter({w: n for w, n in counts.items() if n > FREQUENT * tokens / 20})
        top = [(word_hash(w), n) for w, n in counts.items() if n > FREQUENT * tokens / 20]
        found = [(-1, tokens), (-2, size), *top]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found)], ["word", "n"])

    rows = lineage_cut(texts.mapInArrow(run, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")))
    total = {r.word: r.n for r in rows.where("word < 0").collect()}
    tokens, size = total.get(-1, 0), total.get(-2, 0)
    frequent = rows.where((F.col("word") >= 0) & (F.col("n") > FREQUENT * tokens)).collect()
    return tokens, size, {r.word: r.n for r in frequent}


def _trie(
    shard: int, words: np.ndarray, previous: np.ndarray, n: np.ndarray, tokens: int, frequent: dict[int, int]
) -> dict:
    """One shard as Elias-Fano levels; ``n`` counts each (word, previous word) and pairs may repeat."""
    known = np.unique(words)
    key = np.searchsorted(known, words)
    key <<= CONTEXT_BITS
    key |= previous
    order = np.argsort(key)
    pairs, sizes = _by_word(key[order])
    counts = np.add.reduceat(n[order], np.cumsum(sizes) - sizes)
    del key, order
    owner = pairs >> CONTEXT_BITS
    totals = np.bincount(owner, counts, minlength=len(known)).astype(np.int64)
    pointers = np.cumsum(np.bincount(owner, minlength=len(known)))
    everywhere = np.array([frequent.get(w, n) for w, n in zip(known.tolist(), totals.tolist())])
    terms = np.log(counts + PRIOR * everywhere[owner] / (tokens + 1))
    levels = {
        "word": Sorted.encode(known, 1 << 63),
        "pointer": Sorted.encode(pointers, len(pairs) + 1),
        "pair": Sorted.encode(pairs, len(known) << CONTEXT_BITS),
    }
    row = {"shard": shard, "n_words": len(known), "n_pairs": len(pairs), "counts": totals.astype("<i8").tobytes()}
    for name, (bits, low, high) in levels.items():
        row |= {f"{name}_bits": bits, f"{name}_low": low, f"{name}_high": high}
    codes = np.clip(np.rint((terms - LOWEST) / STEP), 0, 255).astype(np.uint8)
    return row | {"terms": codes.tobytes()}


def train_language_model(docs: DataFrame, text: str = "text") -> LanguageModel:
    """Count all pairs of neighbouring tokens in ``docs`` and store the model below the output folder.

    Missing and empty texts hold only the end mark.  Repeated rows count as
    often as they occur.  Without any rows, every word is unknown.
    """
    spark = docs.sparkSession
    texts = _texts(docs, F.lit(0).cast("long"), text)
    tokens, size, frequent = _frequent_words(texts)
    spread = np.array(sorted(frequent), np.int64)
    layout = Layout(1 + size // SHARD_BYTES, spread)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, _, words, previous, hashes in _rings(batches):
            key, n = np.unique(words * len(hashes) + previous, return_counts=True)
            word, before = hashes[key // len(hashes)], hashes[key % len(hashes)]
            shard = layout.shard(word, before)
            order = np.lexsort((word, shard))
            word, before, n, shard = word[order], before[order], n[order].astype(np.int32), shard[order]
            edges = np.searchsorted(shard, np.arange(layout.shards + 1))
            for k in np.flatnonzero(np.diff(edges)).tolist():
                mine = slice(edges[k], edges[k + 1])
                distinct, fan = _by_word(word[mine])
                parts = (distinct, fan, (before[mine] & 0xFFFFFFFF).astype(np.uint32), n[mine])
                columns = [pa.array([k], pa.int32()), *(pa.array([p.tobytes()], pa.binary()) for p in parts)]
                yield pa.RecordBatch.from_arrays(columns, ["shard", "words", "fan", "previous", "n"])

    def build(frame: pd.DataFrame) -> pd.DataFrame:
        kinds = {"words": np.int64, "fan": np.int32, "previous": np.uint32, "n": np.int32}
        words, fan, previous, n = (np.frombuffer(b"".join(frame[name]), kind) for name, kind in kinds.items())
        row = _trie(int(frame["shard"].iloc[0]), np.repeat(words, fan), previous.astype(np.int64), n, tokens, frequent)
        return pd.DataFrame([row])

    pairs = texts.mapInArrow(count, "shard int, words binary, fan binary, previous binary, n binary")
    path = fresh_dir(spark, "language-model")
    pairs.groupBy("shard").applyInPandas(build, MODEL_SCHEMA).write.parquet(path)

    def shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                words, counts = _words(row)
                at, found = words.successor(spread)
                alone = (-1, row["n_words"] - int(found.sum()))
                out = [alone, *zip(spread[found].tolist(), counts[at[found]].tolist())]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*out)], ["word", "n"])

    level = spark.read.parquet(path).select("n_words", "word_bits", "word_low", "word_high", "counts")
    counted = level.mapInArrow(shared, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    totals = {r.word: r.n for r in counted.collect()}
    alone = totals.pop(-1, 0)
    return LanguageModel(path, layout.shards, tokens, alone + len(totals), totals)


def _words(row: dict) -> tuple[Sorted, np.ndarray]:
    """First level of a shard: the words and their counts."""
    words = Sorted.load(row["n_words"], row["word_bits"], mapped(row["word_low"]), mapped(row["word_high"]))
    return words, mapped(row["counts"]).view("<i8")


def score_texts(docs: DataFrame, model: LanguageModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Log10 probabilities of whole texts, a row per row of ``docs``.

    Returns the key column, n_tokens, n_known (tokens that occur in training),
    base_score (add-one unigrams) and score (the model).  Missing and empty
    texts hold only the end mark.  Repeated rows get a row each, and other
    columns are ignored.
    """
    spark = docs.sparkSession
    layout = Layout(model.shards, np.array(sorted(model.spread), np.int64))
    spread_counts = np.array([model.spread[w] for w in layout.spread.tolist()], np.int64)
    tokens, prior = model.tokens, PRIOR
    body = F.col(text)
    rows = docs.select(F.col(key).alias("_id"), F.xxhash64(F.col(key), body).alias("key"), body.alias("text"))

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 32
        for number, (keys, lengths, words, previous, hashes) in enumerate(_rings(batches), first):
            document = np.repeat(np.arange(len(keys), dtype=np.uint16), lengths)
            word, before = hashes[words], hashes[previous]
            shard = layout.shard(word, before)
            order = np.lexsort((words, shard))
            word, before, document, shard = word[order], before[order], document[order], shard[order]
            edges = np.searchsorted(shard, np.arange(layout.shards + 1))
            for k in np.flatnonzero(np.diff(edges)).tolist():
                mine = slice(edges[k], edges[k + 1])
                distinct, fan = _by_word(word[mine])
                here, place = np.unique(document[mine], return_inverse=True)
                before_bits = (before[mine] & 0xFFFFFFFF).astype(np.uint32)
                parts = (distinct, fan, before_bits, place.astype(np.uint16), np.array(keys)[here])
                blobs = [pa.array([p.tobytes()], pa.binary()) for p in parts]
                columns = [pa.array([k], pa.int32()), pa.array([number], pa.int64()), *blobs]
                yield pa.RecordBatch.from_arrays(columns, ["shard", "batch", "words", "fan", "previous", "place", "keys"])

    def answer(asked: pd.DataFrame, stored: pd.DataFrame) -> pd.DataFrame:
        level = None
        if len(stored):
            row = stored.iloc[0]
            words, totals = _words(row)
            pairs = Sorted.load(row["n_pairs"], row["pair_bits"], mapped(row["pair_low"]), mapped(row["pair_high"]))
            level = words, totals, pairs, mapped(row["terms"])
        out = []
        for request in asked.itertuples(index=False):
            word = np.frombuffer(request.words, np.int64)
            fan = np.frombuffer(request.fan, np.int32)
            place = np.frombuffer(request.place, np.uint16)
            keys = np.frombuffer(request.keys, np.int64)
            n = np.zeros(len(word), np.int64)
            term = np.full(fan.sum(), np.nan)
            if level:
                words, totals, pairs, terms = level
                at, known = words.successor(word)
                n[known] = totals[at[known]]
                before = np.frombuffer(request.previous, np.uint32).astype(np.int64)
                targets = np.repeat(at, fan) << CONTEXT_BITS | before
                seen = np.flatnonzero(np.repeat(known, fan))
                where, equal = pairs.successor(targets[seen])
                term[seen[equal]] = LOWEST + STEP * terms[where[equal]]
            if len(layout.spread):
                slot = np.minimum(np.searchsorted(layout.spread, word), len(layout.spread) - 1)
                n = np.where(layout.spread[slot] == word, spread_counts[slot], n)
            unseen = np.repeat(np.log(prior * np.maximum(n, 1) / (tokens + 1)), fan)
            score = np.where(np.isnan(term), unseen, term) - np.repeat(np.log(n + prior), fan)
            weights = (None, np.repeat(n > 0, fan), np.repeat(np.log10(n + 1), fan), score)
            sums = [np.bincount(place, w, len(keys)) for w in weights]
            sums = [*(s.astype(np.int32) for s in sums[:2]), *(s.astype(np.float64) for s in sums[2:])]
            out.append((request.batch, request.keys, *(s.tobytes() for s in sums)))
        return pd.DataFrame(out, columns=["batch", "keys", *SUMS])

    def total(answers: pd.DataFrame) -> pd.DataFrame:
        kinds = {"keys": np.int64} | SUMS
        frame = pd.DataFrame({name: np.frombuffer(b"".join(answers[name]), kind) for name, kind in kinds.items()})
        return frame.rename(columns={"keys": "key"}).groupby("key", as_index=False).sum()

    requests = rows.select("key", F.col("text").cast("binary")).mapInArrow(
        ask, "shard int, batch long, words binary, fan binary, previous binary, place binary, keys binary"
    )
    stored = spark.read.schema(MODEL_SCHEMA).parquet(model.path)
    answers = requests.groupBy("shard").cogroup(stored.groupBy("shard")).applyInPandas(
        answer, "batch long, keys binary, n_tokens binary, n_known binary, base binary, score binary"
    )
    # A batch gets back at most one entry for each of its tokens, so its answers are as bounded as the batch.
    sums = answers.groupBy("batch").applyInPandas(total, "key long, n_tokens long, n_known long, base double, score double")
    sums = sums.groupBy("key").agg(*[F.sum(c).alias(c) for c in SUMS])
    copies = rows.groupBy("key", "_id").agg(F.count("*").alias("copies"))
    each = copies.join(sums, "key").withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
    n = (F.col("n_tokens") / F.col("copies")).cast("long")
    return each.select(
        F.col("_id").alias(key),
        n.alias("n_tokens"),
        (F.col("n_known") / F.col("copies")).cast("long").alias("n_known"),
        (F.col("base") / F.col("copies") - n * F.log10(F.lit(float(tokens + model.words + 1)))).alias("base_score"),
        (F.col("score") / F.col("copies") / float(np.log(10))).alias("score"),
    )
