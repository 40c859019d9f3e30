"""The corpus jobs as functions of (spark, data folder), with fixed production settings.

The folder holds ``documents.parquet`` (doc_id, text, lang, source, n_chars)
and, where a job needs them, ``benchmark.parquet`` (item_id, text) and
``labels.parquet`` (doc_id, quality, toxic).
"""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paysift.llm import (
    decontamination,
    filter_audit,
    language_model,
    licenses,
    near_duplicates,
    packing,
    personal_data,
    repeated_passages,
    repetition,
    secrets,
    sharding,
    toxicity,
    vector_codes,
)
from paysift.llm.words import id_remainder
from paysift.session import read_table

TOXIC_FROM = 0.7


def _spans_text(spans: Column, names: Column) -> Column:
    """Spans (start, stop, kind) as kind:start:end, comma-joined in their order."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s.kind), s.start, s.stop)), ",")


def simhash_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint over 3-word shingles and its group of near copies (2 bits)."""
    found = near_duplicates.near_duplicates(read_table(spark, data_dir, "documents"), shingle_words=3, max_bits=2)
    mark = F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    return found.select("doc_id", mark.alias("fingerprint"), "component_id")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: words inside 10-word benchmark passages, and the items they come from."""
    found = decontamination.find_passages(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"), window=10
    )
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s.last - s.first)
    return found.select(
        "doc_id",
        "n_words",
        hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (hit > 0).alias("contaminated"),
        F.size("near_items").cast("long").alias("n_near_items"),
    )


def pack_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into training sequences of 2048 tokens, sources and copies kept apart."""
    return packing.pack_documents(read_table(spark, data_dir, "documents"), capacity=2048)


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: counts, positions and a digest of the personal data in it."""
    docs = read_table(spark, data_dir, "documents")
    found = personal_data.find_personal_data(docs.select("doc_id", "text"), personal_data.fit_selector(docs))
    names = F.array(*[F.lit(kind) for kind in personal_data.KINDS])
    strict = found.select("doc_id", "pii", F.filter("pii", lambda s: s.strict).alias("strict"))

    def count(kind: int) -> Column:
        return F.size(F.filter("strict", lambda s: s.kind == kind)).cast("long")

    return strict.select(
        "doc_id",
        *[count(k).alias(f"n_{kind}") for k, kind in enumerate(personal_data.KINDS)],
        F.sha2(_spans_text(F.col("strict"), names), 256).alias("base_sha256"),
        _spans_text(F.col("pii"), names).alias("spans"),
    )


def trained_toxicity(spark: SparkSession, data_dir: str, docs: DataFrame, score: str) -> DataFrame:
    """``docs`` scored by a model learned from the labelled rows outside the held-out third."""
    labels = read_table(spark, data_dir, "labels").where(id_remainder("doc_id", 3) != 1)
    weights = toxicity.train_toxicity(read_table(spark, data_dir, "documents"), labels)
    return toxicity.score_toxicity(docs, weights, score=score)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's toxicity score, from a model that never saw the held-out third of the labels."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return trained_toxicity(spark, data_dir, docs, "score").select(
        "doc_id",
        (id_remainder("doc_id", 3) == 1).alias("held_out"),
        "score",
        (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's log10 probability under a model learned from six sevenths of the documents."""
    docs = read_table(spark, data_dir, "documents")
    model = language_model.train_language_model(docs.where(id_remainder("doc_id", 7) != 2))
    return language_model.score_texts(docs, model).select(
        "doc_id",
        (id_remainder("doc_id", 7) == 2).alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents dealt to eight shards on a hash ring, their row counts at most one apart."""
    docs = read_table(spark, data_dir, "documents")
    raw = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    sized = docs.select("doc_id", (F.octet_length(raw) + 1).cast("long").alias("size"), F.crc32(raw).alias("text_crc32"))
    return sharding.assign_shards(sized, shards=8, ties=("text_crc32", "size")).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def repetition_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: plain quality counts, and whether it is long and varied enough to keep."""
    judged = repetition.judge_repetition(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return judged.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        failed.alias("base_failed"),
        (~failed & ~F.col("repetitive")).alias("kept"),
        "covered_words",
        "longest_repeat",
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: counts, positions and a digest of the secrets in it."""
    found = secrets.find_secrets(read_table(spark, data_dir, "documents"))
    names = F.array(*[F.lit(kind) for kind in secrets.KINDS])
    fixed = F.filter("secrets", lambda s: s.kind < 3)

    def count(kind: int) -> Column:
        return F.size(F.filter("secrets", lambda s: s.kind == kind)).cast("long")

    return found.select(
        "doc_id",
        *[count(k).alias(f"n_{kind}") for k, kind in enumerate(secrets.KINDS[:3])],
        F.sha2(_spans_text(fixed, names), 256).alias("base_sha256"),
        _spans_text(F.col("secrets"), names).alias("spans"),
    )


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: where license phrases stand, and which licenses its lines name."""
    found = licenses.find_licenses(read_table(spark, data_dir, "documents"))
    every = F.array_sort(F.array_distinct(F.concat("phrases", "templates")))
    return found.select(
        "doc_id",
        "n_words",
        F.size("places").cast("long").alias("n_base"),
        F.array_min("places").cast("long").alias("first_word"),
        F.array_max("places").cast("long").alias("last_word"),
        F.array_join("phrases", ",").alias("base_labels"),
        F.array_join(every, ",").alias("labels"),
        "score",
    )


def compressed_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every usable vector as four one-byte codes, with the squared error of the coding."""
    coded, books = vector_codes.compress_vectors(read_table(spark, data_dir, "embeddings"), parts=4, entries=256, rounds=4)
    digest = sha256(",".join(str(x) for x in books.ravel().tolist()).encode()).hexdigest()
    code = F.array_join(F.transform("codes", lambda c: F.lower(F.lpad(F.hex(c), 2, "0"))), "")
    return coded.select("vec_id", code.alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def repeated_passages_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: bytes in 200-byte strings that occur twice or more in the corpus, and a digest of the rest."""
    found = repeated_passages.remove_repeats(read_table(spark, data_dir, "documents"), length=200)
    return found.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five text filters remove per source, at every step of every order they could run in."""
    return filter_audit.audit_filters(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
