"""Turn raw documents into packed training sequences, stage by stage.

Each stage takes the documents its predecessor kept and calls one operator;
``run`` writes every stage's result as Parquet and reads it back, so a lost
executor or a stopped run repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysift.llm.decontamination import find_passages
from paysift.llm.near_duplicates import near_duplicates
from paysift.llm.packing import pack_documents
from paysift.llm.personal_data import find_personal_data, fit_selector, redact
from paysift.llm.queries import TOXIC_FROM, trained_toxicity
from paysift.session import fresh_dir, read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model, learned from the labels, does not reject."""
    return trained_toxicity(spark, sf_dir, docs, "_toxicity").where(F.col("_toxicity") < TOXIC_FROM).drop("_toxicity")


def with_row_key(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``docs`` with a number of its own per row in ``_row``, stored, so that every scan sees the same numbers."""
    path = fresh_dir(spark, "corpus-rows")
    docs.withColumn("_row", F.monotonically_increasing_id()).write.parquet(path)
    return spark.read.parquet(path)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each group of near copies: the one with the smallest id, or any if none has an id.

    Rows are told apart by their own key, so different texts that share an id, or have none, all stay.
    """
    rows = with_row_key(spark, docs)
    groups = near_duplicates(rows, shingle_words=3, max_bits=2, doc_id="_row").select(
        F.col("doc_id").alias("_row"), "component_id"
    )
    order = F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", "_row")
    first = rows.select("_row", "doc_id").join(groups, "_row").groupBy("component_id").agg(F.min(order).alias("first"))
    return rows.join(first.select("first._row"), "_row", "left_semi").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without any 10-word passage of the benchmark; a leaked row takes no other row with it."""
    rows = with_row_key(spark, docs)
    found = find_passages(rows, read_table(spark, sf_dir, "benchmark"), window=10, doc_id="_row")
    leaked = found.where(F.size("items") > 0).select(F.col("doc_id").alias("_row"))
    return rows.join(leaked, "_row", "left_anti").select(docs.columns)


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind in brackets."""
    cleaned = redact(find_personal_data(docs, fit_selector(docs), spans="_pii"), spans="_pii").drop("_pii")
    return cleaned.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Training sequences of 2048 tokens, a row per piece of a document."""
    return pack_documents(docs, capacity=2048)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("personal data", redact_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a data folder."""
    docs = read_table(spark, sf_dir, "documents")
    root = fresh_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{root}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
