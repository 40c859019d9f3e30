"""Sources and sinks of the batch layers.

Layers are unpartitioned (or optionally partitioned) Parquet replaced on each
run; reports are single headered CSV files; the profiling summary is one JSON
document; the metrics history is an append-only folder of headered CSV parts.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paysift.session import fresh_dir


# CSV options that keep text exactly as it was: no trimming of padding, quotes
# around embedded newlines, and timestamps with microseconds.
CSV_TEXT_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "escape": '"',
}


def read_raw_csv(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read landed CSV lines with a header; business columns stay text.

    Without a schema every column is read as text under the header's names.
    """
    reader = spark.read.options(**CSV_TEXT_OPTIONS)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)


def write_raw_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write raw lines as headered CSV that ``read_raw_csv`` reads back unchanged."""
    df.write.mode(mode).options(**CSV_TEXT_OPTIONS).csv(path)


def stamp_ingest(df: DataFrame, at=None) -> DataFrame:
    """Add ``ingest_time``: one timestamp for the whole run (or the given one)."""
    stamp = F.current_timestamp() if at is None else F.lit(at).cast("timestamp")
    return df.withColumn("ingest_time", stamp)


def read_layer(spark: SparkSession, path: str) -> DataFrame:
    """Scan a Parquet layer."""
    return spark.read.parquet(path)


def read_user_features(spark: SparkSession, glob: str) -> DataFrame:
    """Scan every per-account snapshot file matching ``glob``, keeping the five staged columns."""
    from paysift.schemas import USER_FEATURE_COLUMNS

    return spark.read.parquet(glob).select(*USER_FEATURE_COLUMNS)


def write_layer(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Replace a layer with Parquet (optionally partitioned for pruning)."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_report(df: DataFrame, path: str) -> int:
    """Replace a report with one headered CSV file; returns its data row count.

    Reports are small aggregates, so gathering them into one file is cheap.
    The count is read back from the written file, not recomputed.
    """
    df.coalesce(1).write.mode("overwrite").option("header", "true").csv(path)
    spark = df.sparkSession
    return spark.read.option("header", "true").schema(df.schema).csv(path).count()


def write_summary(df: DataFrame, path: str) -> int:
    """Replace the one-row summary with a single JSON document; returns rows written."""
    df.coalesce(1).write.mode("overwrite").json(path)
    return df.sparkSession.read.schema(df.schema).json(path).count()


def append_csv_history(df: DataFrame, path: str) -> DataFrame:
    """Append rows to a headered-CSV history folder and return the whole history.

    Earlier parts are never touched; each part carries its own header, which
    the reader skips.
    """
    df.coalesce(1).write.mode("append").option("header", "true").csv(path)
    return df.sparkSession.read.option("header", "true").schema(df.schema).csv(path)


def save_model(model, path: str) -> None:
    """Replace the stored pipeline model."""
    model.write().overwrite().save(path)


def load_model(path: str):
    """Load a stored pipeline model."""
    from pyspark.ml import PipelineModel

    return PipelineModel.load(path)


def publish(df: DataFrame, name: str, kind: str, path: str | None = None) -> DataFrame:
    """Publish a result as a temporary view (``kind='view'``) or a table (``kind='table'``).

    A table is written as Parquet into a new version folder below ``path`` (by
    default below the output folder), and only when it is complete does
    ``name`` switch to it, in one step if the columns are the same.  A failed
    write leaves the previous table as it was, and ``df`` may read from that
    table.  Earlier versions stay until the storage's own rules remove them.
    """
    spark = df.sparkSession
    if kind == "view":
        df.createOrReplaceTempView(name)
        return spark.table(name)
    if kind != "table":
        raise ValueError(f"unknown kind {kind!r}")
    version = f"{path or fresh_dir(spark, name)}/version-{uuid.uuid4().hex[:12]}"
    df.write.parquet(version)
    if spark.catalog.tableExists(name) and spark.table(name).dtypes == df.dtypes:
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{version}'")
        spark.catalog.refreshTable(name)
    else:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
        spark.catalog.createTable(name, path=version, source="parquet")
    return spark.table(name)
