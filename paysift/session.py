"""Session-level helpers: where jobs write, and how tables are located."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

OUTPUT_ROOT_KEY = "paysift.output.root"


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    On a cluster this must be set to shared storage.  Only a local session
    without the setting gets a folder of its own, so tests can run.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    local = tempfile.mkdtemp(prefix="paysift-ckpt-")
    sc.setCheckpointDir(local)
    return local


def output_root(spark: SparkSession) -> str:
    """Root folder for layers, reports and models that registered jobs write.

    ``paysift.output.root`` wins when set; otherwise a ``paysift`` folder
    under the shared checkpoint folder is used.
    """
    root = spark.conf.get(OUTPUT_ROOT_KEY, None)
    if root:
        return root.rstrip("/")
    return checkpoint_dir(spark) + "/paysift"


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder below the output root for one run's own state."""
    return f"{output_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def table_path(data_dir: str, name: str) -> str:
    """Location of a named Parquet table inside a data folder."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan one named Parquet table of a data folder."""
    return spark.read.parquet(table_path(data_dir, name))


def lineage_cut(df: DataFrame) -> DataFrame:
    """Materialise a DataFrame in the shared checkpoint folder and cut its lineage.

    Reliable checkpoints survive executor loss, unlike local ones.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
