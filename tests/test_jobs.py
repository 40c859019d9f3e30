"""Batch jobs: landing, layer round trips and the ordered batch run."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from paysift.plans import jobs
from paysift.sources.layers import read_raw_csv, write_raw_csv


def test_ingest_keeps_every_line_with_one_time(spark, data_dirs, tmp_path):
    raw = spark.read.parquet(f"{data_dirs['odd']}/txn_raw.parquet")
    bronze = jobs.ingest_bronze(raw, str(tmp_path / "bronze"))
    assert bronze.select("ingest_time").distinct().count() == 1
    assert bronze.drop("ingest_time").exceptAll(raw).count() == 0
    assert raw.exceptAll(bronze.drop("ingest_time")).count() == 0
    fixed = jobs.ingest_bronze(raw, str(tmp_path / "bronze2"), at=dt.datetime(2026, 5, 1))
    assert fixed.select("ingest_time").distinct().first()[0] == dt.datetime(2026, 5, 1)


def test_raw_csv_round_trip_keeps_text(spark, data_dirs, tmp_path):
    raw = spark.read.parquet(f"{data_dirs['odd']}/txn_raw.parquet")
    write_raw_csv(raw, str(tmp_path / "landing"))
    back = read_raw_csv(spark, str(tmp_path / "landing"), raw.schema)
    assert back.exceptAll(raw).count() == 0 and raw.exceptAll(back).count() == 0


def test_silver_independent_of_ingest_time_and_files(spark, data_dirs, tmp_path):
    raw = spark.read.parquet(f"{data_dirs['sf0.001']}/txn_raw.parquet")
    a = jobs.bronze_to_silver(jobs.ingest_bronze(raw, str(tmp_path / "b1")), str(tmp_path / "s1"))
    shuffled = raw.withColumn("src_file", F.lit("one-file")).repartition(3)
    b = jobs.bronze_to_silver(jobs.ingest_bronze(shuffled, str(tmp_path / "b2")), str(tmp_path / "s2"))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    assert a.count() == a.distinct().count()


def test_batch_run_order_and_rerun(spark, data_dirs, tmp_path):
    raw = spark.read.parquet(f"{data_dirs['sf0.001']}/txn_raw.parquet")
    first = jobs.run_batch_jobs(spark, raw, str(tmp_path / "run")).collect()
    assert [r["job"] for r in first] == [
        "ingest_bronze", "bronze_to_silver", "build_transaction_features", "profile_silver",
        "train_fraud_model", "user_features", "build_gold_user_risk", "test_gold_user_risk",
    ]
    assert [r["position"] for r in first] == list(range(1, 9))
    assert first[0]["rows"] == raw.count() and first[3]["rows"] == 9 and first[4]["rows"] == 1


def test_batch_run_stops_at_first_failure(spark, tmp_path):
    broken = spark.createDataFrame([("x",)], "step string")
    with pytest.raises(jobs.BatchRunFailed) as info:
        jobs.run_batch_jobs(spark, broken, str(tmp_path / "run"))
    assert info.value.job == "bronze_to_silver"
    assert [c[0] for c in info.value.completed] == ["ingest_bronze"]
