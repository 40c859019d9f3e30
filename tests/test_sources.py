"""Sinks: views and tables, single-file reports, the JSON summary and the metrics history."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from paysift.sources import layers


def test_publish_view_and_table(spark, tmp_path):
    df = spark.createDataFrame([("u1", 1)], "user_id string, rule_risk_flag int")
    view = layers.publish(df, "paysift_test_view", "view")
    assert spark.table("paysift_test_view").collect() == view.collect() == df.collect()
    table = layers.publish(df, "paysift_test_table", "table", str(tmp_path / "t1"))
    assert table.collect() == df.collect()
    replaced = layers.publish(df.union(df), "paysift_test_table", "table", str(tmp_path / "t2"))
    assert replaced.count() == 2 and spark.table("paysift_test_table").count() == 2


def test_failed_write_keeps_the_published_table(spark, tmp_path):
    path = str(tmp_path / "t")
    df = spark.createDataFrame([(1,), (2,)], "a int")
    layers.publish(df, "paysift_kept_table", "table", path)
    with pytest.raises(Exception, match="broken row"):
        layers.publish(df.select(F.raise_error(F.lit("broken row")).cast("int").alias("a")), "paysift_kept_table", "table", path)
    assert spark.table("paysift_kept_table").count() == 2
    again = spark.table("paysift_kept_table").where("a = 2")
    assert layers.publish(again, "paysift_kept_table", "table", path).collect() == [(2,)]
    wider = layers.publish(df.withColumn("b", F.lit("x")), "paysift_kept_table", "table", path)
    assert wider.columns == ["a", "b"] and spark.table("paysift_kept_table").count() == 2


def test_report_is_one_headered_file(spark, tmp_path):
    df = spark.range(5).selectExpr("id", "id * 2 AS twice").repartition(3)
    rows = layers.write_report(df, str(tmp_path / "r"))
    files = list(Path(tmp_path, "r").glob("part-*.csv"))
    assert rows == 5 and len(files) == 1
    lines = files[0].read_text().splitlines()
    assert lines[0] == "id,twice" and len(lines) == 6


def test_history_header_once_per_part(spark, tmp_path):
    df = spark.createDataFrame([(0.5, 1.0)], "a double, b double")
    path = str(tmp_path / "h")
    for _ in range(3):
        back = layers.append_csv_history(df, path)
    assert back.count() == 3 and back.where("a IS NULL OR b IS NULL").count() == 0
    for part in Path(path).glob("part-*.csv"):
        assert part.read_text().splitlines().count("a,b") == 1


def test_layer_round_trip_with_partitions(spark, tmp_path):
    df = spark.createDataFrame([(1, "x"), (2, "y"), (None, "z")], "step int, v string")
    layers.write_layer(df, str(tmp_path / "l"), partition_by=["step"])
    back = layers.read_layer(spark, str(tmp_path / "l")).select("step", "v")
    assert sorted(back.collect(), key=str) == sorted(df.collect(), key=str)
