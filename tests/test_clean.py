"""Typing, trimming and de-duplication of raw lines."""

from __future__ import annotations

import math
import re

from pyspark.sql import functions as F

from paysift.operators.clean import cast_failure_counts, conform_transactions, dedupe_transactions
from paysift.plans.jobs import quarantine_bad_lines
from paysift.schemas import BUSINESS_COLUMNS, DOUBLE_COLUMNS, RAW_SCHEMA


def raw(spark, rows):
    full = [tuple(r) + ("f1", None) for r in rows]
    return spark.createDataFrame(full, RAW_SCHEMA)


LINE = ["1", "TRANSFER", "10", "C1", "10", "0", "C2", "0", "10", "0", "0"]


def test_padding_and_number_format_collapse(spark):
    a = list(LINE)
    b = list(LINE)
    b[1] = " TRANSFER "
    b[2] = "10.0"
    b[3] = "C1 "
    typed = conform_transactions(raw(spark, [a, b]))
    assert typed.count() == 2
    assert dedupe_transactions(typed).count() == 1


def test_strict_parsing(spark):
    cases = [
        ("abc", "1.5", None),
        ("1.815000E+02", "7", 181.5),
        ("NaN", "1", float("nan")),
        ("", "", None),
    ]
    rows = []
    for amount, step, _ in cases:
        r = list(LINE)
        r[2] = amount
        r[0] = step
        rows.append(r)
    typed = conform_transactions(raw(spark, rows)).collect()
    assert typed[0]["amount"] is None and typed[0]["step"] is None
    assert typed[1]["amount"] == 181.5 and typed[1]["step"] == 7
    assert math.isnan(typed[2]["amount"]) and typed[2]["step"] == 1
    assert typed[3]["amount"] is None and typed[3]["step"] is None


def test_trim_keeps_tabs_and_case(spark):
    r = list(LINE)
    r[1] = "\tcash_out "
    out = conform_transactions(raw(spark, [r])).first()
    assert out["type"] == "\tcash_out"


def test_dedupe_nan_and_null_match(spark):
    r1 = list(LINE)
    r1[7] = "NaN"
    r1[3] = None
    r2 = list(r1)
    typed = conform_transactions(raw(spark, [r1, r2]))
    assert dedupe_transactions(typed).count() == 1
    with_ids = typed.withColumn("txn_id", F.monotonically_increasing_id() + 5)
    kept = dedupe_transactions(with_ids, "txn_id").collect()
    assert len(kept) == 1 and kept[0]["txn_id"] == with_ids.agg(F.min("txn_id")).first()[0]


def test_cast_failures_reconcile(spark, data_dirs):
    data = spark.read.parquet(f"{data_dirs['odd']}/txn_raw.parquet")
    counts = {r["column"]: r for r in cast_failure_counts(data).collect()}
    typed = conform_transactions(data)
    nulls = typed.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in BUSINESS_COLUMNS]).first()
    for c, r in counts.items():
        assert r["raw_nulls"] + r["cast_failures"] == nulls[c]
    assert counts["amount"]["cast_failures"] > 0


def test_number_literals_of_programming_languages_are_not_numbers(spark):
    for text, value in (("1d", None), ("2.5F", None), ("0x1p3", None), ("1e", None), (".5", 0.5), ("-3.", -3.0), ("+1E2", 100.0)):
        line = list(LINE)
        line[2] = text
        assert conform_transactions(raw(spark, [line])).first()["amount"] == value, text


def test_bad_lines_are_set_aside_with_the_columns_at_fault(spark, data_dirs, tmp_path):
    raw = spark.read.parquet(f"{data_dirs['odd']}/txn_raw.parquet")
    typed = conform_transactions(raw.withColumn("raw", F.struct(*raw.columns)), keep=("raw",))

    def faults(row):
        for c in BUSINESS_COLUMNS:
            value = row[c]
            if (
                value is None
                or (c in DOUBLE_COLUMNS and math.isnan(value))
                or (c == "type" and value not in ("CASH_OUT", "PAYMENT", "CASH_IN", "TRANSFER", "DEBIT"))
                or (c.startswith("name") and not re.fullmatch(r"[CM][0-9]+", value))
            ):
                yield c

    expected = sorted((str(tuple(r.raw)), list(faults(r))) for r in typed.collect() if list(faults(r)))
    found = quarantine_bad_lines(raw, str(tmp_path / "bad"), str(tmp_path / "silver"))
    assert found.columns == [*raw.columns, "bad_columns"]
    assert sorted((str(tuple(r)[:-1]), r.bad_columns) for r in found.collect()) == expected and expected
    silver = spark.read.parquet(str(tmp_path / "silver"))
    good = [r for r in typed.collect() if not list(faults(r))]
    assert silver.count() == len({tuple(r)[:-1] for r in good})
