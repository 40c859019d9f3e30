"""Streaming and incremental jobs on small landing files built here.

The lines below are made up for the tests: a few transactions, a repeat in
the same file, a replay in a later file with different padding, and a line
that lands weeks after its hour.
"""

from __future__ import annotations

import datetime as dt

from helpers import typed_rows
from paysift.operators.clean import conform_transactions, dedupe_transactions
from paysift.operators.features import transaction_features
from paysift.operators.profile import fraud_by_hour
from paysift.operators.risk import user_features
from paysift.schemas import RAW_SCHEMA
from paysift.sources.layers import write_raw_csv
from paysift.streaming.feature_append import FeatureAppender

T0 = dt.datetime(2026, 3, 1)


def line(step, typ, amount, orig, dest, fraud, src, hours_late=0):
    return (str(step), typ, amount, orig, "100.00", "0.0", dest, "0.0", amount, str(fraud), "0", src,
            T0 + dt.timedelta(hours=step + hours_late))


WAVES = [
    [
        line(1, "TRANSFER", "100.00", "C1", "C9", 1, "f1"),
        line(1, "TRANSFER", "100.00", "C1", "C9", 1, "f1"),
        line(2, "CASH_OUT", "50.5", "C2", "C9", 0, "f1"),
        line(2, "PAYMENT", "n/a", "C3", "M1", 0, "f2"),
    ],
    [
        line(1, " TRANSFER ", "1.0000E+02", "C1", "C9", 1, "f3"),
        line(3, "CASH_OUT", "7.25", "C1", "C8", 1, "f3"),
        line(25, "cash_out", "3", None, "C9", 0, "f3"),
    ],
    [
        line(2, "TRANSFER", "12.00", "C4", "C9", 1, "f4", hours_late=500),
        line(26, "TRANSFER", "1", "C4", "C9", 0, "f4"),
    ],
]


def land(spark, root, k, rows):
    write_raw_csv(spark.createDataFrame(rows, RAW_SCHEMA), f"{root}/landing/wave-{k}")


def all_lines(spark):
    return spark.createDataFrame([r for w in WAVES for r in w], RAW_SCHEMA)


def batch_silver(spark):
    return dedupe_transactions(conform_transactions(all_lines(spark)))


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def run_waves(spark, root, starts):
    for k, rows in enumerate(WAVES):
        land(spark, root, k, rows)
        for start in starts:
            start(f"{root}/landing/*").awaitTermination()


def test_feature_append_matches_full_build(spark, tmp_path):
    rows = []
    for i in range(200):
        step = None if i % 37 == 0 else (i * 7) % 90 + 1
        rows.append((10_000 + i, step, "CASH_OUT" if i % 3 else "TRANSFER", float(i % 13) + 0.25,
                     f"C{i % 5}", "HOT" if i % 2 else f"D{i % 7}", 1 if i % 11 == 0 else 0))
    typed = typed_rows(spark, rows)
    full = transaction_features(typed)
    for cuts in ([30, 60], [10, 11, 50]):
        app = FeatureAppender(spark, str(tmp_path / f"app-{len(cuts)}"))
        lo = None
        for hi in cuts:
            app.append(typed, lo, hi)
            lo = hi
        app.append(typed, lo, None)
        app.append(typed, None, cuts[0])
        assert same(app.features().select(*full.columns), full)


def test_finished_steps_are_never_repeated(spark, tmp_path):
    for top in (0, 100, 168, 169):
        typed = typed_rows(spark, [(k, min(k, top), "TRANSFER", 1.0, "C1", "C2", 0) for k in range(0, 200, 9)])
        app = FeatureAppender(spark, str(tmp_path / f"top-{top}"))
        lo = None
        for hi in range(168, top, 168):
            app.append(typed, lo, hi)
            lo = hi
        app.append(typed, lo, None)
        app.append(typed, None, 168)
        app.append(typed, 50, 120)
        full = transaction_features(typed)
        assert same(app.features().select(*full.columns), full)
