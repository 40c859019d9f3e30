"""Batch jobs: each reads what the previous one wrote and replaces its own output.

Layers are written to paths the caller gives; every job returns what it wrote
(read back from storage), so a downstream job never depends on the lineage of
an upstream one.
"""

from __future__ import annotations

import time
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timezone

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paysift.operators import calibration, drift, evaluation, features, model, profile, risk, suite
from paysift.operators.clean import bad_columns, conform_transactions, dedupe_transactions
from paysift.operators.joins import with_scalars
from paysift.schemas import BUSINESS_COLUMNS, LABEL, METRIC_COLUMNS, METRICS_SCHEMA
from paysift.session import lineage_cut
from paysift.sources import layers


def ingest_bronze(raw: DataFrame, bronze_path: str, at=None) -> DataFrame:
    """Land raw lines as bronze: every line and text value kept, one ingest time per run."""
    layers.write_layer(layers.stamp_ingest(raw, at), bronze_path)
    return layers.read_layer(raw.sparkSession, bronze_path)


def bronze_to_silver(bronze: DataFrame, silver_path: str) -> DataFrame:
    """Type, trim and de-duplicate bronze into the eleven-column silver layer."""
    silver = dedupe_transactions(conform_transactions(bronze))
    layers.write_layer(silver, silver_path)
    return layers.read_layer(bronze.sparkSession, silver_path)


def quarantine_bad_lines(raw: DataFrame, quarantine_path: str, silver_path: str) -> DataFrame:
    """Set lines with unusable values aside, with the columns at fault, and build silver from the others."""
    spark = raw.sparkSession
    judged = raw.withColumn("bad_columns", bad_columns())
    layers.write_layer(judged.where(F.size("bad_columns") > 0), quarantine_path)
    bronze_to_silver(judged.where(F.size("bad_columns") == 0), silver_path)
    return layers.read_layer(spark, quarantine_path)


def build_transaction_features(silver: DataFrame, features_path: str, order_cols: Sequence[str] | None = None) -> DataFrame:
    """Derive the per-transaction feature table from silver and write it."""
    order = list(order_cols) if order_cols is not None else features.feature_order_columns(silver)
    layers.write_layer(features.transaction_features(silver, order), features_path)
    return layers.read_layer(silver.sparkSession, features_path)


def stamped_summary(data: DataFrame, started: float, counted: DataFrame | None = None) -> DataFrame:
    """The dataset summary, computed first and then stamped with the time and the seconds since ``started``.

    ``counted`` holds the table's ``total_rows`` and ``fraud_rows`` if they are known already.
    """
    if counted is None:
        summary = profile.dataset_summary(data, "", 0.0)
    else:
        summary = profile.dataset_summary_table(counted, data, "", 0.0)
    row = summary.first().asDict()
    now = time.time()
    row["execution_date"] = datetime.fromtimestamp(now, timezone.utc).strftime("%Y-%m-%d %H:%M:%S")
    row["processing_time_sec"] = round(max(now - started, 0.0), 4)
    return data.sparkSession.createDataFrame([row], summary.schema)


def profile_silver(silver: DataFrame, reports_path: str, concurrency: int = 4) -> DataFrame:
    """Write the eight CSV reports and the JSON summary; return each output's name and rows.

    Silver is scanned three times, whatever its size, and no copy of it is kept
    (``operators.suite``).  The reports are then made from the small results, up
    to ``concurrency`` at a time.  Any failing report fails the run.
    """
    spark = silver.sparkSession
    started = time.time()
    data = silver.select(*BUSINESS_COLUMNS)
    measured, reports = suite.profile_reports(data)
    with ThreadPoolExecutor(max_workers=max(1, concurrency)) as pool:
        futures = [(name, pool.submit(layers.write_report, report, f"{reports_path}/{name}")) for name, report in reports]
        written = [(name, future.result()) for name, future in futures]
    summary = stamped_summary(data, started, measured)
    written.append(("eda_summary", layers.write_summary(summary, f"{reports_path}/eda_summary")))
    return spark.createDataFrame(written, "report string, rows bigint")


def fit_fraud_model(train: DataFrame, ids: Sequence[str]):
    """Weight the rows, choose inputs, tune and refit; returns the model and the table of tried settings."""
    weighted = model.class_weights(train)
    return model.tune_classifier(weighted, model.chosen_inputs(weighted), id_cols=ids)


def train_fraud_model(
    feature_table: DataFrame,
    model_path: str,
    metrics_path: str,
    ratio: float = 0.8,
    id_cols: Sequence[str] | None = None,
):
    """Train, tune, save and evaluate the class-weighted fraud classifier.

    Weights, input kinds and chi-square selection are fitted on training rows
    only; the tuned pipeline is saved together with its time cut (replacing the
    previous one), scores the later rows, and its metrics row is appended to the history.  Returns the
    one-row result (metrics plus chosen grid values) and the fitted model.
    """
    spark = feature_table.sparkSession
    ids = list(id_cols) if id_cols is not None else features.feature_order_columns(feature_table)
    needed = dict.fromkeys([*ids, *model.MODEL_INPUTS, LABEL, "step", "type"])
    narrow = features.risky_only(feature_table).select(*needed)
    cut = model.time_cut(narrow, ratio).first()[0]
    rows = narrow.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        best, grid = fit_fraud_model(rows.where(F.col("step") <= F.lit(cut)), ids)
        best = model.with_time_cut(best, cut)
        layers.save_model(best, model_path)
        scored = model.score(best, rows, keep=(LABEL,), later_only=True)
        summary = evaluation.evaluation_summary(scored)
        chosen = grid.where(F.col("chosen")).select("regParam", "elasticNetParam")
        row = with_scalars(summary, chosen).collect()
    finally:
        rows.unpersist()
    schema = T.StructType(list(METRICS_SCHEMA.fields) + [T.StructField("regParam", T.DoubleType()), T.StructField("elasticNetParam", T.DoubleType())])
    result = spark.createDataFrame(row, schema)
    layers.append_csv_history(result.select(*METRIC_COLUMNS), metrics_path)
    return result, best


def walk_forward_backtest(feature_table: DataFrame, hours: int = 168, id_cols: Sequence[str] | None = None) -> DataFrame:
    """Per week after the first: metrics of a model trained on all earlier weeks, over that week's rows.

    The metrics are NULL when the earlier rows lack a label, since no model can
    be trained on them.  Weeks without rows are left out.
    """
    spark = feature_table.sparkSession
    ids = list(id_cols) if id_cols is not None else features.feature_order_columns(feature_table)
    needed = dict.fromkeys([*ids, *model.MODEL_INPUTS, LABEL])
    rows = feature_table.select(*needed, F.floor(F.col("step") / hours).cast("int").alias("week"))
    rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
    out, earlier, frauds = [], 0, 0
    try:
        counts = rows.groupBy("week").agg(F.count("*").alias("n"), F.count_if(F.col(LABEL) == 1).alias("frauds"))
        for week, n, week_frauds in sorted(map(tuple, counts.collect())):
            if earlier:
                metrics = [None] * len(METRIC_COLUMNS)
                if 0 < frauds < earlier:
                    best, _ = fit_fraud_model(rows.where(F.col("week") < week), ids)
                    test = rows.where(F.col("week") == week).withColumn("weight", F.lit(1.0))
                    metrics = list(evaluation.evaluation_summary(model.score(best, test, keep=(LABEL,))).first())
                out.append((week, earlier, n, week_frauds, *metrics))
            earlier, frauds = earlier + n, frauds + week_frauds
    finally:
        rows.unpersist()
    names = ", ".join(f"{name} double" for name in METRIC_COLUMNS)
    return spark.createDataFrame(out, f"week int, train_rows bigint, test_rows bigint, test_fraud_rows bigint, {names}")


def input_drift(split: DataFrame, boundaries_path: str) -> DataFrame:
    """Fit and store bins of the model inputs on training rows, and compare the later rows with them."""
    layers.write_layer(drift.fit_boundaries(split.where(F.col("split") == "train")), boundaries_path)
    return drift.drift_report(split, drift.load_boundaries(split.sparkSession, boundaries_path))


def user_features_job(silver: DataFrame, path: str) -> DataFrame:
    """Write the per-account summary that the gold table stages."""
    layers.write_layer(risk.user_features(silver), path)
    return layers.read_layer(silver.sparkSession, path)


def upsert_user_features(snapshots: DataFrame, name: str, path: str | None = None) -> DataFrame:
    """Merge snapshot rows into the published table ``name``, which starts empty, and return it.

    The latest snapshot of each account wins, in whatever order snapshots
    arrive, and merging one again changes nothing.
    """
    spark = snapshots.sparkSession
    current = spark.table(name) if spark.catalog.tableExists(name) else None
    return layers.publish(risk.upsert_latest(current, snapshots), name, "table", path)


def calibrate_scores(scored: DataFrame, mapping_path: str) -> DataFrame:
    """Fit and store the mapping from fraud scores to fraud probabilities; returns it for every score seen."""
    counts = lineage_cut(calibration.count_scores(scored))
    layers.save_model(calibration.fit_calibration(counts), mapping_path)
    return layers.load_model(mapping_path).transform(counts)


def build_gold_user_risk(staged: DataFrame, gold_path: str, name: str = "gold_user_risk"):
    """Publish the gold risk table and run its data tests; returns (gold, violations)."""
    gold = layers.publish(risk.gold_user_risk(staged), name, "table", gold_path)
    violations = risk.test_gold_user_risk(gold)
    return gold, violations


class BatchRunFailed(RuntimeError):
    """A batch job failed; ``completed`` lists (job, position, rows) of the jobs before it."""

    def __init__(self, job: str, completed: list, cause: BaseException):
        super().__init__(f"batch job {job!r} failed: {cause}")
        self.job = job
        self.completed = completed


def run_batch_jobs(spark: SparkSession, raw: DataFrame, root: str, ingest_at=None) -> DataFrame:
    """Run every batch job in dependency order, stopping at the first failure.

    raw lines -> bronze -> silver -> features -> profile -> model -> user
    features -> gold -> gold tests.  Each job replaces its own outputs under
    ``root``, so a rerun after a stop is safe.  Returns one row per job:
    ``job``, ``position`` and the rows of its main output.
    """
    completed: list[tuple[str, int, int]] = []
    state: dict = {}

    def bronze():
        state["bronze"] = ingest_bronze(raw, f"{root}/bronze/transaction", ingest_at)
        return state["bronze"].count()

    def silver():
        state["silver"] = bronze_to_silver(state["bronze"], f"{root}/silver/transactions")
        return state["silver"].count()

    def feats():
        state["features"] = build_transaction_features(state["silver"], f"{root}/feature/transaction_features")
        return state["features"].count()

    def prof():
        return profile_silver(state["silver"], f"{root}/silver-eda-reports").count()

    def train():
        result, _ = train_fraud_model(state["features"], f"{root}/models/fraud_classifier", f"{root}/models/metrics")
        return result.count()

    def users():
        state["users"] = user_features_job(state["silver"], f"{root}/feature/user_features")
        return state["users"].count()

    def gold():
        state["gold"], state["violations"] = build_gold_user_risk(
            risk.stage_user_features(state["users"]), f"{root}/gold/gold_user_risk"
        )
        return state["gold"].count()

    def tests():
        return state["violations"].count()

    plan = [
        ("ingest_bronze", bronze),
        ("bronze_to_silver", silver),
        ("build_transaction_features", feats),
        ("profile_silver", prof),
        ("train_fraud_model", train),
        ("user_features", users),
        ("build_gold_user_risk", gold),
        ("test_gold_user_risk", tests),
    ]
    for position, (job, step) in enumerate(plan, start=1):
        try:
            rows = step()
        except Exception as exc:
            raise BatchRunFailed(job, completed, exc) from exc
        completed.append((job, position, int(rows)))
    return spark.createDataFrame(completed, "job string, position int, rows bigint")


STAGES = ("ingest", "clean", "features", "profile", "train")


def run_stage(spark: SparkSession, stage: str, root: str, raw: DataFrame | None = None) -> tuple[str, int, int]:
    """Run one batch stage alone, on what earlier stages stored below ``root``.

    Only ``ingest`` takes lines (``raw``).  Returns the stage, the rows it read
    and the rows it wrote: of its layer, or reports, or metrics rows.  A stage
    whose stored input is missing fails before it writes anything.  The folders
    are those of ``run_batch_jobs``.
    """
    bronze, silver = f"{root}/bronze/transaction", f"{root}/silver/transactions"
    feature_table = f"{root}/feature/transaction_features"
    if stage == "ingest":
        if raw is None:
            raise ValueError("the ingest stage needs landed lines")
        return stage, raw.count(), ingest_bronze(raw, bronze).count()
    inputs = {"clean": bronze, "features": silver, "profile": silver, "train": feature_table}
    stored = layers.read_layer(spark, inputs[stage])
    if stage == "clean":
        written = bronze_to_silver(stored, silver)
    elif stage == "features":
        written = build_transaction_features(stored, feature_table)
    elif stage == "profile":
        written = profile_silver(stored, f"{root}/silver-eda-reports")
    else:
        written, _ = train_fraud_model(stored, f"{root}/models/fraud_classifier", f"{root}/models/metrics")
    return stage, stored.count(), written.count()
