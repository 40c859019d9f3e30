"""Named queries over a data folder of Parquet tables.

Each function takes a session and the folder holding ``txn_raw``,
``txn_typed``, ``scored_txns`` and ``account_rollups`` and returns a
DataFrame.  Jobs that write layers, reports or models write below
``paysift.session.output_root``, one folder per query, replacing what an
earlier run of the same query wrote.
"""

from __future__ import annotations

import hashlib
import time

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paysift.operators import clean, evaluation, features, model, profile, rings, risk, tracing
from paysift.operators.history import account_history
from paysift.plans import jobs
from paysift.schemas import LABEL
from paysift.session import fresh_dir, lineage_cut, output_root, read_table
from paysift.sources import layers


def _root(spark: SparkSession, name: str, data_dir: str) -> str:
    """A query's output folder, one per input data folder.

    Reruns on the same input replace their own outputs; runs on different
    inputs never overwrite each other's files.
    """
    tag = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{output_root(spark)}/{name}/{tag}"


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "txn_raw")


def _typed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "txn_typed")


def _silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """txn_typed standing for silver: the eleven business columns."""
    return profile.silver_columns(_typed(spark, data_dir))


def _risky(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.risky_only(_typed(spark, data_dir))


def _features(spark: SparkSession, data_dir: str, name: str = "features") -> DataFrame:
    """The feature table, written once and read back, since model steps scan it several times."""
    return jobs.build_transaction_features(_typed(spark, data_dir), fresh_dir(spark, name))


def _training(spark: SparkSession, data_dir: str) -> DataFrame:
    return model.training_set(_features(spark, data_dir))


def _rollups(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "account_rollups")


def _gold(spark: SparkSession, data_dir: str) -> DataFrame:
    return risk.gold_user_risk(risk.stage_user_features(_rollups(spark, data_dir)))


# --- cleaning ---------------------------------------------------------------

def conform_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw text typed and trimmed into the eleven silver columns, every row kept."""
    return clean.conform_transactions(_raw(spark, data_dir))


def dedupe_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed transactions collapsed per identical business row, smallest id kept."""
    return clean.dedupe_transactions(_typed(spark, data_dir), id_col="txn_id")


def cast_failure_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per numeric raw column: empty lines, unparsable text and NaN values."""
    return clean.cast_failure_counts(_raw(spark, data_dir))


def landing_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landing file: arrival, new and repeated transactions, parse failures and the largest delay."""
    return clean.landing_file_audit(_raw(spark, data_dir))


def ingest_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed lines written to bronze with one ingest time for the run."""
    return jobs.ingest_bronze(_raw(spark, data_dir), f"{_root(spark, 'ingest_bronze', data_dir)}/bronze")


def bronze_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze (the landed lines) typed, trimmed and de-duplicated into silver, written."""
    return jobs.bronze_to_silver(_raw(spark, data_dir), f"{_root(spark, 'bronze_to_silver', data_dir)}/silver")


def quarantine_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed lines with unusable values and the columns at fault; silver is written from all other lines."""
    root = _root(spark, "quarantine_bad_lines", data_dir)
    return jobs.quarantine_bad_lines(_raw(spark, data_dir), f"{root}/quarantine", f"{root}/silver")


def raw_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole clean path in one job: raw lines to bronze to silver, both written."""
    root = _root(spark, "raw_to_silver", data_dir)
    bronze = jobs.ingest_bronze(_raw(spark, data_dir), f"{root}/bronze")
    return jobs.bronze_to_silver(bronze, f"{root}/silver")


def raw_to_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines to silver to the feature table; in-step ties broken by the silver columns."""
    root = _root(spark, "raw_to_features", data_dir)
    bronze = jobs.ingest_bronze(_raw(spark, data_dir), f"{root}/bronze")
    silver = jobs.bronze_to_silver(bronze, f"{root}/silver")
    return jobs.build_transaction_features(silver, f"{root}/features", features.SILVER_TIEBREAK)


# --- profiling --------------------------------------------------------------

def general_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline statistics of silver."""
    return profile.general_stats(_silver(spark, data_dir))


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver's shape, column types and fraud share, with run date and duration, written as JSON."""
    summary = jobs.stamped_summary(_silver(spark, data_dir), time.time())
    path = f"{_root(spark, 'dataset_summary', data_dir)}/eda_summary"
    layers.write_summary(summary, path)
    return spark.read.schema(summary.schema).json(path)


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL count of every silver column, as one wide row."""
    return profile.null_counts(_silver(spark, data_dir))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per silver column: type, exact distinct values and NULLs."""
    return profile.column_profile(_silver(spark, data_dir), exact=True)


def column_profile_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per silver column: type, estimated distinct values and exact NULLs."""
    return profile.column_profile(_silver(spark, data_dir), exact=False)


def type_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per transaction type: rows, frauds and mean amount, most fraud first."""
    return profile.type_stats(_silver(spark, data_dir))


def value_behavior(spark: SparkSession, data_dir: str) -> DataFrame:
    """Amount distribution per fraud label with approximate quartiles."""
    return profile.value_behavior(_silver(spark, data_dir), exact=False)


def value_behavior_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Amount distribution per fraud label with exact quartiles."""
    return profile.value_behavior(_silver(spark, data_dir), exact=True)


def fraud_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud count and amounts per hour of day, busiest first."""
    return profile.fraud_by_hour(_silver(spark, data_dir))


def fraud_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud count and total per simulated day of week."""
    return profile.fraud_by_day(_silver(spark, data_dir))


def fraud_by_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud count and amounts per step, busiest first."""
    return profile.fraud_by_step(_silver(spark, data_dir))


def fraud_by_type_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud count and total per (type, hour of day): does the hourly pattern differ by type?"""
    return profile.fraud_by_type_hour(_silver(spark, data_dir))


def iqr_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """IQR fences and outlier counts per numeric column, approximate quartiles."""
    return profile.iqr_outliers(_silver(spark, data_dir), exact=False)


def iqr_outliers_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """IQR fences and outlier counts per numeric column, exact quartiles."""
    return profile.iqr_outliers(_silver(spark, data_dir), exact=True)


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of every ordered pair of numeric silver columns."""
    return profile.correlation_matrix(_silver(spark, data_dir))


def target_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric silver columns ranked by correlation with the fraud label."""
    return profile.target_correlation(profile.correlation_matrix(_silver(spark, data_dir)))


def balance_error_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per risky type and label: rows breaking the sender or receiver balance."""
    return profile.balance_error_summary(_typed(spark, data_dir))


def profile_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """The profiling suite: eight CSV reports and a JSON summary; each output's rows."""
    return jobs.profile_silver(_silver(spark, data_dir), f"{_root(spark, 'profile_silver', data_dir)}/silver-eda-reports")


# --- features ---------------------------------------------------------------

def row_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per risky transaction: balance errors, flags, one-hots, hour and day."""
    rf = features.row_features(_risky(spark, data_dir))
    return rf.select(
        "txn_id", "errorBalanceOrig", "errorBalanceDest", "is_errorBalanceOrig", "is_errorBalanceDest",
        "is_transfer", "is_cash_out", "hour_of_day", "day_of_week",
        "is_all_orig_balance", "is_dest_zero_init", "is_org_zero_init",
    )


def orig_recency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per risky transaction: the sender's previous risky step and the hours since it."""
    out = account_history(_risky(spark, data_dir), "nameOrig", "orig", recency=True)
    return out.select("txn_id", "orig_prev_step", "orig_delta_step")


def dest_recency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per risky transaction: the receiver's previous risky step and the hours since it."""
    out = account_history(_risky(spark, data_dir), "nameDest", "dest", recency=True)
    return out.select("txn_id", "dest_prev_step", "dest_delta_step")


def dest_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per risky transaction: the receiver's earlier count, amount and frauds."""
    out = account_history(
        _risky(spark, data_dir), "nameDest", "dest", recency=False, history=True, fraud_history=True
    )
    return out.select("txn_id", "dest_count_past", "dest_sum_amount_past", "dest_hist_fraud")


def dest_burst_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per risky transaction: the receiver's count and amount in the previous 1 and 24 hours."""
    out = account_history(
        _risky(spark, data_dir), "nameDest", "dest", recency=False, burst_1h=True, burst_24h=True
    )
    return out.select("txn_id", "dest_tx_count_1h", "dest_amount_sum_1h", "dest_tx_count_24h", "dest_amount_sum_24h")


def orig_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per risky transaction: the sender's earlier count and amount, overall and in 24 hours."""
    out = account_history(
        _risky(spark, data_dir), "nameOrig", "orig", recency=False, history=True, burst_24h=True
    )
    return out.select("txn_id", "orig_count_past", "orig_sum_amount_past", "orig_tx_count_24h", "orig_amount_sum_24h")


def orig_burst_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per risky transaction: the sender's count and amount in the previous 1 and 24 hours."""
    out = account_history(
        _risky(spark, data_dir), "nameOrig", "orig", recency=False, burst_1h=True, burst_24h=True
    )
    return out.select("txn_id", "orig_tx_count_1h", "orig_amount_sum_1h", "orig_tx_count_24h", "orig_amount_sum_24h")


def build_transaction_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The per-transaction feature table built from silver and written."""
    return jobs.build_transaction_features(_typed(spark, data_dir), f"{_root(spark, 'build_transaction_features', data_dir)}/features")


def fraud_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account with a fraudulent transaction: the ring of accounts it belongs to, and the ring's size and money."""
    return rings.fraud_rings(_typed(spark, data_dir))


def trace_transfer_cash_outs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per transfer: the receiver's next cash-out, its amount and how many hours later it came."""
    return tracing.next_cash_outs(_typed(spark, data_dir))


# --- risk -------------------------------------------------------------------

def user_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sending account: transactions, total and mean amount, frauds."""
    return risk.user_features(_typed(spark, data_dir))


def stage_user_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five staged per-account columns, published as view stg_user_features."""
    return layers.publish(risk.stage_user_features(_rollups(spark, data_dir)), "stg_user_features", "view")


def build_gold_user_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """The gold per-account risk table, published as table gold_user_risk, with its tests run."""
    staged = stage_user_features(spark, data_dir)
    root = _root(spark, "build_gold_user_risk", data_dir)
    gold, violations = jobs.build_gold_user_risk(staged, f"{root}/gold_user_risk")
    layers.write_report(violations, f"{root}/gold_tests")
    return gold


def test_gold_user_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every violation of the gold table's data tests."""
    return risk.test_gold_user_risk(_gold(spark, data_dir))


def user_risk_from_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """The per-account summary from silver, written, then turned into the gold table."""
    root = _root(spark, "user_risk_from_silver", data_dir)
    users = jobs.user_features_job(_typed(spark, data_dir), f"{root}/user_features")
    gold, violations = jobs.build_gold_user_risk(risk.stage_user_features(users), f"{root}/gold_user_risk")
    layers.write_report(violations, f"{root}/gold_tests")
    return gold


def latest_user_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot rows upserted into the current per-account table, latest snapshot winning.

    The newest snapshot arrives last, and is merged into the table that the
    earlier ones gave.
    """
    rollups = _rollups(spark, data_dir)
    newest = F.col("computed_at").eqNullSafe(F.lit(rollups.agg(F.max("computed_at")).first()[0]))
    path = fresh_dir(spark, "latest_user_features")
    name = path.rsplit("/", 1)[-1].replace("-", "_")
    jobs.upsert_user_features(rollups.where(~newest), name, path)
    return jobs.upsert_user_features(rollups.where(newest), name, path)


def account_risk_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account: the periods in which its risk flag and fraud label stayed the same."""
    return risk.risk_history(_rollups(spark, data_dir))


def rule_flag_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well the gold rule flag predicts the per-account fraud label."""
    return evaluation.rule_flag_evaluation(_gold(spark, data_dir))


# --- evaluation -------------------------------------------------------------

def _scored(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "scored_txns")


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored rows per true label and predicted class."""
    return evaluation.confusion_matrix(_scored(spark, data_dir))


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ROC AUC of the class-1 probabilities."""
    return evaluation.roc_auc(_scored(spark, data_dir))


def roc_auc_binned(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC AUC with at most 1000 score bins, as MLlib's evaluator reports it."""
    return evaluation.roc_auc_binned(_scored(spark, data_dir))


def class_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision, recall and F1 for normal and fraud transactions."""
    return evaluation.class_metrics(_scored(spark, data_dir))


def alert_threshold_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per possible alert threshold: alerts, fraud and money caught, precision and recall."""
    return evaluation.alert_thresholds(_scored(spark, data_dir))


def calibrate_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per fraud score: its rows and frauds, and a realistic fraud probability that keeps the order of the scores."""
    return jobs.calibrate_scores(_scored(spark, data_dir), fresh_dir(spark, "score_calibration"))


def evaluation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row model evaluation of the scored transactions."""
    return evaluation.evaluation_summary(_scored(spark, data_dir))


def append_metrics_history(spark: SparkSession, data_dir: str, history: str | None = None) -> DataFrame:
    """This run's evaluation row appended to the metrics history (by default a new one), and all of it returned."""
    history = history or fresh_dir(spark, "append_metrics_history")
    return layers.append_csv_history(evaluation.evaluation_summary(_scored(spark, data_dir)), history)


# --- model ------------------------------------------------------------------

def split_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature rows split at an approximate 80 % step cut."""
    return model.split_by_time(_features(spark, data_dir), exact=False).select("txn_id", "step", "split")


def split_by_time_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature rows split at the exact 80 % step quantile."""
    return model.split_by_time(_features(spark, data_dir), exact=True).select("txn_id", "step", "split")


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows weighted so both classes carry equal total weight."""
    split = model.split_by_time(_features(spark, data_dir), exact=True)
    return model.class_weights(split.where(F.col("split") == "train")).select("txn_id", LABEL, "weight")


def training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted training rows: id, the 13 inputs, label and weight."""
    return _training(spark, data_dir)


def feature_kinds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each model input classed as continuous or categorical."""
    return model.feature_kinds(_training(spark, data_dir))


def chi_square_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chi-square test of each low-cardinality input against the label."""
    return model.chi_square_scores(_training(spark, data_dir))


def chi_square_select(spark: SparkSession, data_dir: str) -> DataFrame:
    """The up to ten categorical inputs most dependent on the label."""
    return model.chi_square_select(model.chi_square_scores(_training(spark, data_dir)))


def quantile_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Equal-frequency decile bins of every model input."""
    return model.quantile_bins(_features(spark, data_dir))


def input_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the later rows spread over bins of the model inputs that were fitted on the training rows."""
    split = model.split_by_time(_features(spark, data_dir), exact=True).select(*model.MODEL_INPUTS, "split")
    return jobs.input_drift(lineage_cut(split), fresh_dir(spark, "input_bins"))


def walk_forward_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fraud model trained anew for each week on everything before it, and its metrics in that week."""
    return jobs.walk_forward_backtest(_features(spark, data_dir))


def fit_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficients of the class-weighted logistic regression on the training rows."""
    train = _training(spark, data_dir).persist()
    try:
        fitted = model.fit_classifier(train)
        return spark.createDataFrame(model.coefficients(fitted).collect(), "feature string, coefficient double")
    finally:
        train.unpersist()


def tune_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean held-out ROC AUC of every grid setting, and the chosen one."""
    train = lineage_cut(_training(spark, data_dir))
    _, grid = model.tune_classifier(train)
    return grid


def _trained(spark: SparkSession, data_dir: str, name: str):
    root = _root(spark, name, data_dir)
    feats = _features(spark, data_dir, name)
    result, fitted = jobs.train_fraud_model(feats, f"{root}/model", f"{root}/metrics")
    return feats, result, f"{root}/model", fitted


def train_fraud_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, tune, save and evaluate the fraud classifier; metrics and chosen settings."""
    _, result, _, _ = _trained(spark, data_dir, "train_fraud_model")
    return result


def score_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out transactions scored by the trained classifier."""
    feats, _, path, _ = _trained(spark, data_dir, "score_transactions")
    return model.score(layers.load_model(path), feats, later_only=True)


def explain_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per held-out transaction taken for fraud: how much each model input pushed its score up or down."""
    feats, _, path, _ = _trained(spark, data_dir, "explain_alerts")
    return model.explain_alerts(layers.load_model(path), feats)


def save_and_reload_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every transaction's margin from the classifier in memory and from the one read back from storage."""
    feats, _, path, fitted = _trained(spark, data_dir, "save_and_reload_model")
    in_memory = model.score(fitted, feats, keep=feats.columns).withColumn("saved_margin", F.col("rawPrediction")[1])
    again = model.score(layers.load_model(path), in_memory.select(*feats.columns, "saved_margin"), keep=("txn_id", "saved_margin"))
    return again.select("txn_id", "saved_margin", F.col("rawPrediction")[1].alias("reloaded_margin"), "prediction")


# --- incremental ------------------------------------------------------------


def incremental_features_append(spark: SparkSession, data_dir: str, hours: int = 168) -> DataFrame:
    """The feature table built one week of steps at a time, then a finished week offered again.

    Each week's rows take their history from the state the earlier weeks
    left; repeating a finished week is a no-op.
    """
    from paysift.streaming.feature_append import FeatureAppender

    typed = _typed(spark, data_dir)
    top = typed.agg(F.max("step")).first()[0] or 0
    appender = FeatureAppender(spark, fresh_dir(spark, "incremental_features_append"))
    lo = None
    for hi in range(hours, top, hours):
        appender.append(typed, lo, hi)
        lo = hi
    appender.append(typed, lo, None)
    appender.append(typed, None, hours)
    return appender.features().select(
        "txn_id", "step", "type", "amount", "nameOrig", "nameDest", LABEL,
        "orig_prev_step", "orig_delta_step", "dest_prev_step", "dest_delta_step",
        "dest_count_past", "dest_sum_amount_past", "dest_hist_fraud",
        "dest_tx_count_1h", "dest_amount_sum_1h", "dest_tx_count_24h", "dest_amount_sum_24h",
    )


# --- orchestration ----------------------------------------------------------

def run_batch_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every batch job in dependency order from landed lines to gold tests."""
    return jobs.run_batch_jobs(spark, _raw(spark, data_dir), _root(spark, "run_batch_jobs", data_dir))


def run_single_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each batch stage started alone on what earlier ones stored; the rows each read and wrote."""
    root = fresh_dir(spark, "run_single_stages")
    rows = [jobs.run_stage(spark, s, root, _raw(spark, data_dir) if s == "ingest" else None) for s in jobs.STAGES]
    return spark.createDataFrame(rows, "stage string, rows_read bigint, rows_written bigint")
