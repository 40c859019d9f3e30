"""Evaluation of scored transactions: confusion counts, ROC AUC, class metrics.

All metrics come from aggregations over the scored rows.  The exact ROC AUC
needs, for each positive, the number of negatives with a lower score.  Scores
are first collapsed to distinct values, cut into equal-frequency score ranges,
and prefix sums run over ranges and then inside each range, so no single task
sees all distinct scores.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysift.functions.numeric import money_sum, ratio_or_zero
from paysift.operators.joins import with_scalars
from paysift.operators.prefix import running_totals
from paysift.schemas import LABEL, METRIC_COLUMNS



def class_probability(col: str = "probability", index: int = 1) -> Column:
    """The class-1 entry of an array (or vector) column."""
    return F.col(col)[index]


def confusion_matrix(scored: DataFrame, label: str = LABEL, prediction: str = "prediction") -> DataFrame:
    """Rows per (true label, predicted class) pair that occurs, ordered by both."""
    return (
        scored.groupBy(F.col(label).cast("int").alias(label), F.col(prediction).cast("double").alias(prediction))
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy(F.col(label).asc_nulls_first(), F.col(prediction).asc_nulls_first())
    )


def _score_counts(scored: DataFrame, score: Column, label: str, groups: Sequence[str] = ()) -> DataFrame:
    return scored.groupBy(*groups, score.cast("double").alias("_s")).agg(
        F.count_if(F.col(label) == 1).alias("_pos"), F.count_if(F.col(label) == 0).alias("_neg")
    )


def roc_auc(scored: DataFrame, score: Column | None = None, label: str = LABEL, ranges: int | None = None) -> DataFrame:
    """Exact unweighted area under the ROC curve; ties count one half.

    One row with ``auc``; NULL when either class is absent.  ``ranges`` is
    the number of score ranges (default: the session's shuffle partitions).
    """
    return roc_auc_per_group(scored, [], class_probability() if score is None else score, label, ranges).select("auc")


def roc_auc_per_group(
    scored: DataFrame, groups: Sequence[str], score: Column, label: str = LABEL, ranges: int | None = None
) -> DataFrame:
    """The exact area under the ROC curve of each of a few groups, with its number of positives."""
    if ranges is None:
        ranges = int(scored.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counts = _score_counts(scored, score, label, groups)
    # Negatives scoring strictly lower, as running totals over range-partitioned score pieces.
    ranked = running_totals(
        counts, groups, [F.col("_s").asc()], {"_neg": "_neg_below"}, inclusive=False, parts=ranges, few_groups=True
    )
    # Twice the numerator, in integers: a positive earns 2 per lower negative and 1 per tie.
    twice = F.sum(
        F.col("_pos").cast("decimal(38,0)") * (F.col("_neg_below") * 2 + F.col("_neg")).cast("decimal(38,0)")
    )
    out = ranked.groupBy(*groups).agg(F.sum("_pos").alias("positives"), F.sum("_neg").alias("_N"), twice.alias("_twice"))
    den = F.col("positives").cast("double") * F.col("_N").cast("double") * 2.0
    auc = F.when((F.col("positives") > 0) & (F.col("_N") > 0), F.col("_twice").cast("double") / den)
    return out.select(*groups, "positives", auc.alias("auc"))


def roc_auc_binned(scored: DataFrame, score_col: str = "probability", label: str = LABEL, bins: int = 1000) -> DataFrame:
    """Area under the ROC curve as MLlib's evaluator reports it, with at most ``bins`` thresholds.

    One row with ``auc``; NULL when either class is absent.
    """
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    spark = scored.sparkSession
    data = scored.select(
        F.col(score_col)[1].cast("double").alias("_score"), F.col(label).cast("double").alias("_label")
    ).where(F.col("_label").isin(0.0, 1.0))
    classes = data.agg(F.count_if(F.col("_label") == 1).alias("p"), F.count_if(F.col("_label") == 0).alias("n")).first()
    auc = None
    if classes["p"] > 0 and classes["n"] > 0:
        evaluator = BinaryClassificationEvaluator(
            rawPredictionCol="_score", labelCol="_label", metricName="areaUnderROC", numBins=bins
        )
        auc = float(evaluator.evaluate(data))
    return spark.createDataFrame([(auc,)], "auc double")


def _confusion_counts(scored: DataFrame, label: str, prediction: str) -> DataFrame:
    y = F.col(label).cast("double")
    p = F.col(prediction).cast("double")
    return scored.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if((y == 0) & (p == 0)).alias("tn"),
        F.count_if((y == 0) & (p == 1)).alias("fp"),
        F.count_if((y == 1) & (p == 0)).alias("fn"),
        F.count_if((y == 1) & (p == 1)).alias("tp"),
        F.count_if(y == 0).alias("n0"),
        F.count_if(y == 1).alias("n1"),
        F.count_if(p == 0).alias("p0"),
        F.count_if(p == 1).alias("p1"),
        F.count_if(y == p).alias("hits"),
    )


def _per_class(c: DataFrame) -> DataFrame:
    c = c.withColumns(
        {
            "prec0": ratio_or_zero(F.col("tn"), F.col("p0")),
            "rec0": ratio_or_zero(F.col("tn"), F.col("n0")),
            "prec1": ratio_or_zero(F.col("tp"), F.col("p1")),
            "rec1": ratio_or_zero(F.col("tp"), F.col("n1")),
        }
    )
    return c.withColumns(
        {
            "f1_0": ratio_or_zero(2 * F.col("prec0") * F.col("rec0"), F.col("prec0") + F.col("rec0")),
            "f1_1": ratio_or_zero(2 * F.col("prec1") * F.col("rec1"), F.col("prec1") + F.col("rec1")),
        }
    )


def class_metrics(scored: DataFrame, label: str = LABEL, prediction: str = "prediction") -> DataFrame:
    """Precision, recall and F1 for label 0 and label 1 (zero denominators give 0)."""
    c = _per_class(_confusion_counts(scored, label, prediction))
    rows = F.array(
        F.struct(F.lit(0).alias("label"), F.col("prec0").alias("precision"), F.col("rec0").alias("recall"), F.col("f1_0").alias("f1")),
        F.struct(F.lit(1).alias("label"), F.col("prec1").alias("precision"), F.col("rec1").alias("recall"), F.col("f1_1").alias("f1")),
    )
    return c.select(F.inline(rows))


def evaluation_summary(
    scored: DataFrame,
    label: str = LABEL,
    prediction: str = "prediction",
    score: Column | None = None,
) -> DataFrame:
    """One row: accuracy, per-class precision and recall, macro recall, support-weighted F1, exact AUC."""
    c = _per_class(_confusion_counts(scored, label, prediction))
    metrics = c.select(
        ratio_or_zero(F.col("hits"), F.col("n")).alias("Accuracy"),
        F.col("prec0").alias("Prec_Normal"),
        F.col("rec0").alias("Rec_Normal"),
        F.col("prec1").alias("Prec_Fraud"),
        F.col("rec1").alias("Rec_Fraud"),
        ((F.col("rec0") + F.col("rec1")) / 2.0).alias("Macro_Recall"),
        ratio_or_zero(F.col("f1_0") * F.col("n0") + F.col("f1_1") * F.col("n1"), F.col("n0") + F.col("n1")).alias("F1_Score"),
    )
    auc = roc_auc(scored, score, label).select(F.col("auc").alias("AUC"))
    return with_scalars(metrics, auc).select(*METRIC_COLUMNS)


def rule_flag_evaluation(gold: DataFrame) -> DataFrame:
    """The model metrics with the gold rule flag as prediction and score, and the label as truth."""
    return evaluation_summary(gold, label="label", prediction="rule_risk_flag", score=F.col("rule_risk_flag"))


def alert_thresholds(
    scored: DataFrame, score: Column | None = None, label: str = LABEL, amount: str = "amount"
) -> DataFrame:
    """What alerting from each distinct score on would catch, one row per score.

    ``alerts`` counts the rows with at least that score, ``caught_fraud`` the
    frauds among them and ``caught_amount`` their exact total (NaN when one of
    the amounts is), next to precision and recall.
    """
    score = class_probability() if score is None else score
    fraud = F.col(label) == 1
    per_score = scored.groupBy(score.cast("double").alias("threshold")).agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count_if(fraud).alias("_frauds"),
        F.coalesce(money_sum(F.when(fraud, F.col(amount))), F.lit(0).cast("decimal(38,2)")).alias("_money"),
        F.count_if(fraud & F.isnan(amount)).alias("_unknown"),
    )
    sums = {"_rows": "alerts", "_frauds": "caught_fraud", "_money": "_caught", "_unknown": "_nan"}
    running = running_totals(per_score, [], [F.col("threshold").desc()], sums, few_groups=True)
    return with_scalars(running, per_score.agg(F.sum("_frauds").alias("_all"))).select(
        "threshold",
        "alerts",
        "caught_fraud",
        F.when(F.col("_nan") > 0, F.lit(float("nan"))).otherwise(F.col("_caught").cast("double")).alias("caught_amount"),
        ratio_or_zero(F.col("caught_fraud"), F.col("alerts")).alias("precision"),
        ratio_or_zero(F.col("caught_fraud"), F.col("_all")).alias("recall"),
    )
