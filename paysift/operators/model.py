"""Model preparation, training and scoring with MLlib.

Time split, class weights, input kinds, chi-square scores and selection are
aggregations over the feature table; fitting, tuning and scoring use MLlib
pipelines, which distribute every optimizer step over the cluster.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import QuantileDiscretizer, SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.tuning import ParamGridBuilder
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paysift.functions.quantiles import exact_quantiles
from paysift.functions.stats import chi2_p_value
from paysift.operators import cross_validation
from paysift.operators.joins import with_scalars
from paysift.schemas import LABEL, MODEL_INPUTS

# Regularisation grid searched by cross-validation.
REG_PARAMS = [0.01, 0.1, 1.0]
ELASTIC_NET_PARAMS = [0.0, 0.5, 1.0]

#: Column in which a stored model gives the last step it was trained on.
CUT = "trained_until_step"


def split_by_time(features: DataFrame, ratio: float = 0.8, exact: bool = False, accuracy: int = 10_000) -> DataFrame:
    """Add ``split``: 'train' for step at or below the cut, 'test' after it.

    The cut is the ``ratio`` quantile of ``step`` over all rows: approximate
    (rank error at most n / accuracy) or exact (smallest step with at least
    ratio * n rows at or below it).  Rows of one step always share a side.
    """
    labelled = with_scalars(features, time_cut(features, ratio, exact, accuracy))
    return labelled.withColumn("split", F.when(_until("_cut"), F.lit("train")).otherwise(F.lit("test"))).drop("_cut")


def time_cut(features: DataFrame, ratio: float = 0.8, exact: bool = False, accuracy: int = 10_000) -> DataFrame:
    """One row, ``_cut``: the last step of the training side."""
    if exact:
        return exact_quantiles(features, "step", [ratio]).select(F.col("quantile").alias("_cut"))
    return features.agg(F.percentile_approx(F.col("step"), ratio, accuracy).cast("double").alias("_cut"))


def _until(cut: str) -> Column:
    return F.coalesce(F.col("step") <= F.col(cut), F.lit(False))


def with_time_cut(fitted: PipelineModel, cut: float | None) -> PipelineModel:
    """The model with the last step of its training rows as a stage, so that both are stored and replaced as one."""
    last = "NULL" if cut is None else repr(float(cut))
    return PipelineModel([SQLTransformer(statement=f"SELECT *, CAST({last} AS DOUBLE) AS {CUT} FROM __THIS__"), *fitted.stages])


def class_weights(train: DataFrame, label: str = LABEL, out: str = "weight") -> DataFrame:
    """Weight fraud rows by negatives / positives so both classes weigh the same; others get 1.0.

    A missing negative class counts as 1; without positives every weight is 1.0.
    """
    counts = train.agg(F.count_if(F.col(label) == 0).alias("_neg"), F.count_if(F.col(label) == 1).alias("_pos"))
    ratio = F.when(
        F.col("_pos") > 0,
        F.when(F.col("_neg") > 0, F.col("_neg").cast("double")).otherwise(F.lit(1.0)) / F.col("_pos").cast("double"),
    ).otherwise(F.lit(1.0))
    weighted = with_scalars(train, counts)
    return weighted.withColumn(out, F.when(F.col(label) == 1, ratio).otherwise(F.lit(1.0))).drop("_neg", "_pos")


def model_inputs(df: DataFrame, cols: Sequence[str] = MODEL_INPUTS, keep: Sequence[str] = ()) -> DataFrame:
    """The model input columns (plus any kept columns)."""
    return df.select(*keep, *cols)


def training_set(features: DataFrame, ratio: float = 0.8, label: str = LABEL, id_col: str = "txn_id") -> DataFrame:
    """Training rows (at or before the exact time cut): id, 13 inputs, label and class weight."""
    split = split_by_time(features, ratio, exact=True)
    train = split.where(F.col("split") == "train")
    weighted = class_weights(train, label)
    return weighted.select(id_col, *MODEL_INPUTS, label, "weight")


def feature_kinds(train: DataFrame, cols: Sequence[str] = MODEL_INPUTS, threshold: int = 100, rsd: float = 0.02) -> DataFrame:
    """Per input: estimated distinct count and kind ('continuous' above ``threshold``)."""
    cols = list(cols)
    one = train.agg(*[F.approx_count_distinct(F.col(c), rsd).alias(c) for c in cols])
    rows = F.array(
        *[F.struct(F.lit(c).alias("feature"), F.col(c).cast("bigint").alias("distinct_count")) for c in cols]
    )
    return one.select(F.inline(rows)).withColumn(
        "kind", F.when(F.col("distinct_count") > threshold, F.lit("continuous")).otherwise(F.lit("categorical"))
    )


def chi_square_scores(train: DataFrame, cols: Sequence[str] = MODEL_INPUTS, label: str = LABEL, max_distinct: int = 100,
                      estimated: bool = False) -> DataFrame:
    """Pearson chi-square test of each low-cardinality input against the label.

    Inputs with at most ``max_distinct`` exact distinct values are tested.
    Values compare as numbers.  The contingency table is a partial
    aggregation of (input, value, label) counts; the statistic is
    sum(o^2 / e) - N over the non-empty cells.  Inputs with far more values by
    an estimate are left out before any value is exchanged; ``estimated`` says
    that the caller has done so.
    """
    cols = list(cols)
    few = cols
    if not estimated:
        # The estimate is off by 2 % or so, so no input within the limit reaches twice the limit.
        estimates = train.agg(*[F.approx_count_distinct(F.col(c).cast("double"), 0.02).alias(c) for c in cols]).first()
        few = [c for c in cols if estimates[c] <= 2 * max_distinct]
    narrow = [F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("_x")) for c in few]
    cells = F.array(*narrow) if narrow else F.array().cast("array<struct<feature:string,_x:double>>")
    long = train.select(F.col(label).cast("double").alias("_y"), F.inline(cells))
    cells = long.groupBy("feature", "_x", "_y").agg(F.count(F.lit(1)).alias("_o"))
    # Exact distinct values per input come from the cells themselves.
    n_values = cells.groupBy("feature", "_x").agg(F.lit(1).alias("_one")).groupBy("feature").agg(
        F.count(F.lit(1)).alias("_nx")
    )
    # At most one row per input column, so it is broadcast.
    small = n_values.where(F.col("_nx") <= max_distinct)
    cells = cells.join(F.broadcast(small), "feature")
    by_value = Window.partitionBy("feature", "_x")
    by_label = Window.partitionBy("feature", "_y")
    by_feature = Window.partitionBy("feature")
    cells = cells.withColumns(
        {
            "_r": F.sum("_o").over(by_value),
            "_c": F.sum("_o").over(by_label),
            "_N": F.sum("_o").over(by_feature),
            "_ny": F.size(F.collect_set("_y").over(by_feature)),
        }
    )
    tested = cells.groupBy("feature").agg(
        F.sum(F.col("_o").cast("double") * F.col("_o") * F.col("_N") / (F.col("_r") * F.col("_c"))).alias("_s"),
        F.first("_N").alias("_N"),
        F.first("_nx").alias("_nx"),
        F.first("_ny").alias("_ny"),
    )
    dof = ((F.col("_nx") - 1) * (F.col("_ny") - 1)).cast("int")
    stat = F.when(dof > 0, F.greatest(F.col("_s") - F.col("_N"), F.lit(0.0))).otherwise(F.lit(0.0))
    scored = tested.select("feature", stat.alias("statistic"), dof.alias("degrees_of_freedom"))
    order = F.create_map(*[x for i, c in enumerate(cols) for x in (F.lit(c), F.lit(i))])
    return scored.withColumn("p_value", chi2_p_value(F.col("statistic"), F.col("degrees_of_freedom"))).orderBy(
        order[F.col("feature")]
    )


def chi_square_select(scores: DataFrame, k: int = 10, cols: Sequence[str] = MODEL_INPUTS) -> DataFrame:
    """The ``min(k, n)`` inputs with the smallest p-value (ties: larger statistic, earlier input)."""
    cols = list(cols)
    position = F.create_map(*[x for i, c in enumerate(cols) for x in (F.lit(c), F.lit(i))])[F.col("feature")]
    w = Window.orderBy(F.col("p_value").asc(), F.col("statistic").desc(), position.asc())
    return scores.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k).select(
        "feature", "rank"
    )


def quantile_bins(features: DataFrame, cols: Sequence[str] = MODEL_INPUTS, buckets: int = 10,
                  relative_error: float = 0.01, id_col: str = "txn_id") -> DataFrame:
    """Equal-frequency bucket index ``<col>_bin`` of every input; NaN gets its own bucket."""
    cols = list(cols)
    outs = [f"{c}_bin" for c in cols]
    data = features.select(id_col, *[F.col(c).cast("double").alias(c) for c in cols])
    disc = QuantileDiscretizer(
        numBuckets=buckets, inputCols=cols, outputCols=outs, relativeError=relative_error, handleInvalid="keep"
    )
    return disc.fit(data).transform(data).select(id_col, *outs)


def assembled_classifier(inputs: Sequence[str] = MODEL_INPUTS, label: str = LABEL, weight: str = "weight",
                         reg_param: float = 0.0, elastic_net: float = 0.0) -> Pipeline:
    """Assembler plus class-weighted logistic regression over the given inputs."""
    assembler = VectorAssembler(inputCols=list(inputs), outputCol="features")
    lr = LogisticRegression(
        featuresCol="features", labelCol=label, weightCol=weight, regParam=reg_param,
        elasticNetParam=elastic_net, maxIter=100, tol=1e-6, standardization=True, fitIntercept=True,
    )
    return Pipeline(stages=[assembler, lr])


def fit_classifier(train: DataFrame, reg_param: float = 0.0, elastic_net: float = 0.0,
                   inputs: Sequence[str] = MODEL_INPUTS, label: str = LABEL) -> PipelineModel:
    """Fit the class-weighted logistic regression on weighted training rows."""
    return assembled_classifier(inputs, label, "weight", reg_param, elastic_net).fit(train)


def coefficients(model: PipelineModel, inputs: Sequence[str] = MODEL_INPUTS) -> DataFrame:
    """One row per input plus '(intercept)': coefficient on the original input scale."""
    lr = model.stages[-1]
    values = [(name, float(v)) for name, v in zip(inputs, lr.coefficients.toArray())]
    values.append(("(intercept)", float(lr.intercept)))
    from pyspark.sql import SparkSession

    spark = SparkSession.getActiveSession()
    return spark.createDataFrame(values, "feature string, coefficient double")


def fold_column(df: DataFrame, folds: int = 3, seed: int = 42, id_cols: Sequence[str] = ("txn_id",)) -> DataFrame:
    """Add ``fold`` in [0, folds): a seeded hash of the row id, so folds do not depend on partitioning."""
    return df.withColumn("fold", F.pmod(F.xxhash64(F.lit(seed), *[F.col(c) for c in id_cols]), F.lit(folds)).cast("int"))


def chosen_inputs(train: DataFrame, k: int = 10, cols: Sequence[str] = MODEL_INPUTS) -> list[str]:
    """The ``k`` low-cardinality inputs most dependent on the label, best first, then all continuous ones."""
    kinds = {r["feature"]: r["kind"] for r in feature_kinds(train, cols).collect()}
    coarse = [c for c in cols if kinds[c] == "categorical"]
    # The kinds come from estimated counts, so the exact count may lie a little above the limit.
    scores = chi_square_scores(train, coarse, max_distinct=200, estimated=True) if coarse else None
    best = chi_square_select(scores, k, coarse).orderBy("rank").collect() if coarse else []
    return [r["feature"] for r in best] + [c for c in cols if kinds[c] == "continuous"]


def held_out_aucs(rows: DataFrame, regression: LogisticRegression, grid: Sequence[dict], folds: int,
                  label: str = LABEL) -> list[float]:
    """Per setting, the mean over the folds of the exact ROC AUC of a model trained on the other folds.

    All models are fitted together, so the number of passes over the rows does
    not grow with the grid.  A fold without frauds counts 0, one with nothing else 1.
    """
    penalties = [(point[regression.regParam], point[regression.elasticNetParam]) for point in grid]
    return cross_validation.held_out_aucs(rows, penalties, folds, label, regression.getTol(), regression.getMaxIter())


def tune_classifier(train: DataFrame, inputs: Sequence[str] = MODEL_INPUTS, folds: int = 3, seed: int = 42,
                    id_cols: Sequence[str] = ("txn_id",), label: str = LABEL):
    """Cross-validate the weighted classifier over the regularisation grid.

    The models of all folds and settings are fitted together (``cross_validation``).
    ``train`` is read a few times.  Returns the model refitted on all rows with
    the best setting (it takes the plain input columns) and a DataFrame with one
    row per grid point: ``regParam``, ``elasticNetParam``, ``avg_auc`` (exact) and
    ``chosen``.
    """
    assembler, regression = assembled_classifier(inputs, label).getStages()
    grid = (
        ParamGridBuilder()
        .addGrid(regression.regParam, REG_PARAMS)
        .addGrid(regression.elasticNetParam, ELASTIC_NET_PARAMS)
        .build()
    )
    # Marked as binary, the label has two classes even in folds that lack one of them.
    binary = F.col(label).alias(label, metadata={"ml_attr": {"type": "binary"}})
    rows = assembler.transform(fold_column(train, folds, seed, id_cols)).select("features", binary, "weight", "fold")
    aucs = held_out_aucs(rows, regression, grid, folds, label)
    best = max(range(len(grid)), key=lambda i: (aucs[i], -i))
    chosen = regression.fit(rows, grid[best])
    table = train.sparkSession.createDataFrame(
        [
            (float(point[regression.regParam]), float(point[regression.elasticNetParam]), float(auc), i == best)
            for i, (point, auc) in enumerate(zip(grid, aucs))
        ],
        "regParam double, elasticNetParam double, avg_auc double, chosen boolean",
    )
    return PipelineModel([assembler, chosen]), table


def score(model, df: DataFrame, keep: Sequence[str] = ("txn_id", LABEL), later_only: bool = False) -> DataFrame:
    """Margins, class probabilities and predicted class of each row, as arrays.

    With ``later_only``, rows up to the time cut stored with the model are left
    out, so no row that it was trained on is scored.
    """
    scored = model.transform(df)
    if later_only:
        scored = scored.where(~_until(CUT))
    return scored.select(
        *keep,
        vector_to_array(F.col("rawPrediction")).alias("rawPrediction"),
        vector_to_array(F.col("probability")).alias("probability"),
        F.col("prediction").cast("double").alias("prediction"),
    )


def explain_alerts(model: PipelineModel, features: DataFrame, cols: Sequence[str] = MODEL_INPUTS,
                   id_col: str = "txn_id") -> DataFrame:
    """How much each input pushed the margin of every alert up or down; one row per alert and input.

    Alerts are the rows after the model's time cut that it takes for fraud.  A
    ``contribution`` is the input's coefficient times the distance of its
    ``value`` from the mean over the training rows, and 0 for an input that the
    model does not use.  ``reason_rank`` starts with the largest; equal ones
    keep the order of ``cols``.
    """
    assembler, regression = model.stages[-2:]
    weights = dict(zip(assembler.getInputCols(), regression.coefficients.toArray().tolist()))
    scored = model.transform(features)
    # Bounded: one row with a mean per input.
    means = scored.where(_until(CUT)).agg(*[F.avg(F.col(c).cast("double")).alias(c) for c in weights]).first()
    alerts = scored.where(~_until(CUT) & (F.col("prediction") == 1.0))
    reasons = []
    for place, name in enumerate(cols):
        value = F.col(name).cast("double")
        push = F.lit(weights[name]) * (value - F.lit(means[name])) if weights.get(name) else F.lit(0.0)
        reasons.append(F.struct((-push).alias("least"), F.lit(place).alias("place"), F.lit(name).alias("feature"),
                                value.alias("value"), push.alias("contribution")))
    margin = vector_to_array(F.col("rawPrediction"))[1].alias("margin")
    ranked = alerts.select(id_col, margin, F.posexplode(F.array_sort(F.array(*reasons))).alias("position", "reason"))
    return ranked.select(
        id_col, "reason.feature", "reason.value", "reason.contribution", (F.col("position") + 1).alias("reason_rank"), "margin"
    )
