"""The good-night classifier: weighted L2 logistic regression in MLlib.

Training follows a chronological protocol per subject: fit on the early
rows, tune the probability threshold on the validation rows, refit on all
training rows, and evaluate on the latest rows. One model is trained on all
subjects passed in.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from somnus.config import DEFAULT_CONFIG, MODEL_FEATURES, PipelineConfig
from somnus.models.metrics import confusion_metrics
from somnus.models.preprocessing import Preprocessing, fit_preprocessing, with_class_weight
from somnus.operators.features import chronological_splits, training_features


class NoEligibleSubjects(ValueError):
    """No subject has enough training rows for the chronological protocol."""


def fit_logistic(rows: DataFrame, prep: Preprocessing, cfg: PipelineConfig = DEFAULT_CONFIG,
                 label: str = "good_night") -> PipelineModel:
    """Minimise 0.5 |w|^2 + sum_i weight_i * logloss_i on standardised features.

    MLlib minimises (1 / sum w) sum_i weight_i logloss_i + regParam / 2 |w|^2
    with an unpenalised intercept, the same optimum when regParam = 1 / sum w.
    Features are standardised by the frozen statistics, so MLlib's own
    standardisation is off.
    """
    weighted = with_class_weight(rows, prep, label).withColumn("_label", F.col(label).cast("double"))
    counts = {r[0]: r[1] for r in weighted.groupBy(label).count().collect()}
    n0, n1 = counts.get(0, 0), counts.get(1, 0)
    # Each optimizer iteration is one aggregation job over the cached rows; a
    # partition per ~200k rows keeps that job small on small data and parallel
    # on large data.
    weighted = weighted.repartition(max(1, (n0 + n1) // 200_000))
    sum_w = (prep.class_weights[0] or 0.0) * n0 + (prep.class_weights[1] or 0.0) * n1
    assembler = VectorAssembler(inputCols=[f"z_{f}" for f in MODEL_FEATURES], outputCol="_features",
                                handleInvalid="keep")
    lr = LogisticRegression(
        featuresCol="_features", labelCol="_label", weightCol="_weight",
        regParam=1.0 / sum_w if sum_w > 0 else 0.0, elasticNetParam=0.0, standardization=False,
        fitIntercept=True, maxIter=cfg.max_iter, tol=1e-12, family="binomial",
        probabilityCol="_probability", rawPredictionCol="_raw", predictionCol="_lr_prediction",
    )
    return Pipeline(stages=[prep.transformer(), assembler, lr]).fit(weighted)


def predict_proba(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Add ``probability``: the model's probability of a good night."""
    out = model.transform(df)
    return out.withColumn("probability", vector_to_array(F.col("_probability"))[1]).drop(
        "_features", "_raw", "_probability", "_lr_prediction", *[f"z_{f}" for f in MODEL_FEATURES]
    )


def coefficients(model: PipelineModel, spark) -> DataFrame:
    lr = model.stages[-1]
    rows = [(f, float(c)) for f, c in zip(MODEL_FEATURES, lr.coefficients.toArray())]
    rows.append(("intercept", float(lr.intercept)))
    return spark.createDataFrame(rows, "feature string, coefficient double")


def threshold_table(scored: DataFrame, cfg: PipelineConfig = DEFAULT_CONFIG, label: str = "good_night") -> DataFrame:
    """Validation accuracy of ``probability >= t`` for every grid value.

    Rows are reduced to (label, number of grid values <= p) counts first, so
    the grid never multiplies the data: a row predicts 1 for threshold j
    exactly when more than j grid values lie at or below its probability.
    ``chosen`` marks the lowest t with the highest accuracy (none when every
    accuracy is 0).
    """
    grid = list(cfg.threshold_grid)
    below = sum(F.when(F.col("probability") >= t, 1).otherwise(0) for t in grid)
    counts = scored.groupBy(below.alias("b"), F.col(label).alias("y")).agg(F.count(F.lit(1)).alias("c"))
    spark = scored.sparkSession
    g = spark.createDataFrame([(j, float(t)) for j, t in enumerate(grid)], "j int, t double")
    # The grid table is fixed-size (one row per threshold), so broadcasting it is safe.
    j = F.broadcast(g).join(counts, how="left")
    correct = F.when(F.col("y") == 1, F.when(F.col("b") > F.col("j"), F.col("c")).otherwise(0)).otherwise(
        F.when(F.col("b") <= F.col("j"), F.col("c")).otherwise(0)
    )
    acc = j.groupBy("j", "t").agg(
        F.coalesce(F.try_divide(F.sum(correct).cast("double"), F.sum("c").cast("double")), F.lit(0.0)).alias("accuracy")
    )
    # One row per grid value: an unpartitioned window over it is bounded by the grid size.
    whole = Window.partitionBy(F.lit(1))
    acc = acc.withColumn("best", F.max("accuracy").over(whole))
    first_best = F.min(F.when((F.col("accuracy") == F.col("best")) & (F.col("best") > 0), F.col("j"))).over(whole)
    return acc.withColumn("chosen", F.coalesce(F.col("j") == first_best, F.lit(False))).select("t", "accuracy", "chosen")


def chosen_threshold(table: DataFrame, cfg: PipelineConfig = DEFAULT_CONFIG) -> float:
    row = table.where(F.col("chosen")).select("t").collect()
    return float(row[0]["t"]) if row else cfg.default_threshold


@dataclass
class TrainResult:
    model: PipelineModel
    threshold: float
    thresholds: DataFrame
    first_model: PipelineModel
    first_prep: Preprocessing
    prep: Preprocessing
    metrics: dict
    test_scored: DataFrame
    n_train: int
    n_test: int
    boundaries: DataFrame | None = None


def split_features(daily: DataFrame, cfg: PipelineConfig = DEFAULT_CONFIG) -> DataFrame:
    """Training features with their split, excluded subjects left out."""
    return chronological_splits(training_features(daily, cfg), cfg).where(F.col("split") != "excluded")


def train_classifier(daily: DataFrame, cfg: PipelineConfig = DEFAULT_CONFIG) -> TrainResult:
    """Fit, tune, refit and evaluate; raises ``NoEligibleSubjects`` when no
    subject has more than ``min_validation_rows`` training rows."""
    from somnus.operators.profiling import with_good_label

    all_rows = split_features(daily, cfg)
    n = all_rows.count()
    if n == 0:
        raise NoEligibleSubjects("no subject has enough training rows for the chronological split")
    # Feature rows are one per subject and day; a partition per ~200k rows keeps
    # the many small statistics and optimizer jobs cheap.
    rows = all_rows.repartition(max(1, n // 200_000)).persist()
    result = fit_splits(rows, cfg)
    trained = rows.select("subject_id").distinct()
    result.boundaries = with_good_label(daily).select("subject_id", "boundary").distinct().join(trained, "subject_id")
    return result


def fit_splits(rows: DataFrame, cfg: PipelineConfig = DEFAULT_CONFIG) -> TrainResult:
    """Fit on the ``fit`` rows, tune the threshold on ``validation``, refit on
    both and evaluate on ``test``. ``rows`` is read many times, so persist it."""
    fit = rows.where(F.col("split") == "fit")
    val = rows.where(F.col("split") == "validation")
    train = rows.where(F.col("split").isin("fit", "validation"))
    test = rows.where(F.col("split") == "test")

    first_prep = fit_preprocessing(fit)
    first = fit_logistic(fit, first_prep, cfg)
    thresholds = threshold_table(predict_proba(first, val), cfg)
    threshold = chosen_threshold(thresholds, cfg)

    prep = fit_preprocessing(train)
    model = fit_logistic(train, prep, cfg)
    test_scored = predict_proba(model, test).withColumn(
        "prediction", (F.col("probability") >= F.lit(threshold)).cast("int")
    )
    metrics = confusion_metrics(test_scored).collect()[0].asDict()
    return TrainResult(
        model=model, threshold=threshold, thresholds=thresholds, first_model=first, first_prep=first_prep,
        prep=prep, metrics=metrics, test_scored=test_scored, n_train=prep.n_rows, n_test=int(metrics["n_test"]),
    )
