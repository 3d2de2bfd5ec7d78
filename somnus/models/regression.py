"""Boosted regression trees that predict the nightly score from the other
daily columns: a sanity check of the daily table, since the score is a
formula of those columns."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from somnus.config import DEFAULT_CONFIG, REGRESSION_FEATURES, PipelineConfig
from somnus.models.metrics import regression_metrics
from somnus.session import storage_root


def chronological_train_flag(daily: DataFrame, cfg: PipelineConfig = DEFAULT_CONFIG) -> DataFrame:
    """``is_train``: the first floor(0.8 n) rows of each subject by date."""
    w = Window.partitionBy("subject_id")
    i = F.row_number().over(w.orderBy("date")) - 1
    n = F.count(F.lit(1)).over(w)
    return daily.withColumn("is_train", i < F.floor(n * cfg.train_fraction))


def fit_score_regressor(daily: DataFrame, cfg: PipelineConfig = DEFAULT_CONFIG, keep=()):
    """Fit one GBT model on all subjects' training rows; return (model, rows,
    test predictions). Rows without a score or a feature value are left out;
    ``keep`` columns pass through to the predictions."""
    df = chronological_train_flag(daily, cfg).dropna(subset=["sleep_score", *REGRESSION_FEATURES])
    df = df.select("subject_id", "date", "is_train", F.col("sleep_score").cast("double"),
                   *[F.col(c).cast("double").alias(c) for c in REGRESSION_FEATURES], *keep)
    # Boosting runs one small job per tree level: a partition per ~200k rows
    # keeps tasks busy at scale without scheduling idle tasks on small data.
    n = df.count()
    df = df.repartition(max(1, n // 200_000)).persist()
    # Tree boosting checkpoints its running predictions; without a checkpoint
    # folder the lineage grows with every tree.
    storage_root(df.sparkSession)
    assembler = VectorAssembler(inputCols=list(REGRESSION_FEATURES), outputCol="_features")
    gbt = GBTRegressor(featuresCol="_features", labelCol="sleep_score", maxIter=cfg.gbt_trees,
                       maxDepth=cfg.gbt_depth, stepSize=cfg.gbt_step, seed=cfg.gbt_seed,
                       checkpointInterval=10, predictionCol="prediction")
    model = Pipeline(stages=[assembler, gbt]).fit(df.where(F.col("is_train")))
    test = model.transform(df.where(~F.col("is_train"))).drop("_features")
    return model, df, test


def with_imputed_flag(daily: DataFrame) -> DataFrame:
    """``imputed``: night heart rate equals the subject's median at two
    decimals, the value the daily build fills gaps with."""
    med = daily.groupBy("subject_id").agg(F.median("hr_night_avg").alias("_med"))
    d = daily.join(med, "subject_id", "left")
    return d.withColumn(
        "imputed", F.coalesce(F.round("hr_night_avg", 2) == F.round("_med", 2), F.lit(False))
    ).drop("_med")


def regression_run(daily: DataFrame, cfg: PipelineConfig = DEFAULT_CONFIG):
    """Fit once; return (test predictions with the imputed flag, one-row counts)."""
    _, df, test = fit_score_regressor(with_imputed_flag(daily), cfg, keep=("imputed",))
    counts = df.agg(F.count_if(F.col("is_train")).alias("n_train"), F.count_if(~F.col("is_train")).alias("n_test"))
    preds = test.select("subject_id", "date", "sleep_score", "prediction", "imputed")
    return preds, counts


def regression_summary(predictions: DataFrame, counts: DataFrame) -> DataFrame:
    """MAE, RMSE and R^2 on the test rows with the train and test counts."""
    m = regression_metrics(predictions, "sleep_score")
    return m.join(counts, how="inner").select("mae", "rmse", "r2", F.col("n_train").cast("bigint"),
                                             F.col("n_test").cast("bigint"))


def error_by_imputation(predictions: DataFrame) -> DataFrame:
    """Test MAE for imputed-looking days and for the other days."""
    return predictions.groupBy("imputed").agg(
        F.count(F.lit(1)).alias("n"), F.avg(F.abs(F.col("prediction") - F.col("sleep_score"))).alias("mae")
    )
