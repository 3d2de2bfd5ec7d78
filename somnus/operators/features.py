"""Model features from the daily table, computed per subject in date order."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from somnus.config import DEFAULT_CONFIG, MODEL_FEATURES, PipelineConfig
from somnus.functions import dow_cos, dow_sin, is_weekend
from somnus.operators.profiling import with_good_label


def _by_date():
    return Window.partitionBy("subject_id").orderBy("date")


def trailing_mean(col: str, n: int):
    """Mean of the previous ``n`` rows, today excluded; null unless all ``n``
    rows exist with a value."""
    frame = _by_date().rowsBetween(-n, -1)
    return F.when(F.count(col).over(frame) == n, F.avg(col).over(frame))


def rolling_trend(daily: DataFrame) -> DataFrame:
    df = daily.select(
        "subject_id", "date", "hr_night_avg",
        trailing_mean("hr_night_avg", 3).alias("rolling3_hr"),
        trailing_mean("hr_night_avg", 7).alias("rolling7_hr"),
    )
    return df.withColumn("delta7", F.col("hr_night_avg") - F.col("rolling7_hr"))


def with_features(daily: DataFrame, cfg: PipelineConfig = DEFAULT_CONFIG) -> DataFrame:
    """Label and the fourteen features for every daily row (nulls kept)."""
    df = with_good_label(daily)
    w = _by_date()
    lags = [F.lag("hr_night_avg", i).over(w).alias(f"prev{i}_hr") for i in range(1, cfg.n_lags + 1)]
    dow = F.col("day_of_week")
    return df.select(
        "subject_id", "date", "good_night", "boundary", "sleep_score", *lags,
        trailing_mean("hr_night_avg", 7).alias("rolling7_hr"),
        trailing_mean("hr_night_avg", 3).alias("rolling3_hr"),
        dow_sin(dow).alias("dow_sin"), dow_cos(dow).alias("dow_cos"), is_weekend(dow).alias("is_weekend"),
        F.col("steps_total").alias("steps_today"), F.col("active_kcal").alias("kcal_today"),
    )


def training_features(daily: DataFrame, cfg: PipelineConfig = DEFAULT_CONFIG) -> DataFrame:
    """Complete rows only: each subject loses at least its first seven rows."""
    df = with_features(daily, cfg).dropna(subset=["good_night", *MODEL_FEATURES])
    return df.select("subject_id", "date", "good_night", *MODEL_FEATURES)


def chronological_splits(features: DataFrame, cfg: PipelineConfig = DEFAULT_CONFIG) -> DataFrame:
    """Assign each row to fit, validation, test or excluded by date order.

    train = floor(0.8 n), v = max(min_rows, floor(0.2 train)); the last v
    training rows validate. Subjects with train <= min_rows are excluded.
    """
    w = Window.partitionBy("subject_id")
    i = F.row_number().over(w.orderBy("date")) - 1
    n = F.count(F.lit(1)).over(w)
    df = features.withColumn("_i", i).withColumn("_n", n)
    train = F.floor(F.col("_n") * cfg.train_fraction)
    v = F.greatest(F.lit(cfg.min_validation_rows), F.floor(train * cfg.validation_fraction))
    split = (
        F.when(train <= cfg.min_validation_rows, F.lit("excluded"))
        .when(F.col("_i") >= train, "test")
        .when(F.col("_i") >= train - v, "validation")
        .otherwise("fit")
    )
    return df.withColumn("split", split).drop("_i", "_n")


def request_history(daily: DataFrame, cfg: PipelineConfig = DEFAULT_CONFIG) -> DataFrame:
    """Stand-in scoring requests from a subject's own history: for each row
    with seven earlier rows, hr1..hr7 are the previous rows' night heart rate
    (hr1 the latest) and steps, kcal and dow are that row's. The result has
    the parsed-request layout, so the request rules validate it."""
    w = _by_date()
    hrs = [F.lag("hr_night_avg", i).over(w).alias(f"hr{i}") for i in range(1, cfg.n_lags + 1)]
    df = daily.select(
        "subject_id", "date", *hrs,
        F.col("steps_total").cast("double").alias("steps"), F.col("active_kcal").cast("double").alias("kcal"),
        F.col("day_of_week").cast("int").alias("dow"), F.row_number().over(w).alias("_row"),
    ).where(F.col("_row") > cfg.n_lags).drop("_row")
    missing = sum(F.when(F.col(f"hr{i}").isNull(), 1).otherwise(0) for i in range(1, cfg.n_lags + 1))
    return df.select(
        "*", F.lit(True).alias("parse_ok"), missing.cast("int").alias("hr_missing"),
        F.col("steps").isNull().alias("steps_null"), F.col("kcal").isNull().alias("kcal_null"),
    )
