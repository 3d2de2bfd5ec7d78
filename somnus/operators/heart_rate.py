"""Night-time heart rate per day and the stuck-sensor mask."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from somnus.config import DEFAULT_CONFIG, HEART_RATE, PipelineConfig
from somnus.functions import exact_decimal, is_night, sleep_date


def valid_heart_rate(samples: DataFrame, cfg: PipelineConfig = DEFAULT_CONFIG) -> DataFrame:
    """Heart-rate samples with a numeric value of at most ``max_bpm`` (no lower bound)."""
    return samples.where(
        (F.col("record_type") == HEART_RATE) & F.col("value_num").isNotNull() & (F.col("value_num") <= cfg.max_bpm)
    )


def night_heart_rate(samples: DataFrame, cfg: PipelineConfig = DEFAULT_CONFIG,
                     by_sleep_date: bool = False) -> DataFrame:
    """Plain mean of night samples per subject and date; null with fewer than
    ``min_night_samples``. Dates with only daytime samples keep a row.

    The mean is taken over fixed-point decimals so equal inputs give equal
    means whatever the order of summation (needed by the stuck-sensor check);
    a date with a value too large for them has the mean of its doubles.
    With ``by_sleep_date`` samples before noon count toward the previous date.
    """
    hr = valid_heart_rate(samples, cfg)
    night = is_night(F.col("local_hour"), cfg.night_start_hour, cfg.night_end_hour)
    if by_sleep_date:
        name = "sleep_date"
        key = sleep_date(F.col("local_date"), F.col("local_hour"), cfg.sleep_date_cutoff_hour).alias(name)
    else:
        name = "date"
        key = F.col("local_date").alias(name)
    df = hr.groupBy("subject_id", key).agg(
        F.count_if(night).alias("n_night"),
        F.avg(F.when(night, exact_decimal(F.col("value_num")))).cast("double").alias("_exact"),
        F.count(F.when(night, exact_decimal(F.col("value_num")))).alias("_n_exact"),
        F.avg(F.when(night, F.col("value_num"))).alias("_plain"),
    )
    avg = F.when(F.col("n_night") >= cfg.min_night_samples, F.when(F.col("_n_exact") == F.col("n_night"), F.col("_exact")).otherwise(F.col("_plain")))
    return df.select("subject_id", name, F.col("n_night").cast("bigint").alias("n_night"),
                     avg.alias("hr_night_avg"))


def frozen_flags(daily_hr: DataFrame, col: str = "hr_night_avg", run: int = 5,
                 order: str = "date") -> DataFrame:
    """Flag rows whose value equals each of the ``run - 1`` rows before it.

    Row order, not calendar order: gaps do not matter, and a null breaks a
    run, so the first ``run - 1`` rows of a run survive.
    """
    w = Window.partitionBy("subject_id").orderBy(order)
    cond = F.col(col).isNotNull()
    for i in range(1, run):
        cond = cond & F.coalesce(F.col(col) == F.lag(col, i).over(w), F.lit(False))
    return daily_hr.withColumn("frozen", cond)


def mask_frozen(daily_hr: DataFrame, col: str = "hr_night_avg", run: int = 5) -> DataFrame:
    """Set stuck-sensor values to null."""
    df = frozen_flags(daily_hr, col, run)
    return df.withColumn(col, F.when(~F.col("frozen"), F.col(col))).drop("frozen")
