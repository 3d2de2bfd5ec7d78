"""Assembling the per-subject daily table and scoring nights."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from somnus.config import DEFAULT_CONFIG, PipelineConfig
from somnus.functions import data_era, day_of_week, sleep_score
from somnus.operators.activity import daily_active_energy, daily_steps
from somnus.operators.heart_rate import mask_frozen, night_heart_rate
from somnus.operators.sleep import nightly_sleep, nightly_sleep_mixed, sleep_segments, sleep_segments_from_uploads

DAY_KEY = ["subject_id", "date"]

ASSEMBLED_COLUMNS = (
    "subject_id", "date", "sleep_total_min", "hr_night_avg", "steps_total", "active_kcal",
    "sleep_deep_min", "sleep_rem_min", "sleep_awakenings", "data_era", "day_of_week", "month",
)


def with_calendar(df: DataFrame, cfg: PipelineConfig = DEFAULT_CONFIG) -> DataFrame:
    """Add weekday (Monday 0), month and data era; awakenings are 0 before
    the era cutover, when devices did not record stages."""
    era = data_era(F.col("date"), cfg.era_cutover)
    return (
        df.withColumn("data_era", era)
        .withColumn("day_of_week", day_of_week(F.col("date")))
        .withColumn("month", F.month("date").cast("int"))
        .withColumn(
            "sleep_awakenings",
            F.when(F.col("data_era") == 0, F.lit(0).cast("bigint")).otherwise(F.col("sleep_awakenings")),
        )
    )


def assemble_daily(nightly: DataFrame, hr_daily: DataFrame, steps_daily: DataFrame,
                   energy_daily: DataFrame, cfg: PipelineConfig = DEFAULT_CONFIG) -> DataFrame:
    """Left-join the night spine to heart rate, steps and energy by subject and date.

    A night's sleep date meets the other tables' calendar date. All four
    inputs are aggregates keyed by (subject_id, date), so the joins run on
    pre-aggregated daily rows; adaptive execution picks the join method from
    their measured sizes.
    """
    spine = nightly.withColumnRenamed("sleep_date", "date")
    df = (
        spine.join(hr_daily.select(*DAY_KEY, "hr_night_avg"), DAY_KEY, "left")
        .join(steps_daily.select(*DAY_KEY, "steps_total"), DAY_KEY, "left")
        .join(energy_daily.select(*DAY_KEY, "active_kcal"), DAY_KEY, "left")
    )
    return with_calendar(df, cfg).select(*ASSEMBLED_COLUMNS)


def assemble_from_samples(samples: DataFrame, cfg: PipelineConfig = DEFAULT_CONFIG) -> DataFrame:
    """The assembled daily table from samples with end times."""
    nightly = nightly_sleep(sleep_segments(samples, cfg))
    hr = mask_frozen(night_heart_rate(samples, cfg), run=cfg.frozen_run)
    return assemble_daily(nightly, hr, daily_steps(samples, cfg), daily_active_energy(samples), cfg)


def assemble_from_upload_samples(samples: DataFrame, cfg: PipelineConfig = DEFAULT_CONFIG) -> DataFrame:
    """The assembled daily table from CSV-upload samples (file order is
    upload, then line); sleep files without an end column use durations."""
    nightly = nightly_sleep_mixed(sleep_segments_from_uploads(samples, cfg))
    hr = mask_frozen(night_heart_rate(samples, cfg), run=cfg.frozen_run)
    return assemble_daily(nightly, hr, daily_steps(samples, cfg), daily_active_energy(samples), cfg)


def score_nights(df: DataFrame) -> DataFrame:
    """Add the era-specific ``sleep_score``."""
    return df.withColumn(
        "sleep_score",
        sleep_score(
            F.col("sleep_total_min"), F.col("hr_night_avg"), F.col("sleep_deep_min"),
            F.col("sleep_rem_min"), F.col("sleep_awakenings"), F.col("data_era"),
        ),
    )
