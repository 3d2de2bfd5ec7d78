"""How a subject's data holds up over time: resting heart rate, and the share
of days with each problem that the daily build cleans up."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from somnus.config import DEFAULT_CONFIG, PipelineConfig

RESTING_HEART_RATE = "HKQuantityTypeIdentifierRestingHeartRate"


def resting_trend(samples: DataFrame, night_hr: DataFrame, cfg: PipelineConfig = DEFAULT_CONFIG, days: int = 7) -> DataFrame:
    """One row per subject and date with a resting record: its mean, the night
    average of that date, their difference, and both means over the previous
    ``days`` rows, null unless all of them exist and hold a value."""
    resting = (samples.where((F.col("record_type") == RESTING_HEART_RATE) & (F.col("value_num") <= cfg.max_bpm))
               .groupBy("subject_id", F.col("local_date").alias("date")).agg(F.avg("value_num").alias("resting_hr")))
    df = resting.join(night_hr.select("subject_id", "date", "hr_night_avg"), ["subject_id", "date"], "left")
    before = Window.partitionBy("subject_id").orderBy("date").rowsBetween(-days, -1)
    mean = lambda c: F.when(F.count(c).over(before) == days, F.avg(c).over(before))
    return df.select(
        "subject_id", "date", "resting_hr", "hr_night_avg", (F.col("hr_night_avg") - F.col("resting_hr")).alias("night_minus_resting"),
        mean("resting_hr").alias("resting7_hr"), mean("hr_night_avg").alias("night7_hr"))


def monthly_data_quality(assembled: DataFrame, frozen: DataFrame, cfg: PipelineConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per subject and month the share of assembled days with a stuck sensor,
    no night heart rate, implausible sleep, no active energy, and none of these."""
    df = assembled.join(frozen.select("subject_id", "date", F.lit(True).alias("frozen")), ["subject_id", "date"], "left")
    is_frozen = F.coalesce("frozen", F.lit(False))
    problems = {
        "frozen_share": is_frozen,
        "missing_hr_share": F.col("hr_night_avg").isNull() & ~is_frozen,
        "implausible_sleep_share": F.coalesce(~F.col("sleep_total_min").between(cfg.min_sleep_min, cfg.max_sleep_min), F.lit(False)),
        "no_energy_share": F.coalesce(F.col("active_kcal") <= 0, F.lit(True)),
    }
    clean = ~F.greatest(*problems.values())
    share = lambda condition: F.avg(condition.cast("double"))
    return df.groupBy("subject_id", F.trunc("date", "month").alias("month_start")).agg(
        F.count("*").alias("n_days"), *[share(c).alias(name) for name, c in problems.items()], share(clean).alias("clean_share"))
