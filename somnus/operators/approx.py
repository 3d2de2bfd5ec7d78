"""Cheap approximate profiles with mergeable sketches.

``percentile_approx`` and ``approx_count_distinct`` keep bounded-size
sketches that combine map-side, so no subject's values are gathered in one
place however many samples it has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from somnus.config import DEFAULT_CONFIG, PipelineConfig
from somnus.operators.heart_rate import valid_heart_rate

QUANTILES = (0.05, 0.25, 0.5, 0.75, 0.95)
# Rank error of percentile_approx is about 1 / accuracy of the group size.
SKETCH_ACCURACY = 10000
ACTIVE_DAY_STEPS = 10000.0


def heart_rate_quantiles(samples: DataFrame, cfg: PipelineConfig = DEFAULT_CONFIG) -> DataFrame:
    hr = valid_heart_rate(samples, cfg)
    df = hr.groupBy("subject_id").agg(
        F.percentile_approx("value_num", list(QUANTILES), SKETCH_ACCURACY).alias("_vals"),
        F.count(F.lit(1)).alias("n"),
    )
    qs = F.array(*[F.lit(q) for q in QUANTILES])
    return df.select("subject_id", "n", F.arrays_zip(qs.alias("q"), F.col("_vals").alias("value")).alias("z")).select(
        "subject_id", F.explode("z").alias("p"), "n"
    ).select("subject_id", F.col("p.q").alias("q"), F.col("p.value").alias("value"), "n")


def distinct_sources(records: DataFrame) -> DataFrame:
    """Distinct sources and devices per subject. A subject has few of either, so
    exact counts over the distinct pairs cost no more than a sketch."""
    return records.groupBy("subject_id").agg(
        F.count_distinct("source_name").alias("n_sources"), F.count_distinct("device").alias("n_devices"),
    )


def daily_step_median(steps_daily: DataFrame) -> DataFrame:
    return steps_daily.groupBy("subject_id").agg(
        F.count(F.lit(1)).alias("n_days"),
        F.percentile_approx("steps_total", 0.5, SKETCH_ACCURACY).cast("double").alias("median_steps"),
        F.avg((F.col("steps_total") >= ACTIVE_DAY_STEPS).cast("double")).alias("active_share"),
    )
