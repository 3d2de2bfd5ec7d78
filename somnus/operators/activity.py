"""Daily steps and active energy."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from somnus.config import ACTIVE_ENERGY, DEFAULT_CONFIG, STEP_COUNT, PipelineConfig


def daily_steps(samples: DataFrame, cfg: PipelineConfig = DEFAULT_CONFIG) -> DataFrame:
    """Steps per subject and local date, counting only the preferred source.

    The preferred source is the first source in file order (export_id,
    record_seq) whose name contains the watch pattern, ignoring case; with
    no such source every sample counts. Two aggregations, the first combined
    map-side: per (day, source) a sum and the earliest file position; per day
    the earliest watch entry (which carries its own sum) and the overall sum.
    """
    steps = samples.where((F.col("record_type") == STEP_COUNT) & F.col("value_num").isNotNull())
    per_source = steps.groupBy("subject_id", "local_date", "source").agg(
        F.sum("value_num").alias("src_sum"),
        F.min(F.struct("export_id", "record_seq")).alias("pos"),
    )
    is_watch = F.lower(F.col("source")).contains(cfg.watch_pattern.lower())
    per_day = per_source.groupBy("subject_id", "local_date").agg(
        F.min(F.when(is_watch, F.struct("pos", "source", "src_sum"))).alias("pref"),
        F.sum("src_sum").alias("all_sum"),
    )
    return per_day.select(
        "subject_id",
        F.col("local_date").alias("date"),
        F.coalesce(F.col("pref.src_sum"), F.col("all_sum")).alias("steps_total"),
        F.col("pref.source").alias("source"),
    )


def daily_active_energy(samples: DataFrame) -> DataFrame:
    """Active energy per subject and local date over all sources; negative
    values are kept, whatever the unit text."""
    kcal = samples.where((F.col("record_type") == ACTIVE_ENERGY) & F.col("value_num").isNotNull())
    return kcal.groupBy("subject_id", F.col("local_date").alias("date")).agg(
        F.sum("value_num").alias("active_kcal"),
        F.count(F.lit(1)).alias("n_samples"),
    )
