"""Cleaning the assembled daily table.

Every step is a window partitioned by subject over daily rows. A subject has
at most a few thousand days, so these partitions stay small however many raw
records a subject has; all windows share one shuffle by subject.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from somnus.config import DAILY_COLUMNS, DEFAULT_CONFIG, PipelineConfig
from somnus.operators.daily import score_nights



def _subject():
    return Window.partitionBy("subject_id")


def _by_date():
    return Window.partitionBy("subject_id").orderBy("date")


def plausible_days(df: DataFrame, cfg: PipelineConfig = DEFAULT_CONFIG) -> DataFrame:
    """Keep nights of plausible length with positive energy (null energy fails)."""
    return df.where(
        F.col("sleep_total_min").between(cfg.min_sleep_min, cfg.max_sleep_min) & (F.col("active_kcal") > 0)
    )


def fill_with_median(df: DataFrame, col: str) -> DataFrame:
    """Fill nulls with the subject's exact median (interpolated for even counts)."""
    return df.withColumn(col, F.coalesce(F.col(col), F.median(col).over(_subject())))


def with_missing_runs(df: DataFrame, col: str = "hr_night_avg") -> DataFrame:
    """Number runs of adjacent rows that agree on whether ``col`` is null.

    Adds ``_miss`` and ``_run``; calendar gaps do not break a run.
    """
    miss = F.col(col).isNull()
    prev = F.lag(miss.cast("int")).over(_by_date())
    change = F.when(prev.isNull() | (prev != miss.cast("int")), 1).otherwise(0)
    return df.withColumn("_miss", miss).withColumn("_chg", change).withColumn(
        "_run", F.sum("_chg").over(_by_date().rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ).drop("_chg")


def missing_blocks(df: DataFrame, col: str = "hr_night_avg") -> DataFrame:
    """Runs of consecutive rows without ``col``, ranked longest first (an
    earlier block wins a tie)."""
    runs = with_missing_runs(df, col).where(F.col("_miss"))
    blocks = runs.groupBy("subject_id", "_run").agg(
        F.min("date").alias("first_date"), F.max("date").alias("last_date"),
        F.count(F.lit(1)).alias("length"),
    )
    rank = F.row_number().over(Window.partitionBy("subject_id").orderBy(F.desc("length"), "first_date"))
    return blocks.select("subject_id", "first_date", "last_date", "length", rank.cast("int").alias("rank"))


def with_pruning(df: DataFrame, min_days: int, col: str = "hr_night_avg") -> DataFrame:
    """Mark the rows the pruning plan removes, without a loop.

    budget = max(0, min(missing rows, rows - min_days)) is spent on blocks by
    rank. With ``before`` the total length of higher-ranked blocks, a block
    takes min(length, budget - before) rows from its middle: it skips
    floor((length - take) / 2) rows, then removes ``take`` rows in date order.
    ``before`` comes from numbering the missing rows by (length desc,
    first date, date) and subtracting the row's position in its block.
    Adds ``_remove``, ``_take``, ``_length``, ``_block_first`` and ``_budget``.
    """
    df = with_missing_runs(df, col)
    block = Window.partitionBy("subject_id", "_run")
    df = (
        df.withColumn("_length", F.count(F.lit(1)).over(block))
        .withColumn("_block_first", F.min("date").over(block))
        .withColumn("_pos", F.row_number().over(block.orderBy("date")) - 1)
        .withColumn("_n_rows", F.count(F.lit(1)).over(_subject()))
        .withColumn("_n_missing", F.count_if(F.col("_miss")).over(_subject()))
    )
    ordinal = F.row_number().over(
        Window.partitionBy("subject_id").orderBy(
            F.desc("_miss"), F.desc("_length"), "_block_first", "date"
        )
    ) - 1
    budget = F.greatest(F.lit(0), F.least(F.col("_n_missing"), F.col("_n_rows") - F.lit(min_days)))
    df = df.withColumn("_before", ordinal - F.col("_pos")).withColumn("_budget", budget)
    take = F.greatest(F.lit(0), F.least(F.col("_length"), F.col("_budget") - F.col("_before")))
    df = df.withColumn("_take", F.when(F.col("_miss"), take).otherwise(0))
    skip = F.floor((F.col("_length") - F.col("_take")) / 2)
    remove = F.col("_miss") & (F.col("_pos") >= skip) & (F.col("_pos") < skip + F.col("_take"))
    return df.withColumn("_remove", remove)


def pruning_plan(plausible: DataFrame, min_days: int) -> DataFrame:
    """One row per block that loses days: its first date, length, rows taken
    and the first and last removed dates."""
    df = with_pruning(plausible, min_days).where(F.col("_miss") & (F.col("_take") > 0))
    return df.groupBy("subject_id", "_run").agg(
        F.first("_block_first").alias("first_date"),
        F.first("_length").alias("length"),
        F.first("_take").alias("take"),
        F.min(F.when(F.col("_remove"), F.col("date"))).alias("removed_first"),
        F.max(F.when(F.col("_remove"), F.col("date"))).alias("removed_last"),
    ).select(
        "subject_id", "first_date", F.col("length").cast("bigint"), F.col("take").cast("bigint"),
        "removed_first", "removed_last",
    )


def pruned_days(assembled: DataFrame, cfg: PipelineConfig = DEFAULT_CONFIG) -> DataFrame:
    """Plausible days with steps filled and the pruning plan applied, before
    the heart-rate fill; ``_removed`` rows are dropped."""
    df = fill_with_median(plausible_days(assembled, cfg), "steps_total")
    df = with_pruning(df, cfg.min_days)
    return df.where(~F.col("_remove")).drop(
        "_miss", "_run", "_length", "_block_first", "_pos", "_n_rows", "_n_missing", "_before",
        "_budget", "_take", "_remove",
    )


def clean_daily(assembled: DataFrame, cfg: PipelineConfig = DEFAULT_CONFIG) -> DataFrame:
    """The clean, scored daily table: subject_id and the twelve daily columns.

    Keep plausible days, fill steps with the subject's median over those
    days, prune missing heart-rate days down to ``min_days``, fill remaining
    heart-rate gaps with the median of the values left, and score each night.
    A subject without any heart-rate value keeps null heart rate and score.
    """
    df = pruned_days(assembled, cfg)
    df = df.withColumn("hr_imputed", F.col("hr_night_avg").isNull())
    df = fill_with_median(df, "hr_night_avg")
    df = score_nights(df)
    return df.select("subject_id", *DAILY_COLUMNS, "hr_imputed")


def daily_columns(df: DataFrame) -> DataFrame:
    """Project to subject_id and the twelve stored daily columns, in order."""
    return df.select("subject_id", *DAILY_COLUMNS)
