"""Reported tables, each a function of (spark, root).

``root`` is a folder holding the input tables as ``<name>.parquet``. Every
function returns a lazy DataFrame over the whole input; jobs that must
persist something (samples, quarantine, daily table, model bundles) write
under the session's shared storage folder and return what they wrote.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from somnus.config import DAILY_COLUMNS, DEFAULT_CONFIG, MODEL_FEATURES, SLEEP_ANALYSIS, PipelineConfig
from somnus.functions import sleep_stage
from somnus.models import personal, regression
from somnus.models.classifier import NoEligibleSubjects
from somnus.models.walk_forward import walk_forward
from somnus.operators import activity, cleaning, daily as daily_ops, features, heart_rate, inventory, profiling
from somnus.operators import approx, sleep
from somnus.operators.quality import monthly_data_quality, resting_trend
from somnus.plans import pipeline as P
from somnus.session import dataset_dir, path_exists
from somnus.sources import records as rec
from somnus.sources import uploads as up
from somnus.sources.tables import read_table


def run_dir(spark: SparkSession, root: str, *parts: str) -> str:
    """Storage folder for outputs derived from the tables under ``root``."""
    return dataset_dir(spark, root, *parts)


# Records and samples -------------------------------------------------------

def record_times(spark, root):
    return rec.record_times(P.records(spark, root))


def invalid_records(spark, root):
    """Invalid records, written to the quarantine table and read back."""
    path = run_dir(spark, root, "quarantine")
    rec.invalid_records(P.records(spark, root)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def extract_samples(spark, root, cfg: PipelineConfig = DEFAULT_CONFIG):
    """The sample store (partitioned by record type) and the quarantine
    table; a rerun over the same input gives the same tables."""
    recs = P.records(spark, root)
    rec.invalid_records(recs).write.mode("overwrite").parquet(run_dir(spark, root, "quarantine"))
    return P.samples(spark, root, cfg)


def sleep_stage_codes(spark, root):
    recs = P.records(spark, root).where(F.col("record_type") == SLEEP_ANALYSIS)
    df = recs.groupBy(F.col("value").alias("value_raw")).agg(F.countDistinct("record_id").alias("n_records"))
    return df.select("value_raw", sleep_stage(F.col("value_raw")).alias("stage"), "n_records")


def sleep_segments(spark, root):
    return P.segments(spark, root)


def record_type_counts(spark, root):
    return inventory.record_type_counts(P.records(spark, root))


def cross_export_duplicates(spark, root):
    return inventory.cross_export_duplicates(P.records(spark, root))


def late_synced_records(spark, root):
    return inventory.late_synced_records(P.records(spark, root))


def source_inventory(spark, root):
    return inventory.source_inventory(P.samples(spark, root))


def export_coverage(spark, root):
    return inventory.export_coverage(P.records(spark, root), read_table(spark, root, "exports"))


# Nightly and daily series --------------------------------------------------

def daily_steps(spark, root):
    return activity.daily_steps(P.samples(spark, root))


def daily_active_energy(spark, root):
    return activity.daily_active_energy(P.samples(spark, root))


def night_heart_rate(spark, root):
    return heart_rate.night_heart_rate(P.samples(spark, root))


def night_heart_rate_by_sleep_date(spark, root):
    return heart_rate.night_heart_rate(P.samples(spark, root), by_sleep_date=True)


def frozen_heart_rate_days(spark, root):
    df = heart_rate.frozen_flags(heart_rate.night_heart_rate(P.samples(spark, root)))
    return df.where(F.col("frozen")).select("subject_id", "date", "hr_night_avg")


def sleep_interval_islands(spark, root):
    return sleep.sleep_islands(P.segments(spark, root))


def nightly_sleep(spark, root):
    return P.nightly(spark, root)


def nightly_sleep_detail(spark, root):
    return sleep.nightly_sleep_detail(P.segments(spark, root))


def bed_and_wake_times(spark, root):
    return sleep.bed_and_wake_times(P.segments(spark, root))


def sleep_regularity(spark, root):
    """Weekly spread of bedtimes, wake times and sleep spans per subject."""
    return sleep.sleep_regularity(sleep.bed_and_wake_times(P.segments(spark, root)))


def assemble_daily(spark, root):
    return P.assembled(spark, root)


def night_scores(spark, root):
    return daily_ops.score_nights(P.assembled(spark, root)).select("subject_id", "date", "data_era", "sleep_score")


def missing_hr_blocks(spark, root):
    return cleaning.missing_blocks(P.plausible(spark, root))


def hr_pruning_plan(spark, root, cfg: PipelineConfig = DEFAULT_CONFIG):
    return cleaning.pruning_plan(P.plausible(spark, root, cfg), cfg.min_days)


def hr_imputation_counts(spark, root, cfg: PipelineConfig = DEFAULT_CONFIG):
    df = cleaning.pruned_days(P.assembled(spark, root, cfg), cfg)
    return df.groupBy("subject_id").agg(
        F.count(F.lit(1)).alias("n_days"),
        F.count_if(F.col("hr_night_avg").isNull()).alias("n_imputed"),
        F.median("hr_night_avg").alias("fill_value"),
    )


def _daily(spark, root, cfg: PipelineConfig = DEFAULT_CONFIG):
    return cleaning.daily_columns(P.daily_with_flags(spark, root, cfg))


def excluded_days(spark, root, cfg: PipelineConfig = DEFAULT_CONFIG):
    assembled = P.assembled(spark, root, cfg)
    kept = _daily(spark, root, cfg).select("subject_id", "date")
    dropped = assembled.join(kept, ["subject_id", "date"], "left_anti")
    reason = (
        F.when(F.col("sleep_total_min") < cfg.min_sleep_min, F.lit("short_sleep"))
        .when(F.col("sleep_total_min") > cfg.max_sleep_min, "long_sleep")
        .when(F.col("active_kcal").isNull() | (F.col("active_kcal") <= 0), "no_energy")
        .otherwise("pruned_missing_hr")
    )
    return dropped.select("subject_id", "date", reason.alias("reason"), "sleep_total_min", "active_kcal")


def daily_build_summary(spark, root, cfg: PipelineConfig = DEFAULT_CONFIG):
    segs = P.segments(spark, root, cfg)
    raw = segs.groupBy("subject_id").agg(F.count(F.lit(1)).alias("raw_sleep_segments"))
    nights = sleep.nightly_sleep(segs).groupBy("subject_id").agg(F.count(F.lit(1)).alias("aggregated_days"))
    flagged = P.daily_with_flags(spark, root, cfg)
    clean = flagged.groupBy("subject_id").agg(
        F.count(F.lit(1)).alias("clean_days"),
        F.count_if(F.col("data_era") == 0).alias("era0_days"),
        F.count_if(F.col("data_era") == 1).alias("era1_days"),
        F.count_if(F.col("hr_imputed")).alias("imputed_days"),
    )
    plaus = cleaning.with_pruning(P.plausible(spark, root, cfg), cfg.min_days).groupBy("subject_id").agg(
        F.count_if(F.col("_miss")).alias("missing_hr_days"), F.first("_budget").alias("removable_days")
    )
    df = raw.join(nights, "subject_id", "left").join(clean, "subject_id", "left").join(plaus, "subject_id", "left")

    def z(c):
        return F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)

    return df.select(
        "subject_id", z("raw_sleep_segments"), z("aggregated_days"), z("clean_days"), z("era0_days"),
        z("era1_days"), z("missing_hr_days"), z("removable_days"), z("imputed_days"),
        F.try_divide(F.coalesce(F.col("imputed_days"), F.lit(0)) * 100.0, F.col("clean_days")).alias("imputed_pct"),
        F.lit(len(MODEL_FEATURES)).cast("int").alias("n_features"),
    )


# Profiles ------------------------------------------------------------------

def subject_medians(spark, root):
    return profiling.subject_medians(_daily(spark, root))


def monthly_sleep_trends(spark, root):
    return profiling.monthly_trends(_daily(spark, root))


def weekday_profile(spark, root):
    return profiling.weekday_profile(_daily(spark, root))


def cohort_sleep_summary(spark, root):
    return profiling.cohort_summary(_daily(spark, root), read_table(spark, root, "subjects"))


def daily_histograms(spark, root):
    return profiling.daily_histograms(_daily(spark, root))


def era_score_histograms(spark, root):
    return profiling.era_score_histograms(_daily(spark, root))


def score_timeline(spark, root):
    return _daily(spark, root).select("subject_id", "date", "sleep_score", "data_era")


def daily_correlations(spark, root):
    return profiling.correlation_matrix(_daily(spark, root))


def constant_run_days(spark, root):
    return profiling.constant_runs(_daily(spark, root))


def imputation_histogram(spark, root, cfg: PipelineConfig = DEFAULT_CONFIG):
    daily = _daily(spark, root, cfg)
    bins = profiling.daily_histograms(daily).where(F.col("measure") == "hr_night_avg").drop("measure")
    counts = hr_imputation_counts(spark, root, cfg)
    runs = profiling.constant_runs(daily)
    medians = profiling.subject_medians(daily)
    return profiling.imputation_histogram(bins, counts, runs, medians)


def rolling_heart_rate_trend(spark, root):
    return features.rolling_trend(_daily(spark, root))


# Features and models -------------------------------------------------------

def good_night_labels(spark, root):
    return profiling.with_good_label(_daily(spark, root)).select(
        "subject_id", "date", "sleep_score", "boundary", "good_night"
    )


def training_features(spark, root):
    return features.training_features(_daily(spark, root))


def chronological_splits(spark, root):
    return features.chronological_splits(features.training_features(_daily(spark, root))).select(
        "subject_id", "date", "split"
    )


def bundle_path(spark, root, cfg: PipelineConfig = DEFAULT_CONFIG) -> str:
    """Where the model of this version of the input and these settings is kept."""
    settings = hashlib.sha1(repr(cfg).encode()).hexdigest()[:12]
    return run_dir(spark, root, "bundle", f"{os.path.basename(P.sample_store_path(spark, root, cfg))}-{settings}")


def walk_forward_evaluation(spark, root):
    """Quality of the classifier when each year is forecast from the years before."""
    return walk_forward(training_features(spark, root))


def _regression_path(spark, root):
    return run_dir(spark, root, "score_regression", os.path.basename(P.sample_store_path(spark, root)))


def score_regression_check(spark, root):
    """Fit the score regressor, store its test predictions and report the error."""
    path = _regression_path(spark, root)
    preds, counts = regression.regression_run(_daily(spark, root))
    preds.write.mode("overwrite").parquet(os.path.join(path, "predictions"))
    counts.write.mode("overwrite").parquet(os.path.join(path, "counts"))
    return regression.regression_summary(
        spark.read.parquet(os.path.join(path, "predictions")), spark.read.parquet(os.path.join(path, "counts"))
    )


def error_by_imputation(spark, root):
    """Split the stored regressor's test error by the imputed flag (fitting
    the regressor first when no stored predictions exist)."""
    path = os.path.join(_regression_path(spark, root), "predictions")
    if not path_exists(spark, os.path.join(path, "_SUCCESS")):
        score_regression_check(spark, root).collect()
    return regression.error_by_imputation(spark.read.parquet(path))


def personal_classifiers(spark, root):
    path = run_dir(spark, root, "personal_bundles")
    models = personal.personal_classifiers(_daily(spark, root))
    personal.save_personal_bundles(models, path)
    return personal.personal_summary(spark.read.schema(models.schema).parquet(path))


def resting_heart_rate_trend(spark, root, cfg: PipelineConfig = DEFAULT_CONFIG):
    samples = P.samples(spark, root, cfg)
    return resting_trend(samples, heart_rate.mask_frozen(heart_rate.night_heart_rate(samples, cfg), run=cfg.frozen_run), cfg)


def subject_data_quality(spark, root, cfg: PipelineConfig = DEFAULT_CONFIG):
    samples = P.samples(spark, root, cfg)
    frozen = heart_rate.frozen_flags(heart_rate.night_heart_rate(samples, cfg), run=cfg.frozen_run).where("frozen")
    return monthly_data_quality(P.assembled(spark, root, cfg), frozen, cfg)


# Requests ------------------------------------------------------------------

def _requests(spark, root):
    return read_table(spark, root, "score_requests")


# CSV uploads ---------------------------------------------------------------

def _uploads(spark, root):
    return read_table(spark, root, "uploads"), read_table(spark, root, "upload_lines")


def load_csv_uploads(spark, root):
    u, lines = _uploads(spark, root)
    path = run_dir(spark, root, "upload_samples")
    up.load_csv_uploads(u, lines).write.mode("overwrite").partitionBy("record_type").parquet(path)
    return spark.read.parquet(path).select(
        "upload_id", "subject_id", "record_type", "record_seq", "ts_start", "ts_end", "duration_sec",
        "value_raw", "value_num", "source",
    )


def csv_dialects(spark, root):
    u, lines = _uploads(spark, root)
    return up.csv_dialects(u, lines)


def nightly_sleep_from_durations(spark, root, cfg: PipelineConfig = DEFAULT_CONFIG):
    u, lines = _uploads(spark, root)
    segs = sleep.sleep_segments_from_uploads(up.load_csv_uploads(u, lines, cfg), cfg)
    return sleep.nightly_sleep_from_durations(segs.where(~F.col("has_end")))


# Approximate profiles ------------------------------------------------------

def approx_heart_rate_quantiles(spark, root):
    return approx.heart_rate_quantiles(P.samples(spark, root))


def approx_distinct_sources(spark, root):
    return approx.distinct_sources(P.records(spark, root))


def approx_daily_step_median(spark, root):
    return approx.daily_step_median(activity.daily_steps(P.samples(spark, root)))


# Streams -------------------------------------------------------------------

def _stream_dir(spark, root, name):
    return run_dir(spark, root, "streams", name)


# Incremental upkeep ----------------------------------------------------------
