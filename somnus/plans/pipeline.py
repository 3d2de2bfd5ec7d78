"""The daily build over the input tables.

Raw records are deduplicated once into a sample store partitioned by record
type; every later step is one lazy plan over that store, so Catalyst prunes
columns and partitions and sees the whole daily build at once.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession

from somnus.config import DEFAULT_CONFIG, PipelineConfig
from somnus.operators.activity import daily_active_energy, daily_steps
from somnus.operators.cleaning import clean_daily, plausible_days
from somnus.operators.daily import assemble_daily
from somnus.operators.heart_rate import mask_frozen, night_heart_rate
from somnus.operators.sleep import nightly_sleep, sleep_segments
from somnus.session import dataset_dir, fingerprint, path_exists
from somnus.sources.records import SAMPLE_COLUMNS, extract_samples, tasks_for, write_samples
from somnus.sources.tables import read_table, table_path


def records(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "health_records")


def sample_store_path(spark: SparkSession, root: str, cfg: PipelineConfig = DEFAULT_CONFIG) -> str:
    key = fingerprint(spark, table_path(root, "health_records")) + "-" + hashlib.sha1(cfg.timezone.encode()).hexdigest()[:8]
    return dataset_dir(spark, root, "samples", key)


def samples(spark: SparkSession, root: str, cfg: PipelineConfig = DEFAULT_CONFIG) -> DataFrame:
    """Deduplicated samples of all record types, from the sample store.

    The store is written once per version of the input (one scan and one
    deduplication shuffle for every record type), partitioned by record
    type; each series then reads only its own partition. A store that was
    not completely written lacks its success marker and is rewritten.
    """
    path = sample_store_path(spark, root, cfg)
    if not path_exists(spark, os.path.join(path, "_SUCCESS")):
        recs = records(spark, root)
        write_samples(extract_samples(recs, cfg, tasks_for(recs)), path)
    return spark.read.parquet(path).select(*SAMPLE_COLUMNS)


def segments(spark: SparkSession, root: str, cfg: PipelineConfig = DEFAULT_CONFIG) -> DataFrame:
    return sleep_segments(samples(spark, root, cfg), cfg)


def nightly(spark: SparkSession, root: str, cfg: PipelineConfig = DEFAULT_CONFIG) -> DataFrame:
    return nightly_sleep(segments(spark, root, cfg))


def heart_rate_daily(spark: SparkSession, root: str, cfg: PipelineConfig = DEFAULT_CONFIG) -> DataFrame:
    return night_heart_rate(samples(spark, root, cfg), cfg)


def assembled(spark: SparkSession, root: str, cfg: PipelineConfig = DEFAULT_CONFIG) -> DataFrame:
    s = samples(spark, root, cfg)
    hr = mask_frozen(night_heart_rate(s, cfg), run=cfg.frozen_run)
    return assemble_daily(nightly_sleep(sleep_segments(s, cfg)), hr, daily_steps(s, cfg), daily_active_energy(s), cfg)


def plausible(spark: SparkSession, root: str, cfg: PipelineConfig = DEFAULT_CONFIG) -> DataFrame:
    return plausible_days(assembled(spark, root, cfg), cfg)


def daily_with_flags(spark: SparkSession, root: str, cfg: PipelineConfig = DEFAULT_CONFIG) -> DataFrame:
    """Clean daily table plus the ``hr_imputed`` flag."""
    return clean_daily(assembled(spark, root, cfg), cfg)
