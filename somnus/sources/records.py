"""Exported health records -> typed samples.

``health_records`` holds one row per exported ``Record`` element, with its
attributes as text. This module parses start and end times, sets aside
records that cannot become samples, and collapses repeated rows and the
copies that overlapping exports of one subject deliver.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from somnus.config import DEFAULT_CONFIG, PipelineConfig
from somnus.functions import epoch_seconds, local_wall_clock, to_number

# Identity of a measurement: the same reading delivered by two exports.
MEASUREMENT_KEY = ("subject_id", "record_type", "source", "ts_start", "ts_end", "value_raw")

#: A task that sorts so many records takes a few hundred MB.
TASK_ROWS = 250_000

SAMPLE_COLUMNS = (
    "subject_id", "record_type", "export_id", "record_seq", "ts_start", "ts_end",
    "duration_sec", "value_raw", "value_num", "unit", "source", "device",
    "local_date", "local_hour",
)


def with_local_time(df: DataFrame, epoch_col: str = "ts_start",
                    cfg: PipelineConfig = DEFAULT_CONFIG) -> DataFrame:
    """Add ``local_date`` and ``local_hour``: the wall clock of ``epoch_col``
    in the configured zone, daylight saving included."""
    local = local_wall_clock(F.col(epoch_col), cfg.timezone)
    return df.withColumn("local_date", F.to_date(local)).withColumn(
        "local_hour", F.hour(local).cast("int")
    )


def record_times(records: DataFrame, cfg: PipelineConfig = DEFAULT_CONFIG) -> DataFrame:
    """One row per distinct record_id with parsed instants and local wall clock."""
    df = records.select("record_id", "start_date", "end_date").dropDuplicates(["record_id"])
    df = df.select(
        "record_id",
        epoch_seconds(F.col("start_date")).alias("ts_start"),
        epoch_seconds(F.col("end_date")).alias("ts_end"),
    )
    local = local_wall_clock(F.col("ts_start"), cfg.timezone)
    return df.select(
        "record_id", "ts_start", "ts_end",
        local.alias("local_start"),
        F.to_date(local).alias("local_date"),
        F.hour(local).cast("int").alias("local_hour"),
        F.col("ts_start").isNotNull().alias("start_valid"),
    )


def invalid_reason(start_date: Column, end_date: Column) -> Column:
    """First failing rule of a record, or null for a clean record."""
    ts_start = epoch_seconds(start_date)
    ts_end = epoch_seconds(end_date)
    return (
        F.when(ts_start.isNull(), F.lit("bad_start"))
        .when(end_date.isNotNull() & ts_end.isNull(), "bad_end")
        .when(ts_end < ts_start, "end_before_start")
    )


def invalid_records(records: DataFrame) -> DataFrame:
    """Records with an unusable start, an unparseable end, or an end before
    the start; one row per record_id with its raw texts and the first reason.

    Only ``bad_start`` records are left out of the sample table; the other
    two keep a sample (without an end, or with an interval the sleep
    operators ignore).
    """
    df = records.select("record_id", "subject_id", "export_id", "record_type", "start_date", "end_date")
    # copies of a record are equal, so the valid ones needn't be shuffled to find the others' copies
    df = df.withColumn("reason", invalid_reason(F.col("start_date"), F.col("end_date")))
    return df.where(F.col("reason").isNotNull()).dropDuplicates(["record_id"])


def tasks_for(records: DataFrame) -> int:
    """How many tasks to deal stored records to, so that each sorts about ``TASK_ROWS`` however many there are."""
    return max(records.sparkSession.sparkContext.defaultParallelism, math.ceil(records.count() / TASK_ROWS))


def parsed_records(records: DataFrame, tasks: int | None = None) -> DataFrame:
    """Records with a valid start, projected to the sample fields (not deduplicated).
    With ``tasks``, they are dealt to so many by measurement, all copies of one to the same."""
    rows = records.select(
        "subject_id", "record_type", "export_id", "record_seq", "record_id",
        epoch_seconds(F.col("start_date")).alias("ts_start"),
        epoch_seconds(F.col("end_date")).alias("ts_end"),
        F.col("value").alias("value_raw"),
        "unit",
        F.col("source_name").alias("source"),
        "device",
    ).where(F.col("ts_start").isNotNull())
    return rows.repartition(tasks, *MEASUREMENT_KEY) if tasks else rows


def finish_samples(df: DataFrame, cfg: PipelineConfig = DEFAULT_CONFIG) -> DataFrame:
    """Derive duration, numeric value and local time and order the columns."""
    df = df.withColumn("duration_sec", F.col("ts_end") - F.col("ts_start")).withColumn(
        "value_num", to_number(F.col("value_raw"))
    )
    return with_local_time(df, "ts_start", cfg).select(*SAMPLE_COLUMNS)


def extract_samples(records: DataFrame, cfg: PipelineConfig = DEFAULT_CONFIG, tasks: int | None = None) -> DataFrame:
    """One row per measurement, kept at its first file position.

    A single hash aggregation on the measurement key removes both repeated
    rows (same record_id, identical content) and copies delivered by
    overlapping exports; ``min`` of a struct led by (export_id, record_seq)
    picks the earliest file position, and is combined map-side before the
    shuffle. Keys are fine-grained, so a heavy subject spreads over many
    tasks. With ``tasks``, records are dealt to so many first and combined only
    there: sorting whole input splits takes memory and removes few rows.
    """
    first = F.min(F.struct("export_id", "record_seq", "unit", "device")).alias("first")
    df = parsed_records(records, tasks).groupBy(*MEASUREMENT_KEY).agg(first)
    df = df.select(*MEASUREMENT_KEY, "first.*")
    return finish_samples(df, cfg)


def samples_without_dedup(records: DataFrame, cfg: PipelineConfig = DEFAULT_CONFIG) -> DataFrame:
    """Valid samples with repeated record_ids counted once but copies from
    overlapping exports kept (one row per export that delivered them)."""
    df = parsed_records(records).dropDuplicates(["record_id"])
    return finish_samples(df.drop("record_id"), cfg)


def measurement_exports(records: DataFrame) -> DataFrame:
    """Per measurement: exports and distinct records that delivered it.

    One exchange by measurement serves all three steps; counting two columns'
    distinct values in one would copy every row for each of them."""
    rows = parsed_records(records, tasks_for(records))
    each = rows.groupBy(*MEASUREMENT_KEY, "export_id", "record_id").agg(F.min("record_seq").alias("record_seq"))
    per_export = each.groupBy(*MEASUREMENT_KEY, "export_id").agg(F.count("record_id").alias("records"), F.min("record_seq").alias("record_seq"))
    return per_export.groupBy(*MEASUREMENT_KEY).agg(
        F.min(F.struct("export_id", "record_seq")).alias("first"),
        F.count("export_id").alias("n_exports"),
        F.sum("records").alias("n_records"),
        F.min("export_id").alias("first_export_id"),
        F.max("export_id").alias("last_export_id"),
    )


def write_samples(samples: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Store samples with one folder per record type (Parquet or headed CSV)."""
    writer = samples.write.mode("overwrite").partitionBy("record_type")
    if fmt == "csv":
        writer.option("header", True).csv(path)
    else:
        writer.parquet(path)
