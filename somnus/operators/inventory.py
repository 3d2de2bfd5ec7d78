"""Inventories of the raw records: counts, sources, duplicates, sync lag, coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from somnus.functions import epoch_seconds
from somnus.sources.records import (
    MEASUREMENT_KEY, extract_samples, invalid_records, measurement_exports, parsed_records, tasks_for, with_local_time,
)

LATE_AFTER_SEC = 86400.0


def record_type_counts(records: DataFrame) -> DataFrame:
    """Rows, distinct records, samples and invalid records per subject and type,
    with the sample date span."""
    key = ["subject_id", "record_type"]
    rows = records.groupBy(*key).agg(
        F.count(F.lit(1)).alias("n_rows"), F.countDistinct("record_id").alias("n_records")
    )
    samples = extract_samples(records).groupBy(*key).agg(
        F.count(F.lit(1)).alias("n_samples"), F.min("local_date").alias("first_date"),
        F.max("local_date").alias("last_date"),
    )
    bad = invalid_records(records).groupBy(*key).agg(F.count(F.lit(1)).alias("n_invalid"))
    df = rows.join(samples, key, "left").join(bad, key, "left")
    return df.select(
        *key, "n_rows", "n_records",
        F.coalesce(F.col("n_samples"), F.lit(0)).cast("bigint").alias("n_samples"),
        F.coalesce(F.col("n_invalid"), F.lit(0)).cast("bigint").alias("n_invalid"),
        "first_date", "last_date",
    )


def cross_export_duplicates(records: DataFrame) -> DataFrame:
    """Measurements delivered by two or more exports of a subject."""
    df = measurement_exports(records).where(F.col("n_exports") >= 2)
    return df.select(*MEASUREMENT_KEY, "n_exports", "n_records", "first_export_id", "last_export_id")


def late_synced_records(records: DataFrame) -> DataFrame:
    """Per export: records whose creation time and end parse, how many were
    written more than a day after they ended, and the largest lag."""
    df = records.select("record_id", "export_id", "subject_id", "creation_date", "end_date").dropDuplicates(
        ["record_id"]
    )
    lag = epoch_seconds(F.col("creation_date")) - epoch_seconds(F.col("end_date"))
    df = df.withColumn("lag_sec", lag).where(F.col("lag_sec").isNotNull())
    out = df.groupBy("export_id", "subject_id").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.count_if(F.col("lag_sec") > LATE_AFTER_SEC).alias("n_late"),
        F.max("lag_sec").alias("max_lag_sec"),
    )
    return out.withColumn("late_share", F.col("n_late") / F.col("n_records"))


def source_inventory(samples: DataFrame) -> DataFrame:
    """Each subject's sources as written, with activity span, record types
    and whether the name marks a watch."""
    return samples.groupBy("subject_id", "source").agg(
        F.count(F.lit(1)).alias("n_samples"),
        F.countDistinct("local_date").alias("n_days"),
        F.min("local_date").alias("first_date"),
        F.max("local_date").alias("last_date"),
        F.array_sort(F.collect_set("record_type")).alias("record_types"),
    ).withColumn("is_watch", F.coalesce(F.lower(F.col("source")).contains("watch"), F.lit(False)))


def export_coverage(records: DataFrame, exports: DataFrame) -> DataFrame:
    """Per export: local date span and record count of its valid records,
    and how many of its measurements, repeats counted once, the subject's
    previous export (by exported_at) also delivered.

    One exchange by measurement serves all steps, in tasks of a bounded size. A subject's
    exports are numbered, so the previous one delivered a measurement if the
    number before is there too."""
    ex = exports.select("export_id", F.col("subject_id").alias("owner"), "exported_at",
                        F.row_number().over(Window.partitionBy("subject_id").orderBy("exported_at", "export_id")).alias("place"))
    key = ["owner", *[k for k in MEASUREMENT_KEY if k != "subject_id"]]
    rows = parsed_records(records).join(ex.drop("exported_at"), "export_id").select(*key, "export_id", "place", "record_id")
    each = rows.repartition(tasks_for(records), *key).distinct()
    delivered = each.groupBy(*key, "export_id", "place").agg(F.count(F.lit(1)).alias("records"))
    by_measurement = delivered.groupBy(*key).agg(F.collect_list(F.struct("export_id", "place", "records")).alias("exports"))
    dated = with_local_time(by_measurement).select("local_date", F.col("exports.place").alias("places"), F.inline("exports"))
    per = dated.withColumn("repeated", F.array_contains("places", F.col("place") - 1)).groupBy("export_id").agg(
        F.min("local_date").alias("first_date"), F.max("local_date").alias("last_date"),
        F.sum("records").alias("n_records"), F.count_if("repeated").alias("overlap_records"),
    )
    return per.join(ex, "export_id").select(
        "export_id", F.col("owner").alias("subject_id"), "exported_at", "first_date", "last_date", "n_records", "overlap_records")
