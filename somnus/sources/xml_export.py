"""Device export files (XML) -> rows in the health_records layout.

Only the attributes of ``Record`` elements are read, at any depth, with an
explicit all-string schema so nothing is inferred. Many exports are read in
parallel; land them as Parquet once and run every later job on that table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from somnus.functions import epoch_seconds, to_number
from somnus.sources.records import invalid_reason

RECORD_ATTRIBUTES = ("type", "startDate", "endDate", "value", "unit", "sourceName", "sourceVersion",
                     "device", "creationDate")
_SCHEMA = ", ".join(f"_{a} string" for a in RECORD_ATTRIBUTES)


def read_export(spark: SparkSession, path: str, subject_pattern: str = r"/(\d+)/[^/]*/?[^/]*$",
                export_pattern: str | None = None, keep_untyped: bool = False) -> DataFrame:
    """Records of the export files at ``path`` (a file, folder or glob).

    ``record_seq`` is the 1-based position of a record in its file.
    ``subject_id`` and ``export_id`` are taken from the file path (first group of
    the patterns); without a match the subject is null and the export a hash of
    the path. Records without a type are dropped, unless asked otherwise; a missing
    start or end stays null and is set aside later by the sample extraction. Text
    is kept as it is, outer white space and empty attributes included.
    """
    raw = (spark.read.format("xml").option("rowTag", "Record").option("attributePrefix", "_")
           .option("ignoreSurroundingSpaces", False).schema(_SCHEMA).load(path))
    df = raw.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.file_block_start").alias("_block"),
                    F.monotonically_increasing_id().alias("_pos"))
    # a file is read in blocks, each by one task that numbers its rows one after the other; a
    # block's rows are moved up by the blocks before it, so they needn't be shuffled or sorted
    blocks = df.groupBy("_file", "_block").agg(F.count("*").alias("_rows"), F.min("_pos").alias("_first"))
    earlier = Window.partitionBy("_file").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select("_file", "_block", (F.coalesce(F.sum("_rows").over(earlier), F.lit(0)) - F.col("_first") + 1).alias("_shift"))
    df = df.join(F.broadcast(blocks), ["_file", "_block"]).withColumn("record_seq", F.col("_pos") + F.col("_shift"))

    def from_path(pattern: str):
        return F.nullif(F.regexp_extract("_file", pattern, 1), F.lit("")).cast("bigint")

    export_id = F.xxhash64("_file")
    if export_pattern:
        export_id = F.coalesce(from_path(export_pattern), export_id)
    return df.where(F.lit(keep_untyped) | F.col("_type").isNotNull()).select(
        F.xxhash64("_file", "record_seq").alias("record_id"),
        export_id.alias("export_id"),
        "record_seq",
        from_path(subject_pattern).alias("subject_id"),
        F.col("_type").alias("record_type"),
        F.col("_sourceName").alias("source_name"),
        F.col("_sourceVersion").alias("source_version"),
        F.col("_device").alias("device"),
        F.col("_unit").alias("unit"),
        F.col("_creationDate").alias("creation_date"),
        F.col("_startDate").alias("start_date"),
        F.col("_endDate").alias("end_date"),
        F.col("_value").alias("value"),
    )


def convert_exports(records: DataFrame, folder: str) -> DataFrame:
    """Turn records of ``read_export`` into flat samples, one row per record with a
    valid start, and publish them under ``folder``.

    ``samples_csv`` gets headed UTF-8 CSV, gzipped, with a folder per record type, and
    ``quarantine`` the records without a valid start, with the reason. ``records``
    holds what was read, so the XML is parsed once. Earlier output is replaced.
    """
    spark, path = records.sparkSession, f"{folder.rstrip('/')}/records"
    records.write.mode("overwrite").parquet(path)
    stored = spark.read.schema(records.schema).parquet(path)
    start, end = epoch_seconds(F.col("start_date")), epoch_seconds(F.col("end_date"))
    (stored.where(start.isNull()).withColumn("reason", invalid_reason(F.col("start_date"), F.col("end_date")))
     .write.mode("overwrite").parquet(f"{folder.rstrip('/')}/quarantine"))
    samples = stored.where(start.isNotNull()).select(
        "subject_id", "export_id", F.col("record_seq").alias("position"), "record_type", start.alias("ts_start"), end.alias("ts_end"),
        (end - start).alias("duration_sec"), F.col("value").alias("value_raw"), to_number(F.col("value")).alias("value_num"),
        "unit", F.col("source_name").alias("source"), "device")
    published = samples.select("record_type", F.col("ts_start").alias("timestamp_start"), F.col("ts_end").alias("timestamp_end"),
                               "duration_sec", F.col("value_raw").alias("value"), "unit", "source", "device")
    (published.write.mode("overwrite").partitionBy("record_type").option("header", True).option("escape", '"').option("compression", "gzip")
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(f"{folder.rstrip('/')}/samples_csv"))
    return samples
