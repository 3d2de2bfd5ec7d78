"""Legacy per-type CSV uploads stored as text lines.

Each upload is one CSV file whose dialect is unknown: the delimiter is the
first of comma, semicolon and tab that splits the header into at least three
fields, and columns are recognised by header-name rules. Everything runs as
column expressions over the lines table: the header row of each upload is
reduced to a small per-upload mapping, which the data lines join by
upload_id; no file is read on the driver.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from somnus.config import DEFAULT_CONFIG, PipelineConfig
from somnus.functions.values import to_number
from somnus.sources.records import with_local_time

# Delimiters in the order they are tried: name, character.
DELIMITERS = (("comma", ","), ("semicolon", ";"), ("tab", "\t"))
ROLES = ("ts_start", "ts_end", "duration_sec", "value", "source")


def clean_line(line: Column) -> Column:
    """Drop a trailing carriage return and a leading byte-order mark."""
    return F.regexp_replace(F.regexp_replace(line, "\r$", ""), "^\ufeff", "")


def field_pattern(delim: str) -> str:
    """Regex matching one CSV field per match, in a line with a delimiter put in front.

    A quoted field is a row of quoted runs, since a doubled quote ends one and
    starts the next. Possessive quantifiers keep the match iterative however
    long a field is.
    """
    d = re.escape(delim)
    return f'{d}((?:"[^"]*+")++|[^{d}]*+)'


def raw_fields(line: Column, delim: str) -> Column:
    """The CSV fields of a line as written, quotes included."""
    return F.regexp_extract_all(F.concat(F.lit(delim), line), F.lit(field_pattern(delim)), F.lit(1))


def unquote(x: Column) -> Column:
    """A field without its surrounding quotes; a doubled quote inside is one quote."""
    inner = F.regexp_replace(F.regexp_extract(x, r'(?s)^"(.*)"$', 1), '""', '"')
    return F.when(x.rlike(r'(?s)^".*"$'), inner).otherwise(x)


def upload_dialects(uploads: DataFrame, lines: DataFrame) -> DataFrame:
    """One row per upload: delimiter name and character, original header
    names, and the 1-based position of each role (0 when absent)."""
    header = lines.where(F.col("line_no") == 0).select("upload_id", clean_line(F.col("line")).alias("header"))
    delim_name = F.lit(None).cast("string")
    delim_char = F.lit(None).cast("string")
    for name, ch in reversed(DELIMITERS):
        fits = F.size(raw_fields(F.col("header"), ch)) >= 3
        delim_name = F.when(fits, F.lit(name)).otherwise(delim_name)
        delim_char = F.when(fits, F.lit(ch)).otherwise(delim_char)
    df = uploads.select("upload_id", "subject_id", "record_type").join(header, "upload_id", "left")
    pattern = F.lit(None).cast("string")
    for name, ch in reversed(DELIMITERS):
        pattern = F.when(F.col("delimiter") == name, F.lit(field_pattern(ch))).otherwise(pattern)
    df = df.withColumn("delimiter", delim_name).withColumn("_delim", delim_char).withColumn("_pattern", pattern)
    names = F.lit(None).cast("array<string>")
    for _, ch in DELIMITERS:
        names = F.when(F.col("_delim") == ch, F.transform(raw_fields(F.col("header"), ch), unquote)).otherwise(names)
    df = df.withColumn("header_names", names)
    low = F.transform(F.col("header_names"), lambda x: F.lower(F.trim(x)))
    df = df.withColumn("_low", low)
    first_end = F.array_position(
        F.transform(F.col("_low"), lambda x: ~x.contains("start") & x.contains("end")), True
    )
    df = df.withColumn("_end_pos", first_end)

    def role(x: Column, i: Column) -> Column:
        return (
            F.when(x.contains("start"), F.lit("ts_start"))
            .when(i + 1 == F.col("_end_pos"), "ts_end")
            .when(x.contains("duration"), "duration_sec")
            .when(x == "value", "value")
            .when(x.contains("source"), "source")
        )

    df = df.withColumn("_roles", F.transform(F.col("_low"), role))
    for r in ROLES:
        df = df.withColumn(f"{r}_pos", F.coalesce(F.array_position(F.col("_roles"), r), F.lit(0)).cast("int"))
    return df.drop("_low", "_end_pos", "_roles", "header")


def _pick(fields: Column, pos: Column) -> Column:
    return F.when(pos > 0, unquote(F.try_element_at(fields, pos)))


def load_csv_uploads(uploads: DataFrame, lines: DataFrame, cfg: PipelineConfig = DEFAULT_CONFIG,
                     dialects: DataFrame | None = None) -> DataFrame:
    """Data lines of every parseable upload in the sample layout.

    Empty lines, lines with fewer fields than the header and lines without a
    numeric start are dropped. record_seq is the line number; export_id
    carries the upload_id so file order is (upload, line). Adds local date
    and hour of the start and ``has_end`` (the file has an end column).
    """
    d = dialects if dialects is not None else upload_dialects(uploads, lines)
    d = d.where(F.col("delimiter").isNotNull()).select(
        "upload_id", "subject_id", "record_type", "_pattern", F.size("header_names").alias("_n_header"),
        *[f"{r}_pos" for r in ROLES],
    )
    data = lines.where(F.col("line_no") > 0).select("upload_id", "line_no", clean_line(F.col("line")).alias("_line"))
    df = data.join(d, "upload_id")
    # One linear tokenisation per line with a literal pattern per delimiter
    # (compiled once), chosen by the upload's delimiter.
    fields = F.lit(None).cast("array<string>")
    for name, ch in DELIMITERS:
        fields = F.when(F.col("_pattern") == field_pattern(ch),
                        raw_fields(F.col("_line"), ch)).otherwise(fields)
    df = df.withColumn("_fields", fields)
    value = _pick(F.col("_fields"), F.col("value_pos"))
    parsed = F.struct(
        (F.col("_line") != "").alias("_nonempty"),
        (F.size("_fields") >= F.col("_n_header")).alias("_enough"),
        to_number(_pick(F.col("_fields"), F.col("ts_start_pos"))).alias("ts_start"),
        to_number(_pick(F.col("_fields"), F.col("ts_end_pos"))).alias("ts_end"),
        to_number(_pick(F.col("_fields"), F.col("duration_sec_pos"))).alias("duration_sec"),
        value.alias("value_raw"),
        to_number(value).alias("value_num"),
        _pick(F.col("_fields"), F.col("source_pos")).alias("source"),
        (F.col("ts_end_pos") > 0).alias("has_end"),
    )
    # The parsed fields come out of a one-element generator, so later filters
    # on them cannot be pushed below it and re-evaluate the parsing.
    df = df.select(
        "upload_id", "subject_id", "record_type", F.col("line_no").cast("bigint").alias("record_seq"),
        F.inline(F.array(parsed)),
    ).where(F.col("_nonempty") & F.col("_enough") & F.col("ts_start").isNotNull()).drop("_nonempty", "_enough")
    return with_local_time(df, "ts_start", cfg)


def csv_dialects(uploads: DataFrame, lines: DataFrame, cfg: PipelineConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per upload: detected delimiter, original header name of each role,
    and line, loaded-row and rejected counts."""
    d = upload_dialects(uploads, lines)
    loaded = load_csv_uploads(uploads, lines, cfg, d).groupBy("upload_id").agg(F.count(F.lit(1)).alias("n_rows"))
    n_lines = lines.where(F.col("line_no") > 0).groupBy("upload_id").agg(F.count(F.lit(1)).alias("n_lines"))
    out = d.join(n_lines, "upload_id", "left").join(loaded, "upload_id", "left")
    names = {r: F.when(F.col(f"{r}_pos") > 0, F.try_element_at(F.col("header_names"), F.col(f"{r}_pos"))) for r in ROLES}
    n_l = F.coalesce(F.col("n_lines"), F.lit(0)).cast("bigint")
    n_r = F.coalesce(F.col("n_rows"), F.lit(0)).cast("bigint")
    return out.select(
        "upload_id", "delimiter",
        names["ts_start"].alias("ts_start_col"),
        names["ts_end"].alias("ts_end_col"), names["duration_sec"].alias("duration_col"),
        names["value"].alias("value_col"), names["source"].alias("source_col"),
        n_l.alias("n_lines"), n_r.alias("n_rows"), (n_l - n_r).alias("n_rejected"),
    )


def read_delimited(spark, path: str, subject_pattern: str = r"/(\d+)/[^/]+$") -> tuple[DataFrame, DataFrame]:
    """Per-type CSV files on disk as (uploads, upload_lines) tables.

    Lines keep their file order. The record type is the file name without ``.csv`` and a
    `` (n)`` copy suffix; the subject comes from the path. Feed the result to
    ``load_csv_uploads`` or ``csv_dialects``.
    """
    raw = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("_file"), F.col("_metadata.file_block_start").alias("_block"),
        F.col("value").alias("line"), F.monotonically_increasing_id().alias("_pos"),
    )
    upload_id = F.xxhash64("_file")
    # A file is read in blocks, each by one task, whose lines have consecutive positions.
    # So a line's number follows from its block's first position and the lines before the block.
    blocks = raw.groupBy("_file", "_block").agg(F.min("_pos").alias("_first"), F.count("*").alias("_lines"))
    earlier = Window.partitionBy("_file").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_before", F.coalesce(F.sum("_lines").over(earlier), F.lit(0)))
    lines = raw.join(blocks, ["_file", "_block"]).select(
        upload_id.alias("upload_id"), (F.col("_pos") - F.col("_first") + F.col("_before")).cast("int").alias("line_no"), "line", "_file")
    name = F.url_decode(F.regexp_extract("_file", r"([^/]+)$", 1))
    rtype = F.regexp_replace(F.regexp_replace(name, r"\.csv$", ""), r" \(\d+\)$", "")
    subject = F.regexp_extract("_file", subject_pattern, 1)
    uploads = lines.where(F.col("line_no") == 0).select(
        "upload_id", F.when(subject != "", subject.cast("bigint")).alias("subject_id"),
        name.alias("file_name"), rtype.alias("record_type"),
        F.current_timestamp().alias("uploaded_at"),
    )
    return uploads, lines.select(F.xxhash64("upload_id", "line_no").alias("line_id"), "upload_id", "line_no", "line")
