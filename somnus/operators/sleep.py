"""Sleep segments, interval islands and nightly sleep minutes.

Overlapping segments (two devices, repeated exports) are merged into
disjoint islands per night and stage group with a running maximum of the
interval ends, a window computation that needs no collected interval list. Hours
are merged first and their islands then joined, so one night flooded with segments
spreads over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from somnus.config import DEFAULT_CONFIG, SLEEP_ANALYSIS, PipelineConfig
from somnus.functions import local_wall_clock, sleep_date, sleep_stage, stage_groups

NIGHT_KEY = ("subject_id", "sleep_date")
# Groups reported as islands; "core" alone is kept internally for core minutes.
REPORTED_GROUPS = ("deep", "rem", "awake", "inbed", "asleep", "legacy")


def sleep_segments(samples: DataFrame, cfg: PipelineConfig = DEFAULT_CONFIG, extra=()) -> DataFrame:
    """Each sleep sample with its stage and the night it belongs to."""
    return samples.where(F.col("record_type") == SLEEP_ANALYSIS).select(
        "subject_id", "export_id", "record_seq", "ts_start", "ts_end",
        sleep_stage(F.col("value_raw")).alias("stage"),
        sleep_date(F.col("local_date"), F.col("local_hour"), cfg.sleep_date_cutoff_hour).alias("sleep_date"),
        "source", *extra,
    )


def sleep_segments_from_uploads(upload_samples: DataFrame, cfg: PipelineConfig = DEFAULT_CONFIG) -> DataFrame:
    """Sleep segments of CSV uploads; the upload stands in for the export and
    ``has_end`` tells files with an end column from duration-only files."""
    df = upload_samples
    if "upload_id" in df.columns:
        df = df.withColumnRenamed("upload_id", "export_id")
    return sleep_segments(df, cfg, extra=("duration_sec", "has_end"))


def nightly_sleep_mixed(segments: DataFrame) -> DataFrame:
    """Nights of files with and without an end column.

    A night that only duration-only files cover has their summed durations. If a file
    with ends covers it too, all its segments are merged by the island rules, and those without
    an end last from their start for their duration, so what both recorded counts once.
    """
    timed_nights = segments.where("has_end").select(*NIGHT_KEY).distinct().withColumn("_timed", F.lit(True))
    known = segments.join(timed_nights, [*NIGHT_KEY], "left")
    end = F.when(F.col("has_end"), F.col("ts_end")).otherwise(F.col("ts_start") + F.col("duration_sec"))
    merged = nightly_sleep(known.where("_timed").withColumn("ts_end", end))
    return merged.unionByName(nightly_sleep_from_durations(known.where("_timed is null")))


#: Intervals that start in the same hour are merged first.
SLICE_SECONDS = 3600


def merge_intervals(df: DataFrame, by: list[str], start: str = "ts_start", end: str = "ts_end", sums: dict | None = None) -> DataFrame:
    """Union of intervals per ``by`` as disjoint islands.

    Sorted by start, an interval opens a new island when its start exceeds
    the greatest end seen so far (touching intervals merge; a long interval
    swallows later nested ones). Returns one row per island with
    ``island_start``, ``island_end``, ``minutes`` and the ``sums`` asked for, which map
    names to columns of ``df``; ``n_segments`` without any.

    This is done for the intervals that start in each slice of time, and then for the
    islands of all slices, so what meets in one task are the islands of a slice at most.
    """
    sums = sums or {"n_segments": F.lit(1)}
    rows = df.select(*by, F.floor(F.col(start) / SLICE_SECONDS).alias("_slice"), F.col(start).alias("island_start"),
                     F.col(end).alias("island_end"), *[c.alias(n) for n, c in sums.items()])
    # one exchange serves the window and the aggregate of a slice
    sliced = _islands(rows.repartition(*by, "_slice"), [*by, "_slice"], list(sums))
    merged = _islands(sliced, by, list(sums))
    return merged.select(*by, "island_start", "island_end", ((F.col("island_end") - F.col("island_start")) / 60.0).alias("minutes"), *sums)


def _islands(rows: DataFrame, by: list[str], sums: list[str]) -> DataFrame:
    w = Window.partitionBy(*by).orderBy("island_start", "island_end")
    furthest = F.max("island_end").over(w.rowsBetween(Window.unboundedPreceding, -1))
    rows = rows.withColumn("_opens", (furthest.isNull() | (F.col("island_start") > furthest)).cast("int"))
    rows = rows.withColumn("_island", F.sum("_opens").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return rows.groupBy(*by, "_island").agg(
        F.min("island_start").alias("island_start"), F.max("island_end").alias("island_end"), *[F.sum(c).alias(c) for c in sums]).drop("_island")


def sleep_islands(segments: DataFrame, groups=REPORTED_GROUPS) -> DataFrame:
    """Islands per subject, sleep_date and stage group, over segments with
    both bounds and end >= start."""
    seg = segments.where(
        F.col("ts_start").isNotNull() & F.col("ts_end").isNotNull() & (F.col("ts_end") >= F.col("ts_start"))
    ).select(*NIGHT_KEY, F.explode(stage_groups(F.col("stage"))).alias("stage_group"), "ts_start", "ts_end")
    if groups is not None:
        seg = seg.where(F.col("stage_group").isin(*groups))
    return merge_intervals(seg, [*NIGHT_KEY, "stage_group"])


def _nightly_parts(segments: DataFrame) -> DataFrame:
    """Island minutes per group and raw awake counts in one pass.

    Every segment stays in the pass: segments without usable bounds (and
    unknown stages) explode to a null group, so nights with only such
    segments keep their row and awake segments are counted whatever their
    end. An awake segment belongs to exactly one group, so counting awake
    rows after the explode counts raw segments.
    """
    bounded = F.col("ts_start").isNotNull() & F.col("ts_end").isNotNull() & (F.col("ts_end") >= F.col("ts_start"))
    groups = F.when(bounded, stage_groups(F.col("stage"))).otherwise(F.array().cast("array<string>"))
    rows = segments.select(*NIGHT_KEY, "stage", "ts_start", "ts_end", F.explode_outer(groups).alias("stage_group"))
    islands = merge_intervals(rows, [*NIGHT_KEY, "stage_group"], sums={"_awake": (F.col("stage") == "awake").cast("int")})
    aggs = [F.sum("_awake").cast("bigint").alias("sleep_awakenings")]
    for g in ("asleep", "deep", "rem", "core", "legacy", "awake", "inbed"):
        aggs.append(F.sum(F.when(F.col("stage_group") == g, F.col("minutes"))).alias(f"{g}_min"))
        aggs.append(F.count_if(F.col("stage_group") == g).alias(f"{g}_n"))
    df = islands.groupBy(*NIGHT_KEY).agg(*aggs)

    def z(c):
        return F.coalesce(F.col(c), F.lit(0.0))

    total = F.when(F.col("asleep_n") > 0, z("asleep_min")).otherwise(z("legacy_min"))
    return df.select(
        *NIGHT_KEY,
        total.alias("sleep_total_min"),
        z("deep_min").alias("sleep_deep_min"),
        z("rem_min").alias("sleep_rem_min"),
        "sleep_awakenings",
        z("core_min").alias("_core_min"),
        F.col("core_n").alias("_core_n"),
        z("legacy_min").alias("_legacy_min"),
        z("awake_min").alias("awake_min"),
        z("inbed_min").alias("inbed_min"),
    )


def nightly_sleep(segments: DataFrame) -> DataFrame:
    """Total, deep and REM minutes and awakenings per subject and night.

    Total is the island minutes of the asleep group (deep, REM, core), or of
    legacy segments when the night has no asleep interval. Awakenings count
    raw awake segments, those without an end included.
    """
    return _nightly_parts(segments).select(
        *NIGHT_KEY, "sleep_total_min", "sleep_deep_min", "sleep_rem_min", "sleep_awakenings"
    )


def nightly_sleep_detail(segments: DataFrame) -> DataFrame:
    """Nightly sleep with core, awake, in-bed and time-in-bed minutes.

    In-bed minutes count toward time in bed unless they exceed three times the
    sleep total (a segment left running for a day).
    """
    df = _nightly_parts(segments)
    total, deep, rem = F.col("sleep_total_min"), F.col("sleep_deep_min"), F.col("sleep_rem_min")
    core = F.when(deep + rem > 0, F.greatest(F.lit(0.0), total - deep - rem)).when(
        F.col("_core_n") > 0, F.col("_core_min")
    ).otherwise(F.col("_legacy_min"))
    inbed = F.col("inbed_min")
    tib = total + F.col("awake_min") + F.when((inbed > total * 3) & (total > 0), 0.0).otherwise(inbed)
    return df.select(
        *NIGHT_KEY, "sleep_total_min", core.alias("core_min"), "awake_min", "inbed_min",
        tib.alias("time_in_bed_min"),
    )


def nightly_sleep_from_durations(segments: DataFrame) -> DataFrame:
    """Nightly minutes for files without end times: summed durations per
    stage, overlaps included. Total is deep + REM + core when deep + REM > 0,
    else legacy if non-zero, else core."""
    def mins(stage):
        minutes = F.coalesce(F.col("duration_sec"), F.lit(0.0)) / 60.0
        return F.coalesce(F.sum(F.when(F.col("stage") == stage, minutes)), F.lit(0.0))

    df = segments.groupBy(*NIGHT_KEY).agg(
        mins("deep").alias("deep"), mins("rem").alias("rem"), mins("core").alias("core"),
        mins("legacy").alias("legacy"),
        F.count_if(F.col("stage") == "awake").cast("bigint").alias("sleep_awakenings"),
    )
    total = F.when(F.col("deep") + F.col("rem") > 0, F.col("deep") + F.col("rem") + F.col("core")).when(
        F.col("legacy") != 0, F.col("legacy")
    ).otherwise(F.col("core"))
    return df.select(
        *NIGHT_KEY, total.alias("sleep_total_min"), F.col("deep").alias("sleep_deep_min"),
        F.col("rem").alias("sleep_rem_min"), "sleep_awakenings",
    )


def bed_and_wake_times(segments: DataFrame, cfg: PipelineConfig = DEFAULT_CONFIG) -> DataFrame:
    """First sleep onset and final wake per night in local wall-clock time,
    from asleep islands, or legacy islands where a night has no asleep one."""
    isl = sleep_islands(segments, groups=("asleep", "legacy"))
    per = isl.groupBy(*NIGHT_KEY, "stage_group").agg(
        F.min("island_start").alias("s"), F.max("island_end").alias("e"), F.count(F.lit(1)).alias("n")
    )
    w = Window.partitionBy(*NIGHT_KEY)
    per = per.withColumn("_has_asleep", F.max((F.col("stage_group") == "asleep").cast("int")).over(w) == 1)
    per = per.where((F.col("stage_group") == "asleep") | ~F.col("_has_asleep"))
    return per.select(
        *NIGHT_KEY,
        local_wall_clock(F.col("s"), cfg.timezone).alias("onset"),
        local_wall_clock(F.col("e"), cfg.timezone).alias("wake"),
        ((F.col("e") - F.col("s")) / 60.0).alias("span_min"),
        F.col("n").cast("bigint").alias("n_islands"),
    )


def sleep_regularity(bed_wake: DataFrame) -> DataFrame:
    """Week-by-week regularity of each subject's sleep: how much bedtimes,
    wake times and sleep spans vary across the nights of a week.

    Clock times are minutes after noon of the night's date, so a bedtime
    just after midnight stays close to one just before it.
    """
    def mins(c):
        # From the parts of the wall clock, so no time zone and no clock change plays a part.
        days = F.date_diff(F.col(c).cast("date"), "sleep_date")
        return days * 1440.0 + F.hour(c) * 60 + F.minute(c) + F.second(c) / 60.0 - 720

    df = bed_wake.select(
        "subject_id", F.date_trunc("week", F.col("sleep_date")).cast("date").alias("week_start"),
        mins("onset").alias("onset_min"), mins("wake").alias("wake_min"), "span_min",
    )
    return df.groupBy("subject_id", "week_start").agg(
        F.count(F.lit(1)).alias("n_nights"),
        F.avg("onset_min").alias("mean_onset_min"), F.stddev_samp("onset_min").alias("sd_onset_min"),
        F.avg("wake_min").alias("mean_wake_min"), F.stddev_samp("wake_min").alias("sd_wake_min"),
        F.avg("span_min").alias("mean_span_min"), F.stddev_samp("span_min").alias("sd_span_min"),
    )
