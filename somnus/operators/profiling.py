"""Profiles of the daily table: histograms, correlations, medians and summaries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from somnus.functions import strip_ws

HIST_MEASURES = ("sleep_score", "sleep_hours", "hr_night_avg", "steps_total", "active_kcal",
                 "sleep_deep_min", "sleep_rem_min")
CORR_MEASURES = ("sleep_score", "sleep_total_min", "hr_night_avg", "steps_total", "active_kcal",
                 "sleep_deep_min", "sleep_rem_min", "sleep_awakenings", "data_era")


def daily_measures_long(daily: DataFrame) -> DataFrame:
    """Unpivot the histogram measures to (subject_id, measure, v); deep and
    REM minutes only from era-1 rows, sleep in hours."""
    era1 = F.col("data_era") == 1
    cols: dict[str, Column] = {
        "sleep_score": F.col("sleep_score"),
        "sleep_hours": F.col("sleep_total_min") / 60.0,
        "hr_night_avg": F.col("hr_night_avg"),
        "steps_total": F.col("steps_total"),
        "active_kcal": F.col("active_kcal"),
        "sleep_deep_min": F.when(era1, F.col("sleep_deep_min")),
        "sleep_rem_min": F.when(era1, F.col("sleep_rem_min")),
    }
    arr = F.array(*[F.struct(F.lit(k).alias("measure"), c.cast("double").alias("v")) for k, c in cols.items()])
    return daily.select("subject_id", F.explode(arr).alias("m")).select("subject_id", "m.measure", "m.v")


def histogram(long: DataFrame, by: list[str], bins: int, value: str = "v") -> DataFrame:
    """Equal-width histogram per ``by`` over non-null values.

    Edges run from min to max (widened by 0.5 each side when they are equal);
    the last bin includes the max and empty bins are kept. A value is placed
    by its computed index and then checked against the edges, so values on an
    edge land in the bin that edge opens.
    """
    vals = long.where(F.col(value).isNotNull())
    stats = vals.groupBy(*by).agg(F.min(value).alias("_min"), F.max(value).alias("_max"))
    lo = F.when(F.col("_min") == F.col("_max"), F.col("_min") - 0.5).otherwise(F.col("_min"))
    hi = F.when(F.col("_min") == F.col("_max"), F.col("_max") + 0.5).otherwise(F.col("_max"))
    stats = stats.select(*by, lo.alias("lo"), hi.alias("hi")).withColumn(
        "step", (F.col("hi") - F.col("lo")) / bins
    )

    def edge(i: Column) -> Column:
        return F.when(i >= bins, F.col("hi")).otherwise(F.col("lo") + i * F.col("step"))

    j = vals.join(stats, by)
    idx = F.least(F.lit(bins - 1), F.greatest(F.lit(0), F.floor((F.col(value) - F.col("lo")) / F.col("step")).cast("int")))
    j = j.withColumn("_i", idx)
    j = j.withColumn("_i", F.when((F.col(value) < edge(F.col("_i"))) & (F.col("_i") > 0), F.col("_i") - 1).otherwise(F.col("_i")))
    j = j.withColumn(
        "_i",
        F.when((F.col(value) >= edge(F.col("_i") + 1)) & (F.col("_i") < bins - 1), F.col("_i") + 1).otherwise(F.col("_i")),
    )
    counts = j.groupBy(*by, F.col("_i").alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    grid = stats.select(*by, "lo", "hi", "step", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    out = grid.join(counts, [*by, "bin"], "left")
    return out.select(
        *by, F.col("bin").cast("int").alias("bin"),
        edge(F.col("bin")).alias("lower"), edge(F.col("bin") + 1).alias("upper"),
        F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
    )


def daily_histograms(daily: DataFrame, bins: int = 40) -> DataFrame:
    return histogram(daily_measures_long(daily), ["subject_id", "measure"], bins)


def era_score_histograms(daily: DataFrame, bins: int = 30) -> DataFrame:
    long = daily.select("subject_id", "data_era", F.col("sleep_score").alias("v"))
    return histogram(long, ["subject_id", "data_era"], bins)


def correlation_matrix(daily: DataFrame, measures=CORR_MEASURES, by: str = "subject_id") -> DataFrame:
    """Pearson correlation per subject for every ordered pair of measures.

    One aggregation computes all pairs (covariance and deviations over rows
    where both values are present), so the table is scanned once and combined
    map-side; a constant column gives null rather than a division error.
    """
    aggs = []
    ms = list(measures)
    for i, a in enumerate(ms):
        for b in ms[i:]:
            both = F.col(a).isNotNull() & F.col(b).isNotNull()
            xa = F.when(both, F.col(a).cast("double"))
            xb = F.when(both, F.col(b).cast("double"))
            cov = F.covar_samp(xa, xb)
            sd = F.stddev_samp(xa) * F.stddev_samp(xb)
            defined = (F.count(xa) >= 2) & (F.stddev_samp(xa) > 0) & (F.stddev_samp(xb) > 0)
            val = F.lit(1.0) if a == b else F.try_divide(cov, sd)
            aggs.append(F.when(defined, val).alias(f"{a}__{b}"))
    wide = daily.groupBy(by).agg(*aggs)
    pairs = []
    for i, a in enumerate(ms):
        for j, b in enumerate(ms):
            name = f"{a}__{b}" if i <= j else f"{b}__{a}"
            pairs.append(F.struct(F.lit(a).alias("measure_a"), F.lit(b).alias("measure_b"), F.col(name).alias("correlation")))
    return wide.select(by, F.explode(F.array(*pairs)).alias("p")).select(by, "p.*")


def subject_medians(daily: DataFrame, cols=("sleep_score", "sleep_total_min", "hr_night_avg", "steps_total", "active_kcal")) -> DataFrame:
    """Exact per-subject medians (interpolated for even counts, nulls skipped)."""
    return daily.groupBy("subject_id").agg(*[F.median(c).alias(c) for c in cols])


def with_good_label(daily: DataFrame) -> DataFrame:
    """Add ``boundary`` (the subject's median score) and ``good_night``
    (score strictly above it; 0 otherwise)."""
    df = daily.withColumn("boundary", F.median("sleep_score").over(Window.partitionBy("subject_id")))
    return df.withColumn(
        "good_night", F.coalesce((F.col("sleep_score") > F.col("boundary")).cast("int"), F.lit(0))
    )


def monthly_trends(daily: DataFrame) -> DataFrame:
    df = with_good_label(daily)
    return df.groupBy("subject_id", F.trunc("date", "month").alias("month_start")).agg(
        F.count(F.lit(1)).alias("n_days"),
        F.avg("sleep_score").alias("mean_score"),
        F.avg("sleep_total_min").alias("mean_sleep_min"),
        F.avg("hr_night_avg").alias("mean_hr"),
        F.avg("steps_total").alias("mean_steps"),
        F.avg("active_kcal").alias("mean_kcal"),
        F.avg(F.col("good_night").cast("double")).alias("good_share"),
    )


def weekday_profile(daily: DataFrame) -> DataFrame:
    return daily.groupBy("subject_id", "day_of_week").agg(
        F.count(F.lit(1)).alias("n_days"),
        F.avg("sleep_score").alias("mean_score"),
        F.avg("sleep_total_min").alias("mean_sleep_min"),
        F.avg("hr_night_avg").alias("mean_hr"),
        F.avg("steps_total").alias("mean_steps"),
    )


def cohort_summary(daily: DataFrame, subjects: DataFrame) -> DataFrame:
    """Sleep and heart rate per cohort (trimmed, lowercased; unknown when
    absent) and data era. The subject table is one row per subject; the
    planner broadcasts it when its measured size allows."""
    cohorts = subjects.select("subject_id", F.lower(strip_ws(F.col("cohort"))).alias("cohort"))
    df = daily.join(cohorts, "subject_id", "left").withColumn(
        "cohort", F.coalesce(F.col("cohort"), F.lit("unknown"))
    )
    return df.groupBy("cohort", "data_era").agg(
        F.countDistinct("subject_id").alias("n_subjects"),
        F.count(F.lit(1)).alias("n_days"),
        F.avg("sleep_score").alias("mean_score"),
        F.avg("sleep_total_min").alias("mean_sleep_min"),
        F.avg("hr_night_avg").alias("mean_hr"),
    )


def constant_runs(daily: DataFrame, col: str = "hr_night_avg", min_len: int = 5) -> DataFrame:
    """Per subject: rows, runs of ``min_len`` or more equal adjacent values,
    and all rows in those runs (a null equals nothing)."""
    w = Window.partitionBy("subject_id").orderBy("date")
    same = F.coalesce(F.col(col) == F.lag(col).over(w), F.lit(False))
    df = daily.withColumn("_new", F.when(same, 0).otherwise(1))
    df = df.withColumn("_run", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    runs = df.groupBy("subject_id", "_run").agg(F.count(F.lit(1)).alias("len"))
    return runs.groupBy("subject_id").agg(
        F.sum("len").alias("n_rows"),
        F.count_if(F.col("len") >= min_len).alias("n_runs_5plus"),
        F.coalesce(F.sum(F.when(F.col("len") >= min_len, F.col("len"))), F.lit(0)).alias("rows_in_runs_5plus"),
    ).select(
        "subject_id", F.col("n_rows").cast("bigint"), F.col("n_runs_5plus").cast("bigint"),
        F.col("rows_in_runs_5plus").cast("bigint"),
    )


def imputation_histogram(hr_bins: DataFrame, counts: DataFrame, runs: DataFrame, medians: DataFrame) -> DataFrame:
    """Split the heart-rate bin holding the median into imputed and real days.

    ``n`` is the number of imputed values, or the rows in constant runs when
    nothing was imputed; the first bin whose closed range holds the median
    gets min(n, count) imputed days.
    """
    n = counts.select("subject_id", "n_imputed").join(
        runs.select("subject_id", "rows_in_runs_5plus"), "subject_id", "full"
    ).select(
        "subject_id",
        F.when(F.coalesce(F.col("n_imputed"), F.lit(0)) == 0, F.coalesce(F.col("rows_in_runs_5plus"), F.lit(0)))
        .otherwise(F.col("n_imputed")).alias("n"),
    )
    df = hr_bins.join(n, "subject_id", "left").join(medians.select("subject_id", F.col("hr_night_avg").alias("med")), "subject_id", "left")
    holds = (F.col("lower") <= F.col("med")) & (F.col("med") <= F.col("upper"))
    first_bin = F.min(F.when(holds, F.col("bin"))).over(Window.partitionBy("subject_id"))
    imputed = F.when(F.col("bin") == first_bin, F.least(F.coalesce(F.col("n"), F.lit(0)), F.col("count"))).otherwise(0)
    df = df.withColumn("imputed", imputed.cast("bigint"))
    return df.select(
        "subject_id", "bin", "lower", "upper", (F.col("count") - F.col("imputed")).alias("real"), "imputed"
    )
