"""Dirty rows and monthly quality, on rows made up for the tests."""

import datetime as dt

from pyspark.sql import functions as F

from somnus.operators import approx, quality, sleep
from somnus.sources.uploads import load_csv_uploads

DAY = dt.date(2024, 3, 1)


def uploads(spark, files):
    ups = [(i, 7, f"{kind}.csv", kind, dt.datetime(2024, 3, 2)) for i, (kind, _) in enumerate(files)]
    lines = [(100 * i + n, i, n, line) for i, (_, text) in enumerate(files) for n, line in enumerate(text)]
    return (spark.createDataFrame(ups, "upload_id long, subject_id long, file_name string, record_type string, uploaded_at timestamp"),
            spark.createDataFrame(lines, "line_id long, upload_id long, line_no int, line string"))


def test_csv_fields_may_be_empty_long_and_hold_doubled_quotes(spark):
    long = "x," * 50_000
    text = ["source,start,end,value", ",1643329079,1643329080,55", f'"{long}",1643329081,1643329082,"5""6"', '"' + '""' * 5000 + '",1643329083,,57']
    got = load_csv_uploads(*uploads(spark, [("HKQuantityTypeIdentifierStepCount", text)])).orderBy("record_seq").collect()
    assert [(r.ts_start, r.value_raw) for r in got] == [(1643329079.0, "55"), (1643329081.0, '5"6'), (1643329083.0, "57")]
    assert [r.source for r in got] == ["", long, '"' * 5000]


def test_night_in_timed_and_duration_only_files_has_both(spark):
    kind, night = "HKCategoryTypeIdentifierSleepAnalysis", 1709244000  # 2024-02-29 23:00 in Prague
    timed = ["startDate,endDate,value", f"{night},{night + 60},HKCategoryValueSleepAnalysisAwake"]
    untimed = ["start,duration,value", f"{night},{8 * 3600},HKCategoryValueSleepAnalysisAsleepCore"]
    segments = sleep.sleep_segments_from_uploads(load_csv_uploads(*uploads(spark, [(kind, timed), (kind, untimed)])))
    [row] = sleep.nightly_sleep_mixed(segments).collect()
    assert (row.sleep_total_min, row.sleep_awakenings) == (480.0, 1)


def test_small_source_counts_are_exact(spark):
    df = spark.range(2000 * 19).select((F.col("id") % 2000).alias("subject_id"), F.concat(F.lit("s"), F.col("id")).alias("source_name"), F.lit(None).cast("string").alias("device"))
    assert approx.distinct_sources(df).distinct().select("n_sources", "n_devices").distinct().collect() == [(19, 0)]


def test_regularity_ignores_the_session_time_zone(spark):
    spark_rows = spark.sql("select 1L subject_id, date'2024-03-30' sleep_date, timestamp_ntz'2024-03-30 23:00:00' onset, "
                           "timestamp_ntz'2024-03-31 07:00:00' wake, 420.0D span_min")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        for z in ("UTC", "Europe/Prague"):
            spark.conf.set("spark.sql.session.timeZone", z)
            [row] = sleep.sleep_regularity(spark_rows).collect()
            assert (row.mean_onset_min, row.mean_wake_min) == (660.0, 1140.0)
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_monthly_shares(spark):
    days = [(1, DAY, 400.0, 50.0, 10.0), (1, DAY + dt.timedelta(1), 100.0, None, None), (1, DAY + dt.timedelta(2), 400.0, None, 5.0), (1, DAY + dt.timedelta(40), 400.0, 50.0, 0.0)]
    table = spark.createDataFrame(days, "subject_id long, date date, sleep_total_min double, hr_night_avg double, active_kcal double")
    frozen = spark.createDataFrame([(1, DAY + dt.timedelta(2))], "subject_id long, date date")
    march, april = quality.monthly_data_quality(table, frozen).orderBy("month_start").collect()
    assert tuple(march)[2:] == (3, 1 / 3, 1 / 3, 1 / 3, 1 / 3, 1 / 3)
    assert tuple(april)[2:] == (1, 0.0, 0.0, 0.0, 1.0, 0.0)


def test_resting_trend_needs_seven_rows(spark):
    rows = [(1, quality.RESTING_HEART_RATE, DAY + dt.timedelta(i), 60.0 + i) for i in range(9)]
    samples = spark.createDataFrame(rows, "subject_id long, record_type string, local_date date, value_num double")
    nights = spark.createDataFrame([(1, DAY + dt.timedelta(i), 50.0) for i in range(1, 9)], "subject_id long, date date, hr_night_avg double")
    got = quality.resting_trend(samples, nights).orderBy("date").collect()
    assert [r.resting7_hr for r in got] == [None] * 7 + [63.0, 64.0]
    assert [r.night7_hr for r in got] == [None] * 8 + [50.0] and got[1].night_minus_resting == -11.0
