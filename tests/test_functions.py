import datetime as dt

import pytest
from pyspark.sql import functions as F

from somnus.functions import epoch_seconds, is_night, local_wall_clock, sleep_date, sleep_score, sleep_stage, to_number


def one_col(spark, values, typ, expr):
    df = spark.createDataFrame([(v,) for v in values], f"x {typ}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_epoch_seconds(spark):
    vals = ["2024-01-01 23:00:00 +0100", "2023-02-30 10:00:00 +0100", "2024-01-01T10:00:00Z",
            "2024-01-01 10:00:00", "2024-01-01 24:00:00 +0100", None, "", "2024-07-01 08:00:00 -0500"]
    got = one_col(spark, vals, "string", epoch_seconds)
    assert got[0] == 1704146400.0
    assert got[1:7] == [None] * 6
    assert got[7] == 1719838800.0


def test_local_time_across_daylight_saving(spark):
    got = one_col(spark, [1711846799.0, 1711846800.0, 1729989000.0, 1729992600.0], "double",
                  lambda c: local_wall_clock(c, "Europe/Prague"))
    assert got[0] == dt.datetime(2024, 3, 31, 1, 59, 59)
    assert got[1] == dt.datetime(2024, 3, 31, 3, 0, 0)
    assert got[2] == got[3] == dt.datetime(2024, 10, 27, 2, 30)


def test_local_time_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = one_col(spark, [1704146400.0], "double", lambda c: local_wall_clock(c, "Europe/Prague"))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == [dt.datetime(2024, 1, 1, 23, 0)]


@pytest.mark.parametrize("value,stage", [
    ("HKCategoryValueSleepAnalysisAsleepDeep", "deep"), ("HKCategoryValueSleepAnalysisAsleepREM", "rem"),
    ("HKCategoryValueSleepAnalysisAsleepCore", "core"), ("HKCategoryValueSleepAnalysisAsleepUnspecified", "core"),
    ("HKCategoryValueSleepAnalysisAsleep", "legacy"), ("HKCategoryValueSleepAnalysisInBed", "inbed"),
    ("HKCategoryValueSleepAnalysisAwake", "awake"), ("0", "inbed"), ("1", "core"), ("2", "core"), ("3", "deep"),
    ("4", "rem"), ("5", "unknown"), ("3.0", "unknown"), (None, "unknown"), (" 4", "rem"), ("\t3\n", "deep"),
    ("  hkcategoryvaluesleepanalysisAWAKE ", "awake"),
])
def test_sleep_stage(spark, value, stage):
    assert one_col(spark, [value], "string", sleep_stage) == [stage]


def test_sleep_date_and_night(spark):
    df = spark.createDataFrame([(dt.date(2024, 1, 2), 11), (dt.date(2024, 1, 2), 12)], "d date, h int")
    got = [r[0] for r in df.select(sleep_date(F.col("d"), F.col("h"))).collect()]
    assert got == [dt.date(2024, 1, 1), dt.date(2024, 1, 2)]
    assert one_col(spark, [21, 22, 5, 6], "int", is_night) == [False, True, True, False]


def test_to_number_rejects_junk(spark):
    got = one_col(spark, ["61", " 61 ", "1d", "nan", "--", "", None, "-3.5", "1e2", "Infinity", ".5"], "string", to_number)
    assert got == [61.0, 61.0, None, None, None, None, None, -3.5, 100.0, None, 0.5]


def score(spark, rows):
    df = spark.createDataFrame(rows, "t double, hr double, deep double, rem double, aw long, era int")
    return [r[0] for r in df.select(sleep_score(F.col("t"), F.col("hr"), F.col("deep"), F.col("rem"),
                                                F.col("aw"), F.col("era"))).collect()]


def test_score_era0(spark):
    assert score(spark, [(450.0, 55.0, 0.0, 0.0, 0, 0), (360.0, 65.0, 0.0, 0.0, 0, 0), (840.0, 90.0, 0.0, 0.0, 0, 0)]) \
        == [100.0, 62.5, 0.0]


def test_score_era1_and_null_heart_rate(spark):
    got = score(spark, [(450.0, 55.0, 90.0, 90.0, 0, 1), (420.0, 60.0, 42.0, 84.0, 3, 1), (450.0, None, 0.0, 0.0, 0, 0)])
    assert got[0] == 100.0
    assert got[1] == pytest.approx(77.9, abs=1e-9)
    assert got[2] is None
