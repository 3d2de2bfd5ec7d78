import datetime as dt

import pandas as pd
import pytest

from somnus.operators.sleep import sleep_regularity
from somnus.plans import queries


def brute_force(bw: pd.DataFrame) -> dict:
    out = {}
    for (subject, week), g in bw.groupby(["subject_id", "week_start"]):
        noon = pd.to_datetime(g["sleep_date"]) + pd.Timedelta(hours=12)
        onset = (pd.to_datetime(g["onset"]) - noon).dt.total_seconds() / 60
        wake = (pd.to_datetime(g["wake"]) - noon).dt.total_seconds() / 60
        out[(subject, week)] = (len(g), onset.mean(), onset.std(), wake.mean(), wake.std(),
                                g["span_min"].mean(), g["span_min"].std())
    return out


def test_regularity_matches_brute_force(spark, sf001):
    bw = queries.bed_and_wake_times(spark, sf001).toPandas()
    bw["week_start"] = pd.to_datetime(bw["sleep_date"]).dt.to_period("W-SUN").dt.start_time.dt.date
    expected = brute_force(bw)
    got = queries.sleep_regularity(spark, sf001).collect()
    assert len(got) == len(expected)
    for r in got:
        e = expected[(r.subject_id, r.week_start)]
        vals = (r.n_nights, r.mean_onset_min, r.sd_onset_min, r.mean_wake_min, r.sd_wake_min, r.mean_span_min, r.sd_span_min)
        for a, b in zip(vals, e):
            if b is None or pd.isna(b):
                assert a is None
            else:
                assert a == pytest.approx(b, rel=1e-9, abs=1e-6)


def test_regularity_small_case(spark):
    # Two made-up nights: bed 23:00 and 01:00 (after midnight), wake 07:00 both days.
    rows = [(1, dt.date(2024, 1, 1), dt.datetime(2024, 1, 1, 23, 0), dt.datetime(2024, 1, 2, 7, 0), 480.0, 1),
            (1, dt.date(2024, 1, 2), dt.datetime(2024, 1, 3, 1, 0), dt.datetime(2024, 1, 3, 7, 0), 360.0, 1)]
    df = spark.createDataFrame(rows, "subject_id long, sleep_date date, onset timestamp_ntz, wake timestamp_ntz, "
                                     "span_min double, n_islands long")
    r = sleep_regularity(df).collect()[0]
    assert r.week_start == dt.date(2024, 1, 1) and r.n_nights == 2
    assert r.mean_onset_min == pytest.approx(720.0) and r.sd_wake_min == pytest.approx(0.0)
