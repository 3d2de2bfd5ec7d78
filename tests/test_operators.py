import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from somnus.config import HEART_RATE, STEP_COUNT
from somnus.operators.activity import daily_steps
from somnus.operators.cleaning import missing_blocks, pruning_plan, with_pruning
from somnus.operators.heart_rate import frozen_flags, night_heart_rate
from somnus.operators.profiling import constant_runs, with_good_label
from somnus.operators.sleep import merge_intervals, nightly_sleep, nightly_sleep_detail, nightly_sleep_from_durations

D0 = dt.date(2024, 1, 1)


def intervals(spark, rows):
    return spark.createDataFrame([(1, float(s), float(e)) for s, e in rows], "k int, ts_start double, ts_end double")


def test_merge_intervals_touching_and_nested(spark):
    got = merge_intervals(intervals(spark, [(0, 600), (300, 900), (900, 1200), (1000, 1100), (1800, 2400)]), ["k"])
    assert sorted((r.island_start, r.island_end) for r in got.collect()) == [(0, 1200), (1800, 2400)]
    assert sum(r.minutes for r in got.collect()) == 30
    got = merge_intervals(intervals(spark, [(0, 3600), (60, 120), (600, 900)]), ["k"]).collect()
    assert len(got) == 1 and got[0].minutes == 60


def test_merge_intervals_ignores_duplicates(spark):
    base = [(0, 600), (300, 900), (1800, 2400)]
    a = merge_intervals(intervals(spark, base), ["k"]).collect()
    b = merge_intervals(intervals(spark, base + base), ["k"]).collect()
    assert [(r.island_start, r.island_end) for r in sorted(a)] == [(r.island_start, r.island_end) for r in sorted(b)]


def segments(spark, rows):
    # (stage, start, end, duration) for one subject and night
    def f(x):
        return None if x is None else float(x)

    data = [(1, D0, 1, i, f(s), f(e), st, f(d)) for i, (st, s, e, d) in enumerate(rows)]
    return spark.createDataFrame(
        data, "subject_id int, sleep_date date, export_id int, record_seq int, ts_start double, ts_end double, "
              "stage string, duration_sec double")


def test_nightly_core_beats_legacy_with_end_times(spark):
    seg = segments(spark, [("core", 0, 3600, 3600), ("legacy", 10000, 10000 + 400 * 60, 400 * 60),
                           ("awake", 5000, None, None), ("awake", 5000, 5060, 60)])
    r = nightly_sleep(seg).collect()[0]
    assert r.sleep_total_min == 60 and r.sleep_awakenings == 2


def test_nightly_legacy_beats_core_from_durations(spark):
    seg = segments(spark, [("core", 0, None, 3600), ("legacy", 10000, None, 400 * 60)])
    r = nightly_sleep_from_durations(seg).collect()[0]
    assert r.sleep_total_min == 400


def test_time_in_bed_rule(spark):
    def tib(inbed_min):
        seg = segments(spark, [("core", 0, 6000, 6000), ("awake", 7000, 7600, 600),
                               ("inbed", 20000, 20000 + inbed_min * 60, 0)])
        return nightly_sleep_detail(seg).collect()[0].time_in_bed_min
    assert tib(300) == pytest.approx(410)
    assert tib(301) == pytest.approx(110)


def samples(spark, rows):
    return spark.createDataFrame(rows, "subject_id int, record_type string, export_id int, record_seq int, "
                                       "value_num double, local_date date, local_hour int, source string")


def test_night_heart_rate_needs_three_samples(spark):
    rows = [(1, HEART_RATE, 1, i, v, D0, 23, "w") for i, v in enumerate([50.0, 60.0, 70.0, 221.0])]
    rows += [(1, HEART_RATE, 1, 10 + i, v, D0 + dt.timedelta(days=1), 23, "w") for i, v in enumerate([50.0, 60.0])]
    rows += [(1, HEART_RATE, 1, 20, 80.0, D0 + dt.timedelta(days=2), 14, "w")]
    got = {r.date: r.hr_night_avg for r in night_heart_rate(samples(spark, rows)).collect()}
    assert got == {D0: 60.0, D0 + dt.timedelta(days=1): None, D0 + dt.timedelta(days=2): None}


def test_steps_prefer_first_watch(spark):
    rows = [(1, STEP_COUNT, 1, i + 1, v, D0, 10, s) for i, (s, v) in
            enumerate([("Phone", 100.0), ("Watch A", 40.0), ("Watch B", 70.0), ("Watch A", 5.0)])]
    r = daily_steps(samples(spark, rows)).collect()[0]
    assert r.steps_total == 45 and r.source == "Watch A"
    phone_only = daily_steps(samples(spark, [(1, STEP_COUNT, 1, 1, 100.0, D0, 10, "Phone"),
                                             (1, STEP_COUNT, 1, 2, 50.0, D0, 10, "iPhone")])).collect()[0]
    assert phone_only.steps_total == 150 and phone_only.source is None


def daily(spark, values):
    return spark.createDataFrame([(1, D0 + dt.timedelta(days=i), v) for i, v in enumerate(values)],
                                 "subject_id int, date date, hr_night_avg double")


def test_frozen_days(spark):
    got = [r.frozen for r in frozen_flags(daily(spark, [60.0] * 6 + [61.0])).orderBy("date").collect()]
    assert got == [False] * 4 + [True, True, False]
    got = [r.frozen for r in frozen_flags(daily(spark, [60.0, 60.0, None, 60.0, 60.0, 60.0])).collect()]
    assert not any(got)


@pytest.mark.parametrize("min_days,removed", [(12, []), (9, [3, 4, 5]), (6, [2, 3, 4, 5, 6, 9]),
                                              (1, [2, 3, 4, 5, 6, 9, 10])])
def test_pruning_removes_block_middles(spark, min_days, removed):
    vals = [None if i in (2, 3, 4, 5, 6, 9, 10) else 50.0 + i for i in range(1, 13)]
    df = with_pruning(daily(spark, vals), min_days)
    got = sorted((r.date - D0).days + 1 for r in df.where(F.col("_remove")).collect())
    assert got == removed
    assert len(got) == max(0, min(7, 12 - min_days))


def test_blocks_rank_longest_then_earliest(spark):
    vals = [50.0, None, None, 51.0, None, None, 52.0, None]
    got = [(r.rank, r.length, (r.first_date - D0).days) for r in missing_blocks(daily(spark, vals)).orderBy("rank").collect()]
    assert got == [(1, 2, 1), (2, 2, 4), (3, 1, 7)]
    plan = pruning_plan(daily(spark, vals), 6).collect()
    assert [(r.take, (r.removed_first - D0).days) for r in plan] == [(2, 1)]


def test_good_night_label(spark):
    df = spark.createDataFrame([(1, D0 + dt.timedelta(days=i), s) for i, s in enumerate([60.0, 70.0, 80.0])],
                               "subject_id int, date date, sleep_score double")
    got = [(r.boundary, r.good_night) for r in with_good_label(df).orderBy("date").collect()]
    assert got == [(70.0, 0), (70.0, 0), (70.0, 1)]


def test_constant_runs(spark):
    vals = [60.0] * 5 + [61.0, None, 62.0, 62.0]
    r = constant_runs(daily(spark, vals)).collect()[0]
    assert (r.n_rows, r.n_runs_5plus, r.rows_in_runs_5plus) == (9, 1, 5)


def test_islands_across_slices_match_a_sweep(spark):
    """Intervals of seconds to days, many from one night, against a plain sweep."""
    rng = random.Random(8)
    rows = [(k, start, start + rng.choice([0, 1, 30, 900, 3600, 5000, 200_000]) * rng.random())
            for k, n in {"flooded": 3000, "usual": 30, "one": 1} .items() for start in (rng.randrange(10 if n > 99 else 40) * 3600.0 + rng.choice([0, rng.randrange(3600)]) for _ in range(n))]
    rows = [r for r in rows if r[2] - r[1] < 100_000 or r[0] == "usual"]
    expected = []
    for k in {r[0] for r in rows}:
        islands = []
        for _, start, end in sorted(r for r in rows if r[0] == k):
            if islands and start <= islands[-1][2]:
                islands[-1] = (k, islands[-1][1], max(end, islands[-1][2]), islands[-1][3] + 1)
            else:
                islands.append((k, start, end, 1))
        expected += islands
    got = merge_intervals(spark.createDataFrame(rows, "k string, ts_start double, ts_end double").repartition(5), ["k"]).collect()
    assert sorted((r.k, r.island_start, r.island_end, r.n_segments) for r in got) == sorted(expected)
    assert all(r.minutes == (r.island_end - r.island_start) / 60 for r in got)
