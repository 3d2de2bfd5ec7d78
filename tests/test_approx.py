"""Approximate profiles against exact computations over the same rows."""

import numpy as np
from pyspark.sql import functions as F

from somnus.plans import queries


def test_heart_rate_quantiles_within_rank_tolerance(spark, sf001):
    from somnus.operators.heart_rate import valid_heart_rate
    from somnus.plans import pipeline
    vals = {}
    for r in valid_heart_rate(pipeline.samples(spark, sf001)).select("subject_id", "value_num").collect():
        vals.setdefault(r.subject_id, []).append(r.value_num)
    for r in queries.approx_heart_rate_quantiles(spark, sf001).collect():
        v = np.sort(np.array(vals[r.subject_id]))
        n = len(v)
        assert r.n == n
        lo = np.searchsorted(v, r.value, side="left")
        hi = np.searchsorted(v, r.value, side="right")
        target = r.q * n
        assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_distinct_sources_close_to_exact(spark, sf001):
    recs = spark.read.parquet(f"{sf001}/health_records.parquet")
    exact = {r.subject_id: (r.s, r.d) for r in recs.groupBy("subject_id").agg(
        F.countDistinct("source_name").alias("s"), F.countDistinct("device").alias("d")).collect()}
    for r in queries.approx_distinct_sources(spark, sf001).collect():
        s, d = exact[r.subject_id]
        for got, want in ((r.n_sources, s), (r.n_devices, d)):
            assert got == want if want < 20 else abs(got - want) <= 0.05 * want


def test_daily_step_median(spark, sf001):
    steps = queries.daily_steps(spark, sf001).collect()
    per = {}
    for r in steps:
        per.setdefault(r.subject_id, []).append(r.steps_total)
    for r in queries.approx_daily_step_median(spark, sf001).collect():
        v = np.sort(np.array(per[r.subject_id]))
        n = len(v)
        assert r.n_days == n
        lo = np.searchsorted(v, r.median_steps, side="left")
        hi = np.searchsorted(v, r.median_steps, side="right")
        assert lo - 0.01 * n <= n / 2 <= hi + 0.01 * n
        assert r.active_share == np.mean(v >= 10000)
