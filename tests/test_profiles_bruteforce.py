"""Queries without a SQL statement, checked against brute-force computations
or against the queries they are built from."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from somnus.plans import queries


def test_regressor_quality_and_error_split(spark, sf001):
    check = queries.score_regression_check(spark, sf001).collect()[0]
    assert check.r2 > 0.5
    parts = queries.error_by_imputation(spark, sf001).collect()
    assert sum(r.n for r in parts) == check.n_test


def test_personal_models_follow_the_splits(spark, sf001):
    got = queries.personal_classifiers(spark, sf001).collect()
    splits = queries.chronological_splits(spark, sf001).where(F.col("split") != "excluded")
    per = {r.subject_id: r for r in splits.groupBy("subject_id").agg(
        F.count_if(F.col("split") == "test").alias("n_test"), F.count_if(F.col("split") != "test").alias("n_train")).collect()}
    assert {r.subject_id for r in got} == set(per)
    for r in got:
        assert (r.n_train, r.n_test) == (per[r.subject_id].n_train, per[r.subject_id].n_test)
        assert 0.0 <= r.accuracy <= 1.0
