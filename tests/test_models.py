import datetime as dt
import os
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from somnus.config import MODEL_FEATURES, PipelineConfig
from somnus.models.classifier import chosen_threshold, coefficients, threshold_table
from somnus.models.personal import fit_weighted_logistic
from somnus.operators.features import chronological_splits


def planted(spark, n=400, seed=7):
    """Feature rows with a planted signal in two features and some nulls."""
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, len(MODEL_FEATURES))) * 3 + 50
    logit = 0.8 * (x[:, 0] - 50) - 0.5 * (x[:, 12] - 50)
    y = (rng.random(n) < 1 / (1 + np.exp(-logit))).astype(int)
    rows = []
    for i in range(n):
        vals = [None if (i % 37 == 0 and j == 3) else float(x[i, j]) for j in range(len(MODEL_FEATURES))]
        rows.append((1, dt.date(2020, 1, 1) + dt.timedelta(days=i), int(y[i]), *vals))
    schema = "subject_id int, date date, good_night int, " + ", ".join(f"{f} double" for f in MODEL_FEATURES)
    return spark.createDataFrame(rows, schema)


@pytest.mark.parametrize("rows,expected", [
    ([(0.405, 0), (0.7, 1)], 0.41),
    ([(0.655, 0), (0.7, 1)], 0.66),
    ([(0.9, 0), (0.1, 1)], 0.5),
])
def test_threshold_tuning(spark, rows, expected):
    df = spark.createDataFrame(rows, "probability double, good_night int")
    table = threshold_table(df, PipelineConfig())
    assert table.count() == 32
    assert chosen_threshold(table, PipelineConfig()) == pytest.approx(expected)


def test_chronological_split_sizes(spark):
    df = spark.range(1629).select(F.lit(1).alias("subject_id"), F.date_add(F.lit(dt.date(2019, 1, 1)), F.col("id").cast("int")).alias("date"))
    counts = {r.split: r["count"] for r in chronological_splits(df).groupBy("split").count().collect()}
    assert counts == {"fit": 1043, "validation": 260, "test": 326}
    small = spark.range(70).select(F.lit(2).alias("subject_id"), F.date_add(F.lit(dt.date(2019, 1, 1)), F.col("id").cast("int")).alias("date"))
    assert {r.split for r in chronological_splits(small).collect()} == {"excluded"}


def test_newton_steps_are_halved_until_they_help():
    """Strongly separated, badly scaled rows, where full steps overshoot."""
    rng = np.random.default_rng(6)
    x = np.concatenate([rng.normal(-1, 0.1, 400), rng.normal(1, 0.1, 3), [60.0]])[:, None] * 30
    y = np.array([0.0] * 400 + [1.0] * 3 + [0.0])
    w = np.where(y == 1, 500.0, 1.0)
    coef, b, converged = fit_weighted_logistic(x, y, w)
    p = 1 / (1 + np.exp(-(x @ coef + b)))
    assert converged and abs(coef + x.T @ (w * (p - y))).max() < 1e-6 and abs(w @ (p - y)) < 1e-6
    assert not fit_weighted_logistic(x, y, w, max_iter=2)[2]
