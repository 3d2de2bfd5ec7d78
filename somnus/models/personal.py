"""Personal good-night classifiers: one model per subject.

Each subject's feature rows are bounded by its number of days, so the whole
chronological protocol (fit, tune, refit, evaluate) runs per subject inside
``groupBy(subject_id).applyInPandas``: many small models trained in parallel
across the cluster instead of a driver loop. The solver is Newton's method
on the same weighted L2 objective the pooled MLlib model minimises.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from somnus.config import DEFAULT_CONFIG, MODEL_FEATURES, PipelineConfig
from somnus.models.classifier import split_features

PERSONAL_SCHEMA = (
    "subject_id bigint, threshold double, accuracy double, balanced_accuracy double, baseline double, "
    "n_train bigint, n_test bigint, boundary double, medians array<double>, means array<double>, "
    "scales array<double>, coefficients array<double>, intercept double, converged boolean"
)


def fit_weighted_logistic(x: np.ndarray, y: np.ndarray, s: np.ndarray, max_iter: int = 100,
                          tol: float = 1e-10) -> tuple[np.ndarray, float, bool]:
    """Minimise 0.5 |w|^2 + sum s_i logloss(y_i, sigmoid(x_i w + b)), b unpenalised.

    A Newton step that doesn't lower the loss is halved until it does. Returns w,
    b, and whether the solution was reached: False if steps are still large after
    ``max_iter`` of them. With rows of one class, b grows until the loss is almost zero.
    """
    n, d = x.shape
    xa = np.hstack([x, np.ones((n, 1))])
    beta = np.zeros(d + 1)
    reg = np.eye(d + 1)
    reg[d, d] = 0.0

    def loss(at: np.ndarray) -> float:
        z = xa @ at
        return 0.5 * at @ reg @ at + s @ (np.logaddexp(0, z) - y * z)

    now = loss(beta)
    for _ in range(max_iter):
        p = 1.0 / (1.0 + np.exp(-np.clip(xa @ beta, -700, 700)))
        grad = reg @ beta + xa.T @ (s * (p - y))
        hess = reg + (xa * (s * p * (1 - p))[:, None]).T @ xa
        step = np.linalg.solve(hess + 1e-12 * np.eye(d + 1), grad)
        ahead = loss(beta - step)
        while ahead > now + 1e-12 * abs(now) and np.max(np.abs(step)) >= tol:
            step /= 2
            ahead = loss(beta - step)
        beta, now = beta - step, ahead
        if np.max(np.abs(step)) < tol:
            return beta[:d], float(beta[d]), True
    return beta[:d], float(beta[d]), False


def _prep(x: np.ndarray, y: np.ndarray):
    med = np.array([np.nanmedian(c) if np.isfinite(c).any() else 0.0 for c in x.T])
    filled = np.where(np.isnan(x), med, x)
    mean = filled.mean(axis=0)
    std = filled.std(axis=0)
    scale = np.where(std > 0, std, 1.0)
    n, n1 = len(y), int(y.sum())
    n0 = n - n1
    w = np.where(y == 1, n / (2.0 * n1) if n1 else 0.0, n / (2.0 * n0) if n0 else 0.0)
    return med, mean, scale, w


def _proba(x, med, mean, scale, coef, b):
    z = (np.where(np.isnan(x), med, x) - mean) / scale
    return 1.0 / (1.0 + np.exp(-(z @ coef + b)))


def _fit(x, y):
    med, mean, scale, w = _prep(x, y)
    z = (np.where(np.isnan(x), med, x) - mean) / scale
    return med, mean, scale, *fit_weighted_logistic(z, y.astype(float), w)


def train_subject(pdf: pd.DataFrame, grid: tuple, default_threshold: float) -> pd.DataFrame:
    """The chronological protocol for one subject's rows (already split)."""
    pdf = pdf.sort_values("date")
    cols = list(MODEL_FEATURES)
    part = {k: pdf[pdf["split"] == k] for k in ("fit", "validation", "test")}
    train = pdf[pdf["split"].isin(["fit", "validation"])]
    x_fit, y_fit = part["fit"][cols].to_numpy(float), part["fit"]["good_night"].to_numpy(int)
    med, mean, scale, coef, b, _ = _fit(x_fit, y_fit)
    p_val = _proba(part["validation"][cols].to_numpy(float), med, mean, scale, coef, b)
    y_val = part["validation"]["good_night"].to_numpy(int)
    # Right answers on the validation days for every threshold of the grid at once.
    right = ((p_val[None, :] >= np.asarray(grid)[:, None]) == (y_val == 1)).sum(axis=1)
    best_t = float(grid[right.argmax()]) if right.any() else default_threshold
    med, mean, scale, coef, b, converged = _fit(train[cols].to_numpy(float), train["good_night"].to_numpy(int))
    y_test = part["test"]["good_night"].to_numpy(int)
    pred = (_proba(part["test"][cols].to_numpy(float), med, mean, scale, coef, b) >= best_t).astype(int)
    n_test = len(y_test)
    tp = int(((pred == 1) & (y_test == 1)).sum())
    tn = int(((pred == 0) & (y_test == 0)).sum())
    pos, neg = int((y_test == 1).sum()), int((y_test == 0).sum())
    rec1 = tp / pos if pos else 0.0
    rec0 = tn / neg if neg else 0.0
    return pd.DataFrame([{
        "subject_id": int(pdf["subject_id"].iloc[0]), "threshold": best_t,
        "accuracy": (tp + tn) / n_test if n_test else None,
        "balanced_accuracy": (rec0 + rec1) / 2.0,
        "baseline": max(pos, neg) / n_test if n_test else None,
        "n_train": len(train), "n_test": n_test, "boundary": float(pdf["boundary"].iloc[0]),
        "medians": med.tolist(), "means": mean.tolist(), "scales": scale.tolist(),
        "coefficients": coef.tolist(), "intercept": b, "converged": converged,
    }])


def personal_classifiers(daily: DataFrame, cfg: PipelineConfig = DEFAULT_CONFIG) -> DataFrame:
    """One trained bundle row per subject with more than ``min_validation_rows``
    training rows: threshold, test quality, boundary and model parameters."""
    from somnus.operators.profiling import with_good_label

    rows = split_features(daily, cfg)
    bounds = with_good_label(daily).select("subject_id", "boundary").distinct()
    rows = rows.join(bounds, "subject_id")
    grid, default = tuple(cfg.threshold_grid), cfg.default_threshold
    return rows.select("subject_id", "date", "split", "good_night", "boundary", *MODEL_FEATURES).groupBy(
        "subject_id"
    ).applyInPandas(lambda pdf: train_subject(pdf, grid, default), PERSONAL_SCHEMA)


def personal_summary(bundles: DataFrame) -> DataFrame:
    return bundles.select(
        "subject_id", "threshold", "accuracy", "balanced_accuracy", "baseline", "n_train", "n_test", "boundary"
    )


def save_personal_bundles(bundles: DataFrame, path: str) -> None:
    """One row per subject, sorted within files so that a subject's bundle is found by its id."""
    bundles.withColumn("features", F.array(*[F.lit(f) for f in MODEL_FEATURES])).sortWithinPartitions(
        "subject_id"
    ).write.mode("overwrite").parquet(path)


# The grouped functions above run on executors; shipping this module's code
# with them means executors need numpy and pandas but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
