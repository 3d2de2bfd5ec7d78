"""Constants of the pipeline, gathered in one frozen object.

The defaults are the standard rules for one subject's data; every job takes a
``PipelineConfig`` so tests and other deployments can override them.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass, field


# Record type identifiers of the four series the daily table is built from.
HEART_RATE = "HKQuantityTypeIdentifierHeartRate"
STEP_COUNT = "HKQuantityTypeIdentifierStepCount"
ACTIVE_ENERGY = "HKQuantityTypeIdentifierActiveEnergyBurned"
SLEEP_ANALYSIS = "HKCategoryTypeIdentifierSleepAnalysis"

# The fourteen model features, in the order the model consumes them.
MODEL_FEATURES = (
    "prev1_hr", "prev2_hr", "prev3_hr", "prev4_hr",
    "prev5_hr", "prev6_hr", "prev7_hr",
    "rolling7_hr", "rolling3_hr",
    "dow_sin", "dow_cos", "is_weekend",
    "steps_today", "kcal_today",
)

# The twelve columns of the stored daily table, in their stored order.
DAILY_COLUMNS = (
    "date", "sleep_score", "sleep_total_min", "hr_night_avg",
    "steps_total", "active_kcal", "sleep_deep_min", "sleep_rem_min",
    "sleep_awakenings", "data_era", "day_of_week", "month",
)
_WHOLE = {"date": "date", "sleep_awakenings": "bigint", "data_era": "int", "day_of_week": "int", "month": "int"}
# The stored daily table: its subject and the twelve columns, with their types.
DAILY_SCHEMA = ", ".join(["subject_id bigint", *[f"{c} {_WHOLE.get(c, 'double')}" for c in DAILY_COLUMNS]])

# The ten daily columns the score regressor uses as features.
REGRESSION_FEATURES = (
    "sleep_total_min", "hr_night_avg", "steps_total", "active_kcal",
    "sleep_deep_min", "sleep_rem_min", "sleep_awakenings",
    "data_era", "day_of_week", "month",
)


@dataclass(frozen=True)
class PipelineConfig:
    """Tunable constants of the daily build, the model and the scoring rules."""

    timezone: str = "Europe/Prague"
    # Night-time heart rate: hour >= night_start or hour < night_end.
    night_start_hour: int = 22
    night_end_hour: int = 6
    min_night_samples: int = 3
    max_bpm: float = 220.0
    # A sleep segment starting before this local hour belongs to the previous date.
    sleep_date_cutoff_hour: int = 12
    # Nights from this date on carry sleep stages ("era 1").
    era_cutover: _dt.date = _dt.date(2022, 12, 1)
    min_sleep_min: float = 180.0
    max_sleep_min: float = 840.0
    # Days without night heart rate are pruned while more than this many days remain.
    min_days: int = 1500
    frozen_run: int = 5
    watch_pattern: str = "watch"
    # Model training.
    n_lags: int = 7
    train_fraction: float = 0.8
    validation_fraction: float = 0.2
    min_validation_rows: int = 60
    max_iter: int = 4000
    # Threshold grid in hundredths: 0.35, 0.36, ..., 0.66.
    threshold_grid: tuple = field(default_factory=lambda: tuple(i / 100 for i in range(35, 67)))
    default_threshold: float = 0.5
    # Request validation bounds, inclusive.
    hr_bounds: tuple = (30.0, 130.0)
    steps_bounds: tuple = (0.0, 80000.0)
    kcal_bounds: tuple = (0.0, 5000.0)
    # Score regressor (sanity check).
    gbt_trees: int = 200
    gbt_depth: int = 4
    gbt_step: float = 0.05
    gbt_seed: int = 42


DEFAULT_CONFIG = PipelineConfig()
