"""Column functions: native Spark expressions, no Python UDFs."""

from somnus.functions.time import (
    epoch_seconds, local_wall_clock, utc_wall_clock, sleep_date, is_night, day_of_week,
)
from somnus.functions.values import to_number, strip_ws, exact_decimal
from somnus.functions.stages import sleep_stage, stage_groups
from somnus.functions.score import sleep_score
from somnus.functions.features import dow_sin, dow_cos, is_weekend, data_era

__all__ = [
    "epoch_seconds", "local_wall_clock", "utc_wall_clock", "sleep_date", "is_night",
    "day_of_week", "to_number", "strip_ws", "exact_decimal", "sleep_stage",
    "stage_groups", "sleep_score", "dow_sin", "dow_cos", "is_weekend", "data_era",
]
