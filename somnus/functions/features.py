"""Calendar features shared by training and request scoring."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def dow_sin(dow: Column) -> Column:
    return F.sin(dow * (2.0 * math.pi / 7.0))


def dow_cos(dow: Column) -> Column:
    return F.cos(dow * (2.0 * math.pi / 7.0))


def is_weekend(dow: Column) -> Column:
    """1 for Saturday and Sunday (Monday is 0)."""
    return (dow >= 5).cast("int")


def data_era(date: Column, cutover) -> Column:
    """1 from the cutover date on (nights with sleep stages), else 0."""
    return (date >= F.lit(cutover)).cast("int")
