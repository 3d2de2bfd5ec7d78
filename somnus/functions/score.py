"""The era-specific nightly sleep score."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def sleep_score(total_min: Column, hr: Column, deep_min: Column, rem_min: Column,
                awakenings: Column, era: Column) -> Column:
    """Score 0..100, rounded half-even to two decimals.

    h = total / 60 and x = max(0, hr - 55).
    Era 0: max(0, 55 - 15|h - 7.5|) + max(0, 45 - 1.5x).
    Era 1: max(0, 35 - 10|h - 7.5|) + max(0, 20 - 0.7x) + deep + rem + wake,
    with deep = min(20, 100 deep/total), rem = min(15, 75 rem/total) when
    total > 0 (else 0) and wake = max(0, 10 - 1.2 awakenings).
    A null total or heart rate gives a null score: ``greatest`` and ``least``
    skip nulls, so they are guarded explicitly.
    """
    h = total_min / 60.0
    x = F.greatest(F.lit(0.0), hr - 55.0)
    dur0 = F.greatest(F.lit(0.0), 55.0 - F.abs(h - 7.5) * 15.0)
    hrt0 = F.greatest(F.lit(0.0), 45.0 - x * 1.5)
    dur1 = F.greatest(F.lit(0.0), 35.0 - F.abs(h - 7.5) * 10.0)
    hrt1 = F.greatest(F.lit(0.0), 20.0 - x * 0.7)
    deep = F.when(total_min > 0, F.least(F.lit(20.0), deep_min / total_min * 100.0)).otherwise(0.0)
    rem = F.when(total_min > 0, F.least(F.lit(15.0), rem_min / total_min * 75.0)).otherwise(0.0)
    wake = F.greatest(F.lit(0.0), 10.0 - F.coalesce(awakenings, F.lit(0)) * 1.2)
    raw = F.when(era == 0, dur0 + hrt0).otherwise(dur1 + hrt1 + deep + rem + wake)
    clamped = F.least(F.lit(100.0), F.greatest(F.lit(0.0), raw))
    return F.when(total_min.isNull() | hr.isNull(), F.lit(None).cast("double")).otherwise(
        F.bround(clamped, 2)
    )
