"""Sleep-stage classification of sleep-record values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from somnus.functions.values import strip_ws

STAGES = ("deep", "rem", "core", "legacy", "inbed", "awake", "unknown")

# Island groups each stage contributes to. "asleep" unites deep, REM and core;
# "core" alone is kept for the detailed core minutes.
STAGE_GROUPS = {
    "deep": ("deep", "asleep"),
    "rem": ("rem", "asleep"),
    "core": ("core", "asleep"),
    "legacy": ("legacy",),
    "inbed": ("inbed",),
    "awake": ("awake",),
}


def sleep_stage(value: Column) -> Column:
    """Classify a sleep value; the first matching rule wins.

    On the stripped, lowercased text: null -> unknown; contains "deep" or is
    "3" -> deep; contains "rem" or is "4" -> rem; contains "core" or
    "unspecified", or is "1" or "2" -> core; ends with "asleep" -> legacy;
    contains "inbed" or is "0" -> inbed; contains "awake" -> awake; anything
    else -> unknown. Numeric codes must be exact: "3.0" is unknown.
    """
    v = F.lower(strip_ws(value))
    return (
        F.when(value.isNull(), F.lit("unknown"))
        .when(v.contains("deep") | (v == "3"), "deep")
        .when(v.contains("rem") | (v == "4"), "rem")
        .when(v.contains("core") | v.contains("unspecified") | v.isin("1", "2"), "core")
        .when(v.endswith("asleep"), "legacy")
        .when(v.contains("inbed") | (v == "0"), "inbed")
        .when(v.contains("awake"), "awake")
        .otherwise("unknown")
    )


def stage_groups(stage: Column) -> Column:
    """Array of island groups a stage belongs to (empty for unknown)."""
    expr = F.array().cast("array<string>")
    for st, groups in STAGE_GROUPS.items():
        expr = F.when(stage == st, F.array(*[F.lit(g) for g in groups])).otherwise(expr)
    return expr
