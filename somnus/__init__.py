"""somnus: wearable-health analytics on Apache Spark.

Turns device exports (one row per exported record) and legacy per-type CSV
uploads into clean per-subject daily tables of sleep, night heart rate, steps
and active energy; scores each night; profiles the results; and trains and
applies an MLlib classifier that forecasts a good or bad night, in batch or as
a Structured Streaming job.

Every operator is a DataFrame -> DataFrame transform keyed by ``subject_id``,
so one job serves any number of subjects.
"""

from somnus.config import PipelineConfig, DEFAULT_CONFIG

__all__ = ["PipelineConfig", "DEFAULT_CONFIG"]
