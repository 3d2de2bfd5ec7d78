"""Streaming over arriving health records: daily activity, night heart rate, nightly sleep.

Devices deliver late, and later exports deliver everything again, so a record may come
back years after it was first counted. Instead of keeping every record in the stream's state,
each batch looks up what was written before for the months that its own records are
from, and writes down what is new. Results are then updated from these new rows alone:
sums are added up, and nights with new sleep segments are computed again from all of theirs.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from somnus.config import ACTIVE_ENERGY, DEFAULT_CONFIG, HEART_RATE, SLEEP_ANALYSIS, PipelineConfig
from somnus.functions import exact_decimal, is_night, sleep_date, sleep_stage, to_number
from somnus.operators import sleep
from somnus.sources.change_log import ChangeLog, added_up, newest
from somnus.sources.records import MEASUREMENT_KEY, parsed_records, with_local_time
from somnus.streaming.common import finished_batches, run_batches

_RECORD = ("record_id bigint, subject_id bigint, record_type string, source string, ts_start double, ts_end double, "
           "value_raw string, date date, local_hour int, month date")
_DAY = "subject_id bigint, date date"
_NIGHT = ("subject_id bigint, sleep_date date, sleep_total_min double, sleep_deep_min double, sleep_rem_min double, "
          "sleep_awakenings bigint, batch bigint")


class ArrivedRecords:
    """The distinct records that a stream has brought, by the month of their date.

    ``key`` tells which records are the same; nulls in it equal each other.
    """

    def __init__(self, spark, path: str, key: tuple[str, ...]):
        self.key, self.log = key, ChangeLog(spark, path, _RECORD, lambda rows: rows, "month")

    def add(self, rows: DataFrame, number: int) -> DataFrame:
        """Write those records of batch ``number`` that no batch before has, and return them."""
        new = rows.dropDuplicates(list(self.key))
        if number:
            known = self._of_months(rows, number).select(*[F.col(k).alias(f"_{k}") for k in self.key])
            new = new.join(known, reduce(Column.__and__, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in self.key]), "left_anti")
        self.log.append(new, number)
        return self.log.batch(number)

    def like(self, rows: DataFrame, by: list[str], number: int) -> DataFrame:
        """All records up to batch ``number`` that share ``by`` with one of ``rows``."""
        return self._of_months(rows, number + 1).join(rows.select(*by).distinct(), by, "left_semi")

    def _of_months(self, rows: DataFrame, batches: int) -> DataFrame:
        months = [r.month for r in rows.select("month").distinct().collect()]
        return self.log.read(batches, lambda stored: stored.where(F.col("month").isin(months)))


def _dated(records: DataFrame, types: tuple[str, ...], cfg: PipelineConfig, date: Column) -> DataFrame:
    """Records of some types with a valid start, and the date that they count for."""
    rows = with_local_time(parsed_records(records.where(F.col("record_type").isin(*types))), cfg=cfg)
    return rows.select("record_id", *MEASUREMENT_KEY, date.alias("date"), "local_hour", F.trunc(date, "month").alias("month"))


def _heart_rate(cfg: PipelineConfig) -> Column:
    value = to_number(F.col("value_raw"))
    return (F.col("record_type") == HEART_RATE) & value.isNotNull() & (value <= cfg.max_bpm)


def daily_activity(records: DataFrame, base: str, cfg: PipelineConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per subject and local date: active energy and heart-rate sample counts
    (records counted once by record_id; copies from other exports kept)."""
    value, hr = to_number(F.col("value_raw")), _heart_rate(cfg)
    energy = (F.col("record_type") == ACTIVE_ENERGY) & value.isNotNull()
    night = is_night(F.col("local_hour"), cfg.night_start_hour, cfg.night_end_hour)
    return _add_up(
        records, (ACTIVE_ENERGY, HEART_RATE), ("record_id",), energy | hr,
        {"active_kcal double": F.sum(F.when(energy, value)), "n_hr bigint": F.count_if(hr), "n_night_hr bigint": F.count_if(hr & night)},
        base, cfg)


def night_heart_rate(records: DataFrame, base: str, cfg: PipelineConfig = DEFAULT_CONFIG) -> DataFrame:
    """Night heart rate per subject and date. Sums are kept and the mean is derived
    when they are read, so it is exact whatever the batch boundaries."""
    value, night = to_number(F.col("value_raw")), is_night(F.col("local_hour"), cfg.night_start_hour, cfg.night_end_hour)
    exact = F.when(night, exact_decimal(value))
    sums = _add_up(
        records, (HEART_RATE,), MEASUREMENT_KEY, _heart_rate(cfg),
        {"n_night bigint": F.count_if(night), "n_exact bigint": F.count(exact), "night_sum decimal(34,10)": F.sum(exact),
         "plain_sum double": F.sum(F.when(night, value))},
        base, cfg)
    # a date with a value too large for exact decimals has the mean of its doubles, as in the batch query
    mean = F.when(F.col("n_exact") == F.col("n_night"), (F.col("night_sum") / F.col("n_night")).cast("double")).otherwise(
        F.col("plain_sum") / F.col("n_night"))
    return sums.select("subject_id", "date", "n_night", F.when(F.col("n_night") >= cfg.min_night_samples, mean).alias("hr_night_avg"))


def _add_up(records: DataFrame, types: tuple[str, ...], key: tuple[str, ...], valid: Column, sums: dict[str, Column],
            base: str, cfg: PipelineConfig) -> DataFrame:
    """Sums per subject and date over the valid records of a stream; ``sums`` maps typed names to aggregates."""
    spark, progress = records.sparkSession, os.path.join(base, "arrivals")
    arrived = ArrivedRecords(spark, os.path.join(base, "records"), key)
    totals = ChangeLog(spark, os.path.join(base, "totals"), ", ".join([_DAY, *sums]), added_up("subject_id", "date"), snapshots=True)

    def apply(batch: DataFrame, number: int) -> None:
        new = arrived.add(_dated(batch, types, cfg, F.col("local_date")), number).where(valid)
        totals.append(new.groupBy("subject_id", "date").agg(*[c.alias(name.split()[0]) for name, c in sums.items()]), number)

    run_batches(records, apply, progress)
    return totals.read(finished_batches(spark, progress))


def nightly_sleep(records: DataFrame, base: str, cfg: PipelineConfig = DEFAULT_CONFIG) -> DataFrame:
    """Sleep minutes and awakenings per subject and night. A late or overlapping segment
    changes how a night's others merge, so its night is computed again from all of them."""
    spark, progress = records.sparkSession, os.path.join(base, "arrivals")
    arrived = ArrivedRecords(spark, os.path.join(base, "records"), MEASUREMENT_KEY)
    nights = ChangeLog(spark, os.path.join(base, "nights"), _NIGHT, newest("subject_id", "sleep_date"), snapshots=True)
    night = sleep_date(F.col("local_date"), F.col("local_hour"), cfg.sleep_date_cutoff_hour)

    def apply(batch: DataFrame, number: int) -> None:
        new = arrived.add(_dated(batch, (SLEEP_ANALYSIS,), cfg, night), number)
        segments = arrived.like(new, ["subject_id", "date"], number).withColumnRenamed("date", "sleep_date").withColumn(
            "stage", sleep_stage(F.col("value_raw")))
        nights.append(sleep.nightly_sleep(segments).withColumn("batch", F.lit(number).cast("bigint")), number)

    run_batches(records, apply, progress)
    return nights.read(finished_batches(spark, progress)).drop("batch")
