"""Yearly back-test of the good-night classifier: train on the past, test on the next year."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from somnus.config import DEFAULT_CONFIG, PipelineConfig
from somnus.models.classifier import fit_splits

SUMMARY = ("year int, n_train bigint, n_test bigint, threshold double, accuracy double, "
           "balanced_accuracy double, baseline double")


def year_splits(features: DataFrame, year: int, cfg: PipelineConfig = DEFAULT_CONFIG) -> DataFrame:
    """Rows up to ``year`` with their split: that year tests, of each subject's n
    earlier rows the last max(min_rows, floor(0.2 n)) validate and the others fit.
    Subjects with no more than min_rows earlier rows are left out."""
    own = Window.partitionBy("subject_id")
    past = F.year("date") < year
    n = F.count_if(past).over(own)
    held = F.greatest(F.lit(cfg.min_validation_rows), F.floor(n * cfg.validation_fraction))
    split = F.when(~past, "test").when(F.row_number().over(own.orderBy("date")) > n - held, "validation").otherwise("fit")
    rows = features.where(F.year("date") <= year)
    return rows.withColumn("split", split).withColumn("_n", n).where(F.col("_n") > cfg.min_validation_rows).drop("_n")


def walk_forward(features: DataFrame, cfg: PipelineConfig = DEFAULT_CONFIG) -> DataFrame:
    """One row per calendar year that has training and test rows: their numbers,
    the tuned threshold, and accuracy, balanced accuracy and majority baseline on
    the test rows. Where all fit rows have one label there is no model, and
    threshold and accuracies are null. No eligible year gives no rows.

    The loop runs once per calendar year, each time as distributed fits.
    """
    features = features.persist()
    out = []
    for (year,) in features.select(F.year("date")).distinct().sort(F.year("date")).collect():
        rows = year_splits(features, year, cfg)
        is_test, good = F.col("split") == "test", F.col("good_night") == 1
        seen = rows.agg(
            F.count_if(~is_test).alias("n_train"), F.count_if(is_test).alias("n_test"), F.count_if(is_test & good).alias("n_good"),
            F.count_distinct(F.when(F.col("split") == "fit", F.col("good_night"))).alias("labels")).first()
        if not seen.n_train or not seen.n_test:
            continue
        baseline = max(seen.n_good, seen.n_test - seen.n_good) / seen.n_test
        threshold = accuracy = balanced = None
        if seen.labels > 1:
            # a partition per ~200k rows keeps the many small optimizer jobs cheap
            rows = rows.repartition(max(1, (seen.n_train + seen.n_test) // 200_000)).persist()
            result = fit_splits(rows, cfg)
            threshold, accuracy, balanced = float(result.threshold), result.metrics["accuracy"], result.metrics["balanced_accuracy"]
            rows.unpersist()
        out.append((year, seen.n_train, seen.n_test, threshold, accuracy, balanced, baseline))
    features.unpersist()
    return features.sparkSession.createDataFrame(out, SUMMARY)
