"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from somnus.session import storage_root


def stored(df: DataFrame) -> DataFrame:
    """The rows of ``df`` written as Parquet and read back, so that a lost
    executor costs no recomputation of what came before."""
    path = new_folder(df.sparkSession, "table")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def new_folder(spark, kind: str) -> str:
    """A path under the shared storage root that nothing else uses."""
    return f"{storage_root(spark).rstrip('/')}/corpus/{kind}-{uuid.uuid4().hex}"
