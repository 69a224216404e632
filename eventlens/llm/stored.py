"""Intermediate tables in the cluster's shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.storage import new_folder

CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet to a new shared folder and read back: computed once, and not
    recomputed from its source when an executor is lost. The shuffle files behind it go at once."""
    spark = df.sparkSession
    path, before = new_folder(spark, name), spark.conf.get(CLEANUP)
    spark.conf.set(CLEANUP, "true")
    try:
        df.write.parquet(path, compression="zstd")
    finally:
        spark.conf.set(CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)


def broadcast_up_to(df: DataFrame, rows: int) -> DataFrame:
    """``df``, a stored table, marked for broadcast if it has at most ``rows`` rows. Beyond that
    Spark shuffles it."""
    return F.broadcast(df) if df.count() <= rows else df
