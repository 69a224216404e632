"""Generic keyed tumbling-window counts and keyed unit projection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.functions.times import window_start


def keyed_units(df: DataFrame, keys: Sequence[str], sep: str = "-", out: str = "key") -> DataFrame:
    """Each row as (composite key, 1): the keys joined with ``sep`` as one text key.

    Joined keys can collide (``a-b`` + ``c`` and ``a`` + ``b-c``); aggregate on the separate key
    columns and use this form only for display or for feeds that expect one key column.
    """
    return df.select(F.concat_ws(sep, *[F.col(k).cast("string") for k in keys]).alias(out),
                     F.lit(1).cast("bigint").alias("units"))


def tumbling_counts(df: DataFrame, keys: Sequence[str | Column], time_col: str, size: int,
                    out: str = "count", start: str = "window_start", end: str | None = "window_end") -> DataFrame:
    """Rows per key and epoch-aligned, half-open window of ``size`` (same unit as ``time_col``).

    Windows without rows are absent. The count is partially aggregated before the shuffle.
    """
    w = df.withColumn(start, window_start(time_col, size))
    counts = w.groupBy(*keys, start).agg(F.count(F.lit(1)).alias(out))
    if end:
        counts = counts.withColumn(end, F.col(start) + F.lit(size))
    return counts
