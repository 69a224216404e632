"""Per-group top-n reports and de-duplication."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], n: int,
                    rank_col: str = "rank") -> DataFrame:
    """Keep the first ``n`` rows of each group by ``order`` and number them 1..n.

    ``row_number() <= n`` lets Spark apply the group limit on each partition before the shuffle,
    so at most ``n`` rows per group and input partition are exchanged.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    ranked = df.withColumn(rank_col, F.row_number().over(w))
    return ranked.where(F.col(rank_col) <= n)


def drop_replays(df: DataFrame, key: str = "seq") -> DataFrame:
    """One row per ``key`` for tables whose rows sharing a key are exact copies."""
    return df.dropDuplicates([key])


def first_arrivals(df: DataFrame, identity: Sequence[str], order: str = "seq") -> DataFrame:
    """Keep, for each identity (nulls compare equal), the row with the smallest ``order``.

    ``min_by`` over a struct of all columns is partially aggregated before the shuffle, so a
    reading re-sent many times costs one row per input partition, not one per copy.
    """
    cols = df.columns
    picked = df.groupBy(*identity).agg(F.min_by(F.struct(*cols), F.col(order)).alias("_row"))
    return picked.select(*[F.col(f"_row.{c}").alias(c) for c in cols])
