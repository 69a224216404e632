"""Daily click quota: pass the first clicks of a (user, ad) per local day, blacklist at the limit.

Clicks of one (user, ad, local day) are numbered 1, 2, ... in arrival order. Numbers below the
limit pass on the main channel, the number equal to the limit raises one blacklist alert on a side
channel, and later clicks of that day are suppressed. The local day is part of the key, so counts
reset at local midnight and a late click counts on its own day.

Only the first clicks up to the limit matter, so numbering is a limited row number: Spark keeps that
many clicks of a pair and day per task before the shuffle, and a bot pair sends no more than that.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlens.functions.times import DEFAULT_OFFSET_S, local_day

DEFAULT_LIMIT = 100
WARN_ABOVE = 80
QUOTA_KEYS = ("user_id", "ad_id", "local_day")


def with_local_day(clicks: DataFrame, offset_s: int = DEFAULT_OFFSET_S) -> DataFrame:
    return clicks.withColumn("local_day", local_day("ts_s", offset_s))


def number_clicks(clicks: DataFrame, offset_s: int = DEFAULT_OFFSET_S, up_to: int | None = None) -> DataFrame:
    """Rows ``seq, user_id, ad_id, local_day, click_count``: each click's number within its
    (user, ad, local day) in seq order, copies of a replayed click numbered one after another; with
    ``up_to`` only numbers up to it."""
    days = with_local_day(clicks.select("seq", "user_id", "ad_id", "ts_s"), offset_s)
    number = F.row_number().over(Window.partitionBy(*QUOTA_KEYS).orderBy("seq"))
    numbered = days.select("seq", *QUOTA_KEYS, number.alias("click_count"))
    if up_to is not None:
        numbered = numbered.where(F.col("click_count") <= up_to)
    return numbered.withColumn("click_count", F.col("click_count").cast("bigint"))


def quota_channels(clicks: DataFrame, limit: int = DEFAULT_LIMIT, offset_s: int = DEFAULT_OFFSET_S) -> DataFrame:
    """All quota outputs in one table with a ``channel`` column: ``pass`` for clicks numbered
    below ``limit``, ``blacklist`` for the click numbered ``limit``; later clicks are dropped."""
    kept = number_clicks(clicks, offset_s, up_to=limit)
    channel = F.when(F.col("click_count") < limit, F.lit("pass")).otherwise(F.lit("blacklist"))
    return kept.select(channel.alias("channel"), "seq", "user_id", "ad_id", "local_day", "click_count")


def passed_clicks(clicks: DataFrame, limit: int = DEFAULT_LIMIT,
                  offset_s: int = DEFAULT_OFFSET_S) -> DataFrame:
    return number_clicks(clicks, offset_s, up_to=limit - 1)


def blacklist_alerts(clicks: DataFrame, limit: int = DEFAULT_LIMIT,
                     offset_s: int = DEFAULT_OFFSET_S) -> DataFrame:
    """One alert per (user, ad, day) reaching ``limit`` clicks, with the seq of that click."""
    alerts = number_clicks(clicks, offset_s, up_to=limit).where(F.col("click_count") == limit)
    return alerts.select("user_id", "ad_id", "local_day", "click_count", F.col("seq").alias("alert_seq"))


def daily_summary(clicks: DataFrame, limit: int = DEFAULT_LIMIT,
                  offset_s: int = DEFAULT_OFFSET_S) -> DataFrame:
    """Per local day: all clicks, clicks passed, pairs blacklisted and clicks suppressed.

    Derived from the group sizes alone (two partial aggregations, no numbering): a group of ``c``
    clicks passes ``min(c, limit - 1)``, blacklists once if ``c >= limit`` and suppresses the rest.
    """
    days = with_local_day(clicks.select("user_id", "ad_id", "ts_s"), offset_s)
    groups = days.groupBy(*QUOTA_KEYS).agg(F.count(F.lit(1)).alias("c"))
    c = F.col("c")
    return groups.groupBy("local_day").agg(
        F.sum(c).cast("bigint").alias("clicks"),
        F.sum(F.least(c, F.lit(limit - 1))).cast("bigint").alias("clicks_passed"),
        F.sum(F.when(c >= limit, 1).otherwise(0)).cast("bigint").alias("pairs_blacklisted"),
        F.sum(F.greatest(c - F.lit(limit), F.lit(0))).cast("bigint").alias("clicks_suppressed"),
    )
