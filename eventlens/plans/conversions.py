"""Which ad click led to a purchase.

A purchase is credited to its user's latest click at or before its own second, however long ago; among
clicks of one second, to the one that arrived last. Arrival order plays no other part, and replayed
rows count once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.operators.scan import _CHUNK, prefix_aggregate

# A busy user's rows are split by stretches of about this many seconds.
STRETCH_S = 6 * 3600


def credited_purchases(log: DataFrame, clicks: DataFrame, user: Sequence[str] = ("user_id",)) -> DataFrame:
    """Every purchase in the page log ``log`` (``seq``, ``item_id``, ``behavior``, ``ts_s``) with the click of
    ``clicks`` (``seq``, ``ad_id``, ``ts_s``) that it is credited to: ``user``, ``seq``, ``item_id``, ``ts_s``,
    and ``click_seq``, ``ad_id`` and ``click_ts_s``, which are null if there is none. ``user`` names the
    columns, in both tables, that tell users apart.

    Clicks and purchases of a user are put in one order of time, and each purchase takes the highest
    click so far. This needs one shuffle of both, and no pairs of clicks and purchases are made.
    """
    bought = log.where("behavior = 'buy'").select(*user, "seq", "item_id", "ts_s").distinct()
    click = F.struct("ts_s", "seq", "ad_id")
    clicked = clicks.select(*user, "seq", "ad_id", "ts_s").distinct().select(*user, "ts_s", click.alias("click"))
    both = bought.unionByName(clicked, allowMissingColumns=True)
    latest = prefix_aggregate(both, user, "ts_s", F.col("click"), "max", "latest", tiebreak=[F.col("click").isNull()], rows_per_chunk=STRETCH_S)
    return latest.where("click is null").select(*user, "seq", "item_id", "ts_s", F.col("latest.seq").alias("click_seq"),
                                                F.col("latest.ad_id").alias("ad_id"), F.col("latest.ts_s").alias("click_ts_s")).drop(_CHUNK)


def ad_conversions(credited: DataFrame, clicks: DataFrame, user: Sequence[str] = ("user_id",)) -> DataFrame:
    """Per clicked ad: its clicks, the purchases credited to them and the distinct users who made these."""
    counts = clicks.select("ad_id", "seq").distinct().groupBy("ad_id").agg(F.count(F.lit(1)).alias("clicks"))
    by_user = credited.where("ad_id is not null").groupBy("ad_id", *user).agg(F.count(F.lit(1)).alias("purchases"))
    sales = by_user.groupBy("ad_id").agg(F.sum("purchases").alias("purchases"), F.count(F.lit(1)).alias("buyers"))
    return counts.join(sales, "ad_id", "left").fillna(0, ["purchases", "buyers"])
