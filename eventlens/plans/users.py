"""Reports on what users do over time, from the page log (``behavior_log``).

Replayed rows count once and arrival order plays no part. Behaviors count exactly as written.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens.functions.times import floor_div, local_day, seconds_to_ms
from eventlens.sources.tables import behavior_log

VISIT_GAP_S = 1800


def user_visits(spark: SparkSession, data_dir: str, gap_s: int = VISIT_GAP_S) -> DataFrame:
    """Each user's visits: records at most ``gap_s`` apart, with their number, page views and purchases.

    Records within one ``gap_s`` long stretch of the clock always belong together, so they are summed
    up first. Only these sums are put in order by user: 48 a day at most, however busy the user.
    """
    what = F.when(F.col("behavior") == "pv", "v").when(F.col("behavior") == "buy", "b").otherwise("")
    records = behavior_log(spark, data_dir).select("seq", "user_id", "ts_s", what.alias("what")).distinct()
    stretches = records.groupBy("user_id", floor_div("ts_s", gap_s).alias("stretch")).agg(
        F.min("ts_s").alias("first"), F.max("ts_s").alias("last"), F.count(F.lit(1)).alias("actions"),
        F.count_if(F.col("what") == "v").alias("pv"), F.count_if(F.col("what") == "b").alias("buys"))
    in_order = Window.partitionBy("user_id").orderBy("stretch")
    goes_on = F.col("first") - F.lag("last").over(in_order) <= gap_s
    visits = stretches.withColumn("starts", F.when(goes_on, 0).otherwise(1)).withColumn("visit", F.sum("starts").over(in_order))
    return visits.groupBy("user_id", "visit").agg(
        seconds_to_ms(F.min("first")).alias("visit_start_ms"), seconds_to_ms(F.max("last")).alias("visit_end_ms"),
        *[F.sum(c).alias(c) for c in ("actions", "pv", "buys")]).drop("visit")


def item_conversion_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per viewed item: users who viewed it, then put it in the cart, then bought it.

    The first view and the last cart and purchase of a user and item settle nearly all cases. Only
    where a cart came before the first view and others came after it, the first of those others is
    looked up.
    """
    log = behavior_log(spark, data_dir).where(F.col("behavior").isin("pv", "cart", "buy"))

    def when(behavior: str) -> Column:
        return F.when(F.col("behavior") == behavior, F.col("ts_s"))

    pair = ["item_id", "user_id"]
    pairs = log.groupBy(*pair).agg(F.min(when("pv")).alias("viewed"), F.min(when("cart")).alias("first_cart"),
                                   F.max(when("cart")).alias("last_cart"), F.max(when("buy")).alias("bought"))
    pairs = pairs.where("viewed is not null")
    open_cases = pairs.where("first_cart < viewed and last_cart >= viewed and bought >= viewed").select(*pair, "viewed")
    carts = log.where("behavior = 'cart'").select(*pair, "ts_s").distinct()
    found = carts.join(open_cases, pair).where("ts_s >= viewed").groupBy(*pair).agg(F.min("ts_s").alias("later_cart"))
    carted = F.coalesce("later_cart", F.when(F.col("first_cart") >= F.col("viewed"), F.col("first_cart")))
    return pairs.join(found, pair, "left").groupBy("item_id").agg(
        F.count(F.lit(1)).alias("viewers"), F.count_if(F.col("last_cart") >= F.col("viewed")).alias("carters"),
        F.count_if(F.col("bought") >= carted).alias("buyers"))


def user_retention_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Of the users first seen on each local day, how many are active 0, 1, 2 and more days later."""
    days = behavior_log(spark, data_dir).select("user_id", local_day("ts_s").alias("day")).distinct()
    first = F.min("day").over(Window.partitionBy("user_id"))
    cohorts = days.withColumn("first_day", first).groupBy("first_day", F.date_diff("day", "first_day").alias("days_after")).agg(
        F.count(F.lit(1)).alias("users"))
    at_first = F.max(F.when(F.col("days_after") == 0, F.col("users"))).over(Window.partitionBy("first_day"))
    return cohorts.select("first_day", "days_after", "users", (F.col("users") / at_first).alias("retention"))


# The same reports in DuckDB SQL over a view named behavior_log.
USER_VISITS_SQL = """
WITH once AS (SELECT DISTINCT seq, user_id, ts_s, behavior FROM behavior_log),
gaps AS (SELECT *, ts_s - lag(ts_s) OVER (PARTITION BY user_id ORDER BY ts_s, seq) AS gap FROM once),
numbered AS (SELECT *, sum(CASE WHEN gap <= 1800 THEN 0 ELSE 1 END) OVER (PARTITION BY user_id ORDER BY ts_s, seq) AS visit FROM gaps)
SELECT user_id, min(ts_s) * 1000 AS visit_start_ms, max(ts_s) * 1000 AS visit_end_ms, count(*) AS actions,
       count(*) FILTER (behavior = 'pv') AS pv, count(*) FILTER (behavior = 'buy') AS buys
FROM numbered GROUP BY user_id, visit
"""

ITEM_CONVERSION_FUNNEL_SQL = """
WITH viewed AS (SELECT item_id, user_id, min(ts_s) AS t FROM behavior_log WHERE behavior = 'pv' GROUP BY 1, 2),
carted AS (SELECT item_id, user_id, min(ts_s) AS t FROM behavior_log JOIN viewed USING (item_id, user_id)
           WHERE behavior = 'cart' AND ts_s >= t GROUP BY 1, 2),
bought AS (SELECT DISTINCT item_id, user_id FROM behavior_log JOIN carted USING (item_id, user_id) WHERE behavior = 'buy' AND ts_s >= t)
SELECT item_id, count(*) AS viewers, count(c.t) AS carters, count(b.user_id) AS buyers
FROM viewed LEFT JOIN carted c USING (item_id, user_id) LEFT JOIN bought b USING (item_id, user_id) GROUP BY item_id
"""

USER_RETENTION_DAILY_SQL = """
WITH days AS (SELECT DISTINCT user_id, DATE '1970-01-01' + CAST(floor((ts_s + 28800) / 86400) AS INTEGER) AS day FROM behavior_log),
firsts AS (SELECT user_id, min(day) AS first_day FROM days GROUP BY 1),
sizes AS (SELECT first_day, count(*) AS n FROM firsts GROUP BY 1)
SELECT first_day, CAST(day - first_day AS INTEGER) AS days_after, count(*) AS users, count(*) / any_value(n) AS retention
FROM days JOIN firsts USING (user_id) JOIN sizes USING (first_day) GROUP BY 1, 2
"""
