"""Place-event counts over ``region_events``: 20 s windows per place, totals and province roll-ups.

Province and city are grouped exactly as written; a null city forms its own group. Replayed rows
count as they stand. Windows are epoch-aligned, half-open 20,000 ms windows on ``ts_ms``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.times import render_local, window_start
from eventlens.operators import lateness
from eventlens.operators.topk import drop_replays
from eventlens.operators.windows import tumbling_counts
from eventlens.sources.tables import region_events

REGION_WINDOW_MS = 20000
DELAY_MS = 1000


def _windowed(spark: SparkSession, data_dir: str, size_ms: int) -> DataFrame:
    ev = region_events(spark, data_dir)
    return ev.withColumn("window_start_ms", window_start("ts_ms", size_ms))


def region_window_counts(spark: SparkSession, data_dir: str, size_ms: int = REGION_WINDOW_MS) -> DataFrame:
    """Events per province, city and window."""
    counts = tumbling_counts(region_events(spark, data_dir), ["province", "city"], "ts_ms", size_ms,
                             out="events", start="window_start_ms", end="window_end_ms")
    return counts.select("province", "city", "window_start_ms", "window_end_ms", "events")


def region_window_totals(spark: SparkSession, data_dir: str, size_ms: int = REGION_WINDOW_MS) -> DataFrame:
    """Events per window over all places.

    Counting per window directly equals summing the per-place counts, with one aggregation.
    """
    counts = tumbling_counts(region_events(spark, data_dir), [], "ts_ms", size_ms,
                             out="events", start="window_start_ms", end="window_end_ms")
    return counts.select("window_start_ms", "window_end_ms", "events")


def province_window_rollup(spark: SparkSession, data_dir: str, size_ms: int = REGION_WINDOW_MS) -> DataFrame:
    """Events per province and window, with the bounds also as UTC+08:00 local text."""
    ev = _windowed(spark, data_dir, size_ms)
    counts = ev.groupBy("province", "window_start_ms").agg(F.count(F.lit(1)).alias("events"))
    end = F.col("window_start_ms") + size_ms
    return counts.select("province", "window_start_ms", end.alias("window_end_ms"),
                         render_local("window_start_ms").alias("window_start_local"),
                         render_local(end).alias("window_end_local"), "events")


def tagged_region_events(spark: SparkSession, data_dir: str, size_ms: int = REGION_WINDOW_MS,
                         delay_ms: int = DELAY_MS) -> DataFrame:
    # rows sharing a seq are replayed copies: scan one row per seq
    return lateness.tag_lateness(region_events(spark, data_dir), "ts_ms", size_ms, delay_ms, 0,
                                 copies_share_order=True)


def route_late_region_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every event tagged on_time or too_late for its window (1 s disorder allowance)."""
    t = tagged_region_events(spark, data_dir)
    return t.select("seq", "province", "city", "ts_ms", "status")


def too_late_region_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Side table: too-late events, unchanged."""
    t = tagged_region_events(spark, data_dir)
    return t.where(F.col("status") == lateness.TOO_LATE).select("seq", "province", "city", "ts_ms")


def dedup_region_event_replays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Region events with replayed copies removed: one row per seq."""
    return drop_replays(region_events(spark, data_dir))


# Oracles in DuckDB SQL over a view named region_events.
REGION_WINDOW_COUNTS_SQL = """
SELECT province, city, ts_ms - ts_ms % 20000 AS window_start_ms, ts_ms - ts_ms % 20000 + 20000 AS window_end_ms,
       count(*) AS events
FROM region_events GROUP BY 1, 2, 3, 4
"""

REGION_WINDOW_TOTALS_SQL = """
SELECT ts_ms - ts_ms % 20000 AS window_start_ms, ts_ms - ts_ms % 20000 + 20000 AS window_end_ms, count(*) AS events
FROM region_events GROUP BY 1, 2
"""

PROVINCE_WINDOW_ROLLUP_SQL = """
SELECT province, ws AS window_start_ms, ws + 20000 AS window_end_ms,
       strftime(make_timestamp((ws // 1000 + 28800) * 1000000), '%Y-%m-%d %H:%M:%S') AS window_start_local,
       strftime(make_timestamp((ws // 1000 + 20 + 28800) * 1000000), '%Y-%m-%d %H:%M:%S') AS window_end_local,
       count(*) AS events
FROM (SELECT province, ts_ms - ts_ms % 20000 AS ws FROM region_events) GROUP BY province, ws
"""

ROUTE_LATE_REGION_EVENTS_SQL = """
SELECT seq, province, city, ts_ms,
       CASE WHEN m IS NULL OR m < ts_ms - ts_ms % 20000 + 20000 THEN 'on_time' ELSE 'too_late' END AS status
FROM (SELECT *, max(ts_ms) OVER (ORDER BY seq RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 1000 AS m
      FROM region_events)
"""

DEDUP_REGION_EVENT_REPLAYS_SQL = "SELECT DISTINCT seq, province, city, ts_ms FROM region_events"

TOO_LATE_REGION_EVENTS_SQL = f"""
SELECT seq, province, city, ts_ms FROM ({ROUTE_LATE_REGION_EVENTS_SQL}) WHERE status = 'too_late'
"""

# Events per 20 s window not behind the 1 s disorder allowance when they arrived: the least a
# stream with that allowance must count for the window.
REGION_WINDOW_TOTALS_NOT_LATE_SQL = """
SELECT ts_ms - ts_ms % 20000 AS window_start_ms,
       CAST(sum(CASE WHEN m IS NULL OR m < ts_ms - ts_ms % 20000 + 20000 + 1000 THEN 1 ELSE 0 END) AS BIGINT) AS not_late
FROM (SELECT ts_ms, max(ts_ms) OVER (ORDER BY seq RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
      FROM region_events)
GROUP BY 1
"""
