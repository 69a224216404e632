"""Batch jobs that write their result tables.

Every job reads the event tables under ``data_dir`` and writes under ``out_dir``. Jobs with side
outputs (quarantines, too-late rows, blacklist alerts, warning channels) write all channels in one
pass. Run one from the command line with ``python -m eventlens <job> <data_dir> <out_dir>``.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens import sinks
from eventlens.operators import lateness, upkeep
from eventlens.plans import ads, regions, sensors, tokens, traffic
from eventlens.sources import lines as L
from eventlens.sources.tables import raw_lines, sensor_readings
from eventlens.sources.text import feed_lines, file_parts, numbered


def _single(query: Callable[[SparkSession, str], DataFrame], table: str) -> Callable[[SparkSession, str, str], None]:
    def job(spark: SparkSession, data_dir: str, out_dir: str) -> None:
        sinks.write_table(query(spark, data_dir), f"{out_dir}/{table}")

    job.__doc__ = f"Write {table}: {(query.__doc__ or '').strip().splitlines()[0]}"
    return job


def click_quota(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Passed clicks and blacklist alerts as two channels of ``click_quota``."""
    sinks.write_channels(ads.click_quota_channels(spark, data_dir), f"{out_dir}/click_quota")


def sensor_late_data(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Final 5 s window counts over accepted readings, too-late readings to a side table.

    Readings are tagged once and the tags written as a table, which both outputs then read: the
    watermark scan is not recomputed and the lineage is cut at a durable table.
    """
    tagged = sensors.tagged_readings(spark, data_dir)
    sinks.write_table(tagged.drop("window_start", "window_end", "watermark"), f"{out_dir}/_tagged_readings",
                      partition_by=["status"])
    stored = spark.read.parquet(f"{out_dir}/_tagged_readings")
    stored = stored.withColumn("window_start", F.col("ts_ms") - F.pmod("ts_ms", F.lit(sensors.SENSOR_WINDOW_MS)))
    stored = stored.withColumn("window_end", F.col("window_start") + sensors.SENSOR_WINDOW_MS)
    sinks.write_table(sensors.windows_with_late_data(stored), f"{out_dir}/sensor_windows_with_late_data")
    too_late = stored.where(F.col("status") == lateness.TOO_LATE).select(*sensor_readings(spark, data_dir).columns)
    sinks.write_table(too_late, f"{out_dir}/too_late_readings")


def region_late_events(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """All place events with their status, one folder per status (too_late is the side table)."""
    sinks.write_channels(regions.route_late_region_events(spark, data_dir), f"{out_dir}/region_events_by_status",
                         channel="status")


def sensor_batches(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Markers on the main channel, each window's readings on the warning channel."""
    b = sensors.sensor_batches_by_arrival(spark, data_dir)
    main = b.select("id", "window_start_ms", "window_end_ms", F.col("marker").alias("payload"),
                    F.lit(None).cast("bigint").alias("seq"), F.lit("main").alias("channel"))
    warn = b.select("id", "window_start_ms", "window_end_ms", F.lit(None).cast("string").alias("payload"),
                    F.explode("seqs").alias("seq"), F.lit("warning").alias("channel"))
    sinks.write_channels(main.unionByName(warn), f"{out_dir}/sensor_batches_by_arrival")


def sensor_hours(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Merge the arrival days not yet in ``sensor_hours`` into that table; to be run once a day."""
    upkeep.merge_new_days(sensor_readings(spark, data_dir), f"{out_dir}/sensor_hours")


def rising_alerts(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Every reading's level on the main output and the alerts that fired on the side."""
    sinks.write_table(sensors.level_echo(spark, data_dir), f"{out_dir}/level_echo")
    sinks.write_table(sensors.rising_level_alerts(spark, data_dir), f"{out_dir}/rising_level_alerts")


def line_ingest(spark: SparkSession, data_dir: str, out_dir: str, fail_on_malformed: bool = False) -> None:
    """Four typed tables from the raw feeds and the quarantine of rejected lines. Each table's write
    reads only its own feed's lines."""
    _write_feeds(raw_lines(spark, data_dir), out_dir, fail_on_malformed)


def text_ingest(spark: SparkSession, data_dir: str, out_dir: str, fail_on_malformed: bool = False) -> None:
    """Typed tables and quarantine from text files, in one folder per feed under ``data_dir``.

    ``seq`` is a feed's own count of lines, by the day in the files' names, then their paths, then the
    lines in each file. Lines in a folder that is no feed go to the quarantine. The lines as read stay
    in ``lines`` and ``file_parts``, from which :func:`ingested_lines` tells what became of each.
    """
    sinks.write_table(feed_lines(spark, data_dir), f"{out_dir}/lines")
    lines = spark.read.parquet(f"{out_dir}/lines")
    sinks.write_table(file_parts(lines), f"{out_dir}/file_parts")
    _write_feeds(numbered(lines, spark.read.parquet(f"{out_dir}/file_parts")), out_dir, fail_on_malformed)


def _write_feeds(lines: DataFrame, out_dir: str, fail_on_malformed: bool) -> None:
    for feed in L.FEEDS:
        sinks.write_table(L.parse_feed(lines, feed, fail_on_malformed), f"{out_dir}/{feed}")
    sinks.write_table(L.line_rejects(lines), f"{out_dir}/{L.REJECTS}")


def ingested_lines(spark: SparkSession, out_dir: str) -> DataFrame:
    """What became of each text line, from the tables that text ingestion wrote under ``out_dir``:
    ``source``, ``file_day``, ``line_no``, ``line``, ``seq``, ``event_time`` as in the typed table (in
    the feed's own unit) and ``reason`` if the line is in the quarantine."""
    tables = [spark.read.parquet(f"{out_dir}/{name}").select(
        F.lit(name).alias("source"), "seq", F.col(feed.time_column).alias("event_time"), F.lit(None).cast("string").alias("reason"))
        for name, feed in L.FEEDS.items()]
    rejects = spark.read.parquet(f"{out_dir}/{L.REJECTS}").select(
        "source", "seq", F.lit(None).cast("bigint").alias("event_time"), "reason")
    landed = reduce(DataFrame.unionByName, tables, rejects)
    lines = numbered(spark.read.parquet(f"{out_dir}/lines"), spark.read.parquet(f"{out_dir}/file_parts"))
    return lines.join(landed, ["source", "seq"]).select(
        "source", "file_day", "line_no", "line", "seq", "event_time", "reason")


def sensor_lines_lenient(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Lenient sensor parse and the lines it still drops (three fields, bad number)."""
    lines = raw_lines(spark, data_dir)
    sinks.write_table(L.parse_sensors_lenient(lines), f"{out_dir}/sensors_lenient")
    sinks.write_table(L.lenient_sensor_rejects(lines), f"{out_dir}/sensors_lenient_rejects")


JOBS: dict[str, Callable[..., None]] = {
    "page_views_hourly": _single(traffic.page_views_hourly, "page_views_hourly"),
    "page_views_two_stage": _single(traffic.page_views_two_stage, "page_views_two_stage"),
    "dedup_behavior_replays": _single(traffic.dedup_behavior_replays, "behavior_log_dedup"),
    "ad_clicks_per_window": _single(ads.ad_clicks_per_window, "ad_clicks_per_window"),
    "click_quota": click_quota,
    "dedup_ad_click_replays": _single(ads.dedup_ad_click_replays, "ad_click_log_dedup"),
    "level_jump_flags": _single(sensors.level_jump_flags, "level_jump_flags"),
    "sensor_window_counts": _single(sensors.sensor_window_counts, "sensor_window_counts"),
    "sensor_late_data": sensor_late_data,
    "sensor_batches": sensor_batches,
    "sensor_hours": sensor_hours,
    "rising_alerts": rising_alerts,
    "dedup_sensor_readings": _single(sensors.dedup_sensor_readings, "sensor_readings_dedup"),
    "region_window_counts": _single(regions.region_window_counts, "region_window_counts"),
    "region_window_totals": _single(regions.region_window_totals, "region_window_totals"),
    "region_late_events": region_late_events,
    "dedup_region_event_replays": _single(regions.dedup_region_event_replays, "region_events_dedup"),
    "token_counts_by_arrival": _single(tokens.token_counts_by_arrival, "token_counts_by_arrival"),
    "line_ingest": line_ingest,
    "text_ingest": text_ingest,
    "sensor_lines_lenient": sensor_lines_lenient,
}
