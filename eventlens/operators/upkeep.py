"""A stored table of hourly levels per sensor, kept up to date with one run per arrival day.

The store has two tables, and a run adds one folder to each; nothing written is ever changed:

* ``readings/arrived_on=<day>``: the readings that first arrived on that day. A later copy of one is
  recognised by them.
* ``hours/changed_on=<day>``: every hour to which that day brought a new reading, with its values
  corrected over all readings so far. The latest row of an hour is the valid one.

Both are split by event day as well. A run reads back only the event days that its own readings span,
which are one or two unless something comes very late.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens import sinks
from eventlens.functions.times import DEFAULT_OFFSET_S, S_PER_DAY, floor_div, local_day, window_start

HOUR_MS = 3_600_000
_EPOCH = dt.date(1970, 1, 1)
_READINGS = "id string, ts_ms bigint, vc int, event_day int, arrived_on date"
_HOURS = ("id string, window_start_ms bigint, readings bigint, levels bigint, total bigint, min_vc int, max_vc int, "
          "event_day int, changed_on date")


def _table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A table of the store; empty before the first run."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    if folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(folder):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


def _summed(hours: DataFrame) -> DataFrame:
    sums = [F.sum(c).alias(c) for c in ("readings", "levels", "total")]
    return hours.groupBy("event_day", "id", "window_start_ms").agg(*sums, F.min("min_vc").alias("min_vc"), F.max("max_vc").alias("max_vc"))


def _latest(hours: DataFrame) -> DataFrame:
    values = ["readings", "levels", "total", "min_vc", "max_vc", "changed_on"]
    last = hours.groupBy("event_day", "id", "window_start_ms").agg(F.max_by(F.struct(*values), "changed_on").alias("last"))
    return last.select("event_day", "id", "window_start_ms", "last.*")


def merge_day(readings: DataFrame, store: str, day: dt.date, offset_s: int = DEFAULT_OFFSET_S) -> None:
    """Merge the ``readings`` (``id``, ``ts_ms``, ``vc``, ``arrival_time``) that arrived on local
    ``day`` into ``store``. Days are merged in order. A day that is in the store already is left as
    it is, and a run that was stopped is completed by the next one for its day."""
    spark = readings.sparkSession
    hours_folder, readings_folder = f"{store}/hours/changed_on={day}", f"{store}/readings/arrived_on={day}"
    if sinks.committed(readings, hours_folder):
        return
    start = (day - _EPOCH).days * S_PER_DAY - offset_s
    arrived = readings.where((F.col("arrival_time") >= F.timestamp_seconds(F.lit(start)))
                             & (F.col("arrival_time") < F.timestamp_seconds(F.lit(start + S_PER_DAY))))
    event_day = floor_div("ts_ms", S_PER_DAY * 1000).cast("int")
    todays = arrived.select("id", "ts_ms", "vc").distinct().withColumn("event_day", event_day)
    span = F.col("event_day").between(*arrived.agg(F.min(event_day), F.max(event_day)).first())

    seen = _table(spark, f"{store}/readings", _READINGS).where(span & (F.col("arrived_on") < F.lit(day))).alias("seen")
    same = [F.col(f"new.{c}").eqNullSafe(F.col(f"seen.{c}")) for c in ("id", "ts_ms", "vc")]
    sinks.write_batch_once(todays.alias("new").join(seen, same, "left_anti"), readings_folder, ["event_day"])

    new = spark.read.schema(_READINGS).parquet(readings_folder)
    changes = new.groupBy("event_day", "id", window_start("ts_ms", HOUR_MS).alias("window_start_ms")).agg(
        F.count(F.lit(1)).alias("readings"), F.count("vc").alias("levels"), F.sum("vc").alias("total"),
        F.min("vc").alias("min_vc"), F.max("vc").alias("max_vc"))
    stored = _table(spark, f"{store}/hours", _HOURS).where(span)
    stored = _latest(stored.join(changes, ["event_day", "id", "window_start_ms"], "left_semi")).drop("changed_on")
    sinks.write_batch_once(_summed(changes.unionByName(stored)), hours_folder, ["event_day"])


def merge_new_days(readings: DataFrame, store: str, offset_s: int = DEFAULT_OFFSET_S) -> list[dt.date]:
    """Merge every arrival day of ``readings`` that is not in ``store``, one run each; returns them.

    Readings that arrived before a merged day but were not merged themselves are an error, as the
    store would count them on the wrong day.
    """
    arrived = readings.select(local_day(F.unix_seconds("arrival_time"), offset_s).alias("day")).distinct()
    days = sorted(r.day for r in arrived.collect())
    new = [day for day in days if not sinks.committed(readings, f"{store}/hours/changed_on={day}")]
    merged = set(days) - set(new)
    if new and merged and new[0] < max(merged):
        raise ValueError(f"readings of {new[0]} came after {max(merged)} was merged")
    for day in new:
        merge_day(readings, store, day, offset_s)
    return new


def hourly_levels(spark: SparkSession, store: str) -> DataFrame:
    """The hourly table as of the last run: ``id``, ``window_start_ms``, ``readings``, ``min_vc``,
    ``max_vc``, ``avg_vc`` over the levels that are not null, and ``changed_on``, the last day that
    brought the hour a new reading."""
    average = F.when(F.col("levels") > 0, F.col("total") / F.col("levels"))
    return _latest(_table(spark, f"{store}/hours", _HOURS)).select(
        "id", "window_start_ms", "readings", "min_vc", "max_vc", average.alias("avg_vc"), "changed_on")
