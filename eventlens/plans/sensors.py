"""Water-level sensor jobs over ``sensor_readings``.

Each sensor ``id`` is taken exactly as delivered (case and trailing spaces matter) and its readings
are processed in arrival order (``seq``). Event-time windows are epoch-aligned and half-open on
``ts_ms``; arrival-time (processing-time) windows use the stored ``arrival_time``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.times import (
    epoch_ms,
    ms_to_seconds,
    parse_local,
    render_local,
    window_start,
)
from eventlens.operators import alerts, baseline, fold, lateness, running, upkeep
from eventlens.operators.topk import first_arrivals
from eventlens.sources.tables import sensor_readings
from eventlens.storage import new_folder

SENSOR_WINDOW_MS = 5000
DELAY_MS = 2000
LATENESS_MS = 2000
HOUR_MS = 3_600_000
ARRIVAL_WINDOW_MS = 6000
JUMP_THRESHOLD = 10
# Main-channel output of the arrival-window job: a constant marker per window.
BATCH_MARKER = "sss"


def readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return sensor_readings(spark, data_dir)


# ---- running analytics -------------------------------------------------------------------

def level_jump_flags(spark: SparkSession, data_dir: str, threshold: int = JUMP_THRESHOLD) -> DataFrame:
    """Each reading with the sensor's previous non-null level (0 at first) and a jump flag."""
    r = readings(spark, data_dir).select("seq", "id", "vc")
    return running.level_jump_flags(r, threshold=threshold).select("seq", "id", "vc", "prev_vc", "is_jump")


def baseline_deviation_flags(spark: SparkSession, data_dir: str, threshold: int = JUMP_THRESHOLD) -> DataFrame:
    """Each reading compared with the sensor's last unflagged level (from 0); flagged readings
    do not move the baseline."""
    r = readings(spark, data_dir).select("seq", "id", "vc")
    return baseline.baseline_deviation(r, threshold=threshold).select("seq", "id", "vc", "baseline", "is_alert")


def baseline_deviation_alerts(spark: SparkSession, data_dir: str, threshold: int = JUMP_THRESHOLD) -> DataFrame:
    """Only the readings that deviate from the sensor's baseline."""
    flags = baseline_deviation_flags(spark, data_dir, threshold)
    return flags.where(F.col("is_alert")).select("seq", "id", "vc")


def running_distinct_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """After each reading, the ascending set of the sensor's distinct levels so far."""
    r = readings(spark, data_dir).select("seq", "id", "vc")
    return running.running_distinct(r).select("seq", "id", "levels")


def final_distinct_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sensor's final set of distinct levels and its size."""
    sets = running.final_distinct(readings(spark, data_dir).select("id", "vc"))
    return sets.withColumn("n_levels", F.size("levels").cast("int"))


def running_level_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """64-bit cumulative level per sensor after every reading."""
    r = readings(spark, data_dir).select("seq", "id", "vc")
    return running.running_sum(r).select("seq", "id", "vc", "running_sum")


def running_level_aggregate(spark: SparkSession, data_dir: str, how: str = "sum") -> DataFrame:
    """Cumulative aggregate ``how`` (sum by default; also count, min, max, last) per sensor."""
    r = readings(spark, data_dir).select("seq", "id", "vc")
    out = running.running_aggregate(r, how=how, out="running_value")
    if how == "sum":
        out = out.withColumn("running_value", F.col("running_value").cast("bigint"))
    return out.select("seq", "id", "vc", "running_value")


def running_level_average(spark: SparkSession, data_dir: str, average: fold.Aggregate = fold.AVERAGE) -> DataFrame:
    """Average level of each sensor after every reading, or any other aggregate that is passed."""
    r = readings(spark, data_dir).select("seq", "id", "vc")
    return fold.running_fold(r, average, out="running_avg")


def running_top3_levels(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """After each reading, the sensor's ``k`` highest distinct levels so far, highest first."""
    r = readings(spark, data_dir).select("seq", "id", "vc")
    return running.running_top_k(r, k=k).select("seq", "id", "top_levels")


def final_top3_levels(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Each sensor's ``k`` highest distinct levels over the whole table."""
    return running.final_top_k(readings(spark, data_dir).select("id", "vc"), k=k)


def sensor_hourly_upkeep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly levels per sensor from a stored table that one run per arrival day keeps up to date."""
    store = new_folder(spark, "sensor-hours")
    upkeep.merge_new_days(readings(spark, data_dir), store)
    return upkeep.hourly_levels(spark, store)


def dedup_sensor_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-sent readings dropped: the first arrival of each (id, ts_ms, vc)."""
    return first_arrivals(readings(spark, data_dir), ["id", "ts_ms", "vc"])


# ---- windows ----------------------------------------------------------------------------

def _event_window(df: DataFrame, size_ms: int = SENSOR_WINDOW_MS) -> DataFrame:
    return df.withColumn("window_start_ms", window_start("ts_ms", size_ms))


def sensor_window_counts(spark: SparkSession, data_dir: str, size_ms: int = SENSOR_WINDOW_MS) -> DataFrame:
    """Readings per sensor and 5 s event-time window, bounds in epoch seconds."""
    w = _event_window(readings(spark, data_dir).select("id", "ts_ms"), size_ms)
    counts = w.groupBy("id", "window_start_ms").agg(F.count(F.lit(1)).alias("readings"))
    return counts.select("id", ms_to_seconds("window_start_ms").cast("bigint").alias("window_start_s"),
                         ms_to_seconds(F.col("window_start_ms") + size_ms).cast("bigint").alias("window_end_s"),
                         "readings")


def sensor_window_contents(spark: SparkSession, data_dir: str, size_ms: int = SENSOR_WINDOW_MS) -> DataFrame:
    """Every reading of each sensor window: seqs ascending and their levels in the same order."""
    w = _event_window(readings(spark, data_dir).select("id", "ts_ms", "seq", "vc"), size_ms)
    agg = w.groupBy("id", "window_start_ms").agg(
        F.sort_array(F.collect_list(F.struct("seq", "vc"))).alias("_rows"))
    return agg.select("id", "window_start_ms", (F.col("window_start_ms") + size_ms).alias("window_end_ms"),
                      F.col("_rows.seq").alias("seqs"), F.col("_rows.vc").alias("levels"))


def sensor_window_level_stats(spark: SparkSession, data_dir: str, size_ms: int = SENSOR_WINDOW_MS) -> DataFrame:
    """Readings, min, max and mean level per sensor window (levels as they stand)."""
    w = _event_window(readings(spark, data_dir).select("id", "ts_ms", "vc"), size_ms)
    return w.groupBy("id", "window_start_ms").agg(
        F.count(F.lit(1)).alias("readings"), F.min("vc").alias("min_vc"),
        F.max("vc").alias("max_vc"), F.avg("vc").alias("avg_vc"))


def sensor_batches_by_arrival(spark: SparkSession, data_dir: str,
                              size_ms: int = ARRIVAL_WINDOW_MS) -> DataFrame:
    """Per sensor and 6 s arrival-time window: a marker row (main channel) and the window's
    reading seqs (warning channel)."""
    r = readings(spark, data_dir).select("id", "seq", epoch_ms("arrival_time").alias("at_ms"))
    r = r.withColumn("window_start_ms", window_start("at_ms", size_ms))
    agg = r.groupBy("id", "window_start_ms").agg(F.sort_array(F.collect_list("seq")).alias("seqs"))
    return agg.select("id", "window_start_ms", (F.col("window_start_ms") + size_ms).alias("window_end_ms"),
                      F.lit(BATCH_MARKER).alias("marker"), "seqs")


def sensor_level_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 95th percentile level per sensor (rank error about n/accuracy).

    ``percentile_approx`` keeps a bounded quantile summary per sensor that merges before the
    shuffle, so a busy sensor costs no more memory than a quiet one.
    """
    r = readings(spark, data_dir).where(F.col("vc").isNotNull())
    q = F.percentile_approx("vc", [0.5, 0.95], accuracy)
    agg = r.groupBy("id").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return agg.select("id", "n", F.col("_q")[0].cast("int").alias("p50"), F.col("_q")[1].cast("int").alias("p95"))


# ---- late data ----------------------------------------------------------------------------

def tagged_readings(spark: SparkSession, data_dir: str, size_ms: int = SENSOR_WINDOW_MS,
                    delay_ms: int = DELAY_MS, lateness_ms: int = LATENESS_MS) -> DataFrame:
    return lateness.tag_lateness(readings(spark, data_dir), "ts_ms", size_ms, delay_ms, lateness_ms)


def route_late_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every reading tagged on_time, late_accepted or too_late for its 5 s window."""
    return tagged_readings(spark, data_dir).select("seq", "id", "ts_ms", "vc", "status")


def sensor_window_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each window when it fires (revision 0) and once more per accepted late reading."""
    revs = lateness.window_revisions(tagged_readings(spark, data_dir), ["id"], SENSOR_WINDOW_MS)
    return revs.select("id", F.col("window_start").alias("window_start_ms"),
                       F.col("window_end").alias("window_end_ms"), F.col("revision").cast("int"),
                       F.col("count").cast("bigint"), F.col("watermark").alias("watermark_ms"))


def windows_with_late_data(tagged: DataFrame) -> DataFrame:
    kept = tagged.where(F.col("status") != lateness.TOO_LATE)
    counts = kept.groupBy("id", "window_start", "window_end").agg(F.count(F.lit(1)).alias("readings"))
    return counts.select("id", ms_to_seconds("window_start").cast("bigint").alias("window_start_s"),
                         ms_to_seconds("window_end").cast("bigint").alias("window_end_s"), "readings")


def sensor_windows_with_late_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final 5 s window counts over on-time and accepted late readings."""
    return windows_with_late_data(tagged_readings(spark, data_dir))


def too_late_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Side table of the late-data job: too-late readings, unchanged."""
    t = tagged_readings(spark, data_dir)
    return t.where(F.col("status") == lateness.TOO_LATE).select(*readings(spark, data_dir).columns)


def sensor_late_share_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per event-time hour: on-time, late-accepted and too-late readings."""
    t = tagged_readings(spark, data_dir)
    return lateness.status_counts(t, [window_start("ts_ms", HOUR_MS).alias("window_start_ms")])


# ---- timers on the arrival clock ---------------------------------------------------------

def _with_arrival_ms(df: DataFrame) -> DataFrame:
    return df.withColumn("at_ms", epoch_ms("arrival_time"))


def delayed_followups(spark: SparkSession, data_dir: str, delay_ms: int = alerts.DEFAULT_DELAY_MS) -> DataFrame:
    """Echo of each reading at its arrival, plus one follow-up per sensor and due time."""
    r = _with_arrival_ms(readings(spark, data_dir).select("seq", "id", "arrival_time"))
    return alerts.delayed_followups(r, delay_ms=delay_ms).select("kind", "seq", "id", "at_ms")


def level_echo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main output of the alert jobs: every reading's level at its arrival time."""
    r = _with_arrival_ms(readings(spark, data_dir).select("seq", "id", "vc", "arrival_time"))
    return r.select("seq", "id", "vc", "at_ms")


def rising_level_alerts(spark: SparkSession, data_dir: str, delay_ms: int = alerts.DEFAULT_DELAY_MS) -> DataFrame:
    """Alerts due ``delay_ms`` after a rise, unless a non-rising reading arrives first."""
    r = _with_arrival_ms(readings(spark, data_dir).select("seq", "id", "vc", "arrival_time"))
    return alerts.rising_alerts(r, delay_ms=delay_ms, cancel=True).select("id", "rise_seq", "due_ms")


def rising_level_alerts_uncancelled(spark: SparkSession, data_dir: str,
                                    delay_ms: int = alerts.DEFAULT_DELAY_MS) -> DataFrame:
    """One alert per rise, never cancelled."""
    r = _with_arrival_ms(readings(spark, data_dir).select("seq", "id", "vc", "arrival_time"))
    return alerts.rising_alerts(r, delay_ms=delay_ms, cancel=False).select("id", "rise_seq", "due_ms")


# ---- local time text ----------------------------------------------------------------------

def normalize_local_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Device local time text (UTC+08:00) to epoch ms, flagging text that is not a valid time."""
    r = readings(spark, data_dir).select("seq", "reported_at")
    ms, invalid = parse_local("reported_at")
    return r.select("seq", "reported_at", ms.alias("reported_ms"), invalid.alias("is_invalid"))


def render_local_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each reading's event time as UTC+08:00 local text."""
    r = readings(spark, data_dir).select("seq", "ts_ms")
    return r.select("seq", "ts_ms", render_local("ts_ms").alias("local_time"))


# Oracles in DuckDB SQL over a view named sensor_readings.
_RUN = "PARTITION BY id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"

LEVEL_JUMP_FLAGS_SQL = """
SELECT seq, id, vc, prev_vc, CASE WHEN vc IS NULL THEN NULL ELSE abs(vc - prev_vc) >= 10 END AS is_jump
FROM (SELECT seq, id, vc,
             coalesce(CAST(last_value(vc IGNORE NULLS) OVER (PARTITION BY id ORDER BY seq
                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS BIGINT), 0) AS prev_vc
      FROM sensor_readings)
"""

RUNNING_DISTINCT_LEVELS_SQL = f"""
SELECT seq, id, list_sort(list_distinct(list(vc) OVER ({_RUN}))) AS levels FROM sensor_readings
"""

FINAL_DISTINCT_LEVELS_SQL = """
SELECT id, list_sort(list_distinct(list(vc))) AS levels,
       CAST(len(list_distinct(list(vc))) AS INTEGER) AS n_levels
FROM sensor_readings GROUP BY id
"""

RUNNING_LEVEL_SUM_SQL = f"""
SELECT seq, id, vc, CAST(sum(CAST(vc AS BIGINT)) OVER ({_RUN}) AS BIGINT) AS running_sum FROM sensor_readings
"""

RUNNING_LEVEL_AGGREGATE_SQL = f"""
SELECT seq, id, vc, CAST(sum(CAST(vc AS BIGINT)) OVER ({_RUN}) AS BIGINT) AS running_value FROM sensor_readings
"""

RUNNING_TOP3_LEVELS_SQL = f"""
SELECT seq, id, list_slice(list_reverse_sort(list_distinct(list(vc) OVER ({_RUN}))), 1, 3) AS top_levels
FROM sensor_readings
"""

FINAL_TOP3_LEVELS_SQL = """
SELECT id, list_slice(list_reverse_sort(list_distinct(list(vc))), 1, 3) AS top_levels
FROM sensor_readings GROUP BY id
"""

DEDUP_SENSOR_READINGS_SQL = """
SELECT seq, id, ts_ms, vc, arrival_time, reported_at FROM (
  SELECT *, row_number() OVER (PARTITION BY id, ts_ms, vc ORDER BY seq) AS rn FROM sensor_readings)
WHERE rn = 1
"""

SENSOR_WINDOW_COUNTS_SQL = """
SELECT id, (ts_ms - ts_ms % 5000) // 1000 AS window_start_s, (ts_ms - ts_ms % 5000) // 1000 + 5 AS window_end_s,
       count(*) AS readings
FROM sensor_readings GROUP BY 1, 2, 3
"""

SENSOR_WINDOW_CONTENTS_SQL = """
SELECT id, ts_ms - ts_ms % 5000 AS window_start_ms, ts_ms - ts_ms % 5000 + 5000 AS window_end_ms,
       list(seq ORDER BY seq) AS seqs, list(vc ORDER BY seq) AS levels
FROM sensor_readings GROUP BY 1, 2, 3
"""

SENSOR_WINDOW_LEVEL_STATS_SQL = """
SELECT id, ts_ms - ts_ms % 5000 AS window_start_ms, count(*) AS readings,
       min(vc) AS min_vc, max(vc) AS max_vc, avg(vc) AS avg_vc
FROM sensor_readings GROUP BY 1, 2
"""

SENSOR_BATCHES_BY_ARRIVAL_SQL = """
SELECT id, at_ms - at_ms % 6000 AS window_start_ms, at_ms - at_ms % 6000 + 6000 AS window_end_ms,
       'sss' AS marker, list(seq ORDER BY seq) AS seqs
FROM (SELECT id, seq, epoch_us(arrival_time) // 1000 AS at_ms FROM sensor_readings) GROUP BY 1, 2, 3
"""

_TAGGED = """
SELECT *, CASE WHEN m IS NULL OR m < e THEN 'on_time' WHEN m < e + 2000 THEN 'late_accepted'
               ELSE 'too_late' END AS status
FROM (SELECT *, ts_ms - ts_ms % 5000 + 5000 AS e,
             max(ts_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 2000 AS m
      FROM sensor_readings)
"""

ROUTE_LATE_READINGS_SQL = f"SELECT seq, id, ts_ms, vc, status FROM ({_TAGGED})"

SENSOR_WINDOW_REVISIONS_SQL = f"""
WITH t AS ({_TAGGED}),
ontime AS (SELECT id, e - 5000 AS ws, e, count(*) AS c FROM t WHERE status = 'on_time' GROUP BY 1, 2, 3),
late AS (SELECT id, e - 5000 AS ws, e, m, row_number() OVER (PARTITION BY id, e ORDER BY seq) AS r
         FROM t WHERE status = 'late_accepted')
SELECT id, ws AS window_start_ms, e AS window_end_ms, 0 AS revision, c AS count,
       (SELECT min(m) FROM t WHERE t.m >= ontime.e) AS watermark_ms FROM ontime
UNION ALL
SELECT late.id, late.ws, late.e, CAST(r AS INTEGER), coalesce(ontime.c, 0) + r, late.m
FROM late LEFT JOIN ontime ON late.id = ontime.id AND late.e = ontime.e
"""

SENSOR_WINDOWS_WITH_LATE_DATA_SQL = f"""
SELECT id, (e - 5000) // 1000 AS window_start_s, e // 1000 AS window_end_s, count(*) AS readings
FROM ({_TAGGED}) WHERE status <> 'too_late' GROUP BY 1, 2, 3
"""

SENSOR_LATE_SHARE_HOURLY_SQL = f"""
SELECT ts_ms - ts_ms % 3600000 AS window_start_ms,
       CAST(sum(CASE WHEN status = 'on_time' THEN 1 ELSE 0 END) AS BIGINT) AS on_time,
       CAST(sum(CASE WHEN status = 'late_accepted' THEN 1 ELSE 0 END) AS BIGINT) AS late_accepted,
       CAST(sum(CASE WHEN status = 'too_late' THEN 1 ELSE 0 END) AS BIGINT) AS too_late
FROM ({_TAGGED}) GROUP BY 1
"""

DELAYED_FOLLOWUPS_SQL = """
WITH r AS (SELECT seq, id, epoch_us(arrival_time) // 1000 AS at_ms FROM sensor_readings)
SELECT 'reading' AS kind, seq, id, at_ms FROM r
UNION ALL
SELECT DISTINCT 'followup' AS kind, CAST(NULL AS BIGINT) AS seq, id, at_ms + 5000 FROM r
"""

_RISES = """
SELECT id, seq, at_ms, at_ms + 5000 AS due_ms, prev IS NOT NULL AND vc > prev AS rise,
       min(CASE WHEN prev IS NOT NULL AND vc <= prev THEN at_ms END) OVER (
           PARTITION BY id ORDER BY seq ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS next_cancel
FROM (SELECT id, seq, vc, epoch_us(arrival_time) // 1000 AS at_ms,
             lag(vc) OVER (PARTITION BY id ORDER BY seq) AS prev
      FROM sensor_readings WHERE vc IS NOT NULL)
"""

RISING_LEVEL_ALERTS_SQL = f"""
SELECT id, seq AS rise_seq, due_ms FROM ({_RISES})
WHERE rise AND (next_cancel IS NULL OR next_cancel >= due_ms)
"""

RISING_LEVEL_ALERTS_UNCANCELLED_SQL = f"SELECT id, seq AS rise_seq, due_ms FROM ({_RISES}) WHERE rise"

NORMALIZE_LOCAL_TIMES_SQL = """
SELECT seq, reported_at,
       CASE WHEN ok THEN epoch_ms(try_strptime(reported_at, '%Y-%m-%d %H:%M:%S')) - 28800000 END AS reported_ms,
       CASE WHEN reported_at IS NULL THEN false ELSE NOT coalesce(ok, false) END AS is_invalid
FROM (SELECT seq, reported_at,
             regexp_full_match(reported_at, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
             AND try_strptime(reported_at, '%Y-%m-%d %H:%M:%S') IS NOT NULL AS ok
      FROM sensor_readings)
"""

RENDER_LOCAL_TIMES_SQL = """
SELECT seq, ts_ms,
       strftime(make_timestamp(CAST((floor(ts_ms / 1000) + 28800) * 1000000 AS BIGINT)), '%Y-%m-%d %H:%M:%S') AS local_time
FROM sensor_readings
"""

TOO_LATE_READINGS_SQL = f"SELECT seq, id, ts_ms, vc, arrival_time, reported_at FROM ({_TAGGED}) WHERE status = 'too_late'"

LEVEL_ECHO_SQL = "SELECT seq, id, vc, epoch_us(arrival_time) // 1000 AS at_ms FROM sensor_readings"

# On-time readings per sensor and 5 s window (window_start_s): the least a stream with a 2 s
# disorder allowance must count for the window.
SENSOR_WINDOW_COUNTS_ON_TIME_SQL = f"""
SELECT id, (e - 5000) // 1000 AS window_start_s,
       CAST(sum(CASE WHEN status = 'on_time' THEN 1 ELSE 0 END) AS BIGINT) AS not_late
FROM ({_TAGGED}) GROUP BY 1, 2
"""

RUNNING_LEVEL_AVERAGE_SQL = """
SELECT seq, id, vc, avg(vc) OVER (PARTITION BY id ORDER BY seq) AS running_avg FROM sensor_readings
"""

SENSOR_HOURLY_UPKEEP_SQL = """
SELECT id, ts_ms - ts_ms % 3600000 AS window_start_ms, count(*) AS readings, min(vc) AS min_vc, max(vc) AS max_vc,
       avg(vc) AS avg_vc, max(day) AS changed_on
FROM (SELECT id, ts_ms, vc, min(DATE '1970-01-01' + CAST(floor((epoch(arrival_time) + 28800) / 86400) AS INTEGER)) AS day
      FROM sensor_readings GROUP BY id, ts_ms, vc)
GROUP BY 1, 2
"""
