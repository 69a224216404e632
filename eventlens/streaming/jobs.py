"""Streaming jobs: the batch reports on Structured Streaming, with checkpointed progress and state.

Inputs are landing folders of Parquet files (one table's rows per folder) or of text lines. Every
job writes to a file sink or through ``foreachBatch`` with per-batch folders, so a job stopped at
any point and restarted from its checkpoint neither loses nor repeats rows. Per-key running rules
need micro-batches in arrival (``seq``) order; inside a micro-batch the processors sort by ``seq``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventlens import sinks
from eventlens.functions.times import local_day, with_event_time
from eventlens.operators.lateness import continue_revisions, tag_lateness
from eventlens.sources import lines as L
from eventlens.sources.tables import SCHEMAS
from eventlens.sources.text import file_parts, numbered, stream_feed_lines, with_position
from eventlens.streaming import processors as P

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

# Files per micro-batch for every landing folder of Parquet files, unless the Spark setting
# spark.eventlens.maxFilesPerTrigger says otherwise. It bounds the rows that a stateful processor
# sorts per key and batch. Files are taken oldest first, so the producer must land files in arrival
# (seq) order for the per-key running rules.
MAX_FILES_PER_TRIGGER = 100


def use_rocksdb_state(spark: SparkSession) -> None:
    """Stateful processors need the RocksDB state store; set it before a stateful query starts."""
    key = "spark.sql.streaming.stateStore.providerClass"
    if spark.conf.get(key, None) != ROCKSDB:
        spark.conf.set(key, ROCKSDB)


def read_landing(spark: SparkSession, landing_dir: str, table: str) -> DataFrame:
    """Stream a landing folder of Parquet files holding rows of ``table`` (schema fixed)."""
    files = spark.conf.get("spark.eventlens.maxFilesPerTrigger", str(MAX_FILES_PER_TRIGGER))
    return spark.readStream.schema(SCHEMAS[table]).option("maxFilesPerTrigger", files).parquet(landing_dir)


def _start(df: DataFrame, out_dir: str, checkpoint_dir: str, mode: str = "append",
           available_now: bool = True) -> StreamingQuery:
    w = (df.writeStream.format("parquet").outputMode(mode)
         .option("path", out_dir).option("checkpointLocation", checkpoint_dir))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 second")
    return w.start()


def _start_batches(df: DataFrame, write_batch: Callable[[DataFrame, int], None], checkpoint_dir: str,
                   mode: str = "append", available_now: bool = True) -> StreamingQuery:
    w = df.writeStream.outputMode(mode).foreachBatch(write_batch).option("checkpointLocation", checkpoint_dir)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 second")
    return w.start()


def run_to_end(query: StreamingQuery, timeout_s: float | None = None) -> None:
    """Wait for an ``availableNow`` query to finish its input. With ``timeout_s``, a query that is
    still running then is stopped and a TimeoutError raised."""
    try:
        if timeout_s is None:
            query.awaitTermination()
        elif not query.awaitTermination(timeout_s):
            raise TimeoutError(f"the stream has not finished its input after {timeout_s} s")
    finally:
        query.stop()
    if query.exception() is not None:
        raise query.exception()


# ---- per-sensor running rules ------------------------------------------------------------

def sensor_running(readings: DataFrame, threshold: int = 10, k: int = 3) -> DataFrame:
    """All per-sensor running rules on a stream of readings (one output row per reading)."""
    return readings.select("seq", "id", "vc").groupBy("id").transformWithStateInPandas(
        statefulProcessor=P.SensorRunningProcessor(threshold=threshold, k=k),
        outputStructType=P.SENSOR_RUNNING_SCHEMA, outputMode="Append", timeMode="None")


def start_sensor_running(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str,
                         available_now: bool = True) -> StreamingQuery:
    """Per-sensor running rules (jump flags, running sum, top-3 levels, baseline deviation), one
    output row per reading, with the per-sensor state in the checkpointed state store."""
    use_rocksdb_state(spark)
    rows = sensor_running(read_landing(spark, landing_dir, "sensor_readings"))
    return _start(rows, out_dir, checkpoint_dir, available_now=available_now)


def start_distinct_levels(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str,
                          available_now: bool = True) -> StreamingQuery:
    """Running set of distinct levels per sensor, one output row per reading."""
    use_rocksdb_state(spark)
    r = read_landing(spark, landing_dir, "sensor_readings").select("seq", "id", "vc")
    rows = r.groupBy("id").transformWithStateInPandas(
        statefulProcessor=P.DistinctLevelsProcessor(), outputStructType=P.DISTINCT_LEVELS_SCHEMA,
        outputMode="Append", timeMode="None")
    rows = rows.select(F.explode("seqs").alias("seq"), "id", "levels")
    return _start(rows, out_dir, checkpoint_dir, available_now=available_now)


# ---- windowed counts with watermarks --------------------------------------------------------

def _window_cols(size: str) -> list:
    return [F.unix_millis(F.col("window.start")).alias("window_start_ms"),
            F.unix_millis(F.col("window.end")).alias("window_end_ms")]


def page_views_hourly_stream(log: DataFrame, delay: str = "5 seconds") -> DataFrame:
    views = with_event_time(log.where(F.col("behavior") == "pv"), "ts_s", "s", delay)
    counts = views.groupBy(F.window("event_time", "1 hour")).agg(
        F.count(F.lit(1)).alias("pv"))
    return counts.select(*_window_cols("1 hour"), "pv")


def region_window_totals_stream(events: DataFrame, delay: str = "1 second") -> DataFrame:
    ev = with_event_time(events, "ts_ms", "ms", delay)
    counts = ev.groupBy(F.window("event_time", "20 seconds")).agg(
        F.count(F.lit(1)).alias("events"))
    return counts.select(*_window_cols("20 seconds"), "events")


def sensor_window_counts_stream(readings: DataFrame, delay: str = "2 seconds") -> DataFrame:
    r = with_event_time(readings, "ts_ms", "ms", delay)
    counts = r.groupBy("id", F.window("event_time", "5 seconds")).agg(
        F.count(F.lit(1)).alias("readings"))
    return counts.select("id", F.unix_seconds(F.col("window.start")).alias("window_start_s"),
                         F.unix_seconds(F.col("window.end")).alias("window_end_s"), "readings")


def start_page_views_hourly(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str,
                            available_now: bool = True) -> StreamingQuery:
    """Hourly page views; closed hours are appended once the watermark (highest event time - 5 s)
    passes them."""
    return _start(page_views_hourly_stream(read_landing(spark, landing_dir, "behavior_log")),
                  out_dir, checkpoint_dir, available_now=available_now)


def start_region_window_totals(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str,
                               available_now: bool = True) -> StreamingQuery:
    """20 s place-event totals, appended once the watermark (highest event time - 1 s) passes them."""
    return _start(region_window_totals_stream(read_landing(spark, landing_dir, "region_events")),
                  out_dir, checkpoint_dir, available_now=available_now)


def start_sensor_window_counts(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str,
                               available_now: bool = True) -> StreamingQuery:
    """5 s readings per sensor, appended once the watermark (highest event time - 2 s) passes them."""
    return _start(sensor_window_counts_stream(read_landing(spark, landing_dir, "sensor_readings")),
                  out_dir, checkpoint_dir, available_now=available_now)


# Groups among which late routing spreads the readings of a micro-batch.
LATE_ROUTES = 256


def start_route_late_readings(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str,
                              window_ms: int = 5000, delay_ms: int = 2000, lateness_ms: int = 2000,
                              available_now: bool = True) -> StreamingQuery:
    """Tag every reading against the stream's watermark; the output folder has one folder per
    status, so too-late readings land apart, unchanged. The watermark moves once per micro-batch,
    so statuses have micro-batch resolution."""
    r = with_event_time(read_landing(spark, landing_dir, "sensor_readings"), "ts_ms", "ms",
                        f"{delay_ms} milliseconds")
    schema = P.LATE_STATUS_SCHEMA
    # no state is kept, so a busy sensor's readings need not stay together
    tagged = r.withColumn("route", F.pmod("seq", F.lit(LATE_ROUTES))).groupBy("route").applyInPandasWithState(
        P.late_status_fn(window_ms, delay_ms, lateness_ms), outputStructType=schema,
        stateStructType="unused int", outputMode="append", timeoutConf="NoTimeout")
    w = (tagged.writeStream.format("parquet").outputMode("append").partitionBy("status")
         .option("path", out_dir).option("checkpointLocation", checkpoint_dir))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 second")
    return w.start()


OPEN_WINDOWS = "id string, window_start bigint, window_end bigint, on_time bigint, late bigint, fired boolean, seen bigint"


def start_sensor_window_revisions(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str,
                                  window_ms: int = 5000, delay_ms: int = 2000, lateness_ms: int = 2000,
                                  available_now: bool = True) -> StreamingQuery:
    """Every 5 s window of a sensor when it fires, and again, corrected, for each reading that is late
    but accepted, with the watermark that brought the report.

    The rules are those of the batch report, with a watermark that moves with every reading. What they
    need to know of earlier micro-batches is the highest event time and the windows still open. Each
    micro-batch writes its readings with their status to ``<out>/tagged/batch_id=<n>``, its reports to
    ``<out>/revisions/batch_id=<n>`` and what is open to ``<out>/open/batch_id=<n>``, each once, also
    when it is replayed.
    """
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        before = spark.createDataFrame([], OPEN_WINDOWS)
        if batch_id:
            before = spark.read.schema(OPEN_WINDOWS).parquet(f"{out_dir}/open/batch_id={batch_id - 1}")
        clock = before.where("seen is not null").first()
        seen = clock.seen if clock else None
        highest = max((t for t in (seen, batch.agg(F.max("ts_ms")).first()[0]) if t is not None), default=None)
        if highest is None:
            return
        tagged = tag_lateness(batch, "ts_ms", window_ms, delay_ms, lateness_ms, seen_before=seen)
        sinks.write_batch_once(tagged, f"{out_dir}/tagged/batch_id={batch_id}")
        tagged = spark.read.schema(tagged.schema).parquet(f"{out_dir}/tagged/batch_id={batch_id}")
        revisions, left = continue_revisions(tagged, before.where("seen is null").drop("seen"), ["id"], window_ms,
                                             highest - delay_ms, lateness_ms)
        sinks.write_batch_once(revisions, f"{out_dir}/revisions/batch_id={batch_id}")
        left = left.unionByName(spark.range(1).select(F.lit(highest).cast("bigint").alias("seen")), allowMissingColumns=True)
        sinks.write_batch_once(left, f"{out_dir}/open/batch_id={batch_id}")

    readings = read_landing(spark, landing_dir, "sensor_readings").select("seq", "id", "ts_ms")
    return _start_batches(readings, write_batch, checkpoint_dir, available_now=available_now)


def region_window_counts_stream(events: DataFrame, delay: str = "1 second") -> DataFrame:
    ev = with_event_time(events, "ts_ms", "ms", delay)
    counts = ev.groupBy("province", "city", F.window("event_time", "20 seconds")).agg(
        F.count(F.lit(1)).alias("events"))
    return counts.select("province", "city", *_window_cols("20 seconds"), "events")


def start_region_window_counts(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str,
                               available_now: bool = True) -> StreamingQuery:
    """20 s place-event counts per province and city, appended once the watermark (highest event
    time - 1 s) passes the window."""
    return _start(region_window_counts_stream(read_landing(spark, landing_dir, "region_events")),
                  out_dir, checkpoint_dir, available_now=available_now)


def ad_clicks_per_window_stream(clicks: DataFrame, delay: str = "20 seconds") -> DataFrame:
    c = with_event_time(clicks, "ts_s", "s", delay)
    agg = c.groupBy("user_id", "ad_id", F.window("event_time", "12000 seconds")).agg(
        F.count(F.lit(1)).alias("clicks"),
        F.min_by(F.struct("province", "city", "ts_s"), F.col("seq")).alias("_first"))
    return agg.select("user_id", "ad_id", *_window_cols("12000 seconds"), "clicks",
                      F.col("_first.province").alias("first_province"), F.col("_first.city").alias("first_city"),
                      F.col("_first.ts_s").alias("first_ts_s"))


def start_ad_clicks_per_window(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str,
                               available_now: bool = True) -> StreamingQuery:
    """Clicks per (user, ad) per 12,000 s window with the first-arrived click's details, appended
    once the watermark (highest event time - 20 s) passes the window."""
    return _start(ad_clicks_per_window_stream(read_landing(spark, landing_dir, "ad_click_log")),
                  out_dir, checkpoint_dir, available_now=available_now)


def start_sensor_batches_by_arrival(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str,
                                    size_ms: int = 6000, available_now: bool = False) -> StreamingQuery:
    """Per sensor and 6 s processing-time window: the marker and the window's reading seqs, emitted
    by a timer at the window's end; runs continuously by default so the timers fire."""
    use_rocksdb_state(spark)
    r = read_landing(spark, landing_dir, "sensor_readings").select("seq", "id")
    rows = r.groupBy("id").transformWithStateInPandas(
        statefulProcessor=P.SensorBatchProcessor(size_ms), outputStructType=P.SENSOR_BATCH_SCHEMA,
        outputMode="Append", timeMode="ProcessingTime")
    return _start(rows, out_dir, checkpoint_dir, available_now=available_now)


# ---- processing-time windows ----------------------------------------------------------------

def token_counts_by_arrival_stream(lines: DataFrame, size_ms: int = 10000) -> DataFrame:
    """Token counts per processing-time window of ``size_ms``: each token's count lives in state
    until a processing-time timer at the window's end emits it."""
    from eventlens.plans.tokens import tokens

    t = tokens(lines.select("value")).select("token")
    return t.groupBy("token").transformWithStateInPandas(
        statefulProcessor=P.TokenWindowProcessor(size_ms),
        outputStructType=P.TOKEN_WINDOW_SCHEMA, outputMode="Append", timeMode="ProcessingTime")


def start_token_counts_by_arrival(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str,
                                  size_ms: int = 10000, available_now: bool = False) -> StreamingQuery:
    """Token counts per 10 s processing-time window; runs continuously by default, so window timers
    fire on the clock."""
    use_rocksdb_state(spark)
    lines = read_landing(spark, landing_dir, "token_lines")
    return _start(token_counts_by_arrival_stream(lines, size_ms), out_dir, checkpoint_dir,
                  available_now=available_now)


# ---- click quota ----------------------------------------------------------------------------

# Slots that share the pairs of a user and an ad; a slot's counts are one value in the state store. A
# checkpoint belongs to one number of slots.
QUOTA_SLOTS = 256


def click_quota_stream(clicks: DataFrame, limit: int = 100, keep_days: int = 8) -> DataFrame:
    """Daily quota on a click stream. A late click counts on its own local day. The counts of a slot
    and day are freed ``keep_days`` after their last click was processed; should another click of
    that day still come, they start again."""
    slot = F.pmod(F.hash("user_id", "ad_id"), F.lit(QUOTA_SLOTS))
    c = clicks.select("seq", F.col("user_id").cast("string"), F.col("ad_id").cast("string"),
                      local_day("ts_s").alias("local_day"), slot.alias("slot"))
    rows = c.groupBy("local_day", "slot").transformWithStateInPandas(
        statefulProcessor=P.ClickQuotaProcessor(limit, keep_days * 86_400_000), outputStructType=P.CLICK_QUOTA_SCHEMA,
        outputMode="Append", timeMode="ProcessingTime")
    return rows.withColumns({name: F.col(name).cast("bigint") for name in ("user_id", "ad_id")})


def start_click_quota(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str,
                      limit: int = 100, keep_days: int = 8, available_now: bool = True) -> StreamingQuery:
    """Daily click quota on a click stream: passed clicks and blacklist alerts land in ``out_dir``,
    one folder per ``channel``; a day's counts are freed ``keep_days`` after its last clicks."""
    use_rocksdb_state(spark)
    rows = click_quota_stream(read_landing(spark, landing_dir, "ad_click_log"), limit, keep_days)
    w = (rows.writeStream.format("parquet").outputMode("append").partitionBy("channel")
         .option("path", out_dir).option("checkpointLocation", checkpoint_dir))
    if not available_now:
        return w.trigger(processingTime="1 second").start()
    # State that expires on the clock asks for another batch after every batch, also without new
    # clicks; a run that is to end with its input must not get them.
    key = "spark.sql.streaming.noDataMicroBatches.enabled"
    old = spark.conf.get(key)
    spark.conf.set(key, "false")
    try:
        return w.trigger(availableNow=True).start()
    finally:
        spark.conf.set(key, old)


# ---- processing-time timers ------------------------------------------------------------------

def start_rising_level_alerts(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str,
                              delay_ms: int = 5000, cancel: bool = True,
                              available_now: bool = False) -> StreamingQuery:
    """Echo levels and fire processing-time alerts; runs continuously by default so timers fire."""
    use_rocksdb_state(spark)
    r = read_landing(spark, landing_dir, "sensor_readings").select("seq", "id", "vc")
    rows = r.groupBy("id").transformWithStateInPandas(
        statefulProcessor=P.RisingLevelProcessor(delay_ms, cancel),
        outputStructType=P.RISING_ALERT_SCHEMA, outputMode="Append", timeMode="ProcessingTime")
    return _start(rows, out_dir, checkpoint_dir, available_now=available_now)


def start_delayed_followups(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str,
                            delay_ms: int = 5000, available_now: bool = False) -> StreamingQuery:
    """Echo each reading at its processing time and fire one follow-up per sensor ``delay_ms`` later."""
    use_rocksdb_state(spark)
    r = read_landing(spark, landing_dir, "sensor_readings").select("seq", "id")
    rows = r.groupBy("id").transformWithStateInPandas(
        statefulProcessor=P.FollowupProcessor(delay_ms),
        outputStructType=P.FOLLOWUP_SCHEMA, outputMode="Append", timeMode="ProcessingTime")
    return _start(rows, out_dir, checkpoint_dir, available_now=available_now)


# ---- raw line ingestion -----------------------------------------------------------------------


def _write_feeds(lines: DataFrame, out_dir: str, batch_id: int) -> None:
    for feed in L.FEEDS:
        sinks.write_batch_once(L.parse_feed(lines, feed), f"{out_dir}/{feed}/batch_id={batch_id}")
    sinks.write_batch_once(L.line_rejects(lines), f"{out_dir}/{L.REJECTS}/batch_id={batch_id}")


def start_line_ingest(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str,
                      available_now: bool = True) -> StreamingQuery:
    """Parse a landing folder of raw lines into four typed tables and a quarantine.

    Each micro-batch is written to ``<table>/batch_id=<n>``; a batch replayed after a restart skips
    the folders it already committed, so nothing is written twice.
    """
    lines = read_landing(spark, landing_dir, "raw_lines")
    return _start_batches(lines, lambda batch, n: _write_feeds(batch, out_dir, n), checkpoint_dir, available_now=available_now)


def start_text_ingest(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str,
                      available_now: bool = True) -> StreamingQuery:
    """Parse text files landing in one folder per feed into four typed tables and a quarantine.

    ``seq`` goes on counting a feed's lines across micro-batches and restarts, by the day in the
    files' names, then their paths, then the lines in each file. Files are taken in the order in
    which they landed. A micro-batch first stores its lines as read; everything else is worked out
    from these, so a batch that was stopped in between and runs again gives every line the same
    number. The number to go on from is in the previous batch's ``file_parts``.
    """
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        folder = f"batch_id={batch_id}"
        sinks.write_batch_once(with_position(batch), f"{out_dir}/lines/{folder}")
        lines = spark.read.parquet(f"{out_dir}/lines/{folder}")
        before = spark.read.parquet(f"{out_dir}/file_parts/batch_id={batch_id - 1}") if batch_id else None
        sinks.write_batch_once(file_parts(lines, before), f"{out_dir}/file_parts/{folder}")
        _write_feeds(numbered(lines, spark.read.parquet(f"{out_dir}/file_parts/{folder}")), out_dir, batch_id)

    return _start_batches(stream_feed_lines(spark, landing_dir), write_batch, checkpoint_dir, available_now=available_now)


def ingested_counts(spark: SparkSession, landing_dir: str, out_dir: str) -> DataFrame:
    """Per source value: lines landed, lines parsed into a typed table and lines quarantined."""
    lines = spark.read.schema(SCHEMAS["raw_lines"]).parquet(landing_dir).groupBy("source").agg(
        F.count(F.lit(1)).alias("lines"))
    parsed = None
    for feed in L.FEEDS:
        n = spark.read.parquet(f"{out_dir}/{feed}").select(F.lit(feed).alias("source"))
        parsed = n if parsed is None else parsed.unionByName(n)
    parsed = parsed.groupBy("source").agg(F.count(F.lit(1)).alias("parsed"))
    rejected = spark.read.parquet(f"{out_dir}/{L.REJECTS}").groupBy("source").agg(
        F.count(F.lit(1)).alias("rejected"))
    return (lines.join(parsed, "source", "left").join(rejected, "source", "left")
            .select("source", "lines", F.coalesce("parsed", F.lit(0)).cast("bigint").alias("parsed"),
                    F.coalesce("rejected", F.lit(0)).cast("bigint").alias("rejected")))


# Streaming jobs by name: each starts a query from (spark, landing_dir, out_dir, checkpoint_dir).
STREAM_JOBS = {
    "sensor_running": start_sensor_running,
    "distinct_levels": start_distinct_levels,
    "page_views_hourly": start_page_views_hourly,
    "region_window_totals": start_region_window_totals,
    "region_window_counts": start_region_window_counts,
    "ad_clicks_per_window": start_ad_clicks_per_window,
    "sensor_batches_by_arrival": start_sensor_batches_by_arrival,
    "sensor_window_counts": start_sensor_window_counts,
    "route_late_readings": start_route_late_readings,
    "sensor_window_revisions": start_sensor_window_revisions,
    "token_counts_by_arrival": start_token_counts_by_arrival,
    "click_quota": start_click_quota,
    "rising_level_alerts": start_rising_level_alerts,
    "delayed_followups": start_delayed_followups,
    "line_ingest": start_line_ingest,
    "text_ingest": start_text_ingest,
}
