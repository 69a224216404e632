"""Streaming jobs on small landing folders built by the test: results equal the batch operators
after micro-batches in seq order and a restart from the checkpoint."""

import datetime as dt
import time

import pandas as pd
import pytest
from pyspark.sql import functions as F

from eventlens.operators import baseline, quota, running
from eventlens.sources.tables import SCHEMAS
from eventlens.streaming import jobs as J
from eventlens.streaming import processors as P

# made-up sensor levels for the test: two sensors, nulls, jumps, a repeated level
LEVELS = [("a", 5), ("b", 40), ("a", 20), ("a", None), ("b", 41), ("a", 21), ("a", 6), ("b", 12),
          ("a", 6), ("b", None), ("a", 30), ("b", 2147483647)]


def readings(spark, start, rows):
    t0 = dt.datetime(2026, 3, 2, 8, 0, 0)
    data = [(start + i, k, 1_772_400_000_000 + (start + i) * 500, v, t0 + dt.timedelta(seconds=start + i), None)
            for i, (k, v) in enumerate(rows)]
    return spark.createDataFrame(data, SCHEMAS["sensor_readings"])


@pytest.fixture()
def one_file_per_batch():
    old = J.MAX_FILES_PER_TRIGGER
    J.MAX_FILES_PER_TRIGGER = 1
    yield
    J.MAX_FILES_PER_TRIGGER = old


def land(df, landing):
    df.coalesce(1).write.mode("append").parquet(landing)
    time.sleep(0.05)  # distinct modification times keep the files in landing order


def test_sensor_running_stream_equals_batch_across_batches_and_restart(spark, tmp_path, one_file_per_batch):
    landing, out, ckpt = str(tmp_path / "landing"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    parts = [LEVELS[:4], LEVELS[4:7], LEVELS[7:]]
    start = 0
    for i, part in enumerate(parts):
        land(readings(spark, start, part), landing)
        start += len(part)
        if i == 1:
            land(readings(spark, start, []), landing)
        if i != 1:  # the second part is consumed together with the third, after a restart
            J.run_to_end(J.start_sensor_running(spark, landing, out, ckpt))
    got = spark.read.parquet(out)
    allrows = readings(spark, 0, LEVELS).select("seq", "id", "vc")
    want = (running.level_jump_flags(allrows).join(running.running_sum(allrows).select("seq", "running_sum"), "seq")
            .join(running.running_top_k(allrows).select("seq", "top_levels"), "seq")
            .join(baseline.baseline_deviation(allrows).select("seq", "baseline", "is_alert"), "seq"))
    cols = ["seq", "id", "vc", "prev_vc", "is_jump", "running_sum", "top_levels", "baseline", "is_alert"]
    assert sorted(map(tuple, got.select(cols).collect())) == sorted(map(tuple, want.select(cols).collect()))


def test_distinct_levels_stream_equals_batch_after_a_restart(spark, tmp_path):
    landing, out, ckpt = str(tmp_path / "landing"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    for start, end in ((0, 5), (5, len(LEVELS))):
        land(readings(spark, start, LEVELS[start:end]), landing)
        J.run_to_end(J.start_distinct_levels(spark, landing, out, ckpt))
    want = running.running_distinct(readings(spark, 0, LEVELS)).select("seq", "id", "levels")
    got = spark.read.parquet(out).select(want.columns)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


class KeptState:
    """State of one key, held in memory, in place of a stream's state store."""

    def __init__(self):
        self.kept = {}

    def getMapState(self, name, key_schema, value_schema):
        return self

    def exists(self):
        return bool(self.kept)

    def keys(self):
        return iter(list(self.kept))

    def updateValue(self, key, value):
        self.kept[key] = value


def test_distinct_levels_of_a_busy_sensor_are_not_repeated_per_reading():
    n, levels = 50_000, 200
    frames = [pd.DataFrame({"seq": range(i, i + 10_000), "id": "a", "vc": [j % levels for j in range(i, i + 10_000)]})
              for i in range(0, n, 10_000)]
    processor = P.DistinctLevelsProcessor()
    processor.init(KeptState())
    out = list(processor.handleInputRows(("a",), iter(frames), None))
    assert max(sum(map(len, frame["levels"])) for frame in out) < 100_000
    assert sorted(seq for frame in out for seqs in frame["seqs"] for seq in seqs) == list(range(n))
    assert out[-1]["levels"].iloc[-1] == list(range(levels))


class KeptValue:
    """Value state and timers of one key, held in memory, in place of a stream's state store."""

    def __init__(self):
        self.value, self.timers, self.timer_calls = None, set(), 0

    def getValueState(self, name, schema, ttl_ms=None):
        return self

    def exists(self):
        return self.value is not None

    def get(self):
        return self.value

    def update(self, value):
        self.value = value

    def listTimers(self):
        return iter(self.timers)

    def registerTimer(self, at_ms):
        self.timer_calls += 1
        self.timers.add(at_ms)

    def deleteTimer(self, at_ms):
        self.timer_calls += 1
        self.timers.remove(at_ms)


@pytest.mark.parametrize("cancel", [True, False])
def test_rising_alerts_of_a_busy_sensor_need_few_timer_calls(cancel):
    """Made-up levels that go up and down, the last one up; then a level that is not higher."""
    kept = KeptValue()
    processor = P.RisingLevelProcessor(delay_ms=5000, cancel=cancel)
    processor.init(kept)
    frames = [pd.DataFrame({"seq": range(i, i + 1000), "id": "a", "vc": [1, 2] * 500}) for i in range(0, 10_000, 1000)]
    out = list(processor.handleInputRows(("a",), iter(frames), P.TimerValues(1000, 0)))
    assert sorted(seq for frame in out for seq in frame["seq"]) == list(range(10_000))
    assert kept.timers == {6000} and kept.timer_calls == 1
    last = pd.DataFrame({"seq": [10_000], "id": "a", "vc": [2]})
    list(processor.handleInputRows(("a",), iter([last]), P.TimerValues(2000, 0)))
    assert kept.timers == (set() if cancel else {6000})


def test_click_quota_takes_and_gives_the_clicks_of_many_pairs_in_one_frame():
    kept, day = KeptValue(), dt.date(2026, 3, 3)
    processor = P.ClickQuotaProcessor(limit=3)
    processor.init(kept)
    for start in (0, 4000):  # two clicks of every pair, then two more
        clicks = pd.DataFrame({"seq": range(start, start + 4000), "user_id": [str(i % 2000) for i in range(4000)], "ad_id": "7"})
        out = list(processor.handleInputRows((day, 0), iter([clicks[:3000], clicks[3000:]]), None))
        assert len(out) == 1
    assert out[0]["channel"].tolist() == ["blacklist"] * 2000
    assert sorted(out[0]["seq"]) == list(range(4000, 6000))


def test_click_quota_stream_keeps_long_ids_beside_missing_ones(spark, tmp_path):
    landing, out, ckpt = str(tmp_path / "landing"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    users = [2**53 + 1, None, 2**53, None, 2**53 + 1]
    clicks = spark.createDataFrame([(i, u, 9, "p", "c", 1772467200) for i, u in enumerate(users)], SCHEMAS["ad_click_log"])
    land(clicks, landing)
    J.run_to_end(J.start_click_quota(spark, landing, out, ckpt))
    got = spark.read.parquet(out).select("seq", "user_id", "click_count").collect()
    assert sorted(map(tuple, got)) == [(0, 2**53 + 1, 1), (1, None, 1), (2, 2**53, 1), (3, None, 2), (4, 2**53 + 1, 2)]


def test_click_quota_stream_equals_batch(spark, tmp_path):
    landing, out, ckpt = str(tmp_path / "landing"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    midnight = 1772467200  # 2026-03-03 00:00:00 at UTC+08:00
    # made-up clicks for the test: one pair crossing the limit, a replayed click, a new local day
    rows = [(i, 7, 9, "p", "c", midnight - 500 + i) for i in range(103)]
    rows += [(50, 7, 9, "p", "c", midnight - 450), (200, 7, 9, "p", "c", midnight + 5), (201, 8, 9, "p", None, midnight)]
    clicks = spark.createDataFrame(rows, SCHEMAS["ad_click_log"])
    land(clicks.where(F.col("seq") < 60), landing)
    J.run_to_end(J.start_click_quota(spark, landing, out, ckpt, limit=100))
    land(clicks.where(F.col("seq") >= 60), landing)
    J.run_to_end(J.start_click_quota(spark, landing, out, ckpt, limit=100))
    got = spark.read.parquet(out).select("channel", "seq", "user_id", "ad_id", "local_day", "click_count")
    want = quota.quota_channels(clicks, limit=100)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_click_quota_keeps_the_counts_of_many_pairs_in_few_state_values(spark, tmp_path):
    """Made-up clicks of 3,000 pairs on one day, again after a restart."""
    landing, out, ckpt = str(tmp_path / "landing"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    clicks = spark.range(6000).selectExpr("id as seq", "id % 3000 as user_id", "id % 7 as ad_id", "'p' as province",
                                          "'c' as city", "1772467200L as ts_s")
    for part in (clicks.where("seq < 4000"), clicks.where("seq >= 4000")):
        land(part, landing)
        query = J.start_click_quota(spark, landing, out, ckpt, limit=2)
        J.run_to_end(query)
    assert query.lastProgress["stateOperators"][0]["numRowsTotal"] <= 2 * J.QUOTA_SLOTS
    columns = ["channel", "seq", "user_id", "ad_id", "local_day", "click_count"]
    got = spark.read.parquet(out).select(columns).collect()
    want = quota.quota_channels(clicks, limit=2).select(columns).collect()
    assert sorted(map(tuple, got)) == sorted(map(tuple, want))


def test_stream_lines_keeps_lines_and_stamps_arrival(spark, tmp_path):
    from eventlens.sources.text import stream_lines

    landing = tmp_path / "landing"
    landing.mkdir()
    # made-up sensor feed lines for the test, one of them blank
    (landing / "part-0.txt").write_text("ws-1,1000,5\n\nws-1,1500,7\n")
    lines = stream_lines(spark, str(landing), source="sensors")
    q = (lines.writeStream.format("parquet").option("path", str(tmp_path / "out"))
         .option("checkpointLocation", str(tmp_path / "ckpt")).trigger(availableNow=True).start())
    J.run_to_end(q)
    got = spark.read.parquet(str(tmp_path / "out"))
    assert sorted(r.line for r in got.collect()) == ["", "ws-1,1000,5", "ws-1,1500,7"]
    assert got.where(F.col("arrival_time").isNull() | (F.col("source") != "sensors")).count() == 0


def test_late_click_counts_on_its_own_day(spark, tmp_path):
    landing, out, ckpt = (str(tmp_path / n) for n in ("late-landing", "late-out", "late-ckpt"))
    schema = "seq bigint, user_id bigint, ad_id bigint, province string, city string, ts_s bigint"
    noon = 1772380800 + 12 * 3600
    batches = [[(1, noon), (2, noon + 86400)], [(3, noon - 4 * 3600), (4, noon + 5)]]
    for batch in batches:
        rows = [(seq, 1, 1, "p", "c", ts) for seq, ts in batch]
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(landing)
        J.run_to_end(J.start_click_quota(spark, landing, out, ckpt, limit=3))
    columns = ["channel", "seq", "local_day", "click_count"]
    got = spark.read.parquet(out).select(columns).collect()
    want = quota.quota_channels(spark.read.parquet(landing), limit=3).select(columns).collect()
    assert sorted(map(tuple, got)) == sorted(map(tuple, want)) and len(got) == 4


def test_wrongly_dated_clicks_make_no_others_vanish(spark, tmp_path):
    """Made-up clicks: the first is dated far ahead, some of those after it a month back."""
    landing, out, ckpt = (str(tmp_path / n) for n in ("landing", "out", "ckpt"))
    noon = 1772380800 + 12 * 3600
    batches = [[(1, noon + 400 * 86400), (2, noon)], [(3, noon), (4, noon - 30 * 86400)], [(5, noon + 5), (6, noon - 30 * 86400)]]
    for batch in batches:
        rows = [(seq, 1, 1, "p", "c", ts) for seq, ts in batch]
        land(spark.createDataFrame(rows, SCHEMAS["ad_click_log"]), landing)
        J.run_to_end(J.start_click_quota(spark, landing, out, ckpt, limit=3))
    columns = ["channel", "seq", "local_day", "click_count"]
    want = quota.quota_channels(spark.read.parquet(landing), limit=3).select(columns).collect()
    assert sorted(map(tuple, spark.read.parquet(out).select(columns).collect())) == sorted(map(tuple, want))
    assert len(want) == 6


def test_reaching_the_time_limit_is_an_error():
    class Running:
        stopped = False

        def awaitTermination(self, seconds):
            return False

        def stop(self):
            self.stopped = True

    query = Running()
    with pytest.raises(TimeoutError):
        J.run_to_end(query, timeout_s=1)
    assert query.stopped


def test_window_revisions_continue_across_batches(spark, tmp_path, one_file_per_batch):
    """Made-up readings, some late and some too late, one micro-batch for every few of them."""
    from eventlens.operators import lateness

    landing, out, ckpt = (str(tmp_path / n) for n in ("landing", "out", "ckpt"))
    times = [1000, 2500, 4000, 6900, 4900, 7200, 4950, 9100, 3000, 11900, 12000, 9900, 14100, 9950, 30000, 29000, 31000]
    rows = [(i, "ab"[i % 3 % 2], t, i, None, None) for i, t in enumerate(times)]
    for start in range(0, len(rows), 4):
        land(spark.createDataFrame(rows[start:start + 4], SCHEMAS["sensor_readings"]), landing)
        if start % 8:
            J.run_to_end(J.start_sensor_window_revisions(spark, landing, out, ckpt))
    J.run_to_end(J.start_sensor_window_revisions(spark, landing, out, ckpt))
    tagged = lateness.tag_lateness(spark.createDataFrame(rows, SCHEMAS["sensor_readings"]), "ts_ms", 5000, 2000, 2000)
    want = lateness.window_revisions(tagged, ["id"], 5000).where("watermark is not null")
    got = spark.read.parquet(f"{out}/revisions").select(want.columns)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
    assert want.where("revision > 0").count() > 1
