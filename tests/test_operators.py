"""Hand-built cases for each operator, including odd rows (nulls, copies, dirty text)."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from eventlens.functions.text import split_fields, strict_integer
from eventlens.functions.times import local_day, parse_local, render_local
from eventlens.operators import alerts, baseline, lateness, quota, running
from eventlens.operators.scan import with_chunks
from eventlens.plans.tokens import tokens
from eventlens.sources import lines as L

SENSOR = "seq bigint, id string, vc int"


def sensor_rows(spark, levels, key="s"):
    return spark.createDataFrame([(i, key, v) for i, v in enumerate(levels)], SENSOR)


def by_seq(df, col):
    return [r[col] for r in df.orderBy("seq").collect()]


def test_split_fields_drops_trailing_empty_fields(spark):
    df = spark.createDataFrame([("a,,b,,",), (",,",), ("",), ("a,1,",), ("x",)], "line string")
    got = [r[0] for r in df.select(split_fields("line")).collect()]
    assert got == [["a", "", "b"], [], [""], ["a", "1"], ["x"]]


def test_tokens_keep_case_spaces_and_empty_tokens(spark):
    df = spark.createDataFrame([(1, "a,,b,,"), (2, ",,"), (3, ""), (4, "Amber, amber,δέλτα")],
                               "seq bigint, value string")
    got = [(r.seq, r.pos, r.token) for r in tokens(df).orderBy("seq", "pos").collect()]
    assert got == [(1, 1, "a"), (1, 2, ""), (1, 3, "b"), (3, 1, ""),
                   (4, 1, "Amber"), (4, 2, " amber"), (4, 3, "δέλτα")]


def raw(spark, rows):
    return spark.createDataFrame(
        [(i, src, dt.datetime(2026, 3, 2), line) for i, (src, line) in enumerate(rows)],
        "seq bigint, source string, arrival_time timestamp, line string")


def test_strict_sensor_parse_and_rejects(spark):
    # made-up feed lines for the test, some deliberately malformed
    df = raw(spark, [("sensors", "a,1,2,9"), ("sensors", "a,1"), ("sensors", "a,x,2"),
                     ("sensors", "a, 5,2"), ("sensors", "a,99999999999999999999,2"),
                     ("sensors", "a,+7,-3"), ("sensors", "a,1,3000000000"), ("mystery", "a,1,2")])
    ok = [(r.seq, r.id, r.ts_ms, r.vc) for r in L.parse_feed(df, "sensors").orderBy("seq").collect()]
    assert ok == [(0, "a", 1, 2), (5, "a", 7, -3)]
    rej = {r.seq: r.reason for r in L.line_rejects(df).collect()}
    assert rej == {1: "too_few_fields", 2: "bad_number", 3: "bad_number", 4: "bad_number",
                   6: "bad_number", 7: "unknown_source"}


def test_lenient_sensor_parse_uses_sentinel(spark):
    # made-up feed lines for the test, some deliberately malformed
    df = raw(spark, [("sensors", "a,1,2,"), ("sensors", "a,1,2,9"), ("sensors", "a,1,"),
                     ("sensors", ""), ("sensors", "a,x,2"), ("sensors", ",,")])
    got = [(r.seq, r.id, r.ts_ms, r.vc, r.is_malformed)
           for r in L.parse_sensors_lenient(df).orderBy("seq").collect()]
    assert got == [(0, "a", 1, 2, False), (1, "0", 2, 2, True), (2, "0", 2, 2, True),
                   (3, "0", 2, 2, True), (5, "0", 2, 2, True)]


def test_parse_can_fail_on_malformed_lines(spark):
    # made-up feed lines for the test; the second is deliberately short
    df = raw(spark, [("user_behavior", "1,2,3,pv,4"), ("user_behavior", "1,2,3,pv")])
    assert L.parse_feed(df, "user_behavior").count() == 1
    with pytest.raises(Exception):
        L.parse_feed(df, "user_behavior", fail_on_malformed=True).collect()


@pytest.mark.parametrize("rows_per_chunk", [1, 2, 1_000_000])
def test_level_jump_flags(spark, rows_per_chunk):
    df = sensor_rows(spark, [10, 19, 29, 20])
    out = running.level_jump_flags(df, rows_per_chunk=rows_per_chunk)
    assert by_seq(out, "is_jump") == [True, False, True, False]
    df = sensor_rows(spark, [5, 20, None, 21, 6])
    out = running.level_jump_flags(df, rows_per_chunk=rows_per_chunk)
    assert by_seq(out, "is_jump") == [False, True, None, False, True]
    assert by_seq(out, "prev_vc") == [0, 5, 20, 20, 21]


def test_baseline_deviation(spark):
    out = baseline.baseline_deviation(sensor_rows(spark, [5, 20, 21, 6]))
    assert by_seq(out, "is_alert") == [False, True, True, False]
    assert by_seq(out, "baseline") == [0, 5, 5, 5]
    out = baseline.baseline_deviation(sensor_rows(spark, [None, 12, 3, None, 30]))
    assert by_seq(out, "is_alert") == [None, True, False, None, True]


@pytest.mark.parametrize("rows_per_chunk", [1, 2, 1_000_000])
def test_running_distinct_sum_and_top_k(spark, rows_per_chunk):
    out = running.running_distinct(sensor_rows(spark, [3, 1, None, 3]), rows_per_chunk=rows_per_chunk)
    assert by_seq(out, "levels") == [[3], [1, 3], [1, 3], [1, 3]]
    out = running.running_sum(sensor_rows(spark, [2147483647, 1, None]), rows_per_chunk=rows_per_chunk)
    assert by_seq(out, "running_sum") == [2147483647, 2147483648, 2147483648]
    out = running.running_top_k(sensor_rows(spark, [5, 5, 9, 1, None, 7]), rows_per_chunk=rows_per_chunk)
    assert by_seq(out, "top_levels") == [[5], [5], [9, 5], [9, 5, 1], [9, 5, 1], [9, 7, 5]]


def test_running_aggregates_start_empty_for_null_levels(spark):
    out = running.running_top_k(sensor_rows(spark, [None, 4]))
    assert by_seq(out, "top_levels") == [[], [4]]
    out = running.running_distinct(sensor_rows(spark, [None, 4]))
    assert by_seq(out, "levels") == [[], [4]]


def test_final_top_k_and_sets_per_key(spark):
    df = spark.createDataFrame([(0, "a", 1), (1, "a", 7), (2, "a", 7), (3, "a", 3), (4, "a", 5),
                                (5, "b", None)], SENSOR)
    top = {r.id: r.top_levels for r in running.final_top_k(df).collect()}
    assert top == {"a": [7, 5, 3], "b": []}
    sets = {r.id: r.levels for r in running.final_distinct(df).collect()}
    assert sets == {"a": [1, 3, 5, 7], "b": []}


def test_lateness_and_revisions(spark):
    times = [101000, 107000, 102000, 109000, 109500, 103000]
    df = spark.createDataFrame([(i, "s", t) for i, t in enumerate(times)], "seq bigint, id string, ts_ms bigint")
    tagged = lateness.tag_lateness(df, "ts_ms", 5000, 2000, 2000)
    assert by_seq(tagged, "status") == ["on_time", "on_time", "late_accepted", "on_time", "on_time", "too_late"]
    revs = sorted((r.window_start, r.revision, r["count"], r.watermark)
                  for r in lateness.window_revisions(tagged, ["id"], 5000).collect())
    assert revs == [(100000, 0, 1, 105000), (100000, 1, 2, 105000), (105000, 0, 3, None)]


def test_copies_share_a_lateness_status(spark):
    rows = [(1, 1000), (2, 30000), (3, 1500), (3, 1500), (4, 40000)]
    df = spark.createDataFrame(rows, "seq bigint, ts_ms bigint")
    tagged = lateness.tag_lateness(df, "ts_ms", 20000, 1000, 0)
    assert sorted((r.seq, r.status) for r in tagged.collect()) == [
        (1, "on_time"), (2, "on_time"), (3, "too_late"), (3, "too_late"), (4, "on_time")]


def test_click_quota_resets_at_local_midnight(spark):
    midnight = 1772467200  # 2026-03-03 00:00:00 at UTC+08:00
    rows = [(i, 7, 9, midnight - 200 + i) for i in range(101)] + [(101, 7, 9, midnight)]
    df = spark.createDataFrame(rows, "seq bigint, user_id bigint, ad_id bigint, ts_s bigint")
    ch = quota.quota_channels(df).collect()
    passed = sorted((r.local_day, r.click_count) for r in ch if r.channel == "pass")
    black = [(r.seq, r.click_count) for r in ch if r.channel == "blacklist"]
    assert len(passed) == 100 and black == [(99, 100)]
    assert passed[-1] == (dt.date(2026, 3, 3), 1)
    alerts_df = quota.blacklist_alerts(df).collect()
    assert [(r.alert_seq, r.click_count, r.local_day) for r in alerts_df] == [(99, 100, dt.date(2026, 3, 2))]
    summary = {r.local_day: (r.clicks, r.clicks_passed, r.pairs_blacklisted, r.clicks_suppressed)
               for r in quota.daily_summary(df).collect()}
    assert summary == {dt.date(2026, 3, 2): (101, 99, 1, 1), dt.date(2026, 3, 3): (1, 1, 0, 0)}


def test_replayed_click_is_numbered_after_its_twin(spark):
    rows = [(1, 7, 9, 100), (2, 7, 9, 101), (2, 7, 9, 101), (3, 7, 9, 102)]
    df = spark.createDataFrame(rows, "seq bigint, user_id bigint, ad_id bigint, ts_s bigint")
    got = sorted((r.seq, r.click_count) for r in quota.number_clicks(df).collect())
    assert got == [(1, 1), (2, 2), (2, 3), (3, 4)]


def test_delayed_followups_fire_once_per_key_and_time(spark):
    df = spark.createDataFrame([(1, "s", 1000), (2, "s", 1000), (3, "t", 1000)],
                               "seq bigint, id string, at_ms bigint")
    got = sorted((r.kind, r.id, r.at_ms) for r in alerts.delayed_followups(df).collect())
    assert got == [("followup", "s", 6000), ("followup", "t", 6000),
                   ("reading", "s", 1000), ("reading", "s", 1000), ("reading", "t", 1000)]


@pytest.mark.parametrize("rows_per_chunk", [1, 1_000_000])
def test_rising_level_alerts(spark, rows_per_chunk):
    rows = [(0, "s", 1, 0), (1, "s", 2, 1000), (2, "s", 2, 3000), (3, "s", None, 3500), (4, "s", 5, 10000)]
    df = spark.createDataFrame(rows, "seq bigint, id string, vc int, at_ms bigint")
    got = [(r.rise_seq, r.due_ms) for r in alerts.rising_alerts(df, rows_per_chunk=rows_per_chunk).collect()]
    assert got == [(4, 15000)]
    got = sorted((r.rise_seq, r.due_ms) for r in alerts.rising_alerts(df, cancel=False).collect())
    assert got == [(1, 6000), (4, 15000)]


def test_local_time_round_trip(spark):
    # made-up device clock texts for the test, some deliberately invalid
    df = spark.createDataFrame([("2021-08-31 17:15:43",), (None,), ("2021-02-30 10:00:00",),
                                ("2021-08-31 25:00:00",), ("2021/08/31 17:15:43",), ("2021-08-31 17:15",)],
                               "t string")
    ms, bad = parse_local("t")
    got = [(r[0], r[1]) for r in df.select(ms, bad).collect()]
    assert got == [(1630401343000, False), (None, False), (None, True), (None, True), (None, True), (None, True)]
    df = spark.createDataFrame([(1630401343999,), (None,), (-1,)], "ms bigint")
    assert [r[0] for r in df.select(render_local("ms")).collect()] == [
        "2021-08-31 17:15:43", None, "1970-01-01 07:59:59"]


def test_local_day_at_offset(spark):
    df = spark.createDataFrame([(1772467199,), (1772467200,)], "ts_s bigint")
    assert [r[0] for r in df.select(local_day("ts_s")).collect()] == [dt.date(2026, 3, 2), dt.date(2026, 3, 3)]


@pytest.mark.parametrize("rows_per_chunk", [1, 2, 3, 1_000_000])
def test_baseline_deviation_across_chunks(spark, rows_per_chunk):
    levels = [5, 20, 21, 6, None, 40, 31, 35, 12, 12, 50, 41]
    out = baseline.baseline_deviation(sensor_rows(spark, levels), rows_per_chunk=rows_per_chunk)
    assert by_seq(out, "is_alert") == [False, True, True, False, None, True, True, True, False, False,
                                       True, True]
    assert by_seq(out, "baseline") == [0, 5, 5, 5, 6, 6, 6, 6, 6, 12, 12, 12]


def test_text_lines_and_keyed_units(spark, tmp_path):
    from eventlens.operators.windows import keyed_units, tumbling_counts
    from eventlens.sources.text import read_lines

    # made-up feed lines for the test
    (tmp_path / "part-0.txt").write_text("p1,c1,1000\n\np2,c2,25000\n")
    got = [r.line for r in read_lines(spark, str(tmp_path), "region_events").collect()]
    assert got == ["p1,c1,1000", "", "p2,c2,25000"]
    df = spark.createDataFrame([("a", "b", 1000), ("a", "b", 19999), ("a", None, 20000)],
                               "province string, city string, ts_ms bigint")
    assert sorted(r.key for r in keyed_units(df, ["province", "city"]).collect()) == ["a", "a-b", "a-b"]
    counts = sorted(tuple(r) for r in tumbling_counts(df, ["province"], "ts_ms", 20000).collect())
    assert counts == [("a", 0, 2, 20000), ("a", 20000, 1, 40000)]


def test_next_within_and_chain_ends_match_a_loop():
    import random

    import numpy as np

    rng = random.Random(7)
    for _ in range(50):
        vals = np.array([rng.randint(-30, 30) for _ in range(rng.randint(1, 60))], dtype=np.int64)
        nxt = baseline.next_within(vals, 10)
        want = [next((j for j in range(i + 1, len(vals)) if abs(vals[j] - vals[i]) < 10), -1)
                for i in range(len(vals))]
        assert nxt.tolist() == want
        ends = []
        for i in range(len(vals)):
            while want[i] >= 0:
                i = want[i]
            ends.append(int(vals[i]))
        assert baseline.chain_ends(vals, nxt).tolist() == ends


def test_copies_share_a_status_when_scanned_once(spark):
    rows = [(1, 1000), (2, 30000), (3, 1500), (3, 1500), (3, 1500), (4, 40000)]
    df = spark.createDataFrame(rows, "seq bigint, ts_ms bigint")
    tagged = lateness.tag_lateness(df, "ts_ms", 20000, 1000, 0, copies_share_order=True)
    assert sorted((r.seq, r.status) for r in tagged.collect()) == [
        (1, "on_time"), (2, "on_time"), (3, "too_late"), (3, "too_late"), (3, "too_late"), (4, "on_time")]


def test_line_breaks_are_text(spark):
    # deliberately broken text, made up for the test
    texts = ["4\r", "4\n", "4 ", "x,\n", "a,1,\r", "2026-03-02 10:00:00\n"]
    ms, invalid = parse_local("t")
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(
        strict_integer(F.col("t"), "int").alias("n"), F.size(split_fields("t")).alias("fields"), invalid.alias("invalid")).collect()
    assert all(r.n is None and r.invalid for r in rows)
    assert [r.fields for r in rows] == [1, 1, 1, 2, 3, 1]


@pytest.mark.parametrize("seqs", [
    [*range(5000), 10**15], [*range(0, 3000), *range(10**9, 10**9 + 3000)], [i * 79 for i in range(5000)], [-5, -1, 0, 3]])
def test_no_arrival_chunk_exceeds_its_target(spark, seqs):
    """One far-off, clustered, sparse and negative arrival numbers."""
    chunks = with_chunks(spark.createDataFrame([(s,) for s in seqs], "seq long"), "seq", rows_per_chunk=100)
    sizes = [r["count"] for r in chunks.groupBy("_chunk").count().collect()]
    assert max(sizes) <= 100
    assert len(sizes) <= 2 * len(seqs) / 100 + 2
