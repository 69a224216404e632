"""Queries without an exact SQL form, checked against brute-force models or stated error bounds,
plus the laws that tie queries together."""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

import compare
from eventlens.plans import ingest, sensors

FOLDERS = ["sf0.01", "odd"]


def baseline_model(rows, threshold=10):
    """Row-by-row model: baseline from 0, only unflagged levels move it, nulls skipped."""
    base = defaultdict(int)
    out = {}
    for seq, key, vc in sorted(rows):
        b = base[key]
        if vc is None:
            out[seq] = (b, None)
            continue
        alert = abs(vc - b) >= threshold
        out[seq] = (b, alert)
        if not alert:
            base[key] = vc
    return out


@pytest.mark.parametrize("folder", FOLDERS)
def test_baseline_deviation_matches_row_model(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    rows = [(r.seq, r.id, r.vc) for r in sensors.readings(spark, d).select("seq", "id", "vc").collect()]
    want = baseline_model(rows)
    got = {r.seq: (r.baseline, r.is_alert) for r in sensors.baseline_deviation_flags(spark, d).collect()}
    assert got == want
    alerts = {r.seq for r in sensors.baseline_deviation_alerts(spark, d).collect()}
    assert alerts == {s for s, (_, a) in want.items() if a}


@pytest.mark.parametrize("folder", FOLDERS)
def test_quantiles_rank_error(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    con = compare.duck(d)
    values = defaultdict(list)
    for key, vc in con.sql("SELECT id, vc FROM sensor_readings WHERE vc IS NOT NULL").fetchall():
        values[key].append(vc)
    for r in sensors.sensor_level_quantiles(spark, d).collect():
        v = sorted(values[r.id])
        n = len(v)
        assert r.n == n
        for q, got in ((0.5, r.p50), (0.95, r.p95)):
            lo = sum(1 for x in v if x < got)
            hi = sum(1 for x in v if x <= got)
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n


def test_rejects_and_parsed_lines_cover_every_line(spark, sf001):
    lines = {r.source: r.n for r in ingest.raw_lines(spark, sf001).groupBy("source").agg(F.count("*").alias("n")).collect()}
    rejected = {r.source: r.n for r in ingest.ingest_line_rejects(spark, sf001).groupBy("source").agg(F.count("*").alias("n")).collect()}
    parsed = {
        "user_behavior": ingest.ingest_user_behavior_lines(spark, sf001).count(),
        "ad_clicks": ingest.ingest_ad_click_lines(spark, sf001).count(),
        "sensors": ingest.ingest_sensor_lines(spark, sf001).count(),
        "region_events": ingest.ingest_region_event_lines(spark, sf001).count(),
    }
    for src, n in lines.items():
        assert parsed.get(src, 0) + rejected.get(src, 0) == n


@pytest.mark.parametrize("folder", FOLDERS)
def test_chunked_running_rules_match_models_on_many_chunks(spark, data_root, folder):
    """Small chunks split every sensor into many arrival ranges, as a hot key is at scale."""
    from eventlens.operators import baseline, running

    d = f"{data_root}/{folder}"
    r = sensors.readings(spark, d).select("seq", "id", "vc")
    rows = [(x.seq, x.id, x.vc) for x in r.collect()]
    want = baseline_model(rows)
    got = {x.seq: (x.baseline, x.is_alert) for x in baseline.baseline_deviation(r, rows_per_chunk=500).collect()}
    assert got == want
    con = compare.duck(d)
    for query, sql, out in ((running.running_top_k, sensors.RUNNING_TOP3_LEVELS_SQL, "top_levels"),
                            (running.running_distinct, sensors.RUNNING_DISTINCT_LEVELS_SQL, "levels")):
        df = query(r, rows_per_chunk=500).select("seq", "id", out)
        msg = compare.diff(compare.rows_of_spark(df), compare.rows_of_duck(con, sql, df.columns))
        assert not msg, msg
