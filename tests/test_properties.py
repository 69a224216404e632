"""Property tests: the chunked running operators equal short row-by-row models for random level
sequences (with nulls and several keys) at random chunk sizes."""

from collections import defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from eventlens.operators import baseline, running

levels = st.one_of(st.none(), st.integers(min_value=-1, max_value=40), st.just(2147483647))
rows = st.lists(st.tuples(st.sampled_from(["a", "b", "c "]), levels), min_size=1, max_size=40)


def models(data):
    prev, total, seen, base = defaultdict(lambda: None), defaultdict(lambda: None), defaultdict(set), defaultdict(int)
    out = {}
    for seq, (key, v) in enumerate(data):
        p = 0 if prev[key] is None else prev[key]
        b = base[key]
        if v is None:
            jump = alert = None
        else:
            jump = abs(v - p) >= 10
            alert = abs(v - b) >= 10
            if not alert:
                base[key] = v
            prev[key] = v
            total[key] = v if total[key] is None else total[key] + v
            seen[key].add(v)
        out[seq] = dict(prev_vc=p, is_jump=jump, running_sum=total[key], levels=sorted(seen[key]),
                        top_levels=sorted(seen[key], reverse=True)[:3], baseline=b, is_alert=alert)
    return out


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(data=rows, rows_per_chunk=st.sampled_from([1, 2, 3, 7, 1000]))
def test_chunked_running_operators_match_models(spark, data, rows_per_chunk):
    df = spark.createDataFrame([(i, k, v) for i, (k, v) in enumerate(data)], "seq bigint, id string, vc int")
    want = models(data)
    ops = [
        (running.level_jump_flags, ["prev_vc", "is_jump"]),
        (running.running_sum, ["running_sum"]),
        (running.running_distinct, ["levels"]),
        (running.running_top_k, ["top_levels"]),
        (baseline.baseline_deviation, ["baseline", "is_alert"]),
    ]
    for op, cols in ops:
        got = {r.seq: {c: r[c] for c in cols} for r in op(df, rows_per_chunk=rows_per_chunk).collect()}
        assert got == {s: {c: w[c] for c in cols} for s, w in want.items()}, op.__name__


clicks = st.lists(st.tuples(st.sampled_from([(1, 1), (1, 2), (2, 1)]), st.integers(0, 3),
                            st.integers(min_value=0, max_value=200_000)), min_size=1, max_size=40)


@settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
@given(data=clicks, limit=st.sampled_from([2, 3, 5]))
def test_click_numbering_with_replays_matches_model(spark, data, limit):
    from eventlens.operators import quota

    rows = []
    for seq, ((user, ad), copies, ts) in enumerate(data):
        rows += [(seq, user, ad, ts)] * (copies + 1)  # made-up clicks; copies are replays of one seq
    df = spark.createDataFrame(rows, "seq bigint, user_id bigint, ad_id bigint, ts_s bigint")
    count = defaultdict(int)
    want = []
    for seq, user, ad, ts in sorted(rows):
        day = (ts + 8 * 3600) // 86400
        count[(user, ad, day)] += 1
        n = count[(user, ad, day)]
        if n <= limit:
            want.append(("pass" if n < limit else "blacklist", seq, n))
    got = quota.quota_channels(df, limit=limit).collect()
    assert sorted((r.channel, r.seq, r.click_count) for r in got) == sorted(want)


events = st.lists(st.tuples(st.integers(0, 3), st.integers(min_value=0, max_value=120_000)), min_size=1, max_size=40)


@settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
@given(data=events, copies=st.booleans(), rows_per_chunk=st.sampled_from([1, 4, 1000]))
def test_lateness_matches_model(spark, data, copies, rows_per_chunk):
    from eventlens.operators import lateness

    rows = []
    for seq, (extra, ts) in enumerate(data):
        rows += [(seq, ts)] * ((extra if copies else 0) + 1)
    df = spark.createDataFrame(rows, "seq bigint, ts_ms bigint")
    want = []
    for seq, ts in rows:
        earlier = [t for s, t in rows if s < seq]
        m = max(earlier) - 2000 if earlier else None
        end = ts - ts % 5000 + 5000
        status = "on_time" if m is None or m < end else "late_accepted" if m < end + 2000 else "too_late"
        want.append((seq, status))
    tagged = lateness.tag_lateness(df, "ts_ms", 5000, 2000, 2000, rows_per_chunk=rows_per_chunk,
                                   copies_share_order=copies)
    assert sorted((r.seq, r.status) for r in tagged.collect()) == sorted(want)
