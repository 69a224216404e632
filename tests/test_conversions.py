"""Purchases and the clicks they are credited to, for made-up users."""

import random

from eventlens.plans.conversions import ad_conversions, credited_purchases


def test_credit_goes_to_the_latest_click(spark):
    rng = random.Random(9)
    clicks = [(i, rng.randrange(3), rng.randrange(4), rng.randrange(0, 200_000, 4000)) for i in range(90)]
    log = [(i, rng.randrange(4), 7, rng.choice(["buy", "buy", "pv", "Buy", None]), rng.randrange(0, 200_000, 2000)) for i in range(200)]
    click_table = spark.createDataFrame(clicks + clicks[:20], "seq bigint, user_id bigint, ad_id bigint, ts_s bigint").repartition(3)
    log_table = spark.createDataFrame(log + log[:50], "seq bigint, user_id bigint, item_id bigint, behavior string, ts_s bigint").repartition(3)
    want = {}
    for seq, user, _, behavior, ts in log:
        if behavior == "buy":
            want[seq] = max(((t, s, ad) for s, u, ad, t in clicks if u == user and t <= ts), default=(None,) * 3)
    credited = credited_purchases(log_table, click_table)
    rows = credited.collect()
    assert len(rows) == len(want) and {r.seq: (r.click_ts_s, r.click_seq, r.ad_id) for r in rows} == want
    report = {r.ad_id: (r.clicks, r.purchases) for r in ad_conversions(credited, click_table).collect()}
    ads = [ad for _, _, ad in want.values()]
    assert report == {ad: (sum(c[2] == ad for c in clicks), ads.count(ad)) for ad in {c[2] for c in clicks}}
    assert ad_conversions(credited.where("false"), click_table).where("buyers > 0").count() == 0
