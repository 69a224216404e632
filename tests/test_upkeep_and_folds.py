"""Aggregates supplied by the caller, and the stored table of hourly levels."""

import datetime as dt
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from eventlens import sinks
from eventlens.operators.baseline import baseline_deviation
from eventlens.operators.fold import AVERAGE, Aggregate, running_fold
from eventlens.operators.upkeep import hourly_levels, merge_day, merge_new_days

# The last three values, oldest first: the order of values and of merges matters.
LAST_THREE = Aggregate(
    create=list,
    add=lambda state, value: [*state, value][-3:],
    merge=lambda state, later: [*state, *later][-3:],
    result=lambda state: ",".join(map(str, state)),
    result_type="string",
)


def by_row(aggregate, values):
    """Every running result, by adding one value after another."""
    states = accumulate(values, lambda s, v: s if v is None else aggregate.add(s, v), initial=aggregate.create())
    return [aggregate.result(s) for s in states][1:]


@pytest.mark.parametrize("aggregate", [AVERAGE, LAST_THREE], ids=["average", "last three"])
@pytest.mark.parametrize("rows_per_chunk", [1, 7, 1000])
def test_supplied_aggregate_equals_a_row_model(spark, aggregate, rows_per_chunk):
    rows = [(i, None if i % 11 == 0 else "b " if i % 3 else "a", None if i % 5 < 2 else i * 2**29 - 7, f"kept {i}") for i in range(200)]
    df = spark.createDataFrame(rows, "seq bigint, id string, vc bigint, other string").repartition(3)
    out = running_fold(df, aggregate, rows_per_chunk=rows_per_chunk)
    assert out.columns == ["seq", "id", "vc", "other", "running_value"]
    got = {r.seq: tuple(r) for r in out.collect()}
    assert len(got) == len(rows)
    for key in ("a", "b ", None):
        mine = [r for r in rows if r[1] == key]
        assert [got[r[0]] for r in mine] == [(*r, v) for r, v in zip(mine, by_row(aggregate, [r[2] for r in mine]), strict=True)]
    assert running_fold(df.where("false"), aggregate).count() == 0


def made_up_readings(spark, rows):
    start = dt.datetime(2026, 3, 1, 16, tzinfo=dt.UTC)  # midnight at UTC+08:00
    data = [(id, hour * 3_600_000 + ms, vc, start + dt.timedelta(days=day, hours=1)) for day, id, hour, ms, vc in rows]
    return spark.createDataFrame(data, "id string, ts_ms bigint, vc int, arrival_time timestamp")


# arrival day, id, event hour, ms, level: copies on the same and on later days, late and null levels
ARRIVED = [(0, "a", 5, 1, 10), (0, "a", 5, 1, 10), (0, "a", 5, 2, None), (0, "A", 5, 1, 10), (0, "b", 30, 0, -1),
           (1, "a", 5, 1, 10), (1, "a", 5, 2, None), (1, "a", 30, 9, 2147483647), (1, "a", 30, 10, 2147483647),
           (3, "a", 5, 3, 4), (3, "b", 30, 0, -1), (3, "c", -900, 0, None)]
HOURS = {("a", 5): (3, 4, 10, 7.0, 5), ("A", 5): (1, 10, 10, 10.0, 2), ("b", 30): (1, -1, -1, -1.0, 2),
         ("a", 30): (2, 2147483647, 2147483647, 2147483647.0, 3), ("c", -900): (1, None, None, None, 5)}


def stored(spark, store):
    return {(r.id, r.window_start_ms // 3_600_000): (r.readings, r.min_vc, r.max_vc, r.avg_vc, r.changed_on.day)
            for r in hourly_levels(spark, store).collect()}


def test_hourly_table_is_corrected_day_by_day_and_repeated_runs_change_nothing(spark, tmp_path):
    readings, store = made_up_readings(spark, ARRIVED), str(tmp_path / "store")
    first = dt.date(2026, 3, 2)
    merge_day(readings, store, first)
    assert stored(spark, store)[("a", 5)] == (2, 10, 10, 10.0, 2)
    assert merge_new_days(readings, store) == [dt.date(2026, 3, 3), dt.date(2026, 3, 5)]
    assert stored(spark, store) == HOURS
    merge_day(readings, store, first)
    assert merge_new_days(readings, store) == [] and stored(spark, store) == HOURS
    with pytest.raises(ValueError, match="came after"):
        merge_new_days(made_up_readings(spark, [*ARRIVED, (2, "a", 5, 9, 1)]), store)
    assert merge_new_days(readings.where("false"), str(tmp_path / "none")) == []
    assert hourly_levels(spark, str(tmp_path / "none")).count() == 0


def test_a_run_that_was_stopped_is_completed_by_the_next(spark, tmp_path, monkeypatch):
    readings, store = made_up_readings(spark, ARRIVED), str(tmp_path / "store")
    written = sinks.write_batch_once

    def stops(df, path, partition_by=()):
        if "changed_on=2026-03-03" in path:
            raise OSError("stopped")
        written(df, path, partition_by)

    monkeypatch.setattr(sinks, "write_batch_once", stops)
    with pytest.raises(OSError, match="stopped"):
        merge_new_days(readings, store)
    monkeypatch.setattr(sinks, "write_batch_once", written)
    merge_new_days(readings, store)
    assert stored(spark, store) == HOURS
    assert hourly_levels(spark, store).agg(F.sum("readings")).first()[0] == 8


def test_batches_may_end_anywhere(spark):
    """Arrow batches of a few rows cut made-up sensors and ranges at every place."""
    levels = [(i * 7919 % 97) // (1 + i % 3) if i % 13 else None for i in range(600)]
    rows = [(i, "busy" if i % 4 else f"s{i % 9}", v) for i, v in enumerate(levels)]
    df = spark.createDataFrame(rows, "seq bigint, id string, vc int")
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    old = spark.conf.get(setting)
    try:
        for size, rows_per_chunk in ((5, 40), (16, 1000), (3, 100)):
            spark.conf.set(setting, str(size))
            flags = {r.seq: (r.baseline, r.is_alert) for r in baseline_deviation(df, rows_per_chunk=rows_per_chunk).collect()}
            means = {r.seq: r.running_value for r in running_fold(df, AVERAGE, rows_per_chunk=rows_per_chunk).collect()}
            base, seen = {}, {}
            for seq, id, v in rows:
                before = base.setdefault(id, 0)
                assert flags[seq] == (before, None if v is None else abs(v - before) >= 10)
                if v is not None:
                    base[id] = v if abs(v - before) < 10 else before
                    seen.setdefault(id, []).append(v)
                assert means[seq] == (sum(seen[id]) / len(seen[id]) if id in seen else None)
    finally:
        spark.conf.set(setting, old)
