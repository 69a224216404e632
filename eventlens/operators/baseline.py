"""Deviation from a baseline that only unflagged values move, for many keys at once.

The rule is a true recurrence, but it forgets its past at every accepted value: once a value is
accepted the baseline equals it, whatever came before. So each value has one successor, the next
value of its key within the threshold, and the accepted values are those on the way that starts at
the first baseline. Both are found for a whole Arrow batch of many keys together.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlens.operators.scan import _CHUNK, ROWS_PER_CHUNK, with_chunks

_BASE = "_base"
# Successors are mostly close by; those further away than this are searched for by value.
NEAR = 16


def next_within(vals: np.ndarray, threshold: int, groups: np.ndarray | None = None) -> np.ndarray:
    """For each position i, the smallest j > i with ``|vals[j] - vals[i]| < threshold`` in the same
    group, else -1. ``groups`` are numbers that never fall; without them all is one group."""
    n = len(vals)
    groups = np.zeros(n, np.int64) if groups is None else groups
    best, left = np.full(n, -1, np.int64), np.arange(n)
    for step in range(1, NEAR + 1):
        left = left[left + step < n]
        left = left[groups[left + step] == groups[left]]
        near = np.abs(vals[left + step] - vals[left]) < threshold
        best[left[near]] = left[near] + step
        left = left[~near]
    if len(left):
        low = int(vals.min()) - threshold
        places = groups * (int(vals.max()) + threshold + 1 - low) + vals - low
        found, code = np.unique(places, return_inverse=True)
        keys = np.sort(code * n + np.arange(n))
        far = np.full(len(left), n)
        for d in range(-threshold + 1, threshold):
            at = np.minimum(np.searchsorted(found, places[left] + d), len(found) - 1)
            key = keys[np.minimum(np.searchsorted(keys, at * n + left + 1), n - 1)]
            hit = (found[at] == places[left] + d) & (key // n == at) & (key % n > left)
            far = np.where(hit, np.minimum(far, key % n), far)
        best[left] = np.where(far < n, far, -1)
    return best


def chain_ends(vals: np.ndarray, nxt: np.ndarray) -> np.ndarray:
    """Value at the end of each position's chain of next pointers (pointer jumping, log n rounds)."""
    ptr = np.where(nxt >= 0, nxt, np.arange(len(vals), dtype=np.int64))
    while True:
        jumped = ptr[ptr]
        if np.array_equal(jumped, ptr):
            return vals[ptr]
        ptr = jumped


def on_chains(starts: np.ndarray, nxt: np.ndarray) -> np.ndarray:
    """Whether each position lies on the chain of next pointers from one of ``starts``; the pointers
    double their reach in every round."""
    n = len(nxt)
    ptr, reached = np.append(np.where(nxt >= 0, nxt, n), n), np.zeros(n + 1, bool)
    reached[starts] = True
    while (ptr < n).any():
        reached[ptr[reached]] = True
        ptr = ptr[ptr]
    return reached[:n]


def _groups(batch: pa.RecordBatch, columns: Sequence[str]) -> np.ndarray:
    """Numbers that rise wherever one of ``columns`` changes from a row to the next."""
    changes = np.zeros(batch.num_rows, bool)
    for column in columns:
        codes = batch.column(column).dictionary_encode(null_encoding="encode").indices.to_numpy()
        changes[1:] |= codes[1:] != codes[:-1]
    return np.cumsum(changes)


def _values(column: pa.Array) -> np.ndarray:
    return column.cast(pa.int64()).fill_null(0).to_numpy()


def baseline_deviation(df: DataFrame, keys: Sequence[str] = ("id",), order: str = "seq",
                       value: str = "vc", threshold: int = 10, initial: int = 0,
                       rows_per_chunk: int = ROWS_PER_CHUNK) -> DataFrame:
    """Flag values that deviate from the key's baseline by ``threshold`` or more.

    The baseline starts at ``initial``; only unflagged values move it, and null values are
    skipped (null flag, baseline unchanged). Adds ``baseline`` (the value compared with, 64-bit)
    and ``is_alert``. Values must be integers.

    Keys with more than ``rows_per_chunk`` rows are split by ranges of ``order``. For these, each range
    first says where its baseline ends, depending on the first value that it accepts; from that, a
    walk over the ranges of a key gives each its first baseline. Rows pass through in sorted
    batches, so no task holds a whole key or range.
    """
    keys, columns, place = list(keys), df.columns, [*keys, _CHUNK]
    # one row for each rows_per_chunk rows of df at most, so this table may be broadcast
    busy = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > rows_per_chunk).select(*keys, F.lit(True).alias("_busy"))
    chunked = with_chunks(df, order, rows_per_chunk=rows_per_chunk).join(F.broadcast(busy), keys, "left")
    chunked = chunked.withColumn(_CHUNK, F.when(F.col("_busy"), F.col(_CHUNK)).otherwise(F.lit(0)))
    place_type = [*(df.schema[k] for k in keys), T.StructField(_CHUNK, T.LongType())]
    numbers = ["_part", "_value", "_first", "_end"]

    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Per range and batch, for each value: where it comes first and the baseline in the end if
        it is the first one accepted. A row without a value stands for the range itself."""
        for part, batch in enumerate(batches):
            groups = _groups(batch, place)
            rows = np.flatnonzero(batch.column(value).is_valid().to_numpy(zero_copy_only=False))
            vals, mine = _values(batch.column(value))[rows], groups[rows]
            ends = chain_ends(vals, next_within(vals, threshold, mine))
            by_value = np.lexsort((vals, mine))
            first = by_value[np.append(True, (np.diff(vals[by_value]) != 0) | (np.diff(mine[by_value]) != 0))[:len(rows)]]
            heads = np.flatnonzero(np.append(True, np.diff(groups) != 0)[:len(groups)])
            where = batch.select(place).take(pa.array(np.append(heads, rows[first])))
            none = pa.nulls(len(heads), pa.int64())
            found = [pa.concat_arrays([none, pa.array(a[first])]) for a in (vals, rows, ends)]
            yield pa.RecordBatch.from_arrays([*where.columns, pa.array(np.full(len(where), part)), *found], names=[*place, *numbers])

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, chunk, base, nearest = None, None, initial, None
        for batch in batches:
            heads, bases = [], []
            for i, row in enumerate(zip(*(c.to_pylist() for c in batch.columns), strict=True)):
                *this, here, _, v, first, end = row
                if v is None:  # a range goes on or starts
                    base, nearest = (base if nearest is None else nearest[1]), None
                    if this != key:
                        key, chunk, base = this, None, initial
                    if here != chunk:
                        chunk = here
                        heads.append(i)
                        bases.append(base)
                elif abs(v - base) < threshold and (nearest is None or first < nearest[0]):
                    nearest = first, end
            where = batch.select(place).take(pa.array(heads, pa.int64()))
            yield pa.RecordBatch.from_arrays([*where.columns, pa.array(bases, pa.int64())], names=[*place, _BASE])

    def flag(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, base = None, initial
        for batch in batches:
            if not batch.num_rows:
                continue
            groups = _groups(batch, place)
            given = batch.column(_BASE).is_valid().to_numpy(zero_copy_only=False)
            known = batch.column(value).is_valid().to_numpy(zero_copy_only=False)
            heads = np.flatnonzero(np.append(True, np.diff(groups) != 0))
            # each group's first baseline is put before its rows, as a value that was accepted
            start = np.where(given[heads], _values(batch.column(_BASE))[heads], initial)
            ends = [[batch.column(c)[i].as_py() for c in place] for i in (0, -1)]
            if ends[0] == last and not given[0]:
                start[0] = base
            last = ends[1]
            vals = np.insert(_values(batch.column(value)), heads, start)
            at = np.arange(batch.num_rows) + groups + 1
            counts = np.ones(len(vals), bool)
            counts[at] = known
            used = np.flatnonzero(counts)
            mine = np.insert(groups, heads, groups[heads])[used]
            starts = np.flatnonzero(np.append(True, np.diff(mine) != 0))
            accepted = np.zeros(len(vals), bool)
            accepted[used] = on_chains(starts, next_within(vals[used], threshold, mine))
            latest = np.maximum.accumulate(np.where(accepted, np.arange(len(vals)), 0))
            base = int(vals[latest[-1]])
            out = batch.select(columns).filter(pa.array(~given))
            yield pa.RecordBatch.from_arrays(
                [*out.columns, pa.array(vals[latest[at - 1]][~given]), pa.array(~accepted[at][~given], mask=~known[~given])],
                names=[*columns, "baseline", "is_alert"])

    totals = (chunked.where("_busy").select(*place, order, value).repartition(*place).sortWithinPartitions(*place, order)
              .mapInArrow(summarize, T.StructType([*place_type, *(T.StructField(c, T.LongType()) for c in numbers)])))
    bases = (totals.repartition(*keys).sortWithinPartitions(*place, "_part", F.col("_value").asc_nulls_first())
             .mapInArrow(walk, T.StructType([*place_type, T.StructField(_BASE, T.LongType())])))
    rows = chunked.drop("_busy").unionByName(bases, allowMissingColumns=True).repartition(*place)
    rows = rows.sortWithinPartitions(*place, F.col(_BASE).isNull(), order)
    return rows.mapInArrow(flag, T.StructType([*df.schema, T.StructField("baseline", T.LongType()), T.StructField("is_alert", T.BooleanType())]))
