"""Per-key running analytics in arrival order: one output row per input row.

Every operator takes the key columns, the arrival-order column and the value column as
parameters. They are expressed with window frames on top of the chunked prefix scan in
:mod:`eventlens.operators.scan`, so a hot key is split by order range instead of being processed
by one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.operators.scan import (
    _CHUNK,
    chunk_span,
    ROWS_PER_CHUNK,
    prefix_aggregate,
    with_chunks,
)


def level_jump_flags(df: DataFrame, keys: Sequence[str] = ("id",), order: str = "seq",
                     value: str = "vc", threshold: int = 10, initial: int = 0,
                     rows_per_chunk: int = ROWS_PER_CHUNK) -> DataFrame:
    """Compare each value with the key's previous non-null value (``initial`` before any).

    Adds ``prev_<value>`` (64-bit) and ``is_jump`` = ``|value - prev| >= threshold``; a null value
    gets a null flag and does not move the previous value.
    """
    prev = f"prev_{value}"
    out = prefix_aggregate(df, keys, order, F.col(value), "last", "_prev", inclusive=False,
                           rows_per_chunk=rows_per_chunk)
    out = out.withColumn(prev, F.coalesce(F.col("_prev").cast("bigint"), F.lit(initial).cast("bigint")))
    jump = F.abs(F.col(value).cast("bigint") - F.col(prev)) >= F.lit(threshold)
    return out.withColumn("is_jump", F.when(F.col(value).isNotNull(), jump)).drop("_prev", _CHUNK)


def running_aggregate(df: DataFrame, keys: Sequence[str] = ("id",), order: str = "seq",
                      value: str = "vc", how: str = "sum", out: str = "running_value",
                      rows_per_chunk: int = ROWS_PER_CHUNK) -> DataFrame:
    """Running ``how`` (sum, count, min, max or last) of the key's values so far, inclusive.

    Sums and counts are 64-bit, so 32-bit levels cannot overflow. Nulls contribute nothing; a key
    with only nulls so far has a null running value.
    """
    v = F.col(value)
    if how == "sum":
        v = v.cast("bigint")
    res = prefix_aggregate(df, keys, order, v, how, out, rows_per_chunk=rows_per_chunk)
    if how in ("sum", "count"):
        res = res.withColumn(out, F.col(out).cast("bigint"))
    return res.drop(_CHUNK)


def running_sum(df: DataFrame, keys: Sequence[str] = ("id",), order: str = "seq",
                value: str = "vc", out: str = "running_sum",
                rows_per_chunk: int = ROWS_PER_CHUNK) -> DataFrame:
    return running_aggregate(df, keys, order, value, "sum", out, rows_per_chunk)


def _top_levels(df: DataFrame, partition: Sequence[str], order: Sequence[Column], value: str,
                k: int) -> tuple[DataFrame, list[str]]:
    """Running k largest distinct values with k running maxima.

    Level 1 is the running maximum of the value. A row passes a candidate to the next level: the
    smaller of its value and the previous running maximum of this level, when the two differ.
    Level i's running maximum is then the i-th largest distinct value so far.
    """
    w = Window.partitionBy(*partition).orderBy(*order)
    run = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    cand = "_cand0"
    out = df.withColumn(cand, F.col(value))
    names = []
    for level in range(k):
        m = f"_top{level}"
        out = out.withColumn(m, F.max(cand).over(run))
        names.append(m)
        if level + 1 < k:
            p = F.max(cand).over(before)
            nxt = f"_cand{level + 1}"
            out = out.withColumn(nxt, F.when(F.col(cand) != p, F.least(F.col(cand), p)))
            out = out.drop(cand)
            cand = nxt
    return out.drop(cand), names


def running_top_k(df: DataFrame, keys: Sequence[str] = ("id",), order: str = "seq",
                  value: str = "vc", k: int = 3, out: str = "top_levels",
                  rows_per_chunk: int = ROWS_PER_CHUNK) -> DataFrame:
    """After each row, the key's ``k`` largest distinct non-null values so far, descending.

    State per key is bounded by ``k``: inside an order chunk the k running maxima give the local
    top-k; the top-k of all earlier chunks is carried in from a per-chunk table built the same way.
    """
    keys = list(keys)
    chunked = with_chunks(df, order, rows_per_chunk=rows_per_chunk)

    # top-k distinct values of each (key, chunk); the group limit is applied before the shuffle
    vals = chunked.where(F.col(value).isNotNull()).select(*keys, _CHUNK, value).distinct()
    rk = Window.partitionBy(*keys, _CHUNK).orderBy(F.col(value).desc())
    vals = vals.withColumn("_rk", F.row_number().over(rk)).where(F.col("_rk") <= k)
    lv, names = _top_levels(vals, keys, [F.col(_CHUNK).asc(), F.col(value).asc()], value, k)
    # state after each chunk: the levels at its last row (its largest value)
    after = lv.groupBy(*keys, _CHUNK).agg(
        F.max_by(F.array(*[F.col(n) for n in names]), F.col(value)).alias("_after"))
    cw = Window.partitionBy(*keys).orderBy(_CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    chunks = chunked.select(*keys, _CHUNK).distinct()
    carry = (chunks.join(after, on=[*keys, _CHUNK], how="left")
             .select(*keys, _CHUNK, F.last("_after", ignorenulls=True).over(cw).alias("_carry")))

    rows, names = _top_levels(chunked, [*keys, _CHUNK], [F.col(order).asc()], value, k)
    rows = rows.join(carry, on=[*keys, _CHUNK], how="inner")
    merged = F.concat(F.coalesce(F.col("_carry"), F.array().cast(f"array<{_type_of(df, value)}>")),
                      F.array(*[F.col(n) for n in names]))
    top = F.slice(F.sort_array(F.array_distinct(F.array_compact(merged)), asc=False), 1, k)
    return rows.withColumn(out, top).drop(*names, "_carry", _CHUNK)


def _type_of(df: DataFrame, name: str) -> str:
    return df.schema[name].dataType.simpleString()


def running_distinct(df: DataFrame, keys: Sequence[str] = ("id",), order: str = "seq",
                     value: str = "vc", out: str = "levels",
                     rows_per_chunk: int = ROWS_PER_CHUNK) -> DataFrame:
    """After each row, the ascending set of the key's distinct non-null values so far.

    The set only changes where a value appears for the first time, so the sorted sets are built
    once at those change points (at most one per distinct value of a key) and forward-filled to
    the other rows with ``last(ignorenulls)`` inside each (key, order chunk); rows before a
    chunk's first change take the set at the end of the earlier chunks. No per-row set is built.
    """
    keys = list(keys)
    span = chunk_span(df, order, rows_per_chunk)
    empty = F.array().cast(f"array<{_type_of(df, value)}>")

    firsts = df.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.min(order).alias(order))
    grow = Window.partitionBy(*keys).orderBy(order, value).rowsBetween(Window.unboundedPreceding, 0)
    changes = firsts.select(*keys, order, F.sort_array(F.collect_list(value).over(grow)).alias("_set"))
    # values first seen at the same order position: keep the set holding both
    changes = changes.groupBy(*keys, order).agg(F.max_by("_set", F.size("_set")).alias("_set"))
    changes = with_chunks(changes, order, span)

    rows = with_chunks(df, order, span)
    chunk_end = changes.groupBy(*keys, _CHUNK).agg(F.max_by("_set", F.col(order)).alias("_end"))
    cw = Window.partitionBy(*keys).orderBy(_CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    carry = (rows.select(*keys, _CHUNK).distinct().join(chunk_end, on=[*keys, _CHUNK], how="left")
             .select(*keys, _CHUNK, F.last("_end", ignorenulls=True).over(cw).alias("_carry")))

    both = rows.withColumn("_kind", F.lit(1)).unionByName(
        changes.withColumn("_kind", F.lit(0)), allowMissingColumns=True)
    fill = Window.partitionBy(*keys, _CHUNK).orderBy(order, "_kind").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    filled = both.withColumn("_fill", F.last("_set", ignorenulls=True).over(fill)).where(F.col("_kind") == 1)
    res = filled.join(carry, on=[*keys, _CHUNK], how="inner")
    res = res.withColumn(out, F.coalesce(F.col("_fill"), F.col("_carry"), empty))
    return res.drop("_set", "_kind", "_fill", "_carry", _CHUNK)


def final_distinct(df: DataFrame, keys: Sequence[str] = ("id",), value: str = "vc",
                   out: str = "levels") -> DataFrame:
    """Each key's ascending set of distinct non-null values (empty when all are null).

    ``collect_set`` is partially aggregated before the shuffle, so only distinct values travel.
    """
    return df.groupBy(*keys).agg(F.array_sort(F.collect_set(value)).alias(out))


def final_top_k(df: DataFrame, keys: Sequence[str] = ("id",), value: str = "vc", k: int = 3,
                out: str = "top_levels") -> DataFrame:
    """Each key's ``k`` largest distinct non-null values, descending (empty when all are null).

    Distinct values are ranked per key and cut at ``k`` before they are collected, so no task
    holds more than ``k`` values of a key.
    """
    keys = list(keys)
    vals = df.select(*keys, value).distinct()
    rk = Window.partitionBy(*keys).orderBy(F.col(value).desc_nulls_last())
    top = vals.withColumn("_rk", F.row_number().over(rk)).where(F.col("_rk") <= k)
    return top.groupBy(*keys).agg(
        F.sort_array(F.collect_list(value), asc=False).alias(out))
