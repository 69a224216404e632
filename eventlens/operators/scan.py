"""Keyed prefix scans (running aggregates in arrival order) that survive hot keys.

A plain ``Window.partitionBy(key).orderBy(seq)`` puts every row of a key into one task, so a key
holding a third of the table would be processed by a single core. Instead the order column is
cut into global ranges ("chunks"):

1. every row gets ``chunk = seq div span``, with a span that no more than ``rows_per_chunk`` different
   order values share;
2. one partial aggregate gives each (key, chunk) its total;
3. a running aggregate over that small (key, chunk) table gives each chunk the carry of all
   earlier chunks of its key;
4. the carry is joined back and combined with a running aggregate inside (key, chunk).

Step 4 is partitioned by (key, chunk), so a hot key is spread over as many tasks as it has
chunks. The span is derived from the data by a scalar subquery, so nothing is collected to the
driver while the plan is built.

Supported aggregates are associative: ``sum``, ``count``, ``max``, ``min`` and ``last`` (last
non-null value in scan order).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_CHUNK = 1_000_000

_CHUNK = "_chunk"
_TOT = "_chunk_total"
_CARRY = "_chunk_carry"


def chunk_span(df: DataFrame, order_col: str, rows_per_chunk: int = ROWS_PER_CHUNK) -> Column:
    """Scalar-subquery column: width of one chunk of ``order_col``.

    A range as wide as ``rows_per_chunk`` cannot hold more order values than that, however uneven
    they are. Where values are sparse, as many ranges are joined as the fullest of them allows, so no
    chunk exceeds the target; only rows that share one order value can, as they stay together.
    Values with gaps of more than ``rows_per_chunk`` make more chunks, never larger ones.
    """
    ranges = with_chunks(df.select(order_col), order_col, rows_per_chunk).groupBy(_CHUNK).agg(
        F.count(F.lit(1)).alias("n"))
    joined = F.greatest(F.call_function("div", F.lit(rows_per_chunk), F.max("n")), F.lit(1))
    return ranges.select((joined * F.lit(rows_per_chunk)).cast("bigint")).scalar()


def with_chunks(df: DataFrame, order_col: str, span: Column | int | None = None,
                rows_per_chunk: int = ROWS_PER_CHUNK) -> DataFrame:
    """Add ``_chunk``: the global order range a row falls in (floor division, also for negatives)."""
    if span is None:
        span = chunk_span(df, order_col, rows_per_chunk)
    span_col = span if isinstance(span, Column) else F.lit(span)
    o = F.col(order_col)
    # exact integral division: o - pmod(o, span) is a multiple of span
    return df.withColumn(_CHUNK, F.call_function("div", o - F.pmod(o, span_col), span_col))


def _agg(how: str, value: Column) -> Column:
    if how == "sum":
        return F.sum(value)
    if how == "count":
        return F.count(value)
    if how == "max":
        return F.max(value)
    if how == "min":
        return F.min(value)
    if how == "last":
        return F.last(value, ignorenulls=True)
    raise ValueError(f"unsupported scan aggregate: {how}")


def _merge(how: str, value: Column) -> Column:
    """Aggregate that merges chunk totals."""
    if how in ("sum", "count"):
        return F.sum(value)
    return _agg(how, value)


def _chunk_total(how: str, value: Column, order: Column) -> Column:
    if how == "last":
        # value of the highest order position among non-null values
        return F.max_by(value, F.when(value.isNotNull(), order))
    return _agg(how, value)


def _combine(how: str, carry: Column, intra: Column) -> Column:
    if how in ("sum", "count"):
        both_null = carry.isNull() & intra.isNull()
        total = F.coalesce(carry, F.lit(0)) + F.coalesce(intra, F.lit(0))
        return F.when(~both_null, total)
    if how == "max":
        return F.greatest(carry, intra)
    if how == "min":
        return F.least(carry, intra)
    if how == "last":
        return F.coalesce(intra, carry)
    raise ValueError(how)


def prefix_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    specs: Sequence[tuple[str, str, Column]],
    *,
    inclusive: bool = True,
    ties_exclusive: bool = False,
    descending: bool = False,
    tiebreak: Sequence[Column] = (),
    span: Column | int | None = None,
    rows_per_chunk: int = ROWS_PER_CHUNK,
) -> DataFrame:
    """Add one column per ``(out, how, value)`` spec: aggregate ``how`` of ``value`` over each
    key's rows up to this one.

    Rows are scanned in ``order_col`` order (``descending`` scans from the end), ties broken by
    ``tiebreak``. ``inclusive`` includes the current row. With ``ties_exclusive`` the frame holds
    only rows whose order value is strictly before the current one (rows sharing an order value
    then see the same prefix); ``order_col`` must be integral for that.
    The join with the carry table uses the partitioning that the scan inside chunks needs anyway.
    """
    keys = list(keys)
    o = F.col(order_col)
    chunked = with_chunks(df, order_col, span, rows_per_chunk)

    totals = chunked.groupBy(*keys, _CHUNK).agg(
        *[_chunk_total(how, value, o).alias(f"{_TOT}_{i}") for i, (_, how, value) in enumerate(specs)]
    )
    chunk_order = F.col(_CHUNK).desc() if descending else F.col(_CHUNK).asc()
    carry_w = Window.partitionBy(*keys).orderBy(chunk_order).rowsBetween(Window.unboundedPreceding, -1)
    carry = totals.select(
        *keys, _CHUNK,
        *[_merge(how, F.col(f"{_TOT}_{i}")).over(carry_w).alias(f"{_CARRY}_{i}")
          for i, (_, how, _v) in enumerate(specs)],
    )
    joined = chunked.join(carry, on=[*keys, _CHUNK], how="inner")

    direction = o.desc() if descending else o.asc()
    if ties_exclusive:
        frame = Window.partitionBy(*keys, _CHUNK).orderBy(direction).rangeBetween(
            Window.unboundedPreceding, -1)
    else:
        w = Window.partitionBy(*keys, _CHUNK).orderBy(direction, *tiebreak)
        end = Window.currentRow if inclusive else -1
        frame = w.rowsBetween(Window.unboundedPreceding, end)
    out = joined
    for i, (name, how, value) in enumerate(specs):
        out = out.withColumn(name, _combine(how, F.col(f"{_CARRY}_{i}"), _agg(how, value).over(frame)))
    return out.drop(*[f"{_CARRY}_{i}" for i in range(len(specs))])


def prefix_aggregate(df: DataFrame, keys: Sequence[str], order_col: str, value: Column, how: str,
                     out: str, **kwargs) -> DataFrame:
    """Single-column form of :func:`prefix_aggregates`."""
    return prefix_aggregates(df, keys, order_col, [(out, how, value)], **kwargs)


def drop_chunk(df: DataFrame) -> DataFrame:
    return df.drop(_CHUNK)
