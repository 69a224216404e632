"""Late-data routing for tumbling event-time windows, with a watermark shared by all keys.

Rows are read in arrival order. Before a row arrives the watermark is the highest event time seen
so far minus the allowed disorder (``delay``). A row whose window has not ended at the watermark is
``on_time``; one whose window ended less than ``lateness`` ago is ``late_accepted`` (its window is
reported again, corrected); anything older is ``too_late`` and goes to a side table unchanged.

The watermark is a global prefix maximum. It is computed with the chunked prefix scan without keys:
each arrival range is scanned in parallel and takes the maximum of earlier ranges from a table with
one row per range, so no window ever runs over all rows in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.functions.times import window_start
from eventlens.operators.scan import ROWS_PER_CHUNK, _CHUNK, prefix_aggregate

ON_TIME = "on_time"
LATE_ACCEPTED = "late_accepted"
TOO_LATE = "too_late"


def tag_lateness(df: DataFrame, time_col: str, window_size: int, delay: int, lateness: int = 0,
                 order: str = "seq", rows_per_chunk: int = ROWS_PER_CHUNK,
                 copies_share_order: bool = False, seen_before: int | None = None) -> DataFrame:
    """Add ``window_start``, ``window_end``, ``watermark`` and ``status``. ``seen_before`` is the highest
    time of rows that arrived earlier than all of ``df``.

    ``time_col``, ``window_size``, ``delay`` and ``lateness`` share one unit. Rows sharing an
    ``order`` value do not see each other, so exact copies get the same status. With
    ``copies_share_order`` (rows equal in ``order`` are copies) the scan runs over one row per order
    value and the watermark is joined back, so a replayed row with a huge number of copies never
    sits in one scan task; the join back is an equi-join that adaptive execution splits if skewed.
    """
    t = F.col(time_col)
    if copies_share_order:
        distinct = df.select(order, time_col).dropDuplicates([order])
        seen = prefix_aggregate(distinct, [], order, t, "max", "_seen", ties_exclusive=True,
                                rows_per_chunk=rows_per_chunk).select(order, "_seen")
        tagged = df.join(seen, on=order, how="inner")
    else:
        tagged = prefix_aggregate(df, [], order, t, "max", "_seen", ties_exclusive=True,
                                  rows_per_chunk=rows_per_chunk).drop(_CHUNK)
    start = window_start(t, window_size)
    end = start + F.lit(window_size)
    wm = F.greatest("_seen", F.lit(seen_before).cast("bigint")) - F.lit(delay)
    status = (
        F.when(wm.isNull() | (wm < end), F.lit(ON_TIME))
        .when(wm < end + F.lit(lateness), F.lit(LATE_ACCEPTED))
        .otherwise(F.lit(TOO_LATE))
    )
    return (tagged.withColumn("window_start", start).withColumn("window_end", end)
            .withColumn("watermark", wm).withColumn("status", status).drop("_seen"))


def first_watermark_at_or_after(tagged: DataFrame, ends: DataFrame, window_size: int,
                                end_col: str = "window_end") -> DataFrame:
    """For each row of ``ends``, the smallest watermark value >= its ``end_col`` (null if none).

    The watermark never decreases in arrival order, so this is the watermark at which the window
    fired. Window ends are multiples of ``window_size``, so only the smallest watermark of each
    window-size bucket matters: a partial aggregate reduces the watermarks to one row per bucket
    (bounded by the time range, not the row count). Buckets and window ends are then merged into
    one value-ordered scan that carries the minimum backwards; its chunks have a fixed span of
    10,000 buckets, so none holds more than about 20,000 rows.
    """
    wm = F.col("watermark")
    buckets = (tagged.where(wm.isNotNull())
               .groupBy((wm - F.pmod(wm, F.lit(window_size))).alias("_v"))
               .agg(F.min(wm).alias("_m"))
               .withColumn("_kind", F.lit(1)))
    probes = ends.select(F.col(end_col).alias("_v")).distinct().withColumn("_kind", F.lit(0))
    both = probes.unionByName(buckets, allowMissingColumns=True)
    scanned = prefix_aggregate(both, [], "_v", F.col("_m"), "min", "fired_watermark", descending=True,
                               tiebreak=[F.col("_kind").desc()], span=window_size * 10_000)
    fired = scanned.where(F.col("_kind") == 0).select(F.col("_v").alias(end_col), "fired_watermark")
    return ends.join(fired, on=end_col, how="left")


def window_revisions(tagged: DataFrame, keys: Sequence[str], window_size: int,
                     order: str = "seq") -> DataFrame:
    """Each window's reports: revision 0 when it fires with its on-time count, then one revision
    per accepted late row, in arrival order, with the corrected count and that row's watermark."""
    keys = list(keys)
    win = [*keys, "window_start", "window_end"]
    on_time = tagged.where(F.col("status") == ON_TIME).groupBy(*win).agg(
        F.count(F.lit(1)).alias("on_time"))
    first = first_watermark_at_or_after(tagged, on_time, window_size)
    rev0 = first.select(*win, F.lit(0).alias("revision"), F.col("on_time").alias("count"),
                        F.col("fired_watermark").alias("watermark"))
    late = tagged.where(F.col("status") == LATE_ACCEPTED)
    w = Window.partitionBy(*win).orderBy(order)
    late = late.withColumn("revision", F.row_number().over(w))
    late = late.join(on_time, on=win, how="left")
    revs = late.select(*win, F.col("revision"),
                       (F.coalesce(F.col("on_time"), F.lit(0)) + F.col("revision")).alias("count"),
                       F.col("watermark"))
    return rev0.unionByName(revs)


def continue_revisions(tagged: DataFrame, windows: DataFrame, keys: Sequence[str], window_size: int, clock: int,
                       lateness: int, order: str = "seq") -> tuple[DataFrame, DataFrame]:
    """The reports of :func:`window_revisions` that the next rows to arrive bring, and the windows that
    are still open after them.

    ``windows`` are those that earlier rows left open: ``keys``, ``window_start``, ``window_end``,
    ``on_time`` and ``late`` (rows so far) and ``fired``. ``clock`` is the watermark after the last row.
    A window stays open until it has fired and ``clock`` has left it ``lateness`` behind. One that has
    not fired yet is not reported.
    """
    win = [*keys, "window_start", "window_end"]
    status = F.col("status")
    new = tagged.where(status != TOO_LATE).groupBy(*win).agg(
        F.count_if(status == ON_TIME).alias("on_time"), F.count_if(status == LATE_ACCEPTED).alias("more"))
    so_far = windows.unionByName(new, allowMissingColumns=True).groupBy(*win).agg(
        F.sum("on_time").alias("on_time"), *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("late", "more")],
        F.coalesce(F.max("fired"), F.lit(False)).alias("fired"))
    so_far = first_watermark_at_or_after(tagged, so_far, window_size)
    fires = ~F.col("fired") & F.col("fired_watermark").isNotNull() & (F.col("on_time") > 0)
    first = so_far.where(fires).select(*win, F.lit(0).cast("bigint").alias("revision"), F.col("on_time").alias("count"),
                                       F.col("fired_watermark").alias("watermark"))
    nth = F.row_number().over(Window.partitionBy(*win).orderBy(order))
    late = tagged.where(status == LATE_ACCEPTED).select(*win, "watermark", nth.alias("nth")).join(so_far, win)
    revision = F.col("late") + F.col("nth")
    late = late.select(*win, revision.alias("revision"), (F.col("on_time") + revision).alias("count"), "watermark")
    over = F.col("fired") | fires | (F.col("on_time") == 0)
    left = so_far.select(*win, "on_time", (F.col("late") + F.col("more")).alias("late"), over.alias("fired"))
    return first.unionByName(late), left.where(~F.col("fired") | (F.lit(clock) < F.col("window_end") + F.lit(lateness)))


def status_counts(tagged: DataFrame, group: Sequence[Column | str]) -> DataFrame:
    """Count rows per status within ``group``."""
    s = F.col("status")
    return tagged.groupBy(*group).agg(
        F.sum(F.when(s == ON_TIME, 1).otherwise(0)).cast("bigint").alias(ON_TIME),
        F.sum(F.when(s == LATE_ACCEPTED, 1).otherwise(0)).cast("bigint").alias(LATE_ACCEPTED),
        F.sum(F.when(s == TOO_LATE, 1).otherwise(0)).cast("bigint").alias(TOO_LATE),
    )
