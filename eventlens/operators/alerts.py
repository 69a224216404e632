"""Timed alerts on per-key reading sequences, on the arrival (processing-time) clock.

In batch the arrival time of each reading is stored, so a timer that fires ``delay`` after a
reading is a due-time column, and "cancelled before it fired" is a comparison with the arrival
times of later readings.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.operators.scan import ROWS_PER_CHUNK, _CHUNK, chunk_span, prefix_aggregate

DEFAULT_DELAY_MS = 5000


def rising_alerts(readings: DataFrame, keys: Sequence[str] = ("id",), order: str = "seq",
                  value: str = "vc", at: str = "at_ms", delay_ms: int = DEFAULT_DELAY_MS,
                  cancel: bool = True, rows_per_chunk: int = ROWS_PER_CHUNK) -> DataFrame:
    """Alerts armed by a strict rise of ``value`` over the key's previous reading, due
    ``delay_ms`` after the rising reading arrived.

    Readings with a null value are ignored; the first reading of a key neither arms nor cancels.
    With ``cancel`` a later non-rising reading that arrives strictly before an alert's due time
    cancels every pending alert of its key; this is found with a backward scan holding the earliest
    arrival of any later non-rising reading. Returns ``keys``, ``rise_seq`` and ``due_ms``.
    """
    keys = list(keys)
    r = readings.where(F.col(value).isNotNull()).select(*keys, order, value, at)
    # one chunk width for both scans, sized from the input (not from the first scan's output)
    span = chunk_span(r, order, rows_per_chunk)
    r = prefix_aggregate(r, keys, order, F.col(value), "last", "_prev", inclusive=False,
                         span=span).drop(_CHUNK)
    v, prev = F.col(value), F.col("_prev")
    r = (r.withColumn("_rise", prev.isNotNull() & (v > prev))
         .withColumn("_nonrise", prev.isNotNull() & (v <= prev))
         .withColumn("due_ms", F.col(at) + F.lit(delay_ms)))
    if cancel:
        r = prefix_aggregate(r, keys, order, F.when(F.col("_nonrise"), F.col(at)), "min",
                             "_next_cancel", inclusive=False, descending=True, span=span).drop(_CHUNK)
        fired = F.col("_next_cancel").isNull() | (F.col("_next_cancel") >= F.col("due_ms"))
    else:
        fired = F.lit(True)
    return r.where(F.col("_rise") & fired).select(*keys, F.col(order).alias("rise_seq"), "due_ms")


def delayed_followups(readings: DataFrame, keys: Sequence[str] = ("id",), order: str = "seq",
                      at: str = "at_ms", delay_ms: int = DEFAULT_DELAY_MS) -> DataFrame:
    """Echo every reading, plus one follow-up per key and due time ``at + delay_ms``.

    Timers of one key at the same time fire once, so follow-ups are de-duplicated on
    (key, due time); the de-duplication is a partial aggregate before the shuffle.
    """
    keys = list(keys)
    echoes = readings.select(F.lit("reading").alias("kind"), F.col(order).cast("bigint").alias(order),
                             *keys, F.col(at).alias(at))
    follow = (readings.select(*keys, (F.col(at) + F.lit(delay_ms)).alias(at)).distinct()
              .select(F.lit("followup").alias("kind"), F.lit(None).cast("bigint").alias(order),
                      *keys, at))
    return echoes.unionByName(follow)
