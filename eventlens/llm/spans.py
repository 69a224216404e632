"""Column expressions on texts: values bound once, and positions of regular-expression matches."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body's own loops use it. The
    optimiser would otherwise move a projected column into such a loop and compute it every time."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def match_spans(text: Column, pattern: str, group: int = 0) -> Column:
    """Leftmost non-overlapping matches of ``pattern`` as an array of ``start``, ``end`` (characters
    from 0, end exclusive) and ``value``, the text of ``group``. Null text has none.

    The text between matches and the matches themselves, laid end to end, give the positions.
    """
    whole = F.regexp_extract_all(text, F.lit(pattern), 0)
    value = F.regexp_extract_all(text, F.lit(pattern), group) if group else whole
    pieces = F.arrays_zip(F.split(text, pattern).alias("gap"), whole.alias("whole"), value.alias("value"))
    none = F.array().cast("array<struct<start:int,end:int,value:string>>")

    def add(done: Column, piece: Column) -> Column:
        start = done["end"] + F.length(piece["gap"])
        end = start + F.length(piece["whole"])
        found = F.array(F.struct(start.alias("start"), end.alias("end"), piece["value"].alias("value")))
        return F.struct(end.alias("end"), F.concat(done["spans"], found).alias("spans"))

    first = F.struct(F.lit(0).alias("end"), none.alias("spans"))
    # the last piece is the text after the last match
    spans = F.aggregate(F.filter(pieces, lambda piece: piece["whole"].isNotNull()), first, add, lambda done: done["spans"])
    return F.when(text.rlike(pattern), spans).otherwise(none)
