"""Splitting comma-separated text the way the upstream feeds are split.

Feeds split a line at every comma and then drop trailing empty fields: ``a,1,`` has two fields,
``,,`` has none and an empty line has exactly one (empty) field. Spark's ``split`` keeps trailing
empty fields, so they are stripped first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# An integer field: optional sign, then ASCII digits only (no spaces, no other characters).
INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_fields(line: str | Column) -> Column:
    """Array of fields of ``line`` with trailing empty fields removed."""
    line = _col(line)
    stripped = F.regexp_replace(line, r",+\z", "")
    return (
        F.when(line == "", F.array(F.lit("")))
        .when(stripped == "", F.array().cast("array<string>"))
        .otherwise(F.split(stripped, ",", -1))
    )


def with_fields(lines: DataFrame) -> DataFrame:
    """Add ``fields``, the split ``line``. Exploding an array of one keeps the optimiser from copying
    the split into every expression that uses a field."""
    return lines.select("*", F.explode(F.array(split_fields("line"))).alias("fields"))


def strict_integer(field: Column, type_name: str) -> Column:
    """``field`` as ``bigint`` / ``int`` when it is a well-formed integer in range, else null."""
    return F.when(field.rlike(INTEGER_PATTERN), field.try_cast(type_name))


def field(fields: Column, pos: int) -> Column:
    """1-based field of a split line, null when the line is shorter."""
    return F.get(fields, pos - 1)
