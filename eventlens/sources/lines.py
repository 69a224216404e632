"""Ingestion of raw comma-separated lines into typed tables, with a quarantine of rejects.

Each feed has a fixed positional layout. A line is split at every comma and trailing empty fields
are dropped (see :func:`eventlens.functions.text.split_fields`). A line is accepted when it has at
least the feed's number of fields and every integer field is an optional sign followed by ASCII
digits, within the range of its type; later fields are ignored. Rejected lines are listed with a
reason (``too_few_fields``, ``bad_number`` or ``unknown_source``) so they can be quarantined, or
the run can be made to fail on the first one, as a strict upstream parser would.

All parsing is column expressions: it runs inside whole-stage code generation with no Python.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.functions.text import field, strict_integer, with_fields

TOO_FEW_FIELDS = "too_few_fields"
BAD_NUMBER = "bad_number"
UNKNOWN_SOURCE = "unknown_source"

# Name of the table of rejected lines, beside the feeds' typed tables.
REJECTS = "line_rejects"


@dataclass(frozen=True)
class Feed:
    """Positional layout of one feed: (column, 1-based field, integer type or None for text)."""

    name: str
    columns: tuple[tuple[str, int, str | None], ...]

    @property
    def min_fields(self) -> int:
        return max(pos for _, pos, _ in self.columns)

    @property
    def time_column(self) -> str:
        """The feed's event time, in seconds or milliseconds."""
        return next(name for name, _, _ in self.columns if name in ("ts_s", "ts_ms"))


# The four feeds and their positional fields.
FEEDS = {
    "user_behavior": Feed("user_behavior", (
        ("user_id", 1, "bigint"), ("item_id", 2, "bigint"), ("category_id", 3, "int"),
        ("behavior", 4, None), ("ts_s", 5, "bigint"))),
    "ad_clicks": Feed("ad_clicks", (
        ("user_id", 1, "bigint"), ("ad_id", 2, "bigint"), ("province", 3, None),
        ("city", 4, None), ("ts_s", 5, "bigint"))),
    "sensors": Feed("sensors", (
        ("id", 1, None), ("ts_ms", 2, "bigint"), ("vc", 3, "int"))),
    "region_events": Feed("region_events", (
        ("province", 1, None), ("city", 2, None), ("ts_ms", 3, "bigint"))),
}

# Sentinel reading that replaces a sensor line with the wrong field count in the lenient parse.
SENTINEL_ID, SENTINEL_TS_MS, SENTINEL_VC = "0", 2, 2


def _typed(feed: Feed, fields: Column) -> list[Column]:
    out = []
    for name, pos, kind in feed.columns:
        raw = field(fields, pos)
        out.append((strict_integer(raw, kind) if kind else raw).alias(name))
    return out


def _numbers_ok(feed: Feed, fields: Column) -> Column:
    ok = F.lit(True)
    for _, pos, kind in feed.columns:
        if kind:
            ok = ok & strict_integer(field(fields, pos), kind).isNotNull()
    return ok


def _reason(feed: Feed, fields: Column, exact: bool = False) -> Column:
    n = F.size(fields)
    short = (n != feed.min_fields) if exact else (n < feed.min_fields)
    return (F.when(short, F.lit(TOO_FEW_FIELDS))
            .when(~_numbers_ok(feed, fields), F.lit(BAD_NUMBER)))


def _fail_on_reject(reason: Column) -> Column:
    return F.when(reason.isNotNull(),
                  F.raise_error(F.concat(F.lit("malformed line: "), reason)))


def parse_feed(lines: DataFrame, feed_name: str, fail_on_malformed: bool = False) -> DataFrame:
    """Typed rows (``seq`` plus the feed's columns) of the well-formed lines of one feed."""
    feed = FEEDS[feed_name]
    fields = F.col("fields")
    own = with_fields(lines.where(F.col("source") == feed_name))
    if fail_on_malformed:
        own = own.withColumn("_check", _fail_on_reject(_reason(feed, fields)))
        own = own.where(F.col("_check").isNull())
    ok = F.size(fields) >= feed.min_fields
    typed = own.where(ok & _numbers_ok(feed, fields))
    return typed.select("seq", *_typed(feed, fields))


def line_rejects(lines: DataFrame) -> DataFrame:
    """Every line its feed rejects: ``seq``, ``source``, ``line`` and ``reason``."""
    fields = F.col("fields")
    reason = F.lit(UNKNOWN_SOURCE)
    for name in reversed(list(FEEDS)):
        reason = F.when(F.col("source") == name, _reason(FEEDS[name], fields)).otherwise(reason)
    tagged = with_fields(lines).select("seq", "source", "line", reason.alias("reason"))
    return tagged.where(F.col("reason").isNotNull())


def parse_sensors_lenient(lines: DataFrame) -> DataFrame:
    """Sensor lines with exactly three fields parsed, any other field count replaced by the
    sentinel reading and flagged ``is_malformed``; three fields with a bad number are rejected."""
    feed = FEEDS["sensors"]
    fields = F.col("fields")
    own = with_fields(lines.where(F.col("source") == "sensors"))
    three = F.size(fields) == 3
    keep = ~three | _numbers_ok(feed, fields)
    typed = _typed(feed, fields)
    return own.where(keep).select(
        "seq",
        F.when(three, typed[0]).otherwise(F.lit(SENTINEL_ID)).alias("id"),
        F.when(three, typed[1]).otherwise(F.lit(SENTINEL_TS_MS).cast("bigint")).alias("ts_ms"),
        F.when(three, typed[2]).otherwise(F.lit(SENTINEL_VC)).alias("vc"),
        (~three).alias("is_malformed"),
    )


def lenient_sensor_rejects(lines: DataFrame) -> DataFrame:
    """Sensor lines with three fields and a bad number: the only lines the lenient parse drops."""
    feed = FEEDS["sensors"]
    fields = F.col("fields")
    own = with_fields(lines.where(F.col("source") == "sensors"))
    bad = (F.size(fields) == 3) & ~_numbers_ok(feed, fields)
    return own.where(bad).select("seq", "source", "line", F.lit(BAD_NUMBER).alias("reason"))
