"""Time expressions on epoch numbers.

Everything here is plain integer arithmetic on epoch seconds or milliseconds, so results do not
depend on the session time zone and stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Local offset of the advertising and sensor feeds: UTC+08:00, no daylight saving.
DEFAULT_OFFSET_S = 8 * 3600

MS_PER_S = 1000
S_PER_DAY = 86400


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def window_start(t: str | Column, size: int) -> Column:
    """Start of the epoch-aligned, half-open tumbling window of ``size`` units holding ``t``.

    ``t`` and ``size`` share one unit (seconds or milliseconds). ``pmod`` keeps the alignment
    right for times before the epoch as well.
    """
    t = _col(t)
    return t - F.pmod(t, F.lit(size))


def seconds_to_ms(t: str | Column) -> Column:
    return _col(t) * F.lit(MS_PER_S)


def floor_div(t: str | Column, d: int) -> Column:
    """Integral floor division (exact for all 64-bit values, also below zero)."""
    t = _col(t)
    return F.call_function("div", t - F.pmod(t, F.lit(d)), F.lit(d))


def ms_to_seconds(t: str | Column) -> Column:
    """Whole epoch seconds of an epoch-ms value, rounding down (also before the epoch)."""
    return floor_div(t, MS_PER_S)


def local_day(ts_s: str | Column, offset_s: int = DEFAULT_OFFSET_S) -> Column:
    """Calendar date of an epoch-seconds instant at a fixed UTC offset."""
    shifted = _col(ts_s) + F.lit(offset_s)
    return F.date_from_unix_date(floor_div(shifted, S_PER_DAY).cast("int"))


def epoch_ms(ts: str | Column) -> Column:
    """Epoch milliseconds of a timestamp column."""
    return F.unix_millis(_col(ts))


def render_local(ts_ms: str | Column, offset_s: int = DEFAULT_OFFSET_S) -> Column:
    """Render epoch ms as ``yyyy-MM-dd HH:mm:ss`` at a fixed offset, rounding down to the second."""
    secs = floor_div(_col(ts_ms), MS_PER_S) + F.lit(offset_s)
    day = floor_div(secs, S_PER_DAY)
    sod = F.pmod(secs, F.lit(S_PER_DAY))
    date_txt = F.date_from_unix_date(day.cast("int")).cast("string")
    time_txt = F.format_string(
        "%02d:%02d:%02d",
        F.call_function("div", sod, F.lit(3600)),
        F.pmod(F.call_function("div", sod, F.lit(60)), F.lit(60)),
        F.pmod(sod, F.lit(60)),
    )
    return F.when(_col(ts_ms).isNull(), F.lit(None).cast("string")).otherwise(
        F.concat(date_txt, F.lit(" "), time_txt)
    )


# Exact form of device-reported local time text: yyyy-MM-dd HH:mm:ss with ASCII digits.
LOCAL_TIME_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def parse_local(text: str | Column, offset_s: int = DEFAULT_OFFSET_S) -> tuple[Column, Column]:
    """Parse ``yyyy-MM-dd HH:mm:ss`` local text at a fixed offset.

    Returns ``(epoch_ms, is_invalid)``. Null text gives ``(null, false)``. Text that does not have
    the exact form, or names an impossible date or time, gives ``(null, true)``; nothing rolls over.
    """
    t = _col(text)
    shaped = t.rlike(LOCAL_TIME_PATTERN)
    date = F.try_to_date(F.substring(t, 1, 10), "yyyy-MM-dd")
    hh = F.substring(t, 12, 2).cast("int")
    mm = F.substring(t, 15, 2).cast("int")
    ss = F.substring(t, 18, 2).cast("int")
    valid = (
        shaped
        & date.isNotNull()
        & (hh <= 23)
        & (mm <= 59)
        & (ss <= 59)
    )
    secs = (
        F.unix_date(date).cast("bigint") * F.lit(S_PER_DAY)
        + hh * 3600
        + mm * 60
        + ss
        - F.lit(offset_s)
    )
    ms = F.when(valid, secs * F.lit(MS_PER_S))
    invalid = F.when(t.isNull(), F.lit(False)).otherwise(~F.coalesce(valid, F.lit(False)))
    return ms, invalid


def with_event_time(df: DataFrame, time_col: str, unit: str = "ms", delay: str | None = None,
                    out: str = "event_time") -> DataFrame:
    """Declare event time: ``out`` as a timestamp from epoch ``unit`` ("s" or "ms"), and on a stream
    a watermark tolerating ``delay`` of disorder (rows of windows closed by it are dropped)."""
    conv = F.timestamp_seconds if unit == "s" else F.timestamp_millis
    res = df.withColumn(out, conv(F.col(time_col)))
    return res.withWatermark(out, delay) if delay else res
