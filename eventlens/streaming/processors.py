"""Stateful processors for ``transformWithStateInPandas``.

Each processor keeps a small, bounded state per key in the state store and handles every
micro-batch of a key in arrival order: the key's frames are concatenated and sorted by ``seq``,
state is read once, updated row by row and written once. Batch and stream results agree when
micro-batches arrive in ``seq`` order (a later batch never holds an earlier ``seq``).
"""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql.streaming.stateful_processor import (
    ExpiredTimerInfo,
    StatefulProcessor,
    StatefulProcessorHandle,
    TimerValues,
)

# Output of SensorRunningProcessor: every running rule at once; jobs select their columns.
SENSOR_RUNNING_SCHEMA = (
    "seq bigint, id string, vc int, prev_vc bigint, is_jump boolean, running_sum bigint, "
    "top_levels array<int>, baseline bigint, is_alert boolean"
)
SENSOR_STATE_SCHEMA = "prev bigint, total bigint, base bigint, top array<int>"


def _frames(rows: Iterator[pd.DataFrame], order: str = "seq") -> pd.DataFrame:
    pdf = pd.concat(list(rows), ignore_index=True)
    return pdf.sort_values(order, kind="stable").reset_index(drop=True)


class SensorRunningProcessor(StatefulProcessor):
    """Per-sensor running rules: previous level and jump flag, 64-bit running sum, top-k distinct
    levels and the baseline-deviation recurrence. State is four scalars and at most ``k`` levels."""

    def __init__(self, threshold: int = 10, initial: int = 0, k: int = 3) -> None:
        self.threshold = threshold
        self.initial = initial
        self.k = k

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.state = handle.getValueState("sensor", SENSOR_STATE_SCHEMA)

    def handleInputRows(self, key, rows, timerValues: TimerValues) -> Iterator[pd.DataFrame]:
        pdf = _frames(rows)
        if self.state.exists():
            prev, total, base, top = self.state.get()
            top = list(top or [])
        else:
            prev, total, base, top = None, None, self.initial, []
        n = len(pdf)
        vcs = pdf["vc"].tolist()
        out_prev, out_jump, out_sum, out_top, out_base, out_alert = [], [], [], [], [], []
        for v in vcs:
            v = None if v is None or pd.isna(v) else int(v)
            p = self.initial if prev is None else prev
            out_prev.append(p)
            out_base.append(base)
            if v is None:
                out_jump.append(None)
                out_alert.append(None)
            else:
                out_jump.append(abs(v - p) >= self.threshold)
                alert = abs(v - base) >= self.threshold
                out_alert.append(alert)
                if not alert:
                    base = v
                prev = v
                total = v if total is None else total + v
                if v not in top:
                    top = sorted(top + [v], reverse=True)[: self.k]
            out_sum.append(total)
            out_top.append(list(top))
        self.state.update((prev, total, base, top))
        yield pd.DataFrame({
            "seq": pdf["seq"].astype("int64"),
            "id": pdf["id"],
            "vc": pd.array(vcs, dtype="Int32") if n else pd.array([], dtype="Int32"),
            "prev_vc": pd.array(out_prev, dtype="Int64"),
            "is_jump": pd.array(out_jump, dtype="boolean"),
            "running_sum": pd.array(out_sum, dtype="Int64"),
            "top_levels": out_top,
            "baseline": pd.array(out_base, dtype="Int64"),
            "is_alert": pd.array(out_alert, dtype="boolean"),
        })

    def close(self) -> None:
        pass


CLICK_QUOTA_SCHEMA = "channel string, seq bigint, user_id string, ad_id string, local_day date, click_count bigint"


class ClickQuotaProcessor(StatefulProcessor):
    """Daily click quota per (user, ad, local day).

    Its keys are a local day and a slot that holds many pairs of a user and an ad, as each key costs
    several calls to the state store and an Arrow batch of its own. The state is the counts of the
    slot's pairs, freed ``keep_ms`` of processing time after the slot's last click of that day. No
    watermark is involved, so neither a late click nor one with a wrong date can make others vanish.
    Of a pair's clicks, only about as many as can still pass are held and sorted. Users and ads come
    as text, as pandas would turn whole numbers into floating ones where a null is among them.
    """

    def __init__(self, limit: int = 100, keep_ms: int = 8 * 86_400_000) -> None:
        self.limit = limit
        self.keep_ms = keep_ms

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.counts = handle.getValueState("counts", "users array<string>, ads array<string>, n array<bigint>", self.keep_ms)

    def handleInputRows(self, key, rows, timerValues: TimerValues) -> Iterator[pd.DataFrame]:
        day, _ = key
        users, ads, numbers = self.counts.get() or ([], [], [])
        counts = dict(zip(zip(users, ads), numbers))
        clicks = defaultdict(list)
        for pdf in rows:
            for user_id, ad_id, seq in zip(pdf["user_id"], pdf["ad_id"], pdf["seq"]):
                seqs = clicks[user_id, ad_id]
                seqs.append(seq)
                if len(seqs) >= 10 * self.limit:
                    seqs[:] = heapq.nsmallest(self.limit, seqs)
        kept = []
        for (user_id, ad_id), seqs in clicks.items():
            n = counts.get((user_id, ad_id), 0)
            for seq in heapq.nsmallest(self.limit - n, seqs):
                n += 1
                kept.append(("pass" if n < self.limit else "blacklist", seq, user_id, ad_id, day, n))
            counts[user_id, ad_id] = n
        users, ads = zip(*counts)
        self.counts.update((list(users), list(ads), list(counts.values())))
        if kept:
            yield pd.DataFrame(kept, columns=["channel", "seq", "user_id", "ad_id", "local_day", "click_count"])

    def close(self) -> None:
        pass


RISING_ALERT_SCHEMA = "kind string, id string, seq bigint, vc int, at_ms bigint"


class RisingLevelProcessor(StatefulProcessor):
    """Echo each reading; a strict rise over the sensor's previous level, null ones left out, arms a processing-time
    alert ``delay_ms`` later, and (with ``cancel``) a non-rising reading deletes pending alerts."""

    def __init__(self, delay_ms: int = 5000, cancel: bool = True) -> None:
        self.delay_ms = delay_ms
        self.cancel = cancel

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.last = handle.getValueState("last", "vc int")

    def handleInputRows(self, key, rows, timerValues: TimerValues) -> Iterator[pd.DataFrame]:
        (sensor,) = key
        now = timerValues.getCurrentProcessingTimeInMs()
        frames = []
        for pdf in rows:
            vcs = pd.array(pdf["vc"], dtype="Int32")
            frames.append(pd.DataFrame({"seq": pdf["seq"], "vc": vcs}))
            yield pd.DataFrame({"kind": "reading", "id": sensor, "seq": pdf["seq"], "vc": vcs, "at_ms": now})
        levels = _frames(frames)["vc"].dropna().to_numpy(dtype="int64")
        if not len(levels):
            return
        rises = np.diff(levels, prepend=self.last.get() or levels[:1]) > 0
        if not self.last.exists():
            rises = rises[1:]  # nothing to compare the first level with
        # all alerts armed now are due at the same time, so only what comes after the last cancelling counts
        if self.cancel and not rises.all():
            for t in list(self.handle.listTimers()):
                self.handle.deleteTimer(t)
        if rises[-1:].any() if self.cancel else rises.any():
            self.handle.registerTimer(now + self.delay_ms)
        self.last.update((int(levels[-1]),))

    def handleExpiredTimer(self, key, timerValues: TimerValues,
                           expiredTimerInfo: ExpiredTimerInfo) -> Iterator[pd.DataFrame]:
        (sensor,) = key
        yield pd.DataFrame({"kind": ["alert"], "id": [sensor], "seq": pd.array([None], dtype="Int64"),
                            "vc": pd.array([None], dtype="Int32"),
                            "at_ms": [expiredTimerInfo.getExpiryTimeInMs()]})

    def close(self) -> None:
        pass


FOLLOWUP_SCHEMA = "kind string, id string, seq bigint, at_ms bigint"


class FollowupProcessor(StatefulProcessor):
    """Echo each reading at its processing time and fire one follow-up per sensor and due time."""

    def __init__(self, delay_ms: int = 5000) -> None:
        self.delay_ms = delay_ms

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle

    def handleInputRows(self, key, rows, timerValues: TimerValues) -> Iterator[pd.DataFrame]:
        pdf = _frames(rows)
        (sensor,) = key
        now = timerValues.getCurrentProcessingTimeInMs()
        self.handle.registerTimer(now + self.delay_ms)
        yield pd.DataFrame({"kind": "reading", "id": sensor, "seq": pdf["seq"].astype("int64"), "at_ms": now})

    def handleExpiredTimer(self, key, timerValues: TimerValues,
                           expiredTimerInfo: ExpiredTimerInfo) -> Iterator[pd.DataFrame]:
        (sensor,) = key
        yield pd.DataFrame({"kind": ["followup"], "id": [sensor], "seq": pd.array([None], dtype="Int64"),
                            "at_ms": [expiredTimerInfo.getExpiryTimeInMs()]})

    def close(self) -> None:
        pass


TOKEN_WINDOW_SCHEMA = "token string, window_start_ms bigint, window_end_ms bigint, count bigint"


class TokenWindowProcessor(StatefulProcessor):
    """Count a token per processing-time window; a timer at the window's end emits the count and
    frees the state, so windows close on the clock even when no new line arrives."""

    def __init__(self, size_ms: int = 10000) -> None:
        self.size_ms = size_ms

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.state = handle.getValueState("window", "start bigint, n bigint")

    def _emit(self, token, start, n) -> pd.DataFrame:
        return pd.DataFrame({"token": [token], "window_start_ms": [start],
                             "window_end_ms": [start + self.size_ms], "count": [n]})

    def handleInputRows(self, key, rows, timerValues: TimerValues) -> Iterator[pd.DataFrame]:
        (token,) = key
        n = sum(len(pdf) for pdf in rows)
        now = timerValues.getCurrentProcessingTimeInMs()
        start = now - now % self.size_ms
        if self.state.exists():
            old_start, old_n = self.state.get()
            if old_start == start:
                n += old_n
            else:
                self.handle.deleteTimer(old_start + self.size_ms)
                yield self._emit(token, old_start, old_n)
        self.state.update((start, n))
        self.handle.registerTimer(start + self.size_ms)

    def handleExpiredTimer(self, key, timerValues: TimerValues,
                           expiredTimerInfo: ExpiredTimerInfo) -> Iterator[pd.DataFrame]:
        (token,) = key
        if self.state.exists():
            start, n = self.state.get()
            self.state.clear()
            yield self._emit(token, start, n)

    def close(self) -> None:
        pass


LATE_STATUS_SCHEMA = "seq bigint, id string, ts_ms bigint, vc int, arrival_time timestamp, reported_at string, status string"


def late_status_fn(window_ms: int, delay_ms: int, lateness_ms: int):
    """Tag readings on a stream as on_time, late_accepted or too_late against the stream's watermark.

    For ``applyInPandasWithState`` without timeout: rows behind the watermark still reach the
    function, which reads the watermark of the micro-batch (highest event time of earlier batches
    minus ``delay_ms``) and keeps no state.
    """
    def fn(key, pdfs, state):
        wm = state.getCurrentWatermarkMs()
        for pdf in pdfs:
            ts = pdf["ts_ms"].astype("int64")
            end = ts - ts % window_ms + window_ms
            status = pd.Series("on_time", index=pdf.index)
            if wm > 0:
                status[(end <= wm) & (wm < end + lateness_ms)] = "late_accepted"
                status[wm >= end + lateness_ms] = "too_late"
            yield pdf.drop(columns=["event_time", "route"]).assign(status=status)

    return fn


DISTINCT_LEVELS_SCHEMA = "id string, levels array<int>, seqs array<bigint>"
READINGS_PER_ROW = 10_000
VALUES_PER_FRAME = 1_000_000


class DistinctLevelsProcessor(StatefulProcessor):
    """Per-sensor running set of distinct levels: one output row for every stretch of readings that
    leave the set as it is, with the seqs of those readings, at most ``READINGS_PER_ROW`` of them.

    The seen levels are kept in map state, one entry per level, so a micro-batch adds only its new
    levels. A set is written once per stretch, not once per reading, and a frame is sent on when it
    holds ``VALUES_PER_FRAME`` levels and seqs, so a busy sensor needs little more memory than its seqs.
    """

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.seen = handle.getMapState("levels", "vc int", "present boolean")

    def handleInputRows(self, key, rows, timerValues: TimerValues) -> Iterator[pd.DataFrame]:
        (sensor,) = key
        pdf = _frames(frame[["seq", "vc"]] for frame in rows)
        seqs = pdf["seq"].to_numpy(dtype="int64")
        levels = sorted(k[0] for k in self.seen.keys()) if self.seen.exists() else []
        new = pdf["vc"].dropna().drop_duplicates().astype("int64")
        new = new[~new.isin(levels)]
        out, held, start = [], 0, 0
        for end, level in [*zip(new.index.tolist(), new.tolist()), (len(seqs), None)]:
            for i in range(start, end, READINGS_PER_ROW):
                out.append((sensor, levels, seqs[i:min(i + READINGS_PER_ROW, end)]))
                held += len(levels) + len(out[-1][2])
                if held >= VALUES_PER_FRAME:
                    yield pd.DataFrame(out, columns=["id", "levels", "seqs"])
                    out, held = [], 0
            if level is not None:
                self.seen.updateValue((level,), (True,))
                levels = sorted([*levels, level])
            start = end
        if out:
            yield pd.DataFrame(out, columns=["id", "levels", "seqs"])

    def close(self) -> None:
        pass


SENSOR_BATCH_SCHEMA = "id string, window_start_ms bigint, window_end_ms bigint, marker string, seqs array<bigint>"


class SensorBatchProcessor(StatefulProcessor):
    """Per sensor and processing-time window: collect the readings' seqs and, when a timer at the
    window's end fires, emit one row with the marker (main channel) and the seqs (warning channel)."""

    def __init__(self, size_ms: int = 6000, marker: str = "sss") -> None:
        self.size_ms = size_ms
        self.marker = marker

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.window = handle.getValueState("window", "start bigint")
        self.seqs = handle.getListState("seqs", "seq bigint")

    def _emit(self, sensor, start) -> pd.DataFrame:
        seqs = sorted(s[0] for s in self.seqs.get()) if self.seqs.exists() else []
        self.seqs.clear()
        self.window.clear()
        return pd.DataFrame({"id": [sensor], "window_start_ms": [start], "window_end_ms": [start + self.size_ms],
                             "marker": [self.marker], "seqs": [seqs]})

    def handleInputRows(self, key, rows, timerValues: TimerValues) -> Iterator[pd.DataFrame]:
        (sensor,) = key
        now = timerValues.getCurrentProcessingTimeInMs()
        start = now - now % self.size_ms
        if self.window.exists() and self.window.get()[0] != start:
            old = self.window.get()[0]
            self.handle.deleteTimer(old + self.size_ms)
            yield self._emit(sensor, old)
        self.window.update((start,))
        self.seqs.appendList([(int(s),) for pdf in rows for s in pdf["seq"].tolist()])
        self.handle.registerTimer(start + self.size_ms)

    def handleExpiredTimer(self, key, timerValues: TimerValues,
                           expiredTimerInfo: ExpiredTimerInfo) -> Iterator[pd.DataFrame]:
        (sensor,) = key
        if self.window.exists():
            yield self._emit(sensor, self.window.get()[0])

    def close(self) -> None:
        pass
