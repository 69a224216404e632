"""Periodic runs: stretches of a text in which the same words come round again and again.

The comparison of a text with itself has one diagonal for each distance (lag) between two words. The
text is read once. At each word, its earlier occurrences say on which diagonals it matches, and only
these are held. A diagonal that ends with enough matches is a run, reported at once.

Every run matches over ``SEED`` words in a row, so an occurrence counts only together with the
words after it. Ordinary text then has next to no open diagonals. Inside a run, lags beyond its
period can only repeat it, so they are not opened either, and a text that repeats one word or
sentence for ever takes time in proportion to its length. Only texts in which long runs themselves
return many times need more.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MIN_LENGTH = 12
SEED = MIN_LENGTH // 2


def periodic_runs(words: Sequence[bytes]) -> list[tuple[int, int, int]]:
    """Start, length and period of every run, by start, then period.

    A run is as long as it can be with its period, the smallest that it has, and at least
    ``MIN_LENGTH`` words and two periods long.
    """
    n = len(words)
    seeds = list(zip(*(words[i:] for i in range(SEED)), strict=False))
    if len(set(seeds)) == len(seeds):
        return []
    runs: list[tuple[int, int, int]] = []
    places: dict[tuple, list[int]] = {}
    opened: dict[int, int] = {}  # lag -> first word that equals the one a lag before it
    inside = 0  # lag of a run under way, if any
    for i, seed in enumerate([*seeds, None]):
        if opened:
            end = i + SEED - 1  # the word that this step adds
            closed = [lag for lag in opened if end == n or words[end] != words[end - lag]]
            found: dict[tuple[int, int], int] = {}
            for lag in closed:
                start = opened.pop(lag) - lag
                if end - start >= max(MIN_LENGTH, 2 * lag):
                    # the same stretch also has every multiple of its period
                    found[start, end] = min(lag, found.get((start, end), lag))
            runs += [(start, stop - start, lag) for (start, stop), lag in found.items()]
            if inside not in opened:
                inside = next((lag for lag, first in opened.items() if end + 1 - first >= lag), 0)
        earlier = places.setdefault(seed, [])
        if earlier:
            if inside:
                first = opened[inside] - inside
                new = earlier[:bisect_left(earlier, first)] + earlier[bisect_left(earlier, i - inside):]
            else:
                new = earlier
            for j in new:
                lag = i - j
                if lag not in opened:
                    first = i
                    while first > lag and words[first - 1] == words[first - 1 - lag]:
                        first -= 1
                    if first + lag <= n:
                        opened[lag] = first
        earlier.append(i)
    return sorted(runs, key=lambda run: (run[0], run[2]))


def without_repeats(words: Sequence[bytes], runs: Sequence[tuple[int, int, int]]) -> list[bytes]:
    """The words that are left when each run keeps only its first period."""
    if not runs:
        return list(words)
    keep = bytearray(b"\x01") * len(words)
    for start, length, period in runs:
        keep[start + period:start + length] = bytes(length - period)
    return [word for word, kept in zip(words, keep, strict=True) if kept]


def find_runs(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``runs`` (``start``, ``length``, ``period`` in words from 0) and ``collapsed``, the
    text with each run cut to one period and single spaces between words, for every row of ``docs``
    (``doc_id``, ``text``).

    Words are what stands between ASCII white space. A null text has none: no runs, and an empty
    collapsed text. Other columns are ignored.
    """
    run_type = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs, texts = [], []
            for text in batch.column("text").cast(pa.binary()):
                words = (text.as_py() or b"").split()
                found = periodic_runs(words)
                runs.append([dict(zip(("start", "length", "period"), run, strict=True)) for run in found])
                texts.append(b" ".join(without_repeats(words, found)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(runs, run_type), pa.array(texts, pa.binary()).cast(pa.string())],
                                             names=["doc_id", "runs", "collapsed"])

    return docs.select("doc_id", "text").mapInArrow(
        find, "doc_id bigint, runs array<struct<start:bigint,length:bigint,period:bigint>>, collapsed string")


def run_report(docs: DataFrame) -> DataFrame:
    """Per document: its number of runs, the longest run (the first of equals; nulls without one) with
    its exponent in thousandths, and digests of all runs and of the collapsed text."""
    found = find_runs(docs)
    lines = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")))
    best = F.array_max(F.transform("runs", lambda run: F.struct(
        run["length"].alias("length"), (-run["start"]).alias("start"), (-run["period"]).alias("period"))))
    return found.select("doc_id", "collapsed", F.size("runs").cast("bigint").alias("n_runs"), best.alias("best"), lines.alias("lines")).select(
        "doc_id", "n_runs", (-F.col("best.start")).alias("start"), F.col("best.length").alias("length"), (-F.col("best.period")).alias("period"),
        F.call_function("div", F.col("best.length") * 1000, -F.col("best.period")).alias("exponent_milli"),
        F.sha2(F.array_join("lines", ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
