"""Remove passages that an earlier document already has, wherever they stand in either of the two.

A passage is a run of ``min_words`` words or more, whatever the lines and sentences around it.

1. Texts are cut into short lines at places that their own words choose: every run of ``min_words``
   words names the shorter run inside it with the smallest hash, its *mark*. Neighbouring runs mostly
   name the same, so marks are few, and a changed word spoils only the marks around it.
2. Most marks occur in one document only. Each of the others pairs its documents with the first that
   has it: one pair per document, however common the passage is.
3. The two texts of a pair are aligned by patience diff: runs that occur once in both and stand in
   the same order anchor blocks, which grow as far as the texts agree. What is left is aligned again,
   so turned and repeated passages are found too.
4. The first document with a mark may lack the passage around it. Such runs, few by then, are
   compared through their hashes with those that other documents have left over.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.stored import stored

MIN_WORDS = 20
# Fewer copied words at the edge of a sentence that is otherwise new stay with it.
MIN_PART = 5
SPACE = r"[\x20\x09\x0B-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"
# Where a text is divided: line breaks, and the space after a sentence.
BREAK = rf"\n|(?<=[.!?]){SPACE}"
# Bytes of text that are hashed at once; a longer text is hashed alone.
CHUNK = 1 << 20
# Words of a later document that are aligned at once, and how many such pieces share a task's copy of a source.
PIECE = 1000
SHARE = 2000
FOUND = ["doc_id", "version", "start", "words", "source_id", "source_start", "run"]
BASE, STEP = 0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93
BYTE_VALUES = np.random.RandomState(7).randint(1, 1 << 62, 256, dtype=np.uint64)
BYTE_VALUES[[9, 10, 11, 12, 13, 32]] = 0


def ordered_matches(matches: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest part of ``matches`` (position in one text, position in the other) that rises in
    both; ``matches`` is sorted and repeats no position."""
    ends: list[int] = []
    tails: list[int] = []
    before = [-1] * len(matches)
    for i, (_, other) in enumerate(matches):
        at = bisect_left(ends, other)
        before[i] = tails[at - 1] if at else -1
        if at == len(ends):
            ends.append(other)
            tails.append(i)
        else:
            ends[at], tails[at] = other, i
    out, i = [], tails[-1] if tails else -1
    while i >= 0:
        out.append(matches[i])
        i = before[i]
    return out[::-1]


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * np.uint64(STEP)
    return values ^ (values >> np.uint64(29))


def _run_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` words from each word on."""
    n = len(words) - size + 1
    out = np.zeros(n, np.uint64)
    for i in range(size):
        out = out * np.uint64(BASE) + words[i:i + n]
    return _mixed(out)


def _word_hashes(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word of the texts that ``bounds`` divides ``data`` into, and where each begins."""
    values = BYTE_VALUES[data]
    first = values != 0
    after = first[:-1].copy()
    after[bounds[(bounds > 0) & (bounds < len(data))] - 1] = False
    first[1:] &= ~after
    begins = np.flatnonzero(first)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(values * np.cumprod(np.full(len(data), BASE, np.uint64)), out=sums[1:])
    back = np.cumprod(np.full(len(data), pow(BASE, -1, 1 << 64), np.uint64))
    return _mixed((sums[np.append(begins[1:], len(data))] - sums[begins]) * back[begins]), begins


class Hashed(NamedTuple):
    """Hashes of one text: its runs of ``min_words`` words, their marks and all its shorter runs."""

    runs: np.ndarray
    marks: np.ndarray
    short: np.ndarray


def _hashed(texts: pa.Array, min_words: int) -> Iterator[Hashed]:
    """The hashes of every text."""
    texts = texts.fill_null("").cast(pa.large_string())
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    size = (min_words + 2) // 3
    begin = 0
    while begin < len(texts):
        end = max(begin + 1, int(np.searchsorted(bounds, bounds[begin] + CHUNK, "right")) - 1)
        near = bounds[begin:end + 1] - bounds[begin]
        runs = marks = short = np.zeros(0, np.int64)
        first = np.zeros(end - begin + 1, np.int64)
        if near[-1]:
            words, places = _word_hashes(np.frombuffer(texts.buffers()[2], np.uint8)[bounds[begin]:bounds[end]], near)
            first = np.searchsorted(places, near)
            if len(words) >= min_words:
                runs, short = _run_hashes(words, min_words).view(np.int64), _run_hashes(words, size).view(np.int64)
                marks = short[:len(runs)]
                for i in range(1, min_words - size + 1):
                    marks = np.minimum(marks, short[i:i + len(runs)])
        for a, b in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
            last = max(a, b - min_words + 1)
            yield Hashed(runs[a:last], marks[a:last], short[a:max(a, b - size + 1)])
        begin = end


def _marks(min_words: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The marks of each text and the pieces of it that they are in."""
    for batch in batches:
        marks, pieces, counts = [], [], []
        for text in _hashed(batch.column("text"), min_words):
            new = np.flatnonzero(np.append(True, text.marks[1:] != text.marks[:-1])[:len(text.marks)])
            if len(text.marks) > PIECE:
                new = np.union1d(new, np.arange(0, len(text.marks), PIECE))
            marks.append(text.marks[new])
            pieces.append(new // PIECE)
            counts.append(len(new))
        if sum(counts):
            ids = np.repeat(np.arange(len(counts)), counts)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(ids)), pa.array(np.concatenate(pieces).astype(np.int32)), pa.array(np.concatenate(marks))],
                names=["doc_id", "piece", "mark"])


def _parts(min_words: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each part of a text that an alignment needs: the whole text for later documents
    to be aligned with (``piece`` null), or one piece of a later document."""
    rows, size = [], 0
    for batch in batches:
        for doc_id, version, text, uses in zip(*(batch.column(x).to_pylist() for x in ("doc_id", "version", "text", "uses")), strict=True):
            spans = None
            for use in uses:
                part, piece = text, use["piece"]
                if piece is not None and (piece or len(text) > 8 * PIECE):
                    spans = spans or [m.span() for m in re.finditer(WORD, text)]
                    words = spans[piece * PIECE:(piece + 1) * PIECE + min_words - 1]
                    part = text[words[0][0]:words[-1][1]] if words else ""
                rows.append((use["source_id"], use["share"], piece, doc_id, version, part))
                size += len(part)
                if size > CHUNK:
                    yield _part_rows(rows)
                    rows, size = [], 0
    if rows:
        yield _part_rows(rows)


def _part_rows(rows: list[tuple]) -> pa.RecordBatch:
    types = [pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.string()]
    return pa.RecordBatch.from_arrays(
        [pa.array(x, t) for x, t in zip(zip(*rows, strict=True), types, strict=True)],
        names=["source_id", "share", "piece", "doc_id", "version", "text"])


class Source:
    """An earlier text, prepared for the alignment of later ones with it."""

    def __init__(self, text: Hashed):
        self.runs = text.runs
        self.short = np.unique(text.short)
        self.known, self.place, self.count = np.unique(text.runs, return_index=True, return_counts=True)

    def align(self, later: Hashed) -> tuple[list[tuple[int, int, int]], np.ndarray]:
        """Blocks ``(first run, number of runs, first run here)`` that hold every run of ``later``
        that this text has, and the other runs of which it has the mark."""
        if not len(self.runs) or not len(later.runs):
            return [], np.zeros(0, np.int64)
        at = np.minimum(np.searchsorted(self.known, later.runs), len(self.known) - 1)
        is_open = self.known[at] == later.runs
        marked = self.short[np.minimum(np.searchsorted(self.short, later.marks), len(self.short) - 1)] == later.marks
        lacking, blocks = np.flatnonzero(marked & ~is_open), []
        while True:
            rest = np.flatnonzero(is_open & (self.count[at] == 1))
            if not len(rest):
                break
            _, first, count = np.unique(at[rest], return_index=True, return_counts=True)
            anchors = rest[np.sort(first[count == 1])]
            if not len(anchors):
                break
            places = self.place[at[anchors]]
            begins = np.append(True, (np.diff(anchors) != 1) | (np.diff(places) != 1))
            for i, j in ordered_matches(list(zip(anchors[begins].tolist(), places[begins].tolist(), strict=True))):
                if is_open[i]:
                    back, ahead = min(i, j), min(len(later.runs) - i, len(self.runs) - j)
                    back = _agreeing(later.runs[i - back:i][::-1], self.runs[j - back:j][::-1])
                    ahead = _agreeing(later.runs[i:i + ahead], self.runs[j:j + ahead])
                    is_open[i - back:i + ahead] = False
                    blocks.append((i - back, back + ahead, j - back))
        # only runs that return in one of the texts are left; they have no order to keep
        rest = np.flatnonzero(is_open)
        for part in np.split(rest, np.flatnonzero(np.diff(rest) != 1) + 1) if len(rest) else []:
            blocks.append((int(part[0]), len(part), int(self.place[at[part[0]]])))
        return blocks, lacking


def _agreeing(a: np.ndarray, b: np.ndarray) -> int:
    """How many values from the first on are equal."""
    differ = a != b
    return int(differ.argmax()) if differ.any() else len(a)


def _aligned(min_words: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Align the pieces of later documents with the sources in the rows before them."""
    group, sources = None, []
    for batch in batches:
        out, lone = [], []
        keys = zip(*(batch.column(x).to_pylist() for x in ("source_id", "share", "piece", "doc_id", "version")), strict=True)
        for (source_id, share, piece, doc_id, version), text in zip(keys, _hashed(batch.column("text"), min_words), strict=True):
            if group != (source_id, share):
                group, sources = (source_id, share), []
            if piece is None:
                sources.append(Source(text))
                continue
            for source in sources:
                blocks, lacking = source.align(text)
                begin = piece * PIECE
                out += [(doc_id, version, begin + i, n + min_words - 1, source_id, j, None) for i, n, j in blocks]
                lone.append((doc_id, version, begin + lacking, text.runs[lacking]))
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*out, strict=True)], names=FOUND)
        if lone:
            ids, versions, starts, runs = zip(*lone, strict=True)
            counts = [len(x) for x in runs]
            none = pa.nulls(sum(counts), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(ids, counts)), pa.array(np.repeat(versions, counts)), pa.array(np.concatenate(starts)),
                 pa.array(np.full(len(none), min_words)), none, none, pa.array(np.concatenate(runs))], names=FOUND)


def copied_passages(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Passages of ``docs`` (``doc_id``, ``text``) that an earlier document has too: ``doc_id``,
    ``version`` (hash of the text, which tells rows with one doc_id apart), ``start`` and ``words``
    (first word and length), ``source_id`` and ``source_start`` (where the same words begin there; null
    for runs found by their hash). They may overlap; together they hold every run of ``min_words`` copied words."""
    texts = docs.select("doc_id", "text").where("doc_id is not null and text is not null")
    marks = stored(texts.mapInArrow(lambda b: _marks(min_words, b), "doc_id bigint, piece int, mark bigint"), "marks")
    several = marks.groupBy("mark").agg(F.min("doc_id").alias("source_id"), F.max("doc_id").alias("last")).where("source_id < last")
    pairs = stored(marks.join(several.drop("last"), "mark").where("source_id < doc_id").select("source_id", "doc_id", "piece").distinct(), "pairs")

    # a source with many later documents is sent to several tasks, each with its share of them
    shares = pairs.groupBy("source_id").agg(F.ceil(F.count(F.lit(1)) / SHARE).alias("shares"))
    later = pairs.join(shares, "source_id").select("doc_id", "source_id", F.expr("pmod(xxhash64(doc_id, piece), shares)").alias("share"), "piece")
    earlier = shares.select(
        F.col("source_id").alias("doc_id"), "source_id", F.explode(F.expr("sequence(0L, shares - 1)")).alias("share"), F.lit(None).cast("int").alias("piece"))
    uses = later.unionByName(earlier).groupBy("doc_id").agg(F.collect_list(F.struct("source_id", "share", "piece")).alias("uses"))
    parts = texts.join(uses, "doc_id").select("doc_id", F.xxhash64("text").alias("version"), "text", "uses").mapInArrow(
        lambda b: _parts(min_words, b), "source_id bigint, share bigint, piece int, doc_id bigint, version bigint, text string")
    found = stored(parts.repartition("source_id", "share").sortWithinPartitions("source_id", "share", F.asc_nulls_first("piece")).mapInArrow(
        lambda b: _aligned(min_words, b), ", ".join(f"{name} bigint" for name in FOUND)), "passages")

    left = found.where("run is not null").drop("source_id")
    first = left.groupBy("run").agg(F.min("doc_id").alias("source_id"), F.max("doc_id").alias("last")).where("source_id < last")
    others = left.join(first.drop("last"), "run").where("source_id < doc_id").drop("run")
    return found.where("run is null").drop("run").unionByName(others)


def _kept(text: str, gone: np.ndarray) -> tuple[str, int]:
    """``text`` without the words marked in ``gone``, and how many lines lost words; a line break
    next to them stays one."""
    parts = ["", *re.split(f"({BREAK})", text)]
    keep, at, gap, cut, dropped = [], 0, "", 0, False
    for space, line in zip(parts[::2], parts[1::2], strict=True):
        words = [m.span() for m in re.finditer(WORD, line)]
        here = gone[at:at + len(words)]
        at += len(words)
        gap = gap if gap == "\n" else space
        if words:
            dropped = bool(here.all())
            cut += dropped
        if dropped:
            continue
        if here.any():
            runs = [(copied, [i for i, _ in run]) for copied, run in groupby(enumerate(here), lambda x: bool(x[1]))]
            rest = [line[words[run[0]][0]:words[run[-1]][1]] for copied, run in runs if not copied or len(run) < MIN_PART]
            if len(rest) < len(runs):
                line, cut = " ".join(rest), cut + 1
        keep.append(gap + line if keep else line)
        gap = ""
    return "".join(keep), cut


def _without(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, counts = [], []
        for text, passages in zip(batch.column("text"), batch.column("passages"), strict=True):
            text, count = text.as_py(), 0
            if passages.is_valid:
                starts, words = (x.to_numpy() for x in passages.values.flatten())
                edges = np.zeros(len(re.findall(WORD, text)) + 1, np.int64)
                np.add.at(edges, starts, 1)
                np.add.at(edges, starts + words, -1)
                text, count = _kept(text, np.cumsum(edges)[:-1] > 0)
            texts.append(text)
            counts.append(count)
        rest = [batch.column(name) for name in batch.schema.names[:-2]]
        yield pa.RecordBatch.from_arrays(
            [*rest, pa.array(texts, batch.schema.field("text").type), pa.array(counts, pa.int64())],
            names=[*batch.schema.names[:-2], "text", "removed_lines"])


def without_repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``doc_id``, ``text`` without the passages that earlier documents have, ``removed_lines``
    (lines deleted or shortened) and ``source_ids`` (the earlier documents, ascending), for every row of ``docs``.

    Null and empty texts stay as they are. Rows that share a doc_id count as one document and lose
    nothing to each other; a row without a doc_id is returned unchanged. Blank lines that follow a
    deleted line go with it. Sentences count as lines of their own.
    """
    passages = copied_passages(docs, min_words).groupBy("doc_id", "version").agg(
        F.sort_array(F.collect_set("source_id")).alias("source_ids"), F.collect_set(F.struct("start", "words")).alias("passages"))
    return docs.select("doc_id", "text", F.xxhash64("text").alias("version")).join(passages, ["doc_id", "version"], "left").select(
        "doc_id", F.coalesce("source_ids", F.array().cast("array<bigint>")).alias("source_ids"), "text", "passages").mapInArrow(
        _without, "doc_id bigint, source_ids array<bigint>, text string, removed_lines bigint")


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole ``documents`` table without passages that an earlier document has."""
    return without_repeated_lines(spark.read.parquet(f"{data_dir}/documents.parquet"))
