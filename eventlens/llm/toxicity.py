"""Toxicity of documents, also where the words that give it away are disguised.

1. A character model is counted over the words of all documents: how likely each letter is after the
   three before it.
2. A disguised word (``1d10t``, ``i.d.i.o.t``, ``i d i o t``, ``idiooot``) is read as a lattice: a digit or
   sign may stand for a letter or for nothing, a separator for nothing or for a space, a repeated
   letter for one or two. The Viterbi path under the character model restores the word.
3. Labelled documents show which word stems occur more often in toxic texts. A logistic regression
   on how dense these are gives the score.

The model of letters covers a-z. Words with other letters are scored as written.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Container, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.stored import stored

LABELLED_ROWS = 30_000  # labelled documents from which the classifier learns, at most
STEMS = 1000
STEM_SIZES = range(2, 7)
PENALTY = 0.2
LETTERS = 27  # a-z and the edge of a word
REMEMBERED = 200_000
# Letters that a digit or sign is commonly used for.
LOOKS_LIKE = {"0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
              "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c", "*": "aeiou", "#": "h", "€": "e"}
# How unlikely each disguise is, as a negative logarithm.
AS_LETTER, DROPPED, NO_SPACE, SPACE, UNDOUBLED = 1.0, 3.0, 0.5, 3.0, 4.0
SPACED = re.compile(r"(?<!\S)\S(?:[ \t]+\S){3,}(?!\S)")
SAME = re.compile(r"(.)\1*", re.DOTALL)
TRIPLED = re.compile(r"([a-z])\1\1")
HAS_LETTER = re.compile(r"[a-z]")
AROUND = ".,;:!?\"'()[]{}<>#$%&*|-_=+~/\\"


def letter_counts(docs: DataFrame) -> np.ndarray:
    """How often each four letters follow each other in the words of all documents; one table of
    fixed size, as there are only ``LETTERS`` ** 4 of them."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(LETTERS**4, np.int64)
        for batch in batches:
            words: Counter = Counter()
            for text in batch.column("text"):
                words.update((text.as_py() or "").lower().split())
            plain = [(w, n) for w, n in ((w.strip(AROUND), n) for w, n in words.items()) if w.isascii() and w.isalpha()]
            codes = np.frombuffer("".join(f"```{w}`" for w, _ in plain).encode(), np.uint8).astype(np.int64) - 96
            grams = ((codes[:-3] * LETTERS + codes[1:-2]) * LETTERS + codes[2:-1]) * LETTERS + codes[3:] if len(codes) else codes
            sizes = np.array([len(w) + 4 for w, _ in plain], np.int64)
            times = np.repeat(np.array([n for _, n in plain], np.int64), sizes)
            inside = np.arange(len(codes)) - np.repeat(np.cumsum(sizes) - sizes, sizes) < np.repeat(sizes, sizes) - 3
            chosen = inside[:len(grams)]
            total += np.bincount(grams[chosen], times[:len(grams)][chosen], minlength=len(total)).astype(np.int64)
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], names=["gram", "n"])

    rows = docs.select("text").mapInArrow(count, "gram bigint, n bigint").groupBy("gram").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(LETTERS**4)
    counts[rows["gram"].to_numpy(np.int64)] = rows["n"].to_numpy(float)
    return counts


def letter_costs(counts: np.ndarray) -> np.ndarray:
    """Negative log-likelihood of a letter (last axis) after three others, smoothed by the letters
    after two, one and none."""
    table = counts.reshape((LETTERS,) * 4)
    p = np.full(LETTERS, 1 / LETTERS)
    for before in (3, 2, 1, 0):
        seen = table.sum(axis=tuple(range(before)))
        p = (seen + 5 * p) / (seen.sum(axis=-1, keepdims=True) + 5)
    return -np.log(p).astype(np.float32)


def readings(piece: str) -> list[list[tuple[str, float]]]:
    """The lattice of a lower-case ASCII piece: for each part of it, what may be meant and its cost.
    A backquote stands for the edge of a word."""
    lattice = []
    for run in SAME.finditer(piece):
        c, n = run[1], len(run[0])
        if "a" <= c <= "z":
            lattice.append([(c, 0.0)] if n == 1 else [(c * 2, 0.0), (c, UNDOUBLED if n == 2 else 0.0)])
        elif c.isspace() or c in ".-_~/\\":
            lattice.append([("", NO_SPACE), ("`", SPACE)])
        else:
            meant = [(letter * k, AS_LETTER * k) for letter in LOOKS_LIKE.get(c, "") for k in range(1, min(n, 2) + 1)]
            lattice.append([("", DROPPED), *meant])
    return [*lattice, [("`", 0.0)]]


def restored(piece: str, costs: np.ndarray) -> list[str]:
    """The words that ``piece`` most likely stands for."""
    paths: dict[tuple[int, int, int], tuple[float, tuple]] = {(0, 0, 0): (0.0, ())}
    for choices in readings(piece):
        reached: dict[tuple[int, int, int], tuple[float, tuple]] = {}
        for state, (cost, path) in paths.items():
            for letters, extra in choices:
                now, total = state, cost + extra
                for letter in letters:
                    code = ord(letter) - 96
                    total += float(costs[(*now, code)])
                    now = (now[1], now[2], code) if code else (0, 0, 0)
                if now not in reached or total < reached[now][0]:
                    reached[now] = total, (path, letters)
        paths = reached
    _, path = min(paths.values(), key=lambda one: one[0])
    parts = []
    while path:
        path, letters = path
        parts.append(letters)
    return "".join(reversed(parts)).replace("`", " ").split()


class Reader:
    """Restores the words of texts and finds their stems; remembers the words it has met."""

    def __init__(self, costs: np.ndarray, known: Container[str] | None = None) -> None:
        self.costs, self.known = costs, known
        self.beginnings = None if known is None else {stem[:2] for stem in known}
        self.words: dict[str, tuple[str, ...]] = {}

    def beginnings_of(self, word: str) -> list[str]:
        whole = word + " "
        if not word or self.beginnings is not None and whole[:2] not in self.beginnings:
            return []
        stems = [word[:k] for k in STEM_SIZES if k < len(word)] + [whole]
        return stems if self.known is None else [s for s in stems if s in self.known]

    def stems(self, word: str) -> tuple[str, ...]:
        """The known ones among the beginnings of a word and the word as a whole, each once."""
        plain = word.lower().strip(AROUND)
        if not plain.isascii() or (not TRIPLED.search(plain) if plain.isalpha() else not HAS_LETTER.search(plain)):
            return tuple(self.beginnings_of(plain))
        leading = re.search(r"[@$(|!*+]*$", word.lower()[:word.lower().find(plain)])[0]
        return tuple(dict.fromkeys(s for w in restored(leading + plain, self.costs) for s in self.beginnings_of(w)))

    def read(self, text: str | None) -> tuple[Counter, int]:
        """How often each known stem occurs in ``text``, and its number of words, letters
        with spaces between them taken together."""
        words = Counter((text or "").split())
        size = sum(words.values())
        for piece in SPACED.findall(text or ""):
            if piece.isascii():
                meant = restored(piece.lower(), self.costs)
                words.update(meant)
                size += len(meant) - len(piece.split())
        if len(self.words) > REMEMBERED:
            self.words.clear()
        found: Counter = Counter()
        for word, n in words.items():
            stems = self.words.get(word)
            if stems is None:
                stems = self.words[word] = self.stems(word)
            for stem in stems:
                found[stem] += n
        return found, size


def density(n: np.ndarray, size: np.ndarray) -> np.ndarray:
    return np.log1p(1000 * n / (size + 20))


def telling_stems(labelled: DataFrame, costs: np.ndarray) -> list[str]:
    """The ``STEMS`` stems whose share of toxic documents stands out most from that of clean ones, by
    their standard score, which is at least 3."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader, found = Reader(costs), (Counter(), Counter())
        for batch in batches:
            for text, toxic in zip(batch.column("text"), batch.column("toxic").to_pylist(), strict=True):
                found[toxic].update(reader.read(text.as_py())[0].keys())
        stems = list(found[0] | found[1])
        yield pa.RecordBatch.from_arrays([pa.array(stems, pa.string()), pa.array([found[0][s] for s in stems], pa.int64()),
                                          pa.array([found[1][s] for s in stems], pa.int64())], names=["stem", "clean", "toxic"])

    sizes = {r.toxic: r["count"] for r in labelled.groupBy("toxic").count().collect()}
    if len(sizes) < 2:
        return []
    clean, toxic = F.col("clean") / sizes[0], F.col("toxic") / sizes[1]
    share = (F.col("clean") + F.col("toxic")) / (sizes[0] + sizes[1])
    score = (toxic - clean) / F.sqrt(share * (1 - share) * (1 / sizes[0] + 1 / sizes[1]) + 1e-12)
    counts = labelled.mapInArrow(count, "stem string, clean bigint, toxic bigint").groupBy("stem").agg(
        F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    best = counts.where("toxic >= 3").withColumn("score", score).where("score >= 3").orderBy(F.desc("score"), "stem").limit(STEMS)
    return [r.stem for r in best.collect()]


class Classifier:
    """Log-odds of being toxic from the density of stems."""

    def __init__(self, costs: np.ndarray, stems: list[str]) -> None:
        self.costs, self.places = costs, {stem: i for i, stem in enumerate(stems)}
        self.weights, self.base = np.zeros(len(stems)), 0.0

    def features(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each text, the stems in it and their density."""
        reader = Reader(self.costs, self.places)
        for text in texts:
            found, size = reader.read(text.as_py())
            yield (np.fromiter(map(self.places.__getitem__, found), np.int64, len(found)),
                   density(np.fromiter(found.values(), float, len(found)), size))

    def fit(self, rows: list[tuple[int, list[int], list[float]]], rounds: int = 200) -> None:
        """Logistic regression with squared weights as penalty, by adaptive gradient steps."""
        toxic = np.array([r[0] for r in rows], float)
        owner = np.repeat(np.arange(len(rows)), [len(r[1]) for r in rows])
        stems, values = (np.concatenate([np.array(r[k], kind) for r in rows]) for k, kind in ((1, np.int64), (2, float)))
        moved, moved_base = np.full(len(self.weights), 1e-8), 1e-8
        self.base = float(np.log((toxic.sum() + 0.5) / (len(toxic) - toxic.sum() + 0.5)))
        for _ in range(rounds):
            sums = np.bincount(owner, values * self.weights[stems], minlength=len(rows)) + self.base
            error = 1 / (1 + np.exp(-sums)) - toxic
            step = np.bincount(stems, values * error[owner], minlength=len(self.weights)) + PENALTY * self.weights
            moved += step**2
            moved_base += error.sum() ** 2
            self.weights -= 0.3 * step / np.sqrt(moved)
            self.base -= 0.3 * error.sum() / np.sqrt(moved_base)

    def scores(self, texts: pa.Array) -> np.ndarray:
        sums = np.array([values @ self.weights[stems] for stems, values in self.features(texts)]) + self.base
        return 1 / (1 + np.exp(-sums))


def trained(docs: DataFrame, labels: DataFrame, rows: int = LABELLED_ROWS) -> Classifier:
    """A classifier from the ``docs`` that ``labels`` (``doc_id``, ``toxic`` 0 or 1) covers. Letters are
    counted over all documents, stems and weights over at most ``rows`` labelled ones, chosen by a
    hash of their id. Without both kinds of labels it knows no stems."""
    chosen = labels.where("doc_id is not null and toxic in (0, 1)").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    chosen = stored(chosen.orderBy(F.xxhash64("doc_id"), "toxic").limit(rows), "toxicity-labels")
    labelled = stored(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("toxic", "text"), "toxicity-texts")
    costs = letter_costs(letter_counts(docs))
    model = Classifier(costs, telling_stems(labelled, costs))

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            stems, values = zip(*model.features(batch.column("text")), strict=True) if len(batch) else ((), ())
            yield pa.RecordBatch.from_arrays([batch.column("toxic"), pa.array(stems, pa.list_(pa.int64())), pa.array(values, pa.list_(pa.float64()))],
                                             names=["toxic", "stems", "density"])

    if model.places:
        seen = labelled.mapInArrow(features, "toxic int, stems array<bigint>, density array<double>")
        model.fit(sorted(map(tuple, seen.collect())))
    return model


def toxicity(docs: DataFrame, model: Classifier) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher: likelier toxic) for every row of ``docs`` (``doc_id``,
    ``text``). A null text is scored as an empty one; other columns are ignored."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(shared.value.scores(batch.column("text")), pa.float64())],
                                             names=["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(score, "doc_id bigint, score double")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The score of every one of ``documents``. Every fifth document by the checksum of its id is held
    out: the model never sees its label."""
    docs, labels = (spark.read.parquet(f"{data_dir}/{name}.parquet") for name in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = trained(docs, labels.where(~held_out))
    return toxicity(docs, model).select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
