"""Ranked search for documents by words, exact and without scoring every document.

The score of a document sums, over the distinct terms of a query, the rarity of the term times a
share that rises with its occurrences and falls with the document's length. All of it is integer
arithmetic, so equal documents have equal scores on every machine.

Documents are first reduced to the counts of terms that some query has. Each task then goes through
its documents in ranges and turns the counts of a range into one list of documents per term. For a
query, the short lists are added up at once; their sums are treated as one more list with a known
highest value. Together with the long lists it is followed document by document: as soon as a query
has enough results, documents that only occur in lists too weak to reach them are skipped, and the
others are looked up in these lists only as long as they can still get there.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.stored import stored
from eventlens.operators.topk import top_n_per_group

RESULTS = 50
QUERIES_PER_PASS = 2000
COUNTS_PER_RANGE = 1_000_000
SHORT = 16  # a list is short if at most every 16th document of the range is in it
# What separates terms becomes a space, A-Z lower case; other characters than ASCII belong to terms.
TERM_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def terms(text: str | None) -> list[bytes]:
    """All terms of a text in order, repeated ones included; null has none."""
    return (text or "").encode().translate(TERM_BYTES).split()


def term_counts(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """``doc_id``, ``n`` (all terms of the text), and ``terms`` and ``counts``: the numbers of the
    terms that are in ``vocabulary`` and how often they occur."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            sizes, found = [], []
            for text in batch.column("text"):
                words = terms(text.as_py())
                sizes.append(len(words))
                numbers = Counter(map(known.get, words))
                numbers.pop(None, None)
                found.append(numbers)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(map(list, found), pa.list_(pa.int32())),
                 pa.array([list(f.values()) for f in found], pa.list_(pa.int32()))], names=["doc_id", "n", "terms", "counts"])

    return docs.select("doc_id", "text").mapInArrow(count, "doc_id bigint, n bigint, terms array<int>, counts array<int>")


class Range:
    """The term lists of a range of documents: places of the documents, rising, and score shares."""

    def __init__(self, ids: np.ndarray, owners: np.ndarray, numbers: np.ndarray, shares: np.ndarray) -> None:
        order = np.argsort(numbers, kind="stable")
        self.ids, self.owners, self.shares = ids, owners[order], shares[order]
        found, starts = np.unique(numbers[order], return_index=True)
        highest = np.maximum.reduceat(self.shares, starts) if len(found) else starts
        ends = np.append(starts, len(order))[1:]
        self.lists = dict(zip(found.tolist(), zip(starts.tolist(), ends.tolist(), highest.tolist(), strict=True), strict=True))

    def best(self, query: Sequence[int], at_least: int) -> tuple[np.ndarray, np.ndarray]:
        """Places and scores of all documents that score ``at_least`` that much, and above 0."""
        sums = np.zeros(len(self.ids), np.int64)
        lists, added = [], []
        for start, end, highest in (self.lists[t] for t in query if t in self.lists):
            places = self.owners[start:end]
            if (end - start) * SHORT <= len(sums):
                sums[places] += self.shares[start:end]
                added.append(places)
            else:
                lists.append((highest, places, self.shares[start:end]))
        if added:
            places = np.unique(np.concatenate(added))
            lists.append((int(sums[places].max()), places, sums[places]))
        lists.sort(key=lambda one: one[0])
        reach = np.cumsum([0, *(highest for highest, _, _ in lists)])
        weak = max(int(np.searchsorted(reach, max(at_least, 1), side="left")) - 1, 0)
        scores = np.zeros(len(self.ids), np.int64)
        for _, places, shares in lists[weak:]:
            scores[places] += shares
        places = np.flatnonzero(scores)
        scores = scores[places]
        for i in reversed(range(weak)):
            able = scores + reach[i + 1] >= at_least
            places, scores = places[able], scores[able]
            _, listed, shares = lists[i]
            at = np.minimum(np.searchsorted(listed, places), len(listed) - 1)
            scores = scores + np.where(listed[at] == places, shares[at], 0)
        able = scores >= max(at_least, 1)
        return places[able], scores[able]


def ranges(batches: Iterator[pa.RecordBatch], weights: np.ndarray, n_docs: int, n_terms: int) -> Iterator[Range]:
    """Ranges of documents with about ``COUNTS_PER_RANGE`` term counts each."""
    parts, size = [], 0
    for batch in batches:
        ids, lengths = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("doc_id", "n"))
        numbers, counts = (batch.column(c).flatten().to_numpy() for c in ("terms", "counts"))
        in_doc = batch.column("terms").value_lengths().to_numpy()
        relative = 50 + 50 * lengths * n_docs // n_terms
        counts = counts.astype(np.int64)
        shares = weights[numbers] * (1_000_000_000 * counts // (1000 * counts + 20 * np.repeat(relative, in_doc)))
        parts.append((ids, in_doc, numbers, shares))
        size += len(numbers)
        if size >= COUNTS_PER_RANGE:
            yield _range(parts)
            parts, size = [], 0
    if parts:
        yield _range(parts)


def _range(parts: list[tuple[np.ndarray, ...]]) -> Range:
    ids, in_doc, numbers, shares = map(np.concatenate, zip(*parts, strict=True))
    return Range(ids, np.repeat(np.arange(len(ids)), in_doc), numbers, shares)


def search(docs: DataFrame, queries: Sequence[str | None], results: int = RESULTS) -> DataFrame:
    """``query`` (place in ``queries``), ``rank`` from 1, ``doc_id`` and ``score`` of the ``results``
    highest-scoring documents for each query, equal scores by ``doc_id``; only scores above 0.

    ``docs`` has ``doc_id`` and ``text``. A null text has no terms. Rows without a ``doc_id`` count in
    the statistics but are not returned. ``queries`` have to fit into each task's memory.
    """
    vocabulary: dict[bytes, int] = {}
    asked = [sorted({vocabulary.setdefault(t, len(vocabulary)) for t in terms(q)}) for q in queries]
    counts = stored(term_counts(docs, vocabulary), "term-counts")
    n_docs, n_terms = counts.where("n > 0").agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()
    weights = np.zeros(len(vocabulary), np.int64)
    for number, docs_with in counts.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        weights[number] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * docs_with + 1)))
    shared = docs.sparkSession.sparkContext.broadcast((asked, weights))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked, weights = shared.value
        none = np.empty(0, np.int64)
        best = [(none, none) for _ in asked]
        for part in ranges(batches, weights, n_docs, max(n_terms, 1)):
            for i, query in enumerate(asked):
                scores, ids = best[i]
                places, more = part.best(query, int(scores[-1]) if len(scores) == results else 1)
                if len(places):
                    scores, ids = np.append(scores, more), np.append(ids, part.ids[places])
                    order = np.lexsort((ids, -scores))[:results]
                    best[i] = scores[order], ids[order]
        sizes = [len(ids) for _, ids in best]
        if sum(sizes):
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(np.arange(len(best), dtype=np.int32), sizes)), pa.array(np.concatenate([ids for _, ids in best])),
                 pa.array(np.concatenate([scores for scores, _ in best]))], names=["query", "doc_id", "score"])

    found = counts.where("doc_id is not null and size(terms) > 0").mapInArrow(find, "query int, doc_id bigint, score bigint")
    return top_n_per_group(found, ["query"], [F.col("score").desc(), F.col("doc_id")], results).select("query", "rank", "doc_id", "score")


def search_items(docs: DataFrame, items: DataFrame, results: int = RESULTS) -> DataFrame:
    """:func:`search` for the text of every row of ``items`` (``item_id``, ``text``), with ``item_id``
    in place of ``query``. Equal rows count once. Items are taken ``QUERIES_PER_PASS`` at a time, each
    time against all documents."""
    spark = docs.sparkSession
    rows = stored(items.select("item_id", "text").distinct(), "search-items")
    passes = max(math.ceil(rows.count() / QUERIES_PER_PASS), 1)
    found = None
    for i in range(passes):
        mine = rows.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == i).collect()
        names = spark.createDataFrame([(n, r.item_id) for n, r in enumerate(mine)], f"query int, item_id {items.schema['item_id'].dataType.simpleString()}")
        part = search(docs, [r.text for r in mine], results).join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score")
        found = part if found is None else found.unionByName(part)
    return found


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The highest-scoring of all ``documents`` for each ``benchmark`` item."""
    return search_items(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
