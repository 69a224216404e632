"""Near-duplicate documents by MinHash with tensored banding.

A text is the set of its five-word shingles; texts are linked when the sets' Jaccard similarity is
at least 0.75, and a group is everything that links reach. Plain banding would compute a fresh run
of minhashes for each of its tables. Here two small collections of ``HALVES`` half keys are
computed, and every pair of a left and a right half is the key of one table: 8 + 8 half keys of two
minhashes serve 64 tables of four. A pair at 0.75 shares no table with a probability of about 0.3 %,
at 0.8 under 0.1 %.

1. One pass over the texts gives each its set size, a digest of its set and its half keys.
   Texts with equal sets are one class from here on.
2. Texts without a partner in either collection drop out before the keys are combined.
3. Every table's bucket links its members to its smallest id: a row per member, not per pair.
   Candidates are confirmed on the full sets of their texts.
4. A bucket whose members are still in different components may hide a link that does not touch
   its smallest id. Its texts go through an exact filter: with shingles in one global order, rarest
   first, the first shingle that two similar sets share must leave enough shingles after it in
   both. Pairs that pass are confirmed like the others.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens.llm.components import connected_components
from eventlens.llm.shingles import jaccard_at_least, mix, shingle_sets
from eventlens.llm.stored import stored

WIDTH = 5
PERCENT = 75
HALVES = 8
ROWS = 2

_SIGNATURE = "doc_id bigint, n_shingles bigint, digest binary, lefts array<bigint>, rights array<bigint>"


def _half_keys(shingles: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """Minhashes of a set, ``ROWS`` at a time folded into one half key."""
    least = np.full(len(factors), np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(shingles), 16_384):
        least = np.minimum(least, np.multiply.outer(factors, shingles[at:at + 16_384]).min(axis=1))
    keys = np.arange(len(factors) // ROWS, dtype=np.uint64)
    for column in least.reshape(-1, ROWS).T:
        keys = mix(keys + column)
    return keys.view(np.int64)


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    factors = np.random.default_rng(11).integers(1, 1 << 63, 2 * HALVES * ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    for batch in batches:
        sizes, digests, keys = [], [], []
        for shingles in shingle_sets(batch.column("text"), WIDTH):
            sizes.append(len(shingles))
            digests.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest())
            keys.append(_half_keys(shingles, factors))
        both = np.array(keys, np.int64).reshape(-1, 2, HALVES)
        starts = pa.array(np.arange(len(sizes) + 1, dtype=np.int32) * HALVES)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
             *(pa.ListArray.from_arrays(starts, pa.array(both[:, side].ravel())) for side in (0, 1))],
            names=["doc_id", "n_shingles", "digest", "lefts", "rights"])


def _with_partner(texts: DataFrame, halves: str) -> DataFrame:
    """Ids of texts that share at least one of their half keys with another text."""
    keys = texts.select("doc_id", F.posexplode(halves).alias("side", "half"))
    shared = keys.groupBy("side", "half").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b")).where("a < b")
    return keys.join(shared, ["side", "half"], "left_semi").select("doc_id").distinct()


def _confirmed(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """The pairs ``(node, low)`` whose full shingle sets are similar enough."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = zip(shingle_sets(batch.column("text")), shingle_sets(batch.column("low_text")), strict=True)
            near = pa.array([jaccard_at_least(a, b, PERCENT) for a, b in sets], pa.bool_())
            yield batch.select(["node", "low"]).filter(near)

    lows = docs.select(F.col("doc_id").alias("low"), F.col("text").alias("low_text"))
    nodes = docs.select(F.col("doc_id").alias("node"), "text")
    return pairs.join(lows, "low").join(nodes, "node").select("node", "low", "text", "low_text").mapInArrow(
        compare, "node bigint, low bigint")


def _across_components(nodes: DataFrame, docs: DataFrame) -> DataFrame:
    """Pairs ``(node, low)`` of different components whose sets can be similar enough.

    ``after`` numbers a text's shared shingles from the end of the global order, so two sets whose
    first common shingle has ``after`` a and b share at most min(a, b) shingles.
    """
    def explode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, shingles in enumerate(shingle_sets(batch.column("text"), WIDTH)):
                node, component = batch.column("node")[row].as_py(), batch.column("component")[row].as_py()
                n = len(shingles)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(n, x)) for x in (node, component, n)] + [pa.array(shingles.view(np.int64))],
                    names=["node", "component", "size", "shingle"])

    texts = nodes.join(docs.select(F.col("doc_id").alias("node"), "text"), "node")
    rows = stored(texts.select("node", "component", "text").mapInArrow(
        explode, "node bigint, component bigint, size bigint, shingle bigint"), "shingles")
    common = rows.groupBy("shingle").agg(F.count(F.lit(1)).alias("texts")).where("texts > 1")
    order = Window.partitionBy("node").orderBy(F.desc("texts"), F.desc("shingle"))
    early = stored(rows.join(common, "shingle").withColumn("after", F.row_number().over(order)).where(
        F.col("after") * 100 >= F.col("size") * PERCENT).drop("texts"), "early-shingles")
    mixed = early.groupBy("shingle").agg(F.min("component").alias("a"), F.max("component").alias("b")).where("a < b")
    early = early.join(mixed, "shingle", "left_semi")
    x, y = early.alias("x"), early.alias("y")
    return x.join(y, F.expr(
        "x.shingle = y.shingle and x.node > y.node and x.component != y.component and "
        f"least(x.after, y.after) * {100 + PERCENT} >= {PERCENT} * (x.size + y.size)",
    )).select("x.node", F.col("y.node").alias("low")).distinct()


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Group near copies in ``docs`` (``doc_id``, ``text``; other columns are ignored).

    Returns one row per distinct id: ``doc_id``, ``n_shingles`` (set size), ``component_id`` (the
    smallest id reachable over links, itself included) and ``kept`` (whether it is that one).
    A null or blank text has an empty set and stands alone. Rows that repeat an id count as one
    document, of which one text is used; rows without an id cannot be named and are left out.
    """
    docs = docs.select("doc_id", "text").where("doc_id is not null")
    signed = stored(docs.mapInArrow(_sign, _SIGNATURE), "signatures").dropDuplicates(["doc_id"])
    classes = signed.where("n_shingles > 0").groupBy("digest").agg(
        F.min("doc_id").alias("doc_id"), F.first("lefts").alias("lefts"), F.first("rights").alias("rights"))
    paired = classes.join(_with_partner(classes, "lefts"), "doc_id", "left_semi").join(
        _with_partner(classes, "rights"), "doc_id", "left_semi")
    tables = stored(
        paired.select("doc_id", F.posexplode("lefts").alias("i", "left"), "rights")
        .select("doc_id", "i", "left", F.posexplode("rights").alias("j", "right"))
        .select("doc_id", F.xxhash64("i", "left", "j", "right").alias("bucket")), "tables")
    least = tables.groupBy("bucket").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"))
    members = stored(tables.join(least.where("low < high"), "bucket").select("bucket", "low", F.col("doc_id").alias("node")), "buckets")

    stars = members.where("low < node").select("node", "low").distinct()
    links = stored(_confirmed(stars, docs), "links")
    found = connected_components(links)

    labelled = members.join(found.select("node", F.col("low").alias("component")), "node", "left").select(
        "bucket", "node", F.coalesce("component", "node").alias("component"))
    split = labelled.groupBy("bucket").agg(F.min("component").alias("a"), F.max("component").alias("b")).where("a < b")
    undecided = labelled.join(split, "bucket", "left_semi").select("node", "component").distinct()
    more = stored(_confirmed(_across_components(undecided, docs), docs), "links")
    found = connected_components(links.unionByName(more))

    copies = signed.join(classes.select("digest", F.col("doc_id").alias("first")), "digest", "left")
    return copies.join(found.select(F.col("node").alias("first"), "low"), "first", "left").select(
        "doc_id", "n_shingles",
        F.when(F.col("n_shingles") > 0, F.coalesce("low", "first")).otherwise(F.col("doc_id")).alias("component_id"),
    ).withColumn("kept", F.expr("doc_id = component_id"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of the whole ``documents`` table."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))
