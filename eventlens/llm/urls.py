"""URL filter: rules first, then a ratio of two character language models.

Addresses that a rule decides are the labelled samples of the models, one for accepted and one for
rejected addresses. Each predicts a character from up to ``ORDER - 1`` characters before it: the
estimate of a longer context is smoothed with that of the next shorter one, so the depth follows
what the data support. The score is the difference of log-likelihoods per character, and the limit
is the one that best separates labelled addresses kept out of the counts.

Counts cover every labelled address. They are summed in a table of ``SLOTS`` hashed entries, which
bounds what reaches the Spark driver and the tasks at any input size.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.shingles import mix
from eventlens.llm.stored import stored

ORDER = 5
SLOTS = 1 << 19
SMOOTHING = 4.0
HELD_OUT = 5
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# (verdict, host, path): a rule fits its host and all subdomains under the path; the longest wins.
RULES = (("allow", "com", "/"), ("block", "example.com", "/en/"), ("allow", "www.example.com", "/en/"),
         ("block", "net", "/es/"), ("block", "net", "/fr/"))


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path; both empty for null and where there is no ``://``."""
    at = F.coalesce(F.instr(url, "://"), F.lit(0))
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), UPPER, LOWER)
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def _by_rules(host: Column, path: Column, rules: Sequence[tuple[str, str, str]], what: int) -> Column:
    """The text (1) or verdict (0) of the longest rule that fits, else null."""
    fits = [F.when(((host == h) | host.endswith(f".{h}")) & path.startswith(p), F.lit(h + p if what else verdict))
            for verdict, h, p in sorted(rules, key=lambda r: -len(r[1] + r[2]))]
    return F.coalesce(*fits, F.lit(None).cast("string"))


def gram_slots(urls: Sequence[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per byte of all urls: the table slots of its grams and of their contexts, one row per
    context length, and the url it belongs to."""
    texts = [url.encode() for url in urls]
    sizes = np.array([len(t) for t in texts], np.int64)
    data = np.frombuffer(b"".join(bytes(ORDER) + t for t in texts), np.uint8).astype(np.uint64)
    owner = np.repeat(np.arange(len(texts)), sizes)
    at = np.arange(len(owner)) + (owner + 1) * ORDER
    grams, contexts, context = [], [], np.zeros(len(at), np.uint64)
    for k in range(ORDER):
        contexts.append(mix(context * np.uint64(2 * ORDER) + np.uint64(k)) % np.uint64(SLOTS))
        grams.append(mix((context << np.uint64(8) | data[at]) * np.uint64(2 * ORDER) + np.uint64(ORDER + k)) % np.uint64(SLOTS))
        context |= data[at - k - 1] << np.uint64(8 * k)
    return np.array(grams, np.int64), np.array(contexts, np.int64), owner


def scores(urls: Sequence[str], counts: np.ndarray) -> np.ndarray:
    """Log-likelihood under accepted minus rejected addresses, per byte; 0 for an empty url."""
    grams, contexts, owner = gram_slots(urls)
    logs = []
    for table in counts:
        p = np.full(len(owner), 1 / 256)
        for gram, context in zip(grams, contexts, strict=True):
            p = (np.minimum(table[gram], table[context]) + SMOOTHING * p) / (table[context] + SMOOTHING)
        logs.append(np.log(p))
    sizes = np.bincount(owner, minlength=len(urls))
    return np.bincount(owner, logs[0] - logs[1], minlength=len(urls)) / np.maximum(sizes, 1)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros((2, SLOTS), np.int64)
    for batch in batches:
        accepted = np.array(batch.column("accepted").to_pylist(), bool)
        grams, contexts, owner = gram_slots(batch.column("url").to_pylist())
        for side, chosen in enumerate((accepted, ~accepted)):
            mine = chosen[owner]
            total[side] += np.bincount(np.concatenate([grams[:, mine].ravel(), contexts[:, mine].ravel()]), minlength=SLOTS)
    slots = np.flatnonzero(total.any(axis=0))
    yield pa.RecordBatch.from_arrays([pa.array(slots), pa.array(total[0, slots]), pa.array(total[1, slots])],
                                     names=["slot", "accepted", "rejected"])


def trained_counts(labelled: DataFrame) -> np.ndarray:
    """Gram and context counts of ``labelled`` (``url``, ``accepted``), one row per class."""
    rows = labelled.select("url", "accepted").mapInArrow(_count, "slot bigint, accepted bigint, rejected bigint")
    table = rows.groupBy("slot").agg(F.sum("accepted").alias("a"), F.sum("rejected").alias("r")).toPandas()
    counts = np.zeros((2, SLOTS))
    counts[:, table["slot"].to_numpy(np.int64)] = table[["a", "r"]].to_numpy(float).T
    return counts


def best_limit(histogram: Sequence[tuple[float, int, int]]) -> float:
    """The score from which most addresses are rightly accepted, both classes weighing the same;
    ``histogram`` has (score, accepted, rejected). 0 if a class has no address."""
    rows = np.array(sorted(histogram), float).reshape(-1, 3)
    accepted, rejected = rows[:, 1].sum(), rows[:, 2].sum()
    if not accepted or not rejected:
        return 0.0
    right = (accepted - np.cumsum(rows[:, 1])) / accepted + np.cumsum(rows[:, 2]) / rejected
    best = int(np.argmax(right))
    return float(rows[best:best + 2, 0].mean())


def filter_urls(pages: DataFrame, rules: Sequence[tuple[str, str, str]] = RULES) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` (null where none fits), ``verdict`` (allow or
    block) and ``score`` for every row of ``pages`` (``page_id``, ``url``).

    A null url counts as empty text, which scores 0. Without labelled addresses of both kinds the
    limit is 0, so what no rule decides is allowed unless it looks more like a rejected address.
    """
    host, path = url_parts(F.col("url"))
    parted = pages.select("page_id", F.coalesce("url", F.lit("")).alias("url"), host.alias("host"), path.alias("path"))
    decided = stored(parted.withColumn("rule", _by_rules(F.col("host"), F.col("path"), rules, 1)).withColumn(
        "ruling", _by_rules(F.col("host"), F.col("path"), rules, 0)), "urls")
    labelled = decided.where("ruling is not null").withColumn("accepted", F.col("ruling") == "allow")
    held = F.pmod(F.xxhash64("url"), F.lit(HELD_OUT)) == 0
    counts = trained_counts(labelled.where(~held))
    shared = pages.sparkSession.sparkContext.broadcast(counts)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(scores(batch.column("url").to_pylist(), shared.value))],
                names=[*batch.schema.names, "score"])

    tested = labelled.where(held).select("url", "accepted").mapInArrow(score, "url string, accepted boolean, score double")
    histogram = tested.groupBy(F.round(F.greatest(F.lit(-20), F.least(F.lit(20), "score")), 2).alias("score")).agg(
        F.count_if("accepted").alias("a"), F.count_if(~F.col("accepted")).alias("r"))
    limit = best_limit([tuple(r) for r in histogram.collect()])
    scored = decided.mapInArrow(score, "page_id bigint, url string, host string, path string, rule string, ruling string, score double")
    return scored.select("page_id", "host", "path", "rule", F.coalesce(
        "ruling", F.when(F.col("score") >= limit, "allow").otherwise("block")).alias("verdict"), "score")


def judged_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The verdict on every url of the whole ``pages`` table."""
    return filter_urls(spark.read.parquet(f"{data_dir}/pages.parquet"))
