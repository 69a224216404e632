"""Mix sources to target weights by Efraimidis-Spirakis sampling.

Sources share a budget of words by weight, and none is repeated more than ``MOST`` times: a target
stops there and the rest is shared again. A source gives whole epochs first. The remaining part of
an epoch is drawn without replacement: every document gets an exponential key divided by its quality
weight, and documents are taken in key order until the budget is used; the last one is cut to fit.

Keys come from doc_id and seed, so reruns agree. The running sum over a source is taken in key
ranges of about ``RANGE_ROWS`` documents, added up from one total per range, so a source that holds
a third of all documents is spread over many tasks. Only the list of sources, one row each, is
ordered in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens.llm.stored import broadcast_up_to, stored

MOST = 3
SEED = 20
RANGE_ROWS = 10_000
SPACES, GAP = " \t\n\v\f\r", r"[\x20\x09-\x0D]+"


def source_targets(sources: DataFrame, most: int = MOST) -> DataFrame:
    """Add ``target`` to ``sources`` (``source_size``, ``share``): the sum of all sizes divided in
    proportion to ``share``, but at most ``most`` times a source's size."""
    every = Window.partitionBy()
    order = Window.orderBy(F.col("limit") / F.col("share"), "source_rank")
    level = (F.sum("source_size").over(every) - F.coalesce(F.sum("limit").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
             ) / F.sum("share").over(order.rowsBetween(0, Window.unboundedFollowing))
    open_level = F.when(F.col("level") * F.col("share") <= F.col("limit"), F.struct(F.col("limit") / F.col("share"), "source_rank", "level"))
    return (sources.withColumn("limit", F.col("source_size") * most).withColumn("level", level)
            .withColumn("level", F.min(open_level).over(every).level)
            .withColumn("target", F.least(F.col("limit").cast("double"), F.col("level") * F.col("share"))).drop("limit", "level"))


def word_count() -> Column:
    """Number of words in ``text``; 0 for a null or blank one."""
    text = F.btrim("text", F.lit(SPACES))
    return F.when(text != "", F.size(F.split(text, GAP))).otherwise(0).cast("long")


def mix_sources(docs: DataFrame, weight: Column | None = None, size: Column | None = None, seed: int = SEED) -> DataFrame:
    """How many words of each row of ``docs`` (``doc_id``, ``text``, ``source``) the mix takes:
    ``doc_id``, ``size``, ``source_size``, ``target`` and ``taken``.

    ``weight`` is a document's quality weight, 1 by default; without a positive one a document comes
    last. ``size`` replaces the count of words in ``text`` where it is known. Sources weigh 1, 2, 3, repeating in code-point order, null last. A null or blank text has
    no words and none are taken. Repeated rows are documents of their own.
    """
    weight = F.lit(1.0) if weight is None else weight.cast("double")
    unit = (F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 11) + 0.5) / float(1 << 53)
    rows = stored(docs.select(
        "doc_id", "source", (word_count() if size is None else size).alias("size"),
        F.when(weight > 0, -F.log(unit) / weight).otherwise(F.lit(float("inf"))).alias("key")), "sizes")

    sources = rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.ceil(F.count(F.lit(1)) / RANGE_ROWS).alias("ranges"))
    rank = F.row_number().over(Window.orderBy(F.asc_nulls_last("source")))
    sources = sources.withColumn("source_rank", rank).withColumn("share", (F.col("source_rank") - 1) % 3 + 1)
    sources = stored(source_targets(sources), "sources")
    rows = rows.alias("r").join(broadcast_up_to(sources, 100_000).alias("s"), F.expr("r.source <=> s.source")).select("r.*", *(
        f"s.{c}" for c in ("source_rank", "source_size", "ranges", "target")))
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    rows = rows.withColumn("epochs", epochs).withColumn("part", F.floor((1 - F.exp(-F.col("key"))) * F.col("ranges")))
    parts = rows.groupBy("source_rank", "part").agg(F.sum("size").alias("words"))
    earlier = Window.partitionBy("source_rank").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("source_rank", "part", F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("before"))
    within = Window.partitionBy("source_rank", "part").orderBy("key", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    left = (F.round(F.col("target")) - F.col("epochs") * F.col("source_size")
            - F.col("before") - F.sum("size").over(within) + F.col("size")).cast("long")
    return rows.join(parts, ["source_rank", "part"]).select(
        "doc_id", "size", "source_size", "target",
        (F.col("epochs") * F.col("size") + F.greatest(F.lit(0), F.least("size", left))).alias("taken"))


def with_quality_weight(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id``, ``source``, ``n_words`` and ``weight``: 2 for documents labelled good, 1/2 for bad
    ones and 1 without a label. Words are counted first, so that no text is shuffled."""
    labels = labels.groupBy("doc_id").agg(F.min("quality").alias("quality"))
    return docs.select("doc_id", "source", word_count().alias("n_words")).join(labels, "doc_id", "left").withColumn(
        "weight", F.when(F.col("quality") == 1, 2.0).when(F.col("quality") == 0, 0.5).otherwise(1.0))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mix of the whole ``documents`` table, weighted by its quality labels."""
    docs = with_quality_weight(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/labels.parquet"))
    return mix_sources(docs, F.col("weight"), F.col("n_words"))
