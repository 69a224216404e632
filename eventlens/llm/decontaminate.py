"""Find benchmark passages in training texts with a positional inverted index.

A benchmark item's windows are its runs of 13 words; a shorter item is one window. The index stores
where the *anchor* terms stand in the training texts. Every window has two anchors, the two of its
words that are rarest in the whole corpus, so frequent words are never stored. A posting moved back
by its term's place in the item gives the place where the item would have to begin. Windows whose
two anchors name the same place are looked up in the text itself and compared word by word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens.llm.spans import bound
from eventlens.llm.stored import broadcast_up_to, stored

WIDTH = 13
PERCENT = 5
BROADCAST_TERMS = 500_000
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
GAP = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def _words(text: Column) -> Column:
    """Words with A-Z in lower case; a text that begins or ends with a gap has an empty one there."""
    return F.split(F.translate(text, UPPER, LOWER), GAP)


def _n_words(text: Column) -> Column:
    edges = F.left(text, F.lit(1)).rlike(GAP).cast("int") + F.right(text, F.lit(1)).rlike(GAP).cast("int")
    return F.when(text == "", 0).otherwise(F.size(F.split(text, GAP)) - edges).cast("long")


def _windows(items: DataFrame, width: int) -> DataFrame:
    """``item``, ``item_id``, ``start`` (word of the item) and ``words`` of every window. ``item`` numbers
    the different texts, as an item_id can be missing or have several."""
    items = stored(items.select("item_id", "text").distinct().withColumn("item", F.monotonically_increasing_id()), "items")
    words = items.select("item", "item_id", F.filter(_words(F.col("text")), lambda w: w != "").alias("words")).where(F.size("words") > 0)
    starts = F.sequence(F.lit(0), F.greatest(F.lit(0), F.size("words") - width))
    return words.select("item", "item_id", "words", F.explode(starts).alias("start")).select(
        "item", "item_id", "start", F.slice("words", F.col("start") + 1, F.lit(width)).alias("words"))


def _postings(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """``doc_id``, ``at`` (place of the word) and ``term`` wherever a text has one of ``terms``."""
    places = docs.select("doc_id", F.posexplode(_words(F.col("text"))).alias("at", "term"))
    return places.join(terms, "term")


def _covered(hits: Column) -> Column:
    """Words inside at least one of ``hits`` (``start`` and ``end``, ordered by start)."""
    def add(done: Column, hit: Column) -> Column:
        new = F.greatest(F.lit(0), hit["end"] - F.greatest(hit["start"], done["end"]))
        return F.struct(F.greatest(done["end"], hit["end"]).alias("end"), (done["words"] + new).alias("words"))

    first = F.struct(F.lit(-1).alias("end"), F.lit(0).alias("words"))
    return F.aggregate(hits, first, add, lambda done: done["words"])


def phrase_matches(docs: DataFrame, items: DataFrame, width: int = WIDTH) -> DataFrame:
    """Exact occurrences of the items' windows: ``doc_id`` and ``hits``, an array of ``start``,
    ``end`` (words of the text) and ``item_id`` ordered by start; it can be empty."""
    docs = docs.select("doc_id", "text").where("doc_id is not null and text is not null")
    windows = stored(_windows(items, width), "windows")
    terms = stored(windows.select(F.explode("words").alias("term")).distinct(), "terms")
    uses = _postings(docs, broadcast_up_to(terms, BROADCAST_TERMS)).groupBy("term").agg(F.count(F.lit(1)).alias("uses"))
    uses = stored(terms.join(uses, "term", "left").select("term", F.coalesce("uses", F.lit(0)).alias("uses")), "term-uses")

    rarest = Window.partitionBy("item", "start").orderBy("uses", "offset")
    anchors = windows.select("item", "start", F.size("words").alias("size"), F.posexplode("words").alias("offset", "term")).join(
        uses, "term").withColumn("rank", F.row_number().over(rarest)).where("rank <= 2")
    anchors = anchors.groupBy("item", F.expr("start + offset").alias("place"), "term").agg(F.max("uses").alias("uses"))
    anchors = stored(anchors.where("uses > 0"), "anchors")
    postings = _postings(docs, broadcast_up_to(stored(anchors.select("term").distinct(), "anchor-terms"), BROADCAST_TERMS))
    begins = postings.join(broadcast_up_to(anchors, BROADCAST_TERMS), "term").groupBy(
        "doc_id", "item", F.expr("at - place").alias("begin")).agg(F.count(F.lit(1)).alias("anchors"))
    single = windows.groupBy("item").agg(F.min(F.size("words")).alias("size"))
    begins = stored(begins.join(single, "item").where("anchors >= least(2, size)").select("doc_id", "item", "begin"), "candidates")

    tried = begins.join(windows, "item").where("begin + start >= 0").groupBy("doc_id").agg(F.collect_list(F.struct(
        F.expr("begin + start").alias("start"), F.expr("begin + start + size(words)").alias("end"), "item_id", "words")).alias("tried"))
    same = lambda words, t: F.slice(words, t["start"] + 1, t["end"] - t["start"]) == t["words"]
    exact = bound(_words(F.col("text")), lambda words: F.filter("tried", lambda t: same(words, t)))
    hit = lambda t: F.struct(t["start"].alias("start"), t["end"].alias("end"), t["item_id"].alias("item_id"))
    return docs.join(tried, "doc_id").select("doc_id", F.array_sort(F.transform(exact, hit)).alias("hits"))


def contamination(docs: DataFrame, items: DataFrame, width: int = WIDTH) -> DataFrame:
    """How much of every row of ``docs`` (``doc_id``, ``text``) stems from ``items`` (``item_id``,
    ``text``): ``n_words``, ``n_hit`` (words inside an occurrence of a window), ``item_ids``
    (ascending as text) and ``contaminated`` (hits make up 5 % of the words or more).

    Null and empty texts have no words and are clean. Rows that share a doc_id are one document.
    Repeated items count once, an item_id can have several texts, and a missing one is listed as null.
    """
    hits = phrase_matches(docs, items, width).groupBy("doc_id").agg(F.max_by("hits", F.size("hits")).alias("hits"))
    found = hits.select(
        "doc_id", _covered(F.col("hits")).cast("long").alias("n_hit"),
        F.array_sort(F.array_distinct(F.transform("hits", lambda h: h["item_id"].cast("string")))).alias("item_ids"))
    sizes = docs.select("doc_id", _n_words(F.coalesce("text", F.lit(""))).alias("n_words"))
    return sizes.join(found, "doc_id", "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
    ).withColumn("contaminated", F.expr(f"n_hit > 0 and 100 * n_hit >= {PERCENT} * n_words"))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contamination of the whole ``documents`` table by the ``benchmark`` table."""
    found = contamination(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), "contaminated")
