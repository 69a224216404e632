"""Prepare the ``documents`` table for training: five stages from raw texts to a weighted mix.

Every row is a document of its own, also if its doc_id is missing or repeated. The first stage adds a
unique ``row_id``, by which all stages tell documents apart; the last one drops it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.decontaminate import contamination
from eventlens.llm.line_dedup import without_repeated_lines
from eventlens.llm.mixing import mix_sources, with_quality_weight
from eventlens.llm.near_dup import near_duplicates
from eventlens.llm.quality import quality_ledger, with_verdict
from eventlens.llm.stored import stored


def with_row_id(docs: DataFrame) -> DataFrame:
    """Add ``row_id``, unique and in the order of doc_id: doc_id itself if that is unique, or else the
    rows' numbers when sorted by it, rows without one last."""
    if docs.groupBy("doc_id").count().where("doc_id is null or count > 1").isEmpty():
        return docs.withColumn("row_id", F.col("doc_id"))
    return stored(docs.orderBy(F.asc_nulls_last("doc_id")).withColumn("row_id", F.monotonically_increasing_id()), "rows")


def by_row(docs: DataFrame) -> DataFrame:
    """``docs`` with row_id in place of doc_id."""
    return docs.drop("doc_id").withColumnRenamed("row_id", "doc_id")


def row_ids(found: DataFrame) -> DataFrame:
    """The row_ids in what an operator found in ``by_row`` documents."""
    return found.select(F.col("doc_id").alias("row_id"))


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality policy."""
    docs = with_row_id(docs)
    kept = with_verdict(quality_ledger(by_row(docs))).where("kept")
    return docs.join(row_ids(kept), "row_id", "left_semi").select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Delete passages that an earlier document has, and documents of which nothing is left."""
    cleaned = without_repeated_lines(by_row(docs)).select(F.col("doc_id").alias("row_id"), "text", "removed_lines")
    rest = docs.drop("text", "n_chars").join(cleaned, "row_id").where("removed_lines = 0 or trim(text) != ''")
    return rest.withColumn("n_chars", F.length("text").cast("bigint")).select(docs.columns)


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near copies."""
    return docs.join(row_ids(near_duplicates(by_row(docs)).where("kept")), "row_id", "left_semi").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold benchmark passages."""
    found = contamination(by_row(docs), spark.read.parquet(f"{sf_dir}/benchmark.parquet")).where("contaminated")
    return docs.join(row_ids(found), "row_id", "left_anti").select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep what the mix takes of each source; ``taken`` words of a document, repeats counted."""
    labels = by_row(docs.select("doc_id", "row_id").join(spark.read.parquet(f"{sf_dir}/labels.parquet"), "doc_id"))
    weighted = with_quality_weight(by_row(docs), labels)
    taken = mix_sources(weighted, F.col("weight"), F.col("n_words")).where("taken > 0").select(F.col("doc_id").alias("row_id"), "taken")
    return docs.join(taken, "row_id").select(*docs.columns, "taken").drop("row_id")


STAGES = [
    ("quality rules", keep_good),
    ("line dedup", drop_repeated_lines),
    ("near dedup", keep_one_copy),
    ("benchmark decontamination", drop_contaminated),
    ("source mix", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table, each written before the next one reads it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), "stage")
    return docs
