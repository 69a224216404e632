"""Text-file feeds: one row per line, from a folder of files (bounded) or a landing folder (stream).

A line ends at ``\\n`` or ``\\r\\n`` and nowhere else; what stands between is kept exactly as written.
A ``\\r`` that ends the last line of a file counts as part of its ending.

Feeds whose arrival order matters lie in one folder per feed, with the day in each file's name
(``<folder>/<feed>/2026-03-02.txt``). Spark reads large files in parts, in any order and on many
executors, so the lines' places are worked out in two steps. :func:`feed_lines` keeps for each line
its file, the part of the file and a number that rises within that part. Once these lines are
stored, :func:`file_parts` counts them: only this table, with one row per part of a file, is put in
order as a whole, and :func:`numbered` adds each line's place to what it says about its part. The
lines must be stored in between, because Spark may cut the files differently when it reads them again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

FILES_PER_BATCH = 1000


def _line() -> Column:
    return F.regexp_replace("value", r"\r\z", "")


def read_lines(spark: SparkSession, path: str, source: str | None = None) -> DataFrame:
    """Bounded scan of text files: ``line`` (and ``source`` when given)."""
    df = spark.read.text(path, lineSep="\n").select(_line().alias("line"))
    return df.withColumn("source", F.lit(source)) if source else df


def stream_lines(spark: SparkSession, landing_dir: str, source: str | None = None,
                 max_files_per_trigger: int = FILES_PER_BATCH) -> DataFrame:
    """Unbounded feed of lines from files landing in a folder, stamped with ``arrival_time``."""
    reader = spark.readStream.option("maxFilesPerTrigger", max_files_per_trigger)
    df = reader.text(landing_dir, lineSep="\n").select(_line().alias("line"), F.current_timestamp().alias("arrival_time"))
    return df.withColumn("source", F.lit(source)) if source else df


def _placed(texts: DataFrame) -> DataFrame:
    file = F.col("_metadata.file_path")
    day = F.regexp_extract(file, r"([0-9]{4}-[0-9]{2}-[0-9]{2})[^/]*\z", 1)
    return texts.select(_line().alias("line"), F.regexp_extract(file, r"([^/]+)/[^/]+\z", 1).alias("source"),
                        F.try_to_date(day, "yyyy-MM-dd").alias("file_day"), file.alias("file"),
                        F.col("_metadata.file_block_start").alias("part"))


def with_position(lines: DataFrame) -> DataFrame:
    """Add ``at``, which counts up within each part of a file; to be stored before it is used."""
    return lines.withColumn("at", F.monotonically_increasing_id())


def feed_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All lines under ``folder``, which has one folder per feed: ``line``, ``source`` (the feed),
    ``file_day`` (the date in the file's name, null without one), ``file``, ``part`` and ``at``."""
    return with_position(_placed(spark.read.text(f"{folder.rstrip('/')}/*", lineSep="\n")))


def stream_feed_lines(spark: SparkSession, folder: str, max_files_per_trigger: int = FILES_PER_BATCH) -> DataFrame:
    """Lines of files landing in the feeds' folders, oldest files first; ``at`` is to be added to
    each micro-batch."""
    reader = spark.readStream.option("maxFilesPerTrigger", max_files_per_trigger)
    return _placed(reader.text(f"{folder.rstrip('/')}/*", lineSep="\n"))


def file_parts(lines: DataFrame, before: DataFrame | None = None) -> DataFrame:
    """One row per part of a file in stored ``lines``: how many lines of its file (``file_start``)
    and of its feed (``feed_start``) come earlier, by ``file_day``, then path.

    ``before``, the same table of the lines that arrived earlier, makes the feeds' counts go on from
    there. Each feed also has one row without a file that holds its count so far, so the latest
    table is enough to go on from.
    """
    parts = lines.groupBy("source", "file_day", "file", "part").agg(
        F.min("at").alias("first_at"), F.count(F.lit(1)).alias("lines"))
    ends = parts.groupBy("source").agg(F.sum("lines").alias("added"))
    if before is None:
        ends = ends.withColumn("counted", F.lit(0).cast("bigint"))
    else:
        old = before.where("file is null").select("source", F.col("feed_start").alias("counted"))
        ends = ends.join(old, "source", "full").fillna(0, ["added", "counted"])

    def earlier(*keys: str) -> Column:
        order = Window.partitionBy(*keys).orderBy("file_day", "file", "part")
        return F.coalesce(F.sum("lines").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))

    placed = parts.withColumn("file_start", earlier("source", "file")).withColumn("new", earlier("source"))
    placed = placed.join(ends, "source").withColumn("feed_start", F.col("counted") + F.col("new"))
    ends = ends.select("source", (F.col("counted") + F.col("added")).alias("feed_start"))
    columns = ["source", "file", "part", "first_at", "file_start", "feed_start"]
    return placed.select(*columns).unionByName(ends, allowMissingColumns=True)


def numbered(lines: DataFrame, parts: DataFrame) -> DataFrame:
    """``seq``, ``source``, ``file_day``, ``line_no`` and ``line``: ``seq`` is the line's place in its
    feed, from 0, and ``line_no`` that in its file, from 1; both are without gaps."""
    nth = F.col("at") - F.col("first_at")
    return lines.join(parts, ["source", "file", "part"]).select(
        (F.col("feed_start") + nth).alias("seq"), "source", "file_day", (F.col("file_start") + nth + 1).alias("line_no"), "line")
