"""Token counts over the free-text feed (``token_lines``).

Each line is split at every comma with trailing empty tokens dropped; tokens are not trimmed or
case-folded, so ``Amber``, `` amber`` and ``amber`` are three tokens and the empty token counts.
Arrival-time windows are epoch-aligned on ``arrival_time`` in epoch milliseconds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.text import split_fields
from eventlens.functions.times import epoch_ms, window_start
from eventlens.operators.topk import top_n_per_group
from eventlens.sources.tables import token_lines

TOKEN_WINDOW_MS = 10000
HOUR_MS = 3_600_000


def tokens(lines: DataFrame) -> DataFrame:
    """One row per token: the line's columns plus ``pos`` (1-based) and ``token``.

    ``posexplode`` runs inside the scan's stage; a 2,000-character line is just a longer array.
    """
    return lines.select("*", F.posexplode(split_fields("value")).alias("_pos", "token")).withColumn(
        "pos", (F.col("_pos") + 1).cast("int")).drop("_pos")


def explode_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per token: seq, pos, token."""
    return tokens(token_lines(spark, data_dir).select("seq", "value")).select("seq", "pos", "token")


def token_counts_by_arrival(spark: SparkSession, data_dir: str, size_ms: int = TOKEN_WINDOW_MS) -> DataFrame:
    """Occurrences of each token per arrival-time window."""
    lines = token_lines(spark, data_dir).select("value", epoch_ms("arrival_time").alias("at_ms"))
    t = tokens(lines).withColumn("window_start_ms", window_start("at_ms", size_ms))
    counts = t.groupBy("token", "window_start_ms").agg(F.count(F.lit(1)).alias("count"))
    return counts.select("token", "window_start_ms", (F.col("window_start_ms") + size_ms).alias("window_end_ms"),
                         "count")


def token_counts_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each token over the whole feed."""
    t = tokens(token_lines(spark, data_dir).select("value"))
    return t.groupBy("token").agg(F.count(F.lit(1)).alias("count"))


def top_tokens_hourly(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The ``n`` most frequent tokens per arrival hour; ties to the token first in code-point order
    (Spark compares strings as UTF-8 bytes, which is code-point order)."""
    lines = token_lines(spark, data_dir).select("value", epoch_ms("arrival_time").alias("at_ms"))
    t = tokens(lines).withColumn("window_start_ms", window_start("at_ms", HOUR_MS))
    counts = t.groupBy("window_start_ms", "token").agg(F.count(F.lit(1)).alias("count"))
    top = top_n_per_group(counts, ["window_start_ms"], [F.col("count").desc(), F.col("token").asc()], n)
    return top.select("window_start_ms", F.col("rank").cast("int"), "token", "count")


# Oracles in DuckDB SQL over a view named token_lines. A line is split as the feed does: trailing
# commas dropped, and a line of only commas has no token.
_TOKENS = """
SELECT seq, at_ms, CAST(generate_subscripts(parts, 1) AS INTEGER) AS pos, unnest(parts) AS token
FROM (SELECT seq, epoch_us(arrival_time) // 1000 AS at_ms,
             CASE WHEN value = '' THEN [''] WHEN regexp_replace(value, ',+$', '') = '' THEN []::VARCHAR[]
                  ELSE string_split(regexp_replace(value, ',+$', ''), ',') END AS parts
      FROM token_lines)
"""

EXPLODE_TOKENS_SQL = f"SELECT seq, pos, token FROM ({_TOKENS})"

TOKEN_COUNTS_BY_ARRIVAL_SQL = f"""
SELECT token, at_ms - at_ms % 10000 AS window_start_ms, at_ms - at_ms % 10000 + 10000 AS window_end_ms,
       count(*) AS count
FROM ({_TOKENS}) GROUP BY 1, 2, 3
"""

TOKEN_COUNTS_TOTAL_SQL = f"SELECT token, count(*) AS count FROM ({_TOKENS}) GROUP BY 1"

TOP_TOKENS_HOURLY_SQL = f"""
SELECT window_start_ms, CAST(rank AS INTEGER) AS rank, token, count FROM (
  SELECT window_start_ms, token, count,
         row_number() OVER (PARTITION BY window_start_ms ORDER BY count DESC, token) AS rank
  FROM (SELECT at_ms - at_ms % 3600000 AS window_start_ms, token, count(*) AS count
        FROM ({_TOKENS}) GROUP BY 1, 2))
WHERE rank <= 5
"""
