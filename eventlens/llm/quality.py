"""Quality rules as a ledger: measure once, store which rules fail as bits, decide later.

``quality_ledger`` measures every text and sets one bit per failed rule. A policy is a set of rules
under a version name; applying one, or asking what a rule changes, works on the stored bits alone
and never reads a text again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.stored import stored

SPACES = " \t\n\v\f\r"
GAP = r"[\x20\x09-\x0D]+"

# Rules by bit, lowest first: name and the condition under which a text fails.
RULES = {
    "few_words": "n_words < 50",
    "repeated_words": "100 * n_repeat_words > 50 * n_words",
    "symbols": "10 * n_symbols > 3 * n_words",
    "repeated_lines": "2 * n_dup_lines > n_lines",
    "long_words": "word_chars > 25 * n_words",
}
# Versioned policies: the rules that reject a document.
POLICIES = {
    "1": ("few_words", "repeated_words"),
    "2": ("few_words", "repeated_words", "symbols", "repeated_lines", "long_words"),
}
POLICY = "2"


def policy_bits(version: str) -> int:
    names = list(RULES)
    return sum(1 << names.index(rule) for rule in POLICIES[version])


def _covered(starts: Column) -> Column:
    """Words inside the three-word windows that begin at ``starts`` (ascending)."""
    step = lambda at, start: F.struct(start.alias("last"), (at.total + F.least(F.lit(3), start - at["last"])).alias("total"))
    return F.aggregate(starts, F.struct(F.lit(-3).alias("last"), F.lit(0).alias("total")), step, lambda at: at.total)


def quality_ledger(docs: DataFrame) -> DataFrame:
    """Measurements and failure bits for every row of ``docs`` (``doc_id``, ``text``).

    ``n_words``, ``word_chars`` (characters in words), ``n_symbols``, ``n_lines`` (lines with a
    word), ``n_dup_lines`` (those equal to an earlier line), ``n_repeat_words`` (words in three-word
    windows that the text has at least twice) and ``failed``, bit i for rule i. A null text has no
    words. Everything is computed inside the row, so no text is shuffled, and the result is stored.
    """
    text = F.coalesce("text", F.lit(""))
    trimmed = F.btrim(text, F.lit(SPACES))
    rows = docs.select(
        "doc_id", F.when(trimmed != "", F.split(trimmed, GAP)).otherwise(F.array().cast("array<string>")).alias("words"),
        F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(SPACES)) != "").alias("lines"),
        F.length(F.regexp_replace(text, GAP, "")).alias("word_chars"),
        (F.length(text) - F.length(F.regexp_replace(text, r"[#*$%&|<>]+", ""))).alias("n_symbols"))
    window = F.transform("words", lambda word, i: F.xxhash64(word, F.get("words", i + 1), F.get("words", i + 2)))
    rows = rows.select(
        "doc_id", "word_chars", "n_symbols", F.size("words").alias("n_words"), F.size("lines").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).alias("n_dup_lines"),
        F.when(F.size("words") > 2, F.slice(window, F.lit(1), F.greatest(F.lit(0), F.size("words") - 2))).alias("windows"))
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    ordered = F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    rows = rows.withColumn("ordered", F.when(repeats, ordered)).drop("windows")
    same = lambda x, at: F.coalesce(F.get("ordered", at).h == x.h, F.lit(False))
    starts = F.transform(F.filter("ordered", lambda x, j: same(x, j - 1) | same(x, j + 1)), lambda x: x.i)
    rows = rows.withColumn("n_repeat_words", F.coalesce(_covered(F.sort_array(starts)), F.lit(0))).drop("ordered")
    counts = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words"]
    rows = rows.select("doc_id", *(F.col(c).cast("long") for c in counts))
    failed = sum((F.when(F.expr(rule), 1 << bit).otherwise(0) for bit, rule in enumerate(RULES.values())), F.lit(0))
    return stored(rows.withColumn("failed", failed), "quality-ledger")


def with_verdict(ledger: DataFrame, version: str = POLICY) -> DataFrame:
    """Add ``kept``: whether a document fails none of the policy's rules."""
    return ledger.withColumn("kept", F.col("failed").bitwiseAND(policy_bits(version)) == 0)


def ablation(ledger: DataFrame, version: str = POLICY) -> DataFrame:
    """What each rule of a policy does: ``rule``, ``rejected`` (documents that fail it) and
    ``rejected_alone`` (documents that would be kept without it)."""
    bits = policy_bits(version)
    masks = ledger.groupBy(F.col("failed").bitwiseAND(bits).alias("mask")).agg(F.count(F.lit(1)).alias("docs"))
    rules = F.array(*(F.struct(F.lit(name).alias("rule"), F.lit(1 << bit).alias("bit"))
                      for bit, name in enumerate(RULES) if name in POLICIES[version]))
    return masks.select("mask", "docs", F.inline(rules)).groupBy("rule").agg(
        F.coalesce(F.sum(F.when(F.col("mask").bitwiseAND(F.col("bit")) != 0, F.col("docs"))), F.lit(0)).alias("rejected"),
        F.coalesce(F.sum(F.when(F.col("mask") == F.col("bit"), F.col("docs"))), F.lit(0)).alias("rejected_alone"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ledger and verdict of the whole ``documents`` table."""
    ledger = quality_ledger(spark.read.parquet(f"{data_dir}/documents.parquet"))
    base = F.col("failed").bitwiseAND(policy_bits("1")) != 0
    return with_verdict(ledger).withColumn("base_failed", base)
