"""Find secrets in texts: fixed patterns, and Markov models for random strings of other forms.

Patterns find assignments to password-like names, access key ids and long hexadecimal strings. Other
long strings are judged by character Markov models. One is trained on ordinary words of a bounded
sample. The others stand for random strings, one model for each usual alphabet: there every character
is as likely after any other, which needs no sample and is the same for every corpus. A string whose
characters follow each other ``ODDS`` times more likely as in a random one is reported as ``random``.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.spans import match_spans
from eventlens.llm.stored import stored

ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
CANDIDATE = r"[A-Za-z0-9+/_=-]{20,}"
# Shorter than any candidate, so a string that is still to be judged is never a sample.
ORDINARY = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{4,19}(?![A-Za-z0-9+/_=-])"
SAMPLE_DOCS = 2_000
ODDS = 1000.0
MOST = math.log(ODDS) / 4
# Characters that random strings are drawn from, smallest set first; the last is all of ALPHABET.
RANDOM = {"0-9": 10, "0-9a-f": 16, "0-9A-F": 16, "a-z": 26, "A-Z": 26, "A-Z2-7": 32, "0-9a-z": 36, "0-9A-Z": 36, "A-Za-z": 52, "0-9A-Za-z": 62}
BACKOFF = 20.0
# Kind: pattern, the group that holds the secret and its least length.
PATTERNS = {
    "assign": (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    "access": (r"AKIA[A-Z0-9]+", 0, 18),
    "hex": (r"[0-9a-f]{16,}", 0, 16),
}


def _pairs(values: Column) -> Column:
    """Neighbouring characters of each string of an array."""
    pairs = lambda v: F.transform(F.sequence(F.lit(1), F.length(v) - 1), lambda i: F.substring(v, i, F.lit(2)))
    return F.flatten(F.transform(F.filter(values, lambda v: F.length(v) > 1), pairs))


def _transitions(values: DataFrame) -> dict[str, float]:
    """Log-probability of each character after another, from the strings in the column ``values``;
    rare pairs lean on how frequent the second character is. The table has at most as many rows as the alphabet has pairs."""
    counts = dict(tuple(r) for r in values.select(F.explode(_pairs(F.col("values"))).alias("pair")).where(
        F.col("pair").rlike(r"^[A-Za-z0-9+/_=-]{2}$")).groupBy("pair").count().collect())
    after = {b: sum(counts.get(a + b, 0) for a in ALPHABET) + 0.5 for b in ALPHABET}
    usual = {b: n / sum(after.values()) for b, n in after.items()}
    totals = {a: sum(counts.get(a + b, 0) for b in ALPHABET) + BACKOFF for a in ALPHABET}
    return {a + b: math.log((counts.get(a + b, 0) + BACKOFF * usual[b]) / totals[a]) for a in ALPHABET for b in ALPHABET}


def _score(value: Column, ordinary: Column) -> Column:
    """Log-likelihood ratio of a string between the smallest alphabet that has all its characters,
    which fits it best, and ``ordinary``, the log-probabilities of all pairs in alphabet order. A pair
    that occurs again counts once and none counts more than ``MOST``, so a ruler or a repeated
    syllable is not taken for random."""
    size = F.lit(float(len(ALPHABET)))
    for characters, n in reversed(RANDOM.items()):
        size = F.when(value.rlike(f"^[{characters}]+$"), float(n)).otherwise(size)
    pairs = F.array_distinct(_pairs(F.array(value)))
    place = lambda pair, at: F.instr(F.lit(ALPHABET), F.substring(pair, at, 1)) - 1
    ratio = lambda pair: -F.get(ordinary, place(pair, 1) * len(ALPHABET) + place(pair, 2)) - F.log(size)
    return F.aggregate(pairs, F.lit(0.0), lambda total, pair: total + F.least(ratio(pair), F.lit(MOST)))


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _pattern_spans(text: Column, rank: int, kind: str) -> Column:
    pattern, group, least = PATTERNS[kind]
    matches = F.filter(match_spans(text, pattern, group), lambda s: F.length(s["value"]) >= least)
    return F.transform(matches, lambda s: F.struct(
        s["start"].alias("start"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind"), s["end"].alias("end"), s["value"].alias("value")))


def _without_secrets(text: Column) -> Column:
    for pattern, _, _ in PATTERNS.values():
        text = F.regexp_replace(text, pattern, " ")
    return text


def find_secrets(docs: DataFrame) -> DataFrame:
    """``doc_id``, counts ``n_assign``, ``n_access``, ``n_hex`` and ``n_random``, ``base_spans``
    (what the patterns found) and ``spans`` (with the random strings) for every row of ``docs``
    (``doc_id``, ``text``). A span is ``start``, ``rank`` and ``kind``, ``end``; spans are ordered
    by start, then as the kinds are listed. A null text has none.
    """
    text = F.coalesce("text", F.lit(""))
    found = [_pattern_spans(text, rank, kind) for rank, kind in enumerate(PATTERNS)]
    rows = stored(docs.select("doc_id", F.sort_array(F.concat(*found)).alias("base"), match_spans(text, CANDIDATE).alias("others")), "secrets")

    sample = docs.select("text").orderBy(F.xxhash64("doc_id", F.lit(1)), "doc_id").limit(SAMPLE_DOCS)
    ordinary = _transitions(sample.select(F.regexp_extract_all(_without_secrets(text), F.lit(ORDINARY), 0).alias("values")))
    table = F.split(F.lit(",".join(f"{x:.6f}" for x in ordinary.values())), ",").cast("array<double>")
    apart = lambda s: ~F.exists("base", lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"]))
    random = F.filter("others", lambda s: apart(s) & (_score(s["value"], table) >= math.log(ODDS)))
    bare = lambda s: F.struct(s["start"].alias("start"), s["rank"].alias("rank"), s["kind"].alias("kind"), s["end"].alias("end"))
    random = F.transform(random, lambda s: F.struct(
        s["start"].alias("start"), F.lit(len(PATTERNS)).alias("rank"), F.lit("random").alias("kind"), s["end"].alias("end")))
    rows = rows.select("doc_id", F.transform("base", bare).alias("base_spans"), random.alias("random"))
    count = lambda kind: F.size(F.filter("base_spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return rows.select("doc_id", *(count(kind) for kind in PATTERNS), F.size("random").cast("long").alias("n_random"),
                       "base_spans", F.sort_array(F.concat("base_spans", "random")).alias("spans"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in the whole ``documents`` table, spans written as ``kind:start:end``."""
    found = find_secrets(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return found.select("doc_id", "n_assign", "n_access", "n_hex", "n_random",
                        F.sha2(_joined(F.col("base_spans")), 256).alias("base_sha256"), _joined(F.col("spans")).alias("spans"))
