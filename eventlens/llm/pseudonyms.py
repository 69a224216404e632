"""Replace personal numbers and dates by pseudonyms of the same format.

Card numbers, telephone numbers, network addresses and dates are found by pattern and validated. The
digits of each go through a keyed Feistel network over their own format: a permutation, so equal
values get equal pseudonyms in every document and different values stay different, while without
the key nothing leads back. Punctuation stays, a card number keeps a right check digit and a date
stays a date. The local part of an e-mail address, which is no number, gets a keyed hash.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ROUNDS = 8
FIRST_DAY = "1900-01-01"
# 1900 to 2099 has 73,049 = 17 * 4,297 days.
DAY_HALVES = (17, 4_297)
FOUND = (r"(?<![A-Za-z0-9])(?:\+\d{1,3}[ -]\(?\d{3}\)?[ -]\d{3}[ -]\d{4}|\d{1,3}(?:\.\d{1,3}){3}|(?:19|20)\d\d-\d\d-\d\d"
         r"|\d{13,19}|\d{4}(?:[ -]\d{4}){3})(?![A-Za-z0-9])|(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64}+@[A-Za-z0-9-]{1,63}(?:\.[A-Za-z0-9-]{1,63}){1,8}")


def _draw(key: str, *parts: Column) -> Column:
    """A keyed number of 60 bits."""
    return F.conv(F.substring(F.sha2(F.concat_ws("|", F.lit(key), *parts), 256), 1, 15), 16, 10).cast("bigint")


def permuted(high: Column, low: Column, high_range: Column, low_range: Column, key: str) -> Column:
    """Struct ``a``, ``b``: the pair (high, low) permuted within its two ranges. Each round adds a
    keyed function of one half to the other, which can be undone, whatever the ranges."""
    def turn(state: Column, i: Column) -> Column:
        width = F.when(i % 2 == 0, high_range).otherwise(low_range)
        mixed = F.pmod(state["a"] + _draw(key, i, high_range, low_range, state["b"]), width)
        return F.struct(state["b"].alias("a"), mixed.alias("b"))

    start = F.struct(high.cast("bigint").alias("a"), low.cast("bigint").alias("b"))
    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), start, turn)


def _permuted_digits(digits: Column, key: str) -> Column:
    """A string of 2 to 36 digits permuted among strings of its length."""
    n = F.length(digits)
    left = F.floor(n / 2).cast("int")
    ten = lambda k: F.rpad(F.lit("1"), k + 1, F.lit("0")).cast("bigint")
    pair = permuted(F.substring(digits, F.lit(1), left), F.substring(digits, left + 1, n), ten(left), ten(n - left), key)
    return F.concat(F.lpad(pair["a"].cast("string"), left, F.lit("0")), F.lpad(pair["b"].cast("string"), n - left, F.lit("0")))


def _check_sum(digits: Column) -> Column:
    """The Luhn sum of a card number, 0 modulo 10 for a valid one."""
    value = lambda i: F.substring(digits, -i, F.lit(1)).cast("int")
    twice = lambda i: value(i) * 2 - F.when(value(i) > 4, 9).otherwise(0)
    add = lambda total, i: total + F.when(i % 2 == 0, twice(i)).otherwise(value(i))
    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add)


def _refilled(found: Column, digits: Column) -> Column:
    """``found`` with its digits replaced in turn by those of ``digits``."""
    before = lambda i: F.length(F.regexp_replace(F.substring(found, F.lit(1), i + 1), r"\D", ""))
    return F.array_join(F.transform(F.split(found, ""), lambda c, i: F.when(
        c.rlike(r"\d"), F.substring(digits, before(i), F.lit(1))).otherwise(c)), "")


def pseudonym(found: Column, key: str) -> Column:
    """The pseudonym of one match of ``FOUND``; what is not valid stays as it is."""
    digits = F.regexp_replace(found, r"\D", "")
    payload = F.substring(digits, F.lit(1), F.length(digits) - 1)
    hidden = _permuted_digits(payload, key)
    card = F.concat(hidden, F.pmod(-_check_sum(F.concat(hidden, F.lit("0"))), F.lit(10)).cast("string"))
    code = F.regexp_extract(found, r"^\+(\d+)", 1)
    phone = F.concat(code, _permuted_digits(F.substring(digits, F.length(code) + 1, F.length(digits)), key))
    octets = F.transform(F.split(found, r"\."), lambda x: F.try_to_number(x, F.lit("999")).cast("int"))
    at = lambda i: F.get(octets, F.lit(i))
    halves = permuted(at(0) * 256 + at(1), at(2) * 256 + at(3), F.lit(65_536), F.lit(65_536), key)
    address = F.concat_ws(".", *(part for half in ("a", "b") for part in (F.floor(halves[half] / 256), halves[half] % 256)))
    date = F.try_to_date(found, "yyyy-MM-dd")
    day = F.datediff(date, F.lit(FIRST_DAY))
    moved = permuted(F.floor(day / DAY_HALVES[1]), day % DAY_HALVES[1], *map(F.lit, DAY_HALVES), key)
    other_date = F.date_add(F.lit(FIRST_DAY).cast("date"), (moved["a"] * DAY_HALVES[1] + moved["b"]).cast("int"))
    user = F.substring(F.sha2(F.concat(F.lit(key + "|"), F.lower(found)), 256), 1, 12)
    return (F.when(found.contains("@"), F.concat(user, F.lit("@"), F.substring_index(found, "@", -1)))
            .when(found.startswith("+"), _refilled(found, phone))
            .when(found.contains("."), F.when(F.forall(octets, lambda x: x < 256), address).otherwise(found))
            .when(F.length(digits) == 8, F.coalesce(other_date.cast("string"), found))
            .when(_check_sum(digits) % 10 == 0, _refilled(found, card))
            .otherwise(found))


def with_pseudonyms(docs: DataFrame, key: str) -> DataFrame:
    """``doc_id``, ``text`` with pseudonyms and ``n_replaced`` for every row of ``docs`` (``doc_id``,
    ``text``). A null text stays null. Everything happens inside the row."""
    text = F.col("text")
    found = F.regexp_extract_all(text, F.lit(FOUND), 0)
    rows = docs.select("doc_id", "text", F.when(text.rlike(FOUND), F.split(text, FOUND)).alias("gaps"),
                       F.when(text.rlike(FOUND), found).alias("found"))
    rows = rows.withColumn("put", F.when(F.size("found") > 0, F.transform("found", lambda x: pseudonym(x, key))))
    pieces = F.transform("gaps", lambda gap, i: F.concat(gap, F.coalesce(F.get("put", i), F.lit(""))))
    changed = F.filter(F.arrays_zip("found", "put"), lambda x: x["found"] != x["put"])
    return rows.select("doc_id", F.when(F.size("put") > 0, F.array_join(pieces, "")).otherwise(F.col("text")).alias("text"),
                       F.coalesce(F.when(F.size("put") > 0, F.size(changed)), F.lit(0)).cast("long").alias("n_replaced"))


def documents_with_pseudonyms(spark: SparkSession, data_dir: str, key: str = "documents") -> DataFrame:
    """The whole ``documents`` table with pseudonyms. Give a secret ``key`` of your own: the default
    only keeps reruns equal."""
    return with_pseudonyms(spark.read.parquet(f"{data_dir}/documents.parquet"), key)
