"""Quality ledger, secrets, pseudonyms and decontamination against plain Python models."""

import random
import re
from collections import Counter

from eventlens.llm.decontaminate import contamination
from eventlens.llm.pseudonyms import _permuted_digits, with_pseudonyms
from eventlens.llm.quality import ablation, quality_ledger, with_verdict
from eventlens.llm.secrets import find_secrets
from pyspark.sql import functions as F


def measures(text):
    words, lines = re.findall(r"[^\x20\x09-\x0D]+", text or ""), [x for x in (text or "").split("\n") if x.strip(" \t\n\v\f\r")]
    triples = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    often = Counter(triples)
    covered = {i + k for i, t in enumerate(triples) if often[t] > 1 for k in range(3)}
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(covered)


def test_measures_equal_model(docs):
    rng = random.Random(5)
    texts = [None, "", "\n \n", "a", "a b", "a a a a", "x|y # é\u00a0z\n\nx|y # é\u00a0z"]
    texts += ["".join(rng.choice(["a ", "b ", "c\n", "#", " ", "é "]) for _ in range(rng.randint(1, 90))) for _ in range(60)]
    rows = quality_ledger(docs(*texts)).collect()
    assert {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in rows} == {
        i: measures(t) for i, t in enumerate(texts)}


def test_policies_and_ablation_use_the_bits(docs):
    good = " ".join(f"w{i}" for i in range(60))
    ledger = quality_ledger(docs(good, "short", good.replace(" ", " # "), None))
    assert {r.doc_id for r in with_verdict(ledger, "1").where("kept").collect()} == {0, 2}
    assert {r.doc_id for r in with_verdict(ledger, "2").where("kept").collect()} == {0}
    effect = {r.rule: (r.rejected, r.rejected_alone) for r in ablation(ledger, "2").collect()}
    assert effect["few_words"] == (2, 2) and effect["symbols"] == (1, 1)


def test_secrets(docs):
    # none of these strings is a real credential: all are made up for the test
    rng = random.Random(1)
    draw = lambda n, letters="ABCDEFGHJKLMNPQRSTUVWXYZabcdefghjkmnpqrstuvwxyz0123456789": "".join(rng.choice(letters) for _ in range(n))
    train = [f"Token = '{draw(30)}'" for _ in range(80)] + ["ordinary identifiers follow reading habits " * 5] * 20
    loose = draw(32)
    texts = [f"é PassWord: {'x' * 12} api-key=no", "AKIA" + "A1" * 7, "f" * 16 + " " + "f" * 15, f"see {loose} there", None, "",
             "internationalisationhabits", *train]
    rows = {r.doc_id: r for r in find_secrets(docs(*texts)).collect()}
    spans = lambda i: [(s.kind, s.start, s.end) for s in rows[i].spans]
    assert spans(0) == [("assign", 2, 24)]
    assert spans(1) == [("access", 0, 18)] and spans(2) == [("hex", 0, 16)]
    assert spans(3) == [("random", 4, 36)]
    assert spans(4) == spans(5) == spans(6) == []


def test_random_strings_are_found_among_many_hexadecimal_ones(docs):
    # none of these strings is a real credential: all are made up for the test
    rng = random.Random(2)
    digits, letters = "0123456789", "abcdefghijklmnopqrstuvwxyz"
    draw = lambda n, characters: "".join(rng.choice(characters) for _ in range(n))
    loose = [draw(32, characters) for characters in (digits + letters + letters.upper(), letters.upper() + "234567", digits + letters) for _ in range(10)]
    known = [" ".join(draw(32, "0123456789abcdef") for _ in range(500)) for _ in range(20)]
    plain = ["ordinary identifiers follow reading habits Under CAPITAL letters 1234 jump-quickly over_lazy boxes vex " * 20] * 20
    calm = ["-" * 40, "=" * 30, "ha" * 15, "a" * 25, "identifiers-follow-reading-habits"]
    rows = {r.doc_id: r.n_random for r in find_secrets(docs(*loose, *calm, *known, *plain)).collect()}
    assert sum(rows[i] for i in range(len(loose))) >= 29
    assert [rows[len(loose) + i] for i in range(len(calm))] == [0] * len(calm)


def test_pseudonyms_keep_format_and_links(docs):
    # made-up numbers; the card number has a valid check digit
    texts = ["card 4539578763621486, +1 (555) 123-4567", "again 4539578763621486", "4539578763621487 999.1.1.1 2001-02-30", "1999-12-31", None, ""]
    got = {r.doc_id: (r.text, r.n_replaced) for r in with_pseudonyms(docs(*texts), "key").collect()}
    card = re.search(r"\d{16}", got[0][0])[0]
    digits = [int(c) for c in card[::-1]]
    assert card != "4539578763621486" and got[1][0] == f"again {card}"
    assert sum(digits[::2]) % 10 == -sum(sum(divmod(2 * d, 10)) for d in digits[1::2]) % 10
    assert re.search(r", \+1 \(\d{3}\) \d{3}-\d{4}$", got[0][0])
    assert got[2] == (texts[2], 0) and got[4] == (None, 0) and got[5] == ("", 0)
    assert re.fullmatch(r"(19|20)\d\d-\d\d-\d\d", got[3][0]) and got[3][0] != texts[3]


def test_digits_are_permuted(spark):
    strings = spark.range(1000).select(F.lpad(F.col("id").cast("string"), 3, F.lit("0")).alias("s"))
    assert strings.select(_permuted_digits(F.col("s"), "key").alias("p")).distinct().where("length(p) = 3").count() == 1000


def contaminated(text, items):
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    own, hit, found = words(text), set(), set()
    for item, passage in items:
        w = words(passage)
        for window in ([w[i:i + 13] for i in range(max(1, len(w) - 12))] if w else []):
            for i in range(len(own) - len(window) + 1):
                if own[i:i + len(window)] == window:
                    hit |= set(range(i, i + len(window)))
                    found.add(str(item))
    return len(own), len(hit), sorted(found), bool(hit) and 20 * len(hit) >= len(own)


def test_contamination_equals_model(spark, docs):
    words = [f"w{i}" for i in range(40)]
    items = [(1, " ".join(words[:20])), (2, "Short ITEM"), (3, None), (4, "same same same"), (10, " ".join(words[5:18])), (11, "Élan")]
    filler = " ".join(f"x{i}" for i in range(500))
    texts = [" ".join(words), "a. short, item!", "SHORT item", None, "", "...", "same same same same same", "same same", "élan Élan",
             " ".join(words[:12]), filler + " short item", filler + " " + " ".join(words[2:30]) + " " + filler]
    table = spark.createDataFrame(items, "item_id bigint, text string")
    rows = contamination(docs(*texts), table).collect()
    assert {r.doc_id: (r.n_words, r.n_hit, r.item_ids, r.contaminated) for r in rows} == {
        i: contaminated(t, items) for i, t in enumerate(texts)}
    assert contamination(docs("a b"), table.where("false")).first().n_hit == 0


def test_repeated_and_unnamed_items_are_found(spark, docs):
    words = [f"w{i}" for i in range(40)]
    items = [(1, "short item"), (1, "short item"), (2, " ".join(words[:15])), (2, " ".join(words[20:35])), (2, "two words"), (None, "no name")]
    table = spark.createDataFrame(items, "item_id bigint, text string")
    rows = contamination(docs("a short item", " ".join(words[:13]), " ".join(words[20:33]), "two words", "no name", "short"), table).collect()
    assert {r.doc_id: (r.n_hit, r.item_ids) for r in rows} == {
        0: (2, ["1"]), 1: (13, ["2"]), 2: (13, ["2"]), 3: (2, ["2"]), 4: (2, [None]), 5: (0, [])}


def test_only_latin_capitals_equal_small_letters(spark, docs):
    """A Greek capital sigma has two small forms, and which one depends on what follows."""
    items = spark.createDataFrame([("a", "ΟΔΟΣ"), ("b", "οδός")], "item_id string, text string")
    rows = {r.doc_id: r.item_ids for r in contamination(docs("ΟΔΟΣ.A", "x οδός Y", "οδος"), items).collect()}
    assert rows == {0: ["a"], 1: ["b"], 2: []}
