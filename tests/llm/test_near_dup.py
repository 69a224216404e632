"""Near duplicates against a brute-force comparison of all pairs."""

import random
import re

from eventlens.llm.near_dup import near_duplicates


def sets_of(texts):
    lower = lambda t: re.sub("[A-Z]", lambda m: m[0].lower(), t or "")
    words = [re.findall(r"[^\x20\x09-\x0D]+", lower(t)) for t in texts]
    return [{tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set() for w in words]


def components(texts):
    sets = sets_of(texts)
    label = list(range(len(sets)))
    for _ in sets:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if a and b and 100 * len(a & b) >= 75 * len(a | b):
                    label[i] = label[j] = min(label[i], label[j])
    return sets, label


def test_groups_equal_brute_force(docs):
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(400)]
    texts = [None, "", " \t", "One two", "one TWO", "one two three", "É x", "é x"]
    for _ in range(6):
        text = [rng.choice(vocabulary) for _ in range(60)]
        for _ in range(12):  # a family in which most, but not all members are linked
            copy = list(text)
            for _ in range(rng.randint(0, 3)):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            texts.append(" ".join(copy))
    sets, label = components(texts)
    rows = near_duplicates(docs(*texts)).collect()
    assert len(rows) == len(texts)
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in rows}
    assert got == {i: (len(sets[i]), label[i], label[i] == i) for i in range(len(texts))}


def test_empty_table_and_missing_ids(spark, docs):
    assert near_duplicates(docs("a").where("false")).count() == 0
    odd = spark.createDataFrame([(None, "a b"), (1, "a b"), (1, "a b")], "doc_id bigint, text string")
    assert [tuple(r) for r in near_duplicates(odd).collect()] == [(1, 1, 1, True)]
