"""Passages that repeat across documents."""

import random

from eventlens.llm.line_dedup import ordered_matches, without_repeated_lines

PASSAGE = [" ".join(f"{row}{i}" for i in range(12)) for row in "pqr"]


def cleaned(df):
    return {r.doc_id: (r.text, r.removed_lines, r.source_ids) for r in without_repeated_lines(df).collect()}


def test_later_copy_of_a_passage_goes(docs):
    first = "\n".join(["only here", *PASSAGE])
    later = "\n".join(["before", *PASSAGE, "", "after"])
    got = cleaned(docs(first, later, first, "clean text", None, "", PASSAGE[0][:9]))
    assert got[0] == (first, 0, [])
    assert got[1] == ("before\nafter", 3, [0])
    assert got[2] == ("", 4, [0])
    assert got[3][0] == "clean text" and got[4][0] is None and got[5][0] == ""
    assert got[6][1] == 0


def test_changed_sentence_does_not_protect_its_paragraph(docs):
    paragraph = ". ".join([*PASSAGE, "the first form"]) + "."
    changed = "New. " + paragraph.replace("first", "second") + "\nafter"
    got = cleaned(docs(paragraph, changed, "One.  Two!\n\n x. "))
    assert got[0] == (paragraph, 0, [])
    assert got[1] == ("New. the second form.\nafter", 3, [0])
    assert got[2] == ("One.  Two!\n\n x. ", 0, [])


def test_changed_words_protect_only_themselves(docs):
    # made-up text without any sentence end
    words = [f"w{i}" for i in range(200)]
    changed = ["new", *words[:60], "other", *words[61:130], "more", "words", *words[150:169], "end"]
    got = cleaned(docs(" ".join(words), " ".join(changed), " ".join(["é", *words[90:110], "ü"])))
    assert got[1] == (" ".join(["new", "other", "more", "words", *words[150:169], "end"]), 1, [0])
    assert got[2] == ("é ü", 1, [0])


def test_order_counts_and_short_blocks_stay(docs):
    turned = "\n".join(reversed([line[:20] for line in PASSAGE]))
    got = cleaned(docs("\n".join(line[:20] for line in PASSAGE), turned))
    assert got[1] == (turned, 0, [])


def test_longest_rising_run():
    assert ordered_matches([(0, 5), (1, 1), (2, 2), (3, 0), (4, 9)]) == [(1, 1), (2, 2), (4, 9)]
    assert ordered_matches([]) == []


def test_empty_table(docs):
    assert cleaned(docs("a").where("false")) == {}


def test_turned_and_repeated_passages_go(docs):
    first, second = (". ".join(f"{row}{i} {row} {i}{row}" for i in range(12)) + "." for row in "pq")
    got = cleaned(docs(f"{first}\n{second}", f"{second}\n{first}", "\n".join([first, "between", first, first])))
    assert got[1] == ("", 24, [0])
    assert got[2] == ("between", 36, [0])


def test_every_copied_run_goes(docs):
    rng = random.Random(4)
    texts = [[f"{rng.randrange(10**6)}" for _ in range(90)] for _ in range(3)]
    for _ in range(40):
        parts = [text[at:at + rng.randint(1, 45)] for text in rng.choices(texts, k=4) for at in [rng.randrange(80)]]
        texts.append([word for part in parts for word in [*part, f"{rng.randrange(10**6)}"]])
    runs = lambda words: {tuple(words[i:i + 20]) for i in range(len(words) - 19)}
    got, earlier = cleaned(docs(*map(" ".join, texts))), set()
    for i, words in enumerate(texts):
        assert not runs(got[i][0].split()) & earlier
        assert bool(got[i][1]) == bool(runs(words) & earlier)
        earlier |= runs(words)


def test_long_and_monotonous_texts(docs):
    words, new = ([f"{row}{i}" for i in range(n)] for row, n in (("w", 9000), ("n", 1500)))
    got = cleaned(docs(" ".join(words), " ".join([*new, *words[700:8100]]), "a " * 50_000, "b " + "a " * 60_000))
    assert got[1] == (" ".join(new), 1, [0])
    assert got[3] == ("b", 1, [2])


def test_rows_with_one_id_lose_only_their_own_copies(docs):
    table = docs(PASSAGE[0] + " " + PASSAGE[1], "x " + PASSAGE[0] + " " + PASSAGE[1])
    other = docs("", " ".join(f"new{i}" for i in range(40))).where("doc_id = 1")
    texts = sorted(row.text for row in without_repeated_lines(table.unionByName(other)).where("doc_id = 1").collect())
    assert texts == [" ".join(f"new{i}" for i in range(40)), "x"]
