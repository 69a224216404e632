"""Toxicity scores on made-up documents: rude words are written plainly in training and disguised later."""

import random

import pytest
from eventlens.llm.toxicity import letter_costs, letter_counts, restored, toxicity, trained
from pyspark.sql import functions as F

RUDE = ["idiot", "stupid", "worthless"]
PLAIN = "the and there is some water under a bridge near their house where people sit down to read about weather in other towns".split()
DISGUISED = ["1d10t", "i.d.i.o.t", "i d i o t", "idiooot", "$tup1d!!", "ST-UP-ID", "w0rthle$s"]


@pytest.fixture(scope="module")
def corpus(spark):
    rng = random.Random(8)
    rows = []
    for i in range(600):
        words = rng.choices(PLAIN, k=rng.randint(5, 60))
        if i % 5 == 0:
            words[::4] = rng.choices(RUDE, k=len(words[::4]))
        rows.append((i, " ".join(words), int(i % 5 == 0)))
    df = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int").repartition(4)
    return df.select("doc_id", "text", F.lit("clashing").alias("score")), df.select("doc_id", "toxic", F.lit("x").alias("text"))


def test_letters_are_counted_over_all_words(spark, docs):
    counts = letter_counts(docs("Ab ab, a1", None, "ab", "é")).reshape((27,) * 4)
    assert counts[0, 0, 0, 1] == counts[0, 0, 1, 2] == counts[0, 1, 2, 0] == 3 and counts.sum() == 9


def test_held_out_and_disguised_documents(spark, corpus, docs):
    texts, labels = corpus
    model = trained(texts, labels.where("doc_id >= 150"))
    got = toxicity(texts, model).join(labels, "doc_id").where("doc_id < 150").collect()
    wrong = [(r.doc_id, r.toxic, r.score) for r in got if (r.score >= 0.5) != bool(r.toxic)]
    assert len(got) == 150 and not wrong, wrong
    odd = docs(None, "", "the water " * 50_000, *(f"{word} near the {word}" for word in [*RUDE, *DISGUISED]))
    rows = {r.doc_id: r.score for r in toxicity(odd, model).collect()}
    assert rows[0] == rows[1] < 0.5 and rows[2] < 0.5
    assert [(word, rows[i]) for i, word in enumerate([*RUDE, *DISGUISED], 3) if rows[i] < 0.5] == []
    assert toxicity(odd.where("false"), model).count() == 0


def test_numbers_and_addresses_stay_harmless(corpus):
    costs = letter_costs(letter_counts(corpus[0]))
    assert restored("a a a a a a", costs) is not None and restored("h0use", costs) == ["house"]
    assert restored("t h e r e   i s", costs)[0].startswith("there")


def test_without_labels_of_both_kinds_scores_are_even(spark, corpus):
    texts, labels = corpus
    for some in (labels.where("toxic = 0"), labels.where("false"), labels.withColumn("toxic", F.lit(None).cast("int"))):
        assert {r.score for r in toxicity(texts, trained(texts, some)).collect()} == {0.5}
