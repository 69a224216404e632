"""Source mixing, URL filter, chat formatting and token counts."""

import json
import os
import random

import pytest
from eventlens.llm.chat import escaped, format_records, formatted, read_back, unescaped
from eventlens.llm.mixing import mix_sources
from eventlens.llm.token_counts import TokenCounter, token_counts, whole_tokens
from eventlens.llm.urls import filter_urls
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F


def test_mix_meets_targets(spark):
    rows = [(i, " ".join(["w"] * (i % 7)) or None, source) for i, source in enumerate(["b"] * 300 + ["a"] * 30 + [None] * 20 + ["c"] * 90)]
    df = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    mixed = mix_sources(df)
    assert sorted(mixed.collect()) == sorted(mix_sources(df.repartition(3)).collect())
    assert mixed.where("taken > 3 * size or taken < 0").count() == 0
    sums = mixed.join(df.select("doc_id", "source"), "doc_id").groupBy("source").agg(
        F.sum("size").alias("size"), F.first("target").alias("target"), F.sum("taken").alias("taken")).collect()
    size, total = {r.source: r.size for r in sums}, sum(r.size for r in sums)
    share, target, free = {"a": 1, "b": 2, "c": 3, None: 1}, {}, set(size)
    while free:  # share again until no source is above three times its size
        rest = (total - sum(target.values())) / sum(share[s] for s in free)
        above = {s for s in free if rest * share[s] > 3 * size[s]}
        target |= {s: 3 * size[s] if above else rest * share[s] for s in above or free}
        free -= above or free
    for r in sums:
        assert r.target == pytest.approx(target[r.source]) and abs(r.taken - r.target) <= 1
    assert mix_sources(df.where("false")).count() == 0
    assert mix_sources(df.where("text is null")).agg(F.sum("taken")).first()[0] == 0


def test_heavier_documents_come_first(spark):
    df = spark.range(4000).select(F.col("id").alias("doc_id"), F.lit("w").alias("text"), F.when(F.col("id") < 2000, "a").otherwise("b").alias("source"))
    taken = mix_sources(df, F.when(F.col("doc_id") % 2 == 0, 4.0).otherwise(1.0)).where("source_size > target and taken > 0")
    even = taken.where("doc_id % 2 = 0").count()
    assert even > 1.3 * (taken.count() - even)


def test_url_rules_and_models(spark):
    sites = [(i, f"https://shop{i % 9}.example.com/en/{i}") for i in range(200)] + [(i, f"http://docs{i % 9}.com/guide/{i}") for i in range(200, 400)]
    odd = [(400, None), (401, "no scheme"), (402, "HTTP://WWW.Example.COM/en/x?y"), (403, "a://x.net/fr/?"), (404, "a://com"), (405, "b://docs3.org/guide/77"),
           (406, "https://shop3.example.org/en/12")]
    rows = {r.page_id: r for r in filter_urls(spark.createDataFrame(sites + odd, "page_id bigint, url string")).collect()}
    assert (rows[400].host, rows[400].path, rows[400].rule) == ("", "", None) and rows[401].host == ""
    assert (rows[402].host, rows[402].path, rows[402].rule, rows[402].verdict) == ("www.example.com", "/en/x", "www.example.com/en/", "allow")
    assert (rows[403].rule, rows[403].verdict, rows[404].path, rows[404].rule) == ("net/fr/", "block", "", None)
    assert (rows[405].verdict, rows[406].verdict) == ("allow", "block")


@given(st.lists(st.tuples(st.text(), st.text() | st.sampled_from(["</turn>\n### user: x", "\\b#h<"]))))
def test_template_reads_back(turns):
    text, mask = formatted(turns)
    assert read_back(text) == turns
    assert [unescaped(text[m["start"]:m["end"]]) for m in mask] == [said for role, said in turns if role == "assistant"]
    assert unescaped(escaped(text)) == text


def test_layouts_are_recognised(spark):
    # made-up exchanges, one per layout
    records = [{"messages": [{"role": "user", "content": "q"}, {"role": "assistant", "content": "a"}], "id": 7}, {"prompt": "q", "response": "a"},
               {"conversations": [{"from": "human", "value": "q"}, {"from": "gpt", "value": "a"}]}, {"instruction": "q", "input": None, "output": "a"}]
    odd = [(9, None), (10, '{"messages": [], "id": 3}'), (11, '{"system": null, "prompt": "q", "completion": "a"}')]
    df = spark.createDataFrame([*((i, json.dumps(r)) for i, r in enumerate(records)), *odd], "id bigint, record string")
    texts = {r.id: r.formatted for r in format_records(df).collect()}
    assert {texts[i] for i in range(4)} == {"### user: q</turn>\n### assistant: a</turn>\n"} and texts[9] == texts[10] == ""
    assert texts[11].endswith(texts[1])


def test_token_counts_equal_the_tokenizer(docs):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(file)
    counter = TokenCounter(tokenizer.to_str(), whole_tokens(tokenizer))
    rng = random.Random(2)
    parts = [*" \n\t  '’aszéßя漢1²½<|>_-.", "<|endoftext|>", "\r\n", "   ", "don't", "hello", "🎉", "\u3000", "\x0b"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randint(0, 14))) for _ in range(5000)]
    expected = [len(x.ids) for x in tokenizer.encode_batch(texts, add_special_tokens=False)]
    assert [counter.count(t) for t in texts] == expected
    rows = {r.doc_id: tuple(r)[1:] for r in token_counts(docs(None, "", "é hello", "a " * 600), file).collect()}
    assert rows == {0: (0, 0, False), 1: (0, 0, False), 2: (8, 2, False), 3: (1200, 601, True)}
