"""Periodic runs against a comparison of every word with every other. All texts are made up."""

import random

from eventlens.llm.periodic import find_runs, periodic_runs, run_report


def all_runs(words):
    """Every lag on its own, the smallest one for each stretch."""
    found = {}
    for lag in range(1, len(words)):
        end = lag
        while end < len(words):
            first = end
            while end < len(words) and words[end] == words[end - lag]:
                end += 1
            length = end - first + lag
            if end > first and length >= max(12, 2 * lag):
                found.setdefault((first - lag, length), lag)
            end += end == first
    return sorted(((start, length, lag) for (start, length), lag in found.items()), key=lambda run: (run[0], run[2]))


def test_runs_equal_a_full_comparison():
    rng = random.Random(4)
    seen = 0
    for _ in range(3000):
        words, kinds = [], rng.choice([1, 2, 3, 30])
        while len(words) < rng.randint(0, 130):
            if words and rng.random() < 0.6:
                start = rng.randrange(len(words))
                words += words[start:start + rng.randint(1, 25)] * rng.randint(1, 6)
            else:
                words += [rng.randrange(kinds) for _ in range(rng.randint(1, 9))]
        expected = all_runs(words)
        assert periodic_runs(words) == expected, words
        seen += len(expected)
    assert seen > 3000


def test_long_repetitive_texts_end_soon():
    assert periodic_runs([b"a"] * 300_000) == [(0, 300_000, 1)]
    assert periodic_runs([*range(37)] * 8000) == [(0, 296_000, 37)]


def test_report_of_odd_documents(spark, docs):
    table = docs(None, "", " \t\n", "one two", "x " + "a b\n" * 6 + "y", "a b " * 12, "ab " * 20_000)
    rows = {r.doc_id: r for r in find_runs(table).collect()}
    assert [(rows[i].runs, rows[i].collapsed) for i in range(4)] == [([], ""), ([], ""), ([], ""), ([], "one two")]
    assert [tuple(run) for run in rows[4].runs] == [(1, 12, 2)] and rows[4].collapsed == "x a b y"
    assert rows[5].collapsed == "a b" and rows[6].collapsed == "ab"
    report = {r.doc_id: r for r in run_report(table).collect()}
    assert (report[0].n_runs, report[0].start, report[0].exponent_milli) == (0, None, None) and report[0].runs_sha256 == report[3].runs_sha256
    assert tuple(report[4])[1:6] == (1, 1, 12, 2, 6000)
    assert run_report(table.where("false")).count() == 0
