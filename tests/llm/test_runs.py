"""Periodic runs against a brute-force search; all texts are made up for the tests."""

import hashlib
import random

import pyarrow as pa
import pytest

from starforge.llm.runs import find_runs, periodic_runs, run_digests
from starforge.llm.words import Words


def runs_by_force(words):
    """Every maximal run as (start, length, period), by start and period."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            stop = start
            while stop + period < len(words) and words[stop] == words[stop + period]:
                stop += 1
            if stop + period - start >= max(6, 4 * period):
                found.setdefault((start, stop + period - start), period)
            start = stop + 1
    return sorted((*bounds, period) for bounds, period in found.items())


def made_words(rng):
    words = []
    for _ in range(rng.randrange(6)):
        words += [str(rng.randrange(rng.choice([1, 2, 4]))) for _ in range(rng.randrange(1, 9))] * rng.choice([1, 1, 3, 4, 5, 7])
    return words


@pytest.mark.parametrize("seed", range(20))
def test_runs_equal_brute_force(seed):
    rng = random.Random(seed)
    texts = [made_words(rng) for _ in range(60)]
    words = Words(pa.array([" ".join(t) for t in texts]))
    expected = [(start + base, start + base + length, period) for t, base in zip(texts, words.bounds) for start, length, period in runs_by_force(t)]
    assert [tuple(r) for r in periodic_runs(words.hashes(), words.bounds).tolist()] == expected


def test_find_runs_keeps_columns_and_collapses(spark):
    rows = [(1, "a a a a a a b", "x"), (2, None, "y"), (3, "", "y"), (4, " \n", None), (5, "a b\ta b a  b a b c", "x"),
            (5, "a b\ta b a  b a b c", "x"), (None, "one two", "z"), (6, "a b " * 40_000, "long")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    found = sorted(find_runs(docs).select("doc_id", "n_words", "runs", "collapsed_text").collect(), key=lambda r: r.doc_id or 0)
    assert [(r.doc_id, r.n_words, [tuple(x) for x in r.runs], r.collapsed_text) for r in found] == [
        (None, 2, [], "one two"), (1, 7, [(0, 6, 1)], "a b"), (2, 0, [], ""), (3, 0, [], ""), (4, 0, [], ""),
        (5, 9, [(0, 8, 2)], "a b c"), (5, 9, [(0, 8, 2)], "a b c"), (6, 80_000, [(0, 80_000, 2)], "a b")]


def test_digests_pick_the_most_repeated_run(spark):
    text = "x " + "a b " * 4 + "y " + "c " * 9 + "z"
    row = run_digests(spark.createDataFrame([(1, text), (2, "plain")], "doc_id long, text string")).orderBy("doc_id").collect()
    digest = lambda t: hashlib.sha256(t.encode()).hexdigest()
    assert tuple(row[0]) == (1, 2, 10, 9, 1, 9000, digest("1,8,2\n10,9,1\n"), digest("x a b y c z"))
    assert tuple(row[1]) == (2, 0, None, None, None, None, digest(""), digest("plain"))


def test_empty_table(spark):
    assert run_digests(spark.createDataFrame([], "doc_id long, text string")).count() == 0
