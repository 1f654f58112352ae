"""Periodic runs against a search that tries every period at every place."""

import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from rillet.llm.periodic_runs import collapse_runs, find_runs, run_digests
from tests.llm.documents import table, texts


def every_run(words):
    """start, length and smallest period of every run, from the definition."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end - start >= period:
                found.setdefault((start, end - start + period), period)
            start = end + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def check(docs):
    docs = sorted(docs, key=len, reverse=True)
    found = find_runs([np.array(d, np.uint64) for d in docs])
    for i, doc in enumerate(docs):
        assert [tuple(r) for r in found[found[:, 0] == i][:, 1:].tolist()] == every_run(doc)


piece = st.lists(st.integers(1, 3), min_size=1, max_size=40)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.lists(st.tuples(piece, st.integers(1, 12)), max_size=4), max_size=4))
def test_runs_in_repeated_pieces(docs):
    check([[word for part, times in doc for word in part * times] for doc in docs])


def test_runs_where_short_runs_meet():
    """Long periods whose every block repeats within itself: a b a b ... a | a b a b ... and the like."""
    pick = random.Random(3)
    check([[1, 2] * 60 + [1] + [1, 2] * 70, [1, 2, 3] * 40 + [1, 2] + [1, 2, 3] * 50 + [2] + [1, 2, 3] * 30])
    for _ in range(60):
        root = [pick.randrange(1, 3) for _ in range(pick.randrange(1, 6))]
        check([[w for _ in range(3) for w in (root * 40)[: pick.randrange(1, 120)]] * pick.randrange(1, 4)])


def test_long_periods():
    pick = random.Random(4)
    base = [pick.randrange(1, 9) for _ in range(700)]
    check([base * 2 + base[:300], base[:333] * 3, [5] * 50 + base[:97] * 9 + [5] * 50])


def test_documents(spark):
    """Ordinary and odd texts; an own column keeps its value; repeated rows get the same."""
    rows = texts(60) + ["one two three " * 9 + "end", "one two three " * 9 + "end"]
    for row in collapse_runs(table(spark, rows)).collect():
        words = (row["text"] or "").encode().split()
        runs = [r for r in every_run(words[:4000]) if r[1] >= 12]
        assert [(r["start"], r["length"], r["period"]) for r in row["runs"]] == runs
        gone = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert row["kept_text"].encode() == b" ".join(w for i, w in enumerate(words) if i not in gone)
        assert row["score"] == "old"
    assert run_digests(table(spark, rows)).count() == len(rows)
    assert collapse_runs(table(spark, ["a"]).where("false")).count() == 0
