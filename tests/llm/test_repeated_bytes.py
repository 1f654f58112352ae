"""Repeated bytes against a search over every stretch of the texts."""

import random
import time

import numpy as np

from rillet.llm.repeated_bytes import remove_repeated_bytes, removed_bytes, repeated_columns
from rillet.llm.shared import SHUFFLE_CLEANUP
from tests.llm.documents import table, texts


def plain_removal(docs, length):
    """Which bytes of each (id, text) go, from the definition."""
    first = {}
    for doc_id, text in docs:
        for i in range(len(text) - length + 1):
            first[text[i : i + length]] = min(first.get(text[i : i + length], doc_id), doc_id)
    gone = []
    for doc_id, text in docs:
        some = {i + k for i in range(len(text) - length + 1) if first[text[i : i + length]] < doc_id for k in range(length)}
        gone.append(some)
    return gone


def test_columns_match_comparison_of_all():
    pick = np.random.default_rng(1)
    columns = pick.integers(0, 2, (30, 400)).astype(np.uint8)
    doc = pick.integers(0, 200, 400)
    found = repeated_columns(columns, doc, 8)
    for c in range(23):
        part = [bytes(columns[c : c + 8, i]) for i in range(400)]
        for i in range(400):
            assert bool(int(found[i]) >> c & 1) == any(part[j] == part[i] and doc[j] < doc[i] for j in range(400))


def test_matches_plain_search(spark):
    """Copies, shared passages, runs of one character, and odd rows; other columns keep their values."""
    pick = random.Random(7)
    rows = texts(70) + ["x" * 300 + "y" + "x" * 200, "é" * 90, "x" * 49, "x" * 50]
    rows += [pick.choice(rows[:40])[: pick.randrange(40, 200)] for _ in range(10)]
    docs = table(spark, rows)
    given = docs.collect()
    gone = plain_removal([(r["doc_id"], (r["text"] or "").encode()) for r in given], 50)
    expected = {r["doc_id"]: (r["text"], g) for r, g in zip(given, gone)}
    found = remove_repeated_bytes(docs).collect()
    assert len(found) == len(given)
    for row in found:
        text, gone = expected[row["doc_id"]]
        text = (text or "").encode()
        assert bytes(row["kept"]) == bytes(b for i, b in enumerate(text) if i not in gone)
        assert {i for span in row["removed"] for i in range(span["start"], span["start"] + span["length"])} == gone
        assert row["n_bytes"] == len(text) and row["score"] == "old"
    assert removed_bytes(docs).count() == len(rows)
    assert removed_bytes(docs.where("false")).count() == 0


def test_rows_without_id_or_with_the_same_one(spark):
    """Made-up rows: ids that are null or shared by different texts."""
    one, two = "a passage that both of these made-up documents have in common, word for word", "0123456789" * 3
    rows = [(1, one), (2, "before " + one), (2, two + one + two), (None, one), (2, None)]
    found = remove_repeated_bytes(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(bytes(r["kept"]).decode() for r in found) == sorted([one, "before ", two + two, one, ""])


def test_steps_leave_no_shuffle_files(spark):
    """What the finished steps shuffled is off the disk before the result is read, and the session's setting is as before."""

    def shuffled():
        files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
        return {name for name in files.mkString("\n").split("\n") if "shuffle_" in name}

    before, setting, rows = shuffled(), spark.conf.get(SHUFFLE_CLEANUP), texts(70)
    found = remove_repeated_bytes(table(spark, rows))
    end = time.time() + 20
    while shuffled() - before and time.time() < end:
        time.sleep(0.2)
    assert not shuffled() - before
    assert spark.conf.get(SHUFFLE_CLEANUP) == setting
    assert found.count() == len(rows)
