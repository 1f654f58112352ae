"""Line and word splitting and the word counts, against plain Python splitting."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import pytest
from rillet.plans import words
from tests import bruteforce as bf


@pytest.mark.parametrize(
    "line, tokens",
    [
        ("", [""]),
        ("   ", []),
        (" a", ["", "a"]),
        ("a  b ", ["a", "", "b"]),
        ("a\tb", ["a\tb"]),
        ("A a,", ["A", "a,"]),
        ("x y　z", ["x y　z"]),
    ],
)
def test_tokenizer_edge_cases(spark, line, tokens):
    df = spark.createDataFrame([("f", 1, line)], "path string, line_no bigint, line string")
    got = [r["token"] for r in words.tokenize_lines(df).orderBy("token_no").collect()]
    assert got == tokens == bf.split_tokens(line)


def test_line_ends(spark):
    contents = ["a\r\nb\n", "a\rb", "", "﻿x\n\ny", "q\r\r\n", "\n"]
    df = spark.createDataFrame(
        [(f"p{i}", dt.datetime(2026, 1, 1), c) for i, c in enumerate(contents)],
        "path string, modified_at timestamp, content string",
    )
    got = {}
    for r in words.text_scan(df).collect():
        got.setdefault(r["path"], []).append((r["line_no"], r["line"]))
    for i, c in enumerate(contents):
        want = list(enumerate(bf.split_lines(c), start=1))
        assert sorted(got.get(f"p{i}", [])) == want


def test_sample_lines_word_count(spark):
    df = spark.createDataFrame(
        [("w", dt.datetime(2026, 1, 1), "sam said something\nsomething else happened\n")],
        "path string, modified_at timestamp, content string",
    )
    got = {r["word"]: r["n"] for r in words.word_count_job(df).collect()}
    assert got == {"sam": 1, "said": 1, "something": 2, "else": 1, "happened": 1}


def test_word_count_matches_python_on_tables(spark, sf001):
    files = spark.read.parquet(os.path.join(sf001, "text_files.parquet"))
    expected = Counter()
    per_file = Counter()
    for r in files.collect():
        for line in bf.split_lines(r["content"]):
            for t in bf.split_tokens(line):
                expected[t] += 1
                per_file[(r["path"], t)] += 1
    got = {r["word"]: r["n"] for r in words.word_count_job(files).collect()}
    assert got == dict(expected)
    got_pf = {(r["path"], r["word"]): r["n"] for r in words.word_count_per_file(files).collect()}
    assert got_pf == dict(per_file)


def test_windowed_word_count_sample(spark):
    base = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    rows = [
        (base + dt.timedelta(seconds=1), "sam said something"),
        (base + dt.timedelta(seconds=19.999), "something else happened\r"),
        (base + dt.timedelta(seconds=20), "something"),
    ]
    df = spark.createDataFrame(rows, "arrival_time timestamp, line string")
    got = {
        (r["word"], r["window_start_ms"]): (r["n"], r["line"])
        for r in words.windowed_word_count(df).collect()
    }
    assert got[("something", 1704067200000)] == (
        2,
        "Word: something; Window: 1704067200000 - 1704067220000; count: 2",
    )
    assert got[("something", 1704067220000)][0] == 1
    assert got[("happened", 1704067200000)][0] == 1
    assert len(got) == 6


def test_folder_reader_strips_cr(spark, tmp_path):
    (tmp_path / "a.txt").write_bytes(b"x y\r\nz\rw\n")
    got = sorted(r["line"] for r in words.read_text_folder(spark, str(tmp_path)).collect())
    assert got == ["x y", "z\rw"]


def test_folder_of_files_counts_like_the_table(spark, sf001, tmp_path):
    """Write the table's files out byte for byte, read the folder back, count the same words."""
    files = spark.read.parquet(os.path.join(sf001, "text_files.parquet"))
    for i, r in enumerate(files.collect()):
        (tmp_path / f"f{i:03d}.txt").write_bytes(r["content"].encode("utf-8"))
    folder_files = words.text_files_from_folder(spark, str(tmp_path))
    got = {r["word"]: r["n"] for r in words.word_count_job(folder_files).collect()}
    want = {r["word"]: r["n"] for r in words.word_count_job(files).collect()}
    assert got == want


def test_numbered_lines_of_files_read_in_blocks(spark, scratch):
    """Files that many tasks read in small blocks get the numbers and lines that whole files give."""
    import os
    import random

    pick = random.Random(9)
    texts = ["".join(pick.choice(["a", "é b", "\r", "\n", "\r\n", " "]) for _ in range(n)) for n in (1, 5, 3000, 9000)]
    texts += ["\ufeffmarked\nx", "\ufeffmarked\nx\n", "\ufeff", "", "\n", "no end", "\n\ufeffinside\n"]
    for i, text in enumerate(texts):
        with open(os.path.join(scratch, f"{i}.txt"), "w", newline="") as f:
            f.write(text)
    whole = words.text_scan(words.text_files_from_folder(spark, scratch))
    expected = sorted(tuple(r) for r in whole.collect())
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        for size in (before, "900"):
            spark.conf.set("spark.sql.files.maxPartitionBytes", size)
            assert sorted(tuple(r) for r in words.text_scan_folder(spark, scratch).collect()) == expected
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
