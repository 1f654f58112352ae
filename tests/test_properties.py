"""Properties: splitting, running sums and pairing agree with plain loops on random inputs,
whatever the partitioning."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rillet.operators.running import running_sums
from rillet.plans import pairs, words
from tests import bruteforce as bf

LINE_CHARS = st.sampled_from(["a", "B", " ", " ", "\t", "\r", " ", "　", ",", "é", "é"])


@settings(max_examples=25, deadline=None)
@given(st.lists(st.lists(LINE_CHARS, max_size=12).map("".join), min_size=1, max_size=20))
def test_tokens_match_plain_split(spark, lines):
    df = spark.createDataFrame(
        [("f", i + 1, line) for i, line in enumerate(lines)], "path string, line_no bigint, line string"
    )
    got = {}
    for r in words.tokenize_lines(df).collect():
        got.setdefault(r["line_no"], []).append((r["token_no"], r["token"]))
    for i, line in enumerate(lines):
        want = bf.split_tokens(line)
        assert [t for _, t in sorted(got.get(i + 1, []))] == want


EVENT = st.tuples(st.integers(0, 50), st.integers(0, 3), st.integers(-3, 3))


@settings(max_examples=15, deadline=None)
@given(st.lists(EVENT, min_size=1, max_size=60), st.integers(1, 7), st.sampled_from([3, 10, 10**9]))
def test_running_sums_match_loop_for_any_partitioning(spark, events, parts, hot_rows):
    base = dt.datetime(2024, 1, 1)
    rows = [(p, i, base + dt.timedelta(seconds=s), v) for i, (s, p, v) in enumerate(events)]
    df = spark.createDataFrame(rows, "partition int, offset bigint, timestamp timestamp, v int").repartition(parts)
    got = {
        r["offset"]: r["total"]
        for r in running_sums(df, ("timestamp", "partition", "offset"), {"total": F.col("v")}, hot_rows=hot_rows).collect()
    }
    total = 0
    for p, o, ts, v in sorted(rows, key=lambda r: (r[2], r[0], r[1])):
        total += v
        assert got[o] == total


VALUE = st.tuples(st.sampled_from([1, 2, 3, None]), st.one_of(st.none(), st.integers(-(10**15), 10**15)))


@settings(max_examples=15, deadline=None)
@given(st.lists(VALUE, min_size=1, max_size=40), st.integers(1, 5), st.sampled_from([2, 10**9]))
def test_pairs_match_loop_for_any_partitioning(spark, values, parts, hot_rows):
    rows = [(i * 3, k, v) for i, (k, v) in enumerate(values)]
    df = spark.createDataFrame(rows, "seq bigint, key bigint, value bigint").repartition(parts)
    by_key = {}
    for s, k, v in rows:
        if k is not None and v is not None:
            by_key.setdefault(k, []).append((s, v))
    want = sorted((k, i, a) for k, vs in by_key.items() for i, a in bf.pairwise_averages(vs))
    got = sorted(tuple(r) for r in pairs.pairwise_average_job(df, hot_rows=hot_rows).collect())
    assert got == want
