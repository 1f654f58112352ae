"""Pairwise averages per key, against a plain loop."""

from __future__ import annotations

import os

import numpy as np
import pytest

from rillet.plans import pairs
from rillet.streaming.pairs import truncated_averages
from tests import bruteforce as bf


def test_sample_pairs(spark):
    rows = [(i, 1, v) for i, v in enumerate([3, 5, 7, 4, 2])]
    rows += [(10, 2, -3), (11, 2, -4), (12, 3, 9), (13, None, 1), (14, 3, None)]
    df = spark.createDataFrame(rows, "seq bigint, key bigint, value bigint")
    got = sorted((r["key"], r["window_index"], r["average"]) for r in pairs.pairwise_average_job(df).collect())
    assert got == [(1, 0, 4), (1, 1, 5), (2, 0, -3)]
    pending = sorted(tuple(r) for r in pairs.count_window_pending(df).collect())
    assert pending == [(1, 4, 2), (3, 12, 9)]


@pytest.mark.parametrize("hot_rows", [10**9, 300])
def test_pairs_match_loop_on_table(spark, sf001, hot_rows):
    df = spark.read.parquet(os.path.join(sf001, "keyed_values.parquet"))
    by_key = {}
    for r in df.collect():
        if r["key"] is not None and r["value"] is not None:
            by_key.setdefault(r["key"], []).append((r["seq"], r["value"]))
    want = sorted(
        (k, i, avg) for k, vals in by_key.items() for i, avg in bf.pairwise_averages(vals)
    )
    got = sorted(
        (r["key"], r["window_index"], r["average"])
        for r in pairs.pairwise_average_job(df, hot_rows=hot_rows).collect()
    )
    assert got == want


def test_sum_beyond_a_long_is_exact(spark):
    big = 2**63 - 1
    df = spark.createDataFrame(
        [(1, 5, big), (2, 5, big - 1), (3, 6, -big), (4, 6, -big - 1)], "seq bigint, key bigint, value bigint"
    )
    got = sorted(tuple(r) for r in pairs.pairwise_average_job(df).collect())
    assert got == [(5, 0, big - 1), (6, 0, -big)]


def test_averages_round_to_zero_and_do_not_overflow():
    ends = [-(2**63), -(2**63) + 1, -3, -2, -1, 0, 1, 2, 3, 2**63 - 2, 2**63 - 1]
    pairs = [(a, b) for a in ends for b in ends]
    found = truncated_averages(*np.array(pairs, np.int64).T)
    assert found.tolist() == [abs(a + b) // 2 * (1 if a + b >= 0 else -1) for a, b in pairs]
