"""The jobs on the small tables with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from rillet import jobs
from rillet.plans import decode
from tests import bruteforce as bf


@pytest.fixture(scope="module")
def odd(data_root):
    folder = os.path.join(data_root, "odd")
    if not os.path.isdir(folder):
        pytest.skip("no odd tables")
    return folder


def test_decode_outcomes(spark, odd):
    messages = spark.read.parquet(os.path.join(odd, "player_messages.parquet"))
    schemas = spark.read.parquet(os.path.join(odd, "avro_schemas.parquet"))
    registry = bf.parse_schemas(schemas.collect())
    rows = messages.where(F.col("topic") == decode.PLAYER_TOPIC).collect()
    want = Counter((r["partition"], r["offset"], bf.classify(r["value"], registry)[0]) for r in rows)
    got = Counter(
        (r["partition"], r["offset"], r["outcome"])
        for r in decode.decode_messages(messages, decode.schema_catalog(schemas)).collect()
    )
    assert got == want


def test_repeated_lines_count_again(spark, odd):
    lines = spark.read.parquet(os.path.join(odd, "arrived_lines.parquet")).collect()
    want = Counter()
    for r in lines:
        line = r["line"][:-1] if r["line"].endswith("\r") else r["line"]
        ms = int(r["arrival_time"].timestamp() * 1_000_000) // 1000
        for t in bf.split_tokens(line):
            want[(t, ms // 20000 * 20000)] += 1
    got = {
        (r["word"], r["window_start_ms"]): r["n"]
        for r in jobs.windowed_word_count_job(spark, odd).collect()
    }
    assert got == dict(want)


def test_pairs_skip_null_keys_and_values(spark, odd):
    values = spark.read.parquet(os.path.join(odd, "keyed_values.parquet")).collect()
    by_key = {}
    for r in values:
        if r["key"] is not None and r["value"] is not None:
            by_key.setdefault(r["key"], []).append((r["seq"], r["value"]))
    want = sorted((k, i, a) for k, v in by_key.items() for i, a in bf.pairwise_averages(v))
    got = sorted(tuple(r) for r in jobs.pairwise_average_job(spark, odd).collect())
    assert got == want
    pending = {r["key"]: (r["pending_seq"], r["pending_value"]) for r in jobs.count_window_pending(spark, odd).collect()}
    assert pending == {k: max(v) for k, v in by_key.items() if len(v) % 2}
