"""Written outputs read back equal to the jobs' rows; micro-batch writes are idempotent."""

from __future__ import annotations

import glob
import os
from collections import Counter

import pytest
from pyspark.errors import PySparkException
from py4j.protocol import Py4JJavaError

from rillet import jobs, runs
from rillet.sinks.text import read_batches, read_hourly_text, write_batch, write_batch_hourly_text


def test_engagement_outputs_round_trip(spark, sf001, scratch):
    out, lines, quarantine = (os.path.join(scratch, d) for d in ("out", "lines", "q"))
    runs.run_engagement(spark, sf001, out, lines, quarantine)
    want = jobs.engagement_rate_job(spark, sf001)
    cols = want.columns
    assert Counter(map(tuple, spark.read.parquet(out).select(*cols).collect())) == Counter(
        map(tuple, want.collect())
    )
    text = spark.read.text(lines)
    assert "hour" in text.columns
    assert Counter(r["value"] for r in text.collect()) == Counter(r["line"] for r in want.collect())
    rejects = spark.read.parquet(quarantine)
    assert rejects.count() == jobs.decode_rejects(spark, sf001).count()
    assert {"key", "value", "reason"} <= set(rejects.columns)


def test_single_text_output_replaces_previous(spark, sf001, scratch):
    path = os.path.join(scratch, "words")
    runs.run_windowed_word_count(spark, sf001, path)
    runs.run_windowed_word_count(spark, sf001, path)
    files = [f for f in os.listdir(path) if f.startswith("part-")]
    assert len(files) == 1
    back = spark.read.option("lineSep", "\n").text(path)
    assert back.count() == jobs.windowed_word_count_job(spark, sf001).count()


def test_batch_write_is_idempotent(spark, scratch):
    path = os.path.join(scratch, "t")
    df = spark.range(5).toDF("x")
    for batch_id in (0, 1, 1):
        write_batch(df, path, batch_id)
    assert read_batches(spark, path).count() == 10


def test_strict_decode_fails_on_rejects(spark, sf001, scratch):
    with pytest.raises((PySparkException, Py4JJavaError)):
        runs.run_decode(spark, sf001, os.path.join(scratch, "e"), os.path.join(scratch, "q"), strict=True)


def test_events_table_is_partitioned_by_day(spark, sf001, scratch):
    events_path, q = os.path.join(scratch, "events"), os.path.join(scratch, "q")
    runs.run_decode(spark, sf001, events_path, q)
    days = [d for d in os.listdir(events_path) if d.startswith("day=")]
    assert len(days) >= 7
    back = spark.read.parquet(events_path)
    assert back.count() == jobs.decode_player_events(spark, sf001).count()


def test_hour_folders_are_utc_whatever_the_session_zone(spark):
    import datetime as dt

    from rillet.sinks.text import hour_folder

    df = spark.createDataFrame(
        [(dt.datetime(2026, 2, 2, 13, 30, tzinfo=dt.timezone.utc),)], "ts timestamp"
    )
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        for tz in ("UTC", "Asia/Kolkata", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", tz)
            assert df.select(hour_folder(df["ts"]).alias("h")).first()["h"] == "2026-02-02--13"
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_an_hour_of_a_batch_has_few_files(spark, scratch):
    rows = spark.range(2000).selectExpr("id", "timestamp_seconds(id * 36) AS at", "CAST(id AS string) AS line").repartition(8).cache()
    write_batch_hourly_text(rows, scratch, "at", 0)
    files = glob.glob(f"{scratch}/hour=*/*/*/*.txt")
    # Twenty hours; before, each of the eight tasks wrote to each of them.
    assert 20 <= len(files) <= 28
    assert sorted(r["line"] for r in read_hourly_text(spark, scratch).collect()) == sorted(map(str, range(2000)))
