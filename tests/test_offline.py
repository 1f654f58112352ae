"""Sliding-window offline counts and late events, against plain loops."""

from __future__ import annotations

import datetime as dt
import os
from collections import defaultdict

import pytest

from rillet.plans import decode, offline

BASE = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
MS0 = 1704067200000


def _events(spark, rows):
    data = [
        (0, i, BASE + dt.timedelta(seconds=t), BASE + dt.timedelta(seconds=t), et, p)
        for i, (t, et, p) in enumerate(rows)
    ]
    return spark.createDataFrame(
        data,
        "partition int, offset bigint, timestamp timestamp, event_time timestamp, "
        "event_type string, player_id string",
    )


def test_one_offline_event_gives_seven_windows(spark):
    got = {
        (r["window_start_ms"] - MS0) // 1000: r["n"]
        for r in offline.offline_count_job(_events(spark, [(1, "OFFLINE", "a")])).collect()
    }
    assert got == {-15: 1, -10: 2, -5: 3, 0: 4, 5: 3, 10: 2, 15: 1}


def test_with_and_without(spark):
    events = _events(
        spark, [(1, "OFFLINE", "a"), (2, "OFFLINE", "a"), (1, "ONLINE", "b"), (5, "ONLINE", "c")]
    )
    got = {
        (r["window_start_ms"] - MS0) // 1000: (r["players_with_offline"], r["players_without_offline"])
        for r in offline.players_with_and_without_offline(events).collect()
    }
    assert got == {-15: (1, 1), -10: (1, 2), -5: (1, 2), 0: (1, 2), 5: (0, 1)}
    line = offline.offline_count_job(events).where("n = 4").first()["line"]
    assert line.startswith("Window: [TimeWindow{start=") and line.endswith("without offline event: 4")


def _brute_windows(events, length, slide):
    per = defaultdict(lambda: defaultdict(bool))
    for ms, et, p in events:
        s = (ms // slide) * slide
        for j in range(length // slide):
            per[s - j * slide][p] |= et == "OFFLINE"
    return {
        s: (sum(v for v in ps.values()), sum(not v for v in ps.values())) for s, ps in per.items()
    }


@pytest.mark.parametrize("length, slide", [("20 seconds", "5 seconds"), ("4 hours", "1 hour")])
def test_with_and_without_on_table(spark, sf001, length, slide):
    m = spark.read.parquet(os.path.join(sf001, "player_messages.parquet"))
    s = spark.read.parquet(os.path.join(sf001, "avro_schemas.parquet"))
    events = decode.decode_player_events(m, s)
    rows = [
        (int(r["event_time"].timestamp() * 1000), r["event_type"], r["player_id"])
        for r in events.collect()
    ]
    units = {"20 seconds": 20000, "5 seconds": 5000, "4 hours": 4 * 3600000, "1 hour": 3600000}
    want = _brute_windows(rows, units[length], units[slide])
    got = {
        r["window_start_ms"]: (r["players_with_offline"], r["players_without_offline"])
        for r in offline.players_with_and_without_offline(events, length, slide).collect()
    }
    assert got == want


def test_late_events_match_loop(spark, sf001):
    m = spark.read.parquet(os.path.join(sf001, "player_messages.parquet"))
    s = spark.read.parquet(os.path.join(sf001, "avro_schemas.parquet"))
    events = decode.decode_player_events(m, s)
    ordered = sorted(events.collect(), key=lambda r: (r["timestamp"], r["partition"], r["offset"]))
    want = {}
    top = None
    for r in ordered:
        ms = int(r["event_time"].timestamp() * 1000)
        if top is not None:
            wm = top - 2000
            first = (ms // 5000) * 5000
            closed = sum(first - j * 5000 + 20000 <= wm for j in range(4))
            if closed:
                want[(r["partition"], r["offset"])] = closed
        top = ms if top is None else max(top, ms)
    for hot_rows in (10**9, 1000):
        got = {
            (r["partition"], r["offset"]): r["closed_windows"]
            for r in offline.late_events(events, hot_rows=hot_rows).collect()
        }
        assert got == want


def test_event_time_skew_matches_loop(spark, sf001):
    m = spark.read.parquet(os.path.join(sf001, "player_messages.parquet"))
    s = spark.read.parquet(os.path.join(sf001, "avro_schemas.parquet"))
    events = decode.decode_player_events(m, s)
    want = {}
    for r in events.collect():
        gap = int(r["timestamp"].timestamp() * 1000) - int(r["event_time"].timestamp() * 1000)
        e, a, b, ma, mb = want.get(r["partition"], (0, 0, 0, 0, 0))
        want[r["partition"]] = (
            e + 1, a + (gap < 0), b + (gap > 2000), max(ma, -gap if gap < 0 else 0), max(mb, gap if gap > 0 else 0)
        )
    got = {
        r["partition"]: (r["events"], r["ahead"], r["behind_over_delay"], r["max_ahead_ms"], r["max_behind_ms"])
        for r in offline.event_time_skew(events).collect()
    }
    assert got == want


def test_offline_count_job_matches_loop(spark, sf001):
    m = spark.read.parquet(os.path.join(sf001, "player_messages.parquet"))
    s = spark.read.parquet(os.path.join(sf001, "avro_schemas.parquet"))
    events = decode.decode_player_events(m, s)
    markers = set()
    for r in events.collect():
        ms = int(r["event_time"].timestamp() * 1000)
        first = (ms // 5000) * 5000
        for j in range(4):
            if r["event_type"] == "OFFLINE":
                markers.add((r["player_id"], first - j * 5000))
    counts = defaultdict(int)
    for _, start in markers:
        t = start + 20000 - 1
        first = (t // 5000) * 5000
        for j in range(4):
            counts[first - j * 5000] += 1
    got = {r["window_start_ms"]: (r["window_end_ms"], r["n"]) for r in offline.offline_count_job(events).collect()}
    assert got == {s0: (s0 + 20000, n) for s0, n in counts.items()}


def test_length_that_is_no_multiple_of_the_slide(spark, sf0001):
    """Spark's own windows, which copy each event, give the same counts."""
    from rillet import jobs
    from rillet.streaming.offline import players_with_and_without_offline_stream

    events = jobs.player_events(spark, sf0001)
    for length, slide in (("7 minutes", "3 minutes"), ("1 hour", "1 hour")):
        found, copied = (f(events, length, slide) for f in (offline.players_with_and_without_offline, players_with_and_without_offline_stream))
        assert sorted(found.collect()) == sorted(copied.collect())
