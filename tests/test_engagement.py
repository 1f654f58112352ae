"""Running engagement counts, checked against a plain loop over the events in arrival order."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from rillet.operators.running import GROUP_COLUMNS, running_sums, with_steps
from rillet.plans import decode, engagement
from tests import bruteforce as bf


def _tables(spark, folder):
    def read(name):
        return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))

    return read("player_messages"), read("avro_schemas")


@pytest.fixture(scope="module")
def events_sorted(spark, sf001):
    messages, schemas = _tables(spark, sf001)
    events = decode.decode_player_events(messages, schemas).collect()
    return sorted(events, key=lambda r: (r["timestamp"], r["partition"], r["offset"]))


@pytest.mark.parametrize("hot_rows", [10**9, 997])
def test_engagement_report_matches_a_loop(spark, sf001, events_sorted, hot_rows):
    messages, schemas = _tables(spark, sf001)
    got = {
        (r["partition"], r["offset"]): (r["registrations"], r["online"], r["rate_pct"], r["line"])
        for r in engagement.engagement_rate_job(messages, schemas, hot_rows=hot_rows).collect()
    }
    expected = bf.running_totals(
        [((r["partition"], r["offset"]), r["event_type"]) for r in events_sorted]
    )
    assert len(got) == len(expected)
    for key, regs, online in expected:
        g = got[key]
        assert (g[0], g[1]) == (regs, online), key
        if regs == 0:
            assert g[2] is None
        else:
            assert g[2] == online / regs * 100.0


def test_counters_equal_last_row(spark, sf001, events_sorted):
    messages, schemas = _tables(spark, sf001)
    events = decode.decode_player_events(messages, schemas)
    row = engagement.observed_counters(events).first()
    _, regs, online = bf.running_totals([(None, r["event_type"]) for r in events_sorted])[-1]
    assert (row["registrations_total"], row["online_total"]) == (regs, online)


def test_golden_sequence(spark):
    """Nine events with early offline events, so the rate is undefined, negative, then above 100."""
    base = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    seq = ["ONLINE", "OFFLINE", "OFFLINE", "REGISTERED", "ONLINE", "ONLINE", "ONLINE", "REGISTERED", "REGISTERED"]
    rows = [(0, i + 1, base + dt.timedelta(seconds=i + 1), t, "p") for i, t in enumerate(seq)]
    events = spark.createDataFrame(
        rows, "partition int, offset bigint, timestamp timestamp, event_type string, player_id string"
    )
    got = [
        (r["registrations"], r["online"], r["line"].split(": ")[-1])
        for r in engagement.engagement_report(events).orderBy("offset").collect()
    ]
    assert got == [
        (0, 1, "Infinity"),
        (0, 0, "NaN"),
        (0, -1, "-Infinity"),
        (1, -1, "-100.00"),
        (1, 0, "0.00"),
        (1, 1, "100.00"),
        (1, 2, "200.00"),
        (2, 2, "100.00"),
        (3, 2, "66.67"),
    ]


def test_rate_rounds_half_away_from_zero(spark):
    df = spark.createDataFrame([(8, 1), (8, -1), (3, 2)], "registrations bigint, online bigint")
    lines = [r["line"].split(": ")[-1] for r in engagement.with_rate(df).collect()]
    assert lines == ["12.50", "-12.50", "66.67"]


def test_hot_timestamp_is_split_and_order_kept(spark):
    """A third of the rows share one timestamp; it is split and the sums stay exact."""
    base = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    rows = []
    for i in range(600):
        ts = base + dt.timedelta(seconds=100) if i % 3 == 0 else base + dt.timedelta(seconds=i)
        rows.append((i % 4, i, ts, (i * 7) % 5 - 2))
    df = spark.createDataFrame(rows, "partition int, offset bigint, timestamp timestamp, v int")
    groups = with_steps(df, ("timestamp", "partition", "offset"), hot_rows=60).groupBy(*GROUP_COLUMNS).count()
    assert groups.agg(F.max("count")).first()[0] <= 60
    got = {
        r["offset"]: r["total"]
        for r in running_sums(
            df, ("timestamp", "partition", "offset"), {"total": F.col("v")}, hot_rows=60
        ).collect()
    }
    total = 0
    for p, o, ts, v in sorted(rows, key=lambda r: (r[2], r[0], r[1])):
        total += v
        assert got[o] == total


@pytest.mark.parametrize("hot_rows", [10**9, 300])
def test_player_running_online_per_player(spark, sf001, events_sorted, hot_rows):
    """Players with more rows than allowed are split over steps; counts stay exact."""
    messages, schemas = _tables(spark, sf001)
    events = decode.decode_player_events(messages, schemas)
    per_player = engagement.player_running_online(events, hot_rows=hot_rows)
    got = {(r["partition"], r["offset"]): (r["registrations"], r["online"]) for r in per_player.collect()}
    state = {}
    for r in events_sorted:
        regs, online = state.get(r["player_id"], (0, 0))
        regs += r["event_type"] == "REGISTERED"
        online += {"ONLINE": 1, "OFFLINE": -1}.get(r["event_type"], 0)
        state[r["player_id"]] = (regs, online)
        assert got[(r["partition"], r["offset"])] == (regs, online)


def test_hourly_snapshot_is_the_last_report_row_of_each_hour(spark, sf001):
    messages, schemas = _tables(spark, sf001)
    events = decode.decode_player_events(messages, schemas)
    rows = engagement.engagement_report(events).collect()
    last = {}
    count = {}
    for r in sorted(rows, key=lambda r: (r["timestamp"], r["partition"], r["offset"])):
        h = r["timestamp"].replace(minute=0, second=0, microsecond=0)
        last[h] = (r["registrations"], r["online"], r["rate_pct"])
        count[h] = count.get(h, 0) + 1
    got = {
        r["hour_start"]: (r["events"], r["registrations"], r["online"], r["rate_pct"])
        for r in engagement.hourly_engagement_snapshot(events).collect()
    }
    assert got == {h: (count[h], *last[h]) for h in last}


def test_fresh_start_at_committed_offsets_counts_from_zero(spark, sf001):
    messages, schemas = _tables(spark, sf001)
    offsets = spark.read.parquet(os.path.join(sf001, "consumer_offsets.parquet"))
    commits = {
        r["partition"]: r["next_offset"]
        for r in offsets.where("group_id = 'engagement-rate-job' AND topic = 'game.server.events.v1'").collect()
    }
    events = [
        r
        for r in decode.decode_player_events(messages, schemas).collect()
        if r["offset"] >= commits.get(r["partition"], 0)
    ]
    events.sort(key=lambda r: (r["timestamp"], r["partition"], r["offset"]))
    want = bf.running_totals([((r["partition"], r["offset"]), r["event_type"]) for r in events])
    got = {
        (r["partition"], r["offset"]): (r["registrations"], r["online"])
        for r in engagement.engagement_from_committed_offsets(messages, schemas, offsets).collect()
    }
    assert got == {k: (a, b) for k, a, b in want}
