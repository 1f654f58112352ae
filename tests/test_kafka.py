"""Consumer-group helpers on small made-up topics."""

from __future__ import annotations

import datetime as dt

from rillet.sources.kafka import MESSAGE_SCHEMA, committed_offset_start, consumer_lag

TOPIC = "game.server.events.v1"
BASE = dt.datetime(2026, 2, 2)
OFFSETS = "group_id string, topic string, partition int, next_offset bigint, committed_at timestamp"


def _records(spark):
    rows = [(None, b"x", TOPIC, p, o, BASE, 0) for p in (0, 1) for o in range(0, 10, 2)]
    rows.append((None, b"x", "game.server.events.v0", 0, 100, BASE, 1))
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)


def test_start_and_lag_with_commits_inside_and_past_the_end(spark):
    commits = spark.createDataFrame(
        [("g", TOPIC, 0, 5, BASE), ("g", TOPIC, 1, 50, BASE), ("other", TOPIC, 0, 0, BASE)], OFFSETS
    )
    selected = sorted((r["partition"], r["offset"]) for r in committed_offset_start(_records(spark), commits, "g").collect())
    assert selected == [(0, 6), (0, 8)]
    fresh = sorted((r["partition"], r["offset"]) for r in committed_offset_start(_records(spark), commits, "none").collect())
    assert len(fresh) == 10
    lag = {(r["group_id"], r["partition"]): (r["end_offset"], r["lag"]) for r in consumer_lag(_records(spark), commits).collect()}
    assert lag == {("g", 0): (9, 4), ("g", 1): (9, 0), ("other", 0): (9, 9)}
