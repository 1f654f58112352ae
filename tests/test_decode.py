"""Decoding of framed Avro messages, checked message by message against a plain decoder."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from rillet.plans import decode
from tests import bruteforce as bf


def _tables(spark, folder):
    messages = spark.read.parquet(os.path.join(folder, "player_messages.parquet"))
    schemas = spark.read.parquet(os.path.join(folder, "avro_schemas.parquet"))
    return messages, schemas


@pytest.fixture(scope="module")
def expected(spark, sf001):
    messages, schemas = _tables(spark, sf001)
    registry = bf.parse_schemas(schemas.collect())
    rows = messages.where(F.col("topic") == decode.PLAYER_TOPIC).select(
        "partition", "offset", "value"
    ).collect()
    return {(r["partition"], r["offset"]): bf.classify(r["value"], registry) for r in rows}


def test_every_message_gets_the_plain_decoders_outcome(spark, sf001, expected):
    messages, schemas = _tables(spark, sf001)
    decoded = decode.decode_messages(messages, decode.schema_catalog(schemas))
    got = {
        (r["partition"], r["offset"]): (r["outcome"], r["reason"], r["schema_id"], r["event_time_ms"])
        for r in decoded.select("partition", "offset", "outcome", "reason", "schema_id", "event_time_ms").collect()
    }
    assert set(got) == set(expected)
    mismatches = []
    for k, (outcome, reason, sid, ms, _raw) in expected.items():
        g = got[k]
        want = (outcome, reason, sid, ms if reason in (None, "bad_player_id") else g[3])
        if g != want:
            mismatches.append((k, g, want))
    assert not mismatches[:5]


def test_events_and_rejects_partition_the_topic(spark, sf001, expected):
    messages, schemas = _tables(spark, sf001)
    events = decode.decode_player_events(messages, schemas)
    rejects = decode.decode_rejects(messages, schemas)
    n_events = events.count()
    n_rejects = rejects.count()
    outcomes = Counter(v[0] for v in expected.values())
    assert n_events == sum(outcomes[t] for t in decode.EVENT_TYPES)
    assert n_rejects == sum(outcomes[r] for r in decode.REJECT_REASONS)
    assert rejects.where(F.col("reason").isNull()).count() == 0
    assert events.where(F.col("player_id").isNull()).count() == 0


def test_schema_catalog(spark, sf001):
    _, schemas = _tables(spark, sf001)
    rows = {r["schema_id"]: r for r in decode.schema_catalog(schemas).collect()}
    assert rows[1]["record_name"] == "PlayerRegistered" and rows[1]["namespace"] is None
    assert rows[5]["record_name"] == "PlayerOnline" and rows[5]["namespace"] == "game.events.v2"
    assert rows[5]["field_names"] == ["playerId", "region", "eventTime"]
    assert rows[5]["event_type"] == "ONLINE" and rows[5]["has_event_time"]
    assert rows[7]["has_event_time"] is False and rows[7]["event_type"] is None
    assert all(r["player_id_nullable"] for r in rows.values())


def test_golden_frame_bytes(spark):
    """Frames of one schema: a valid id, a null id, short groups, a bad id, bad frames."""
    import json

    schema = {
        "type": "record",
        "name": "PlayerRegistered",
        "fields": [
            {"name": "eventTime", "type": "long"},
            {"name": "playerId", "type": ["null", "string"]},
        ],
    }
    schemas = spark.createDataFrame(
        [(1, "PlayerRegistered", 1, json.dumps(schema))],
        "schema_id int, subject string, version int, schema_json string",
    )
    body_time = bytes.fromhex("d0df8fa59863")  # zig-zag of 1704067201000 ms

    def frame(pid):
        if pid is None:
            return bytes([0, 0, 0, 0, 1]) + body_time + b"\x00"
        raw = pid.encode()
        return bytes([0, 0, 0, 0, 1]) + body_time + b"\x02" + bytes([len(raw) * 2]) + raw

    # Made-up player ids and deliberately broken frames, built for this test.
    values = [
        frame("00000000-0000-0000-0000-000000000001"),
        frame(None),
        frame("1-1-1-1-1"),
        frame("nope"),
        bytes([1, 0, 0, 0, 1]) + body_time + b"\x00",
        bytes([0, 0, 0, 0, 99]) + body_time + b"\x00",
        frame("00000000-0000-0000-0000-000000000001")[:-3],
        None,
        b"\x00\x00",
    ]
    messages = spark.createDataFrame(
        [(None, v, decode.PLAYER_TOPIC, 0, i, None, 0) for i, v in enumerate(values)],
        "key binary, value binary, topic string, partition int, offset bigint, "
        "timestamp timestamp, timestampType int",
    )
    got = {
        r["offset"]: (r["outcome"], r["player_id"], r["event_time_ms"])
        for r in decode.decode_messages(messages, decode.schema_catalog(schemas)).collect()
    }
    assert got[0] == ("REGISTERED", "00000000-0000-0000-0000-000000000001", 1704067201000)
    assert got[1][0] == "null_player_id"
    assert got[2][:2] == ("REGISTERED", "00000001-0001-0001-0001-000000000001")
    assert got[3][0] == "bad_player_id"
    assert got[4][0] == "bad_frame"
    assert got[5][0] == "unknown_schema"
    assert got[6][0] == "bad_body"
    assert got[7][0] == "null_value"
    assert got[8][0] == "bad_frame"


def test_summary_and_normalization_match_plain_decoder(spark, sf001, expected):
    messages, schemas = _tables(spark, sf001)
    want = Counter((v[2], v[0]) for v in expected.values())
    got = {(r["schema_id"], r["outcome"]): r["n"] for r in decode.decode_summary(messages, schemas).collect()}
    assert got == dict(want)
    raw = Counter(
        v[4] for v in expected.values() if v[1] in (None, "bad_player_id") and v[4] is not None
    )
    rows = {r["raw_id"]: r for r in decode.player_id_normalization(messages, schemas).collect()}
    assert {k: r["n_messages"] for k, r in rows.items()} == dict(raw)
    for k, r in rows.items():
        assert r["player_id"] == bf.normalize_id(k)
        assert r["valid"] == (bf.normalize_id(k) is not None)


def test_starting_offsets_option(spark, sf001):
    import json

    from rillet.sources.kafka import starting_offsets_json

    offsets = spark.read.parquet(os.path.join(sf001, "consumer_offsets.parquet"))
    for group in ("engagement-rate-job", "offline-count-job", "unknown-group"):
        committed = offsets.where((F.col("group_id") == group) & (F.col("topic") == "game.server.events.v1"))
        want = {str(p): -2 for p in range(12)}
        want |= {str(r["partition"]): r["next_offset"] for r in committed.collect()}
        assert json.loads(starting_offsets_json(offsets, 12, group)) == {"game.server.events.v1": want}


def test_extreme_event_times_do_not_fail(spark):
    import json

    schema = {
        "type": "record",
        "name": "PlayerOnline",
        "fields": [{"name": "eventTime", "type": "long"}, {"name": "playerId", "type": ["null", "string"]}],
    }
    schemas = spark.createDataFrame(
        [(2, "PlayerOnline", 1, json.dumps(schema))],
        "schema_id int, subject string, version int, schema_json string",
    )
    # A made-up player id; event times at the ends of the long range.
    values = [bf.frame(2, v, "1-2-3-4-5") for v in (-(2**63), 2**63 - 1, 0)]
    messages = spark.createDataFrame(
        [(None, v, decode.PLAYER_TOPIC, 0, i, None, 0) for i, v in enumerate(values)],
        "key binary, value binary, topic string, partition int, offset bigint, "
        "timestamp timestamp, timestampType int",
    )
    got = {r["offset"]: r["outcome"] for r in decode.decode_messages(messages, decode.schema_catalog(schemas)).collect()}
    assert got == {0: "missing_event_time", 1: "missing_event_time", 2: "ONLINE"}


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_events_only_decoding_gives_the_same_events(spark, data_root, folder_name):
    folder = os.path.join(data_root, folder_name)
    messages, schemas = _tables(spark, folder)
    catalog = decode.schema_catalog(schemas)
    full = decode.events_of(decode.decode_messages(messages, catalog))
    fast = decode.events_of(decode.decode_messages(messages, catalog, events_only=True))
    cols = list(decode.EVENT_COLUMNS)
    assert Counter(map(tuple, full.select(*cols).collect())) == Counter(map(tuple, fast.select(*cols).collect()))
