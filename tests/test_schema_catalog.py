"""Registry parsing rules and decoding of schemas with other field kinds."""

from __future__ import annotations

import json

from rillet.plans import decode
from tests import bruteforce as bf

SCHEMA_COLUMNS = "schema_id int, subject string, version int, schema_json string"


def _registry(spark, schemas):
    return spark.createDataFrame(
        [(sid, s.get("name"), 1, json.dumps(s)) for sid, s in schemas.items()], SCHEMA_COLUMNS
    )


def test_catalog_rules(spark):
    schemas = {
        1: {"type": "record", "name": "a.b.PlayerOffline", "namespace": "x",
            "fields": [{"name": "eventTime", "type": ["null", "long"]}, {"name": "playerId", "type": "string"}]},
        2: {"type": "record", "name": "PlayerJoined", "namespace": "",
            "fields": [{"name": "eventTime", "type": "int"}]},
        3: {"type": "record", "name": "PlayerOnline", "namespace": "n.s",
            "fields": [{"name": "eventTime", "type": {"type": "long", "logicalType": "timestamp-micros"}},
                       {"name": "playerId", "type": ["string", "null"]}]},
    }
    rows = {r["schema_id"]: r for r in decode.schema_catalog(_registry(spark, schemas)).collect()}
    assert (rows[1]["record_name"], rows[1]["namespace"], rows[1]["event_type"]) == ("PlayerOffline", "a.b", "OFFLINE")
    assert rows[1]["has_event_time"] and not rows[1]["player_id_nullable"]
    assert (rows[2]["namespace"], rows[2]["event_type"], rows[2]["has_event_time"]) == (None, None, False)
    assert rows[3]["namespace"] == "n.s" and rows[3]["has_event_time"] and rows[3]["player_id_nullable"]
    assert rows[3]["field_names"] == ["eventTime", "playerId"]


def test_other_field_kinds_are_walked(spark):
    schema = {
        "type": "record",
        "name": "PlayerOnline",
        "fields": [
            {"name": "flag", "type": "boolean"},
            {"name": "score", "type": "double"},
            {"name": "level", "type": {"type": "enum", "name": "L", "symbols": ["A", "B", "C"]}},
            {"name": "tag", "type": {"type": "fixed", "name": "T", "size": 3}},
            {"name": "blob", "type": "bytes"},
            {"name": "eventTime", "type": "long"},
            {"name": "playerId", "type": ["null", "string"]},
        ],
    }
    # Made-up player id for the test.
    pid = b"00000000-0000-0000-0000-00000000000a"
    body = b"\x01" + bytes(8) + bf.avro_long(2) + b"xyz" + bf.avro_long(2) + b"\x00\x01"
    body += bf.avro_long(1704067200000) + bf.avro_long(1) + bf.avro_long(len(pid)) + pid
    good = bytes([0, 0, 0, 0, 9]) + body
    values = [good, good[:-1], good[:20]]
    messages = spark.createDataFrame(
        [(None, v, decode.PLAYER_TOPIC, 0, i, None, 0) for i, v in enumerate(values)],
        "key binary, value binary, topic string, partition int, offset bigint, "
        "timestamp timestamp, timestampType int",
    )
    catalog = decode.schema_catalog(_registry(spark, {9: schema}))
    got = {r["offset"]: (r["outcome"], r["event_time_ms"]) for r in decode.decode_messages(messages, catalog).collect()}
    assert got[0] == ("ONLINE", 1704067200000)
    assert got[1][0] == "bad_body" and got[2][0] == "bad_body"
