"""Nested Avro values are stepped over whole, and not at all if a byte is missing."""

from __future__ import annotations

import json

import pyarrow as pa

from rillet.functions.avro_body import decode_bodies
from rillet.functions.avro_nested import parse_record, skip

# A made-up record that has every kind of nesting; `next` makes it recursive.
SCHEMA = {
    "type": "record", "name": "Move", "namespace": "made.up",
    "fields": [
        {"name": "path", "type": {"type": "array", "items": {
            "type": "record", "name": "Point", "fields": [{"name": "x", "type": "long"}, {"name": "y", "type": "double"}]}}},
        {"name": "tags", "type": {"type": "map", "values": ["null", "string"]}},
        {"name": "last", "type": ["null", "Point"]},
        {"name": "next", "type": ["null", "made.up.Move"]},
        {"name": "nothing", "type": {"type": "array", "items": "null"}},
        {"name": "eventTime", "type": "long"},
    ],
}


def number(n: int) -> bytes:
    bits, out = n << 1 ^ n >> 63, b""
    while bits > 127:
        out, bits = out + bytes([bits & 127 | 128]), bits >> 7
    return out + bytes([bits])


def move(then: bytes = number(0), time: int = 7) -> bytes:
    point = number(-300) + bytes(8)
    path = number(2) + point * 2 + number(-1) + number(len(point)) + point + number(0)
    tags = number(2) + number(1) + b"a" + number(0) + number(0) + number(1) + number(3) + b"xyz" + number(0)
    return path + tags + number(1) + point + then + number(1 << 40) + number(0) + number(time)


def test_every_value_is_walked_to_its_end():
    fields, names = parse_record(json.dumps(SCHEMA))
    data = move(number(1) + move(number(1) + move()))
    assert skip(("record", fields), names, memoryview(data), 0, len(data)) == len(data)
    for end in range(len(data)):
        assert skip(("record", fields), names, memoryview(data), 0, end) == -1


def test_fields_after_nested_ones_are_read():
    program = [(False, ["unsupported"])] * 2 + [(True, ["null", "unsupported"])] * 2 + [(False, ["unsupported"]), (False, ["long"])]
    messages = [bytes(5) + move(time=99), bytes(5) + move()[:-1], bytes(5) + move(number(5))]
    found = decode_bodies(
        pa.array(messages, pa.binary()), pa.array([0, 0, 0], pa.int32()), {0: program}, {0: 5}, {0: None}, {0: parse_record(json.dumps(SCHEMA))}
    ).to_pylist()
    assert [r["body_ok"] for r in found] == [True, False, False]
    assert found[0]["event_ms"] == 99
