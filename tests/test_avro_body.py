"""The vectorised body walker against the row-at-a-time decoder, on generated records."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from rillet.functions.avro_body import cut_texts, decode_bodies
from tests import bruteforce as bf


def _long(v: int) -> bytes:
    z = ((v << 1) ^ (v >> 63)) & ((1 << 64) - 1)
    out = bytearray()
    while True:
        b = z & 0x7F
        z >>= 7
        out.append(b | (0x80 if z else 0))
        if not z:
            return bytes(out)


FIELD_TYPES = {
    "long": "long",
    "string": "string",
    "opt_string": ["null", "string"],
    "opt_long": ["null", "long"],
    "double": "double",
    "boolean": "boolean",
}


@st.composite
def records(draw):
    names = draw(st.lists(st.sampled_from(sorted(FIELD_TYPES)), min_size=1, max_size=4))
    fields = []
    body = bytearray()
    for i, kind in enumerate(names):
        name = ["eventTime", "playerId", "f2", "f3"][i]
        t = FIELD_TYPES[kind]
        fields.append({"name": name, "type": t})
        if kind in ("long", "opt_long"):
            if kind == "opt_long":
                if draw(st.booleans()):
                    body += _long(0)
                    continue
                body += _long(1)
            body += _long(draw(st.integers(-(2**63), 2**63 - 1)))
        elif kind in ("string", "opt_string"):
            if kind == "opt_string":
                if draw(st.booleans()):
                    body += _long(0)
                    continue
                body += _long(1)
            text = draw(st.text(max_size=12)).encode()
            body += _long(len(text)) + text
        elif kind == "double":
            body += bytes(8)
        else:
            body += bytes([1])
    cut = draw(st.integers(0, len(body) + 2))
    tail = draw(st.binary(max_size=3))
    frame = bytes([0, 0, 0, 0, 1]) + bytes(body[:cut]) + (tail if cut >= len(body) else b"")
    return {"type": "record", "name": "R", "fields": fields}, frame


def _program(schema):
    prog = []
    for f in schema["fields"]:
        t = f["type"]
        prog.append((True, tuple(t)) if isinstance(t, list) else (False, (t,)))
    names = [f["name"] for f in schema["fields"]]
    et = next(
        (i for i, f in enumerate(schema["fields"]) if f["name"] == "eventTime" and "long" in
         (f["type"] if isinstance(f["type"], list) else [f["type"]])),
        None,
    )
    pid = names.index("playerId") if "playerId" in names else None
    return prog, et, pid


@settings(max_examples=300, deadline=None)
@given(st.lists(records(), min_size=1, max_size=5))
def test_walker_matches_row_decoder(cases):
    for schema, frame in cases:
        prog, et, pid = _program(schema)
        out = decode_bodies(
            pa.array([frame], pa.binary()), pa.array([1], pa.int32()), {1: prog}, {1: et}, {1: pid}
        ).to_pylist()[0]
        try:
            rec = bf.decode_record(frame, schema)
        except bf.BadBody:
            assert out["body_ok"] is False
            continue
        assert out["body_ok"] is True
        if et is not None:
            kind, value = rec["eventTime"]
            assert out["event_ms"] == (value if kind == "long" else None)
        if pid is not None:
            kind, value = rec["playerId"]
            assert out["pid_present"] == (kind != "null")
            assert out["raw_pid"] == (value if kind == "string" else None)


def test_texts_are_cut_out_and_bad_bytes_replaced():
    data = np.frombuffer("xaébc".encode() + b"\xff!", np.uint8)
    assert cut_texts(data, np.array([1, 0, 4, 0]), np.array([3, -1, 2, 0])).to_pylist() == ["aé", None, "bc", ""]
    assert cut_texts(data, np.array([5, 0]), np.array([3, -1])).to_pylist() == ["c\ufffd!", None]
    assert cut_texts(data[:0], np.zeros(0, int), np.zeros(0, int)).to_pylist() == []
