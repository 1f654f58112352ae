"""Plain-Python versions of the jobs, row at a time, used as test oracles.

They favour obviousness over speed and run on small inputs that the tests build or collect.
"""

from __future__ import annotations

import json
import re

PRIMITIVES = {"null", "boolean", "int", "long", "float", "double", "bytes", "string"}
EVENT_TYPE_BY_RECORD = {
    "PlayerRegistered": "REGISTERED",
    "PlayerOnline": "ONLINE",
    "PlayerOffline": "OFFLINE",
}
VALID_ID = re.compile(
    r"[0-9a-fA-F]{1,8}-[0-9a-fA-F]{1,4}-[0-9a-fA-F]{1,4}-[0-9a-fA-F]{1,4}-[0-9a-fA-F]{1,12}"
)


def normalize_id(raw):
    if raw is None or not VALID_ID.fullmatch(raw):
        return None
    widths = (8, 4, 4, 4, 12)
    return "-".join(g.rjust(w, "0") for g, w in zip(raw.split("-"), widths)).lower()


class BadBody(Exception):
    pass


def _varint(buf, pos, max_bytes):
    raw = 0
    for i in range(max_bytes):
        if pos + i >= len(buf):
            raise BadBody("truncated varint")
        b = buf[pos + i]
        raw |= (b & 0x7F) << (7 * i)
        if b < 0x80:
            return raw, pos + i + 1
    raise BadBody("varint too long")


def _zigzag(raw, bits):
    raw &= (1 << bits) - 1
    v = (raw >> 1) ^ -(raw & 1)
    return v


def _kind(t):
    if isinstance(t, str):
        return t if t in PRIMITIVES else "unsupported"
    if isinstance(t, dict):
        inner = t.get("type")
        if inner in PRIMITIVES:
            return inner
        if inner == "enum":
            return "enum"
        if inner == "fixed":
            return ("fixed", int(t["size"]))
    return "unsupported"


def _read(buf, pos, kind):
    if kind == "null":
        return None, pos
    if kind == "boolean":
        if pos >= len(buf):
            raise BadBody("eof")
        return buf[pos] == 1, pos + 1
    if kind in ("float", "double"):
        width = 4 if kind == "float" else 8
        if pos + width > len(buf):
            raise BadBody("eof")
        return None, pos + width
    if kind == "long":
        raw, pos = _varint(buf, pos, 10)
        return _zigzag(raw, 64), pos
    if kind in ("int", "enum"):
        raw, pos = _varint(buf, pos, 5)
        return _zigzag(raw, 32), pos
    if kind in ("string", "bytes"):
        raw, pos = _varint(buf, pos, 5)
        n = _zigzag(raw, 32)
        if n < 0 or pos + n > len(buf):
            raise BadBody("bad length")
        data = bytes(buf[pos : pos + n])
        return (data.decode("utf-8", "replace") if kind == "string" else data), pos + n
    if isinstance(kind, tuple):
        if pos + kind[1] > len(buf):
            raise BadBody("eof")
        return None, pos + kind[1]
    raise BadBody("unsupported")


def decode_record(buf, schema):
    """Field values by name (None for a null branch), or BadBody."""
    pos = 5
    out = {}
    for field in schema["fields"]:
        t = field["type"]
        if isinstance(t, list):
            raw, pos = _varint(buf, pos, 5)
            idx = _zigzag(raw, 32)
            if idx < 0 or idx >= len(t):
                raise BadBody("bad union index")
            kind = _kind(t[idx])
        else:
            kind = _kind(t)
        value, pos = _read(buf, pos, kind)
        out[field["name"]] = (kind, value)
    return out


def classify(value, schemas):
    """(outcome, reason, schema_id, event_ms, raw_player_id) for one message value."""
    if value is None:
        return "null_value", "null_value", None, None, None
    buf = bytes(value)
    sid = int.from_bytes(buf[1:5], "big", signed=True) if len(buf) >= 5 else None
    if len(buf) < 5 or buf[0] != 0:
        return "bad_frame", "bad_frame", sid, None, None
    if sid not in schemas:
        return "unknown_schema", "unknown_schema", sid, None, None
    schema = schemas[sid]
    try:
        rec = decode_record(buf, schema)
    except BadBody:
        return "bad_body", "bad_body", sid, None, None
    et = rec.get("eventTime")
    if et is None or et[0] != "long" or et[1] is None:
        return "missing_event_time", "missing_event_time", sid, None, None
    pid = rec.get("playerId")
    raw = pid[1] if pid is not None and pid[0] == "string" else None
    present = pid is not None and pid[0] != "null"
    if present and normalize_id(raw) is None:
        return "bad_player_id", "bad_player_id", sid, et[1], raw
    if not present:
        return "null_player_id", None, sid, et[1], raw
    name = schema["name"].split(".")[-1]
    if name not in EVENT_TYPE_BY_RECORD:
        return "unmapped_name", None, sid, et[1], raw
    return EVENT_TYPE_BY_RECORD[name], None, sid, et[1], raw


def parse_schemas(rows):
    return {r["schema_id"]: json.loads(r["schema_json"]) for r in rows}


def running_totals(events):
    """events: list of (key, event_type) in arrival order -> list of (key, regs, online)."""
    regs = online = 0
    out = []
    for key, et in events:
        if et == "REGISTERED":
            regs += 1
        elif et == "ONLINE":
            online += 1
        elif et == "OFFLINE":
            online -= 1
        out.append((key, regs, online))
    return out


def split_tokens(line):
    """Tokens of a line: pieces between single spaces, trailing empty pieces dropped."""
    pieces = line.split(" ")
    while pieces and pieces[-1] == "":
        pieces.pop()
    if line == "":
        return [""]
    return pieces


def split_lines(content):
    """Lines of a file's content: split at LF, one trailing CR removed per line."""
    if content == "":
        return []
    pieces = content.split("\n")
    if pieces[-1] == "":
        pieces.pop()
    return [p[:-1] if p.endswith("\r") else p for p in pieces]


def pairwise_averages(values):
    """values: list of (seq, value) of one key -> list of (window_index, average), pending."""
    ordered = [v for _, v in sorted(values)]
    out = []
    for i in range(0, len(ordered) - 1, 2):
        total = ordered[i] + ordered[i + 1]
        avg = abs(total) // 2 * (1 if total >= 0 else -1)
        out.append((i // 2, avg))
    return out


def avro_long(v):
    """Zig-zag varint bytes of a long (test encoder)."""
    z = ((v << 1) ^ (v >> 63)) & ((1 << 64) - 1)
    out = bytearray()
    while True:
        b = z & 0x7F
        z >>= 7
        out.append(b | (0x80 if z else 0))
        if not z:
            return bytes(out)


def frame(schema_id, event_ms, player_id):
    """A framed record of the (eventTime long, playerId [null, string]) layout."""
    body = avro_long(event_ms)
    if player_id is None:
        body += avro_long(0)
    else:
        raw = player_id.encode()
        body += avro_long(1) + avro_long(len(raw)) + raw
    return bytes([0]) + schema_id.to_bytes(4, "big") + body
