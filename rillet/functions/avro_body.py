"""Walk Avro binary record bodies in Arrow batches.

Avro encodes ``int``/``long`` as zig-zag variable-length integers (7 bits per byte, the high bit
set on every byte but the last) and ``string``/``bytes`` as such a length followed by the bytes;
a union starts with the index of its branch. Fields of primitive, enum and fixed types are walked
here; others are stepped over by :mod:`rillet.functions.avro_nested`.

The walk is a vectorised Arrow UDF: Spark ships the message bytes to Python one Arrow batch at a
time; the batch is walked with NumPy array operations over the Arrow buffers (no copy per row),
all messages of a schema together, and four small columns go back. Framing, schema lookup, routing and id checks stay in Spark
expressions; this helper only answers "is the body one complete record, and what are its
``eventTime`` and ``playerId``".
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from rillet.functions.avro_nested import parse_record, skip

HEADER_BYTES = 5
INT_VARINT_BYTES = 5
LONG_VARINT_BYTES = 10
_MASK32 = (1 << 32) - 1
_FIXED_WIDTH = {"null": 0, "boolean": 1, "float": 4, "double": 8}

BODY_SCHEMA = "body_ok boolean, event_ms bigint, pid_present boolean, raw_pid string"

# One field of a program: (is_union, branch kinds). A program is the fields in writer order.
Program = Sequence[tuple[bool, Sequence[str]]]


def _read_varints(
    data: np.ndarray, pos: np.ndarray, end: np.ndarray, max_bytes: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Varints at ``pos`` for many rows at once: (raw bits, bytes used, complete)."""
    raw = np.zeros(len(pos), dtype=np.uint64)
    used = np.zeros(len(pos), dtype=np.int64)
    done = np.zeros(len(pos), dtype=bool)
    last = max(len(data) - 1, 0)
    for i in range(max_bytes):
        at = pos + i
        live = ~done & (at < end)
        b = np.where(live, data[np.minimum(at, last)] if len(data) else 0, 0).astype(np.uint64)
        raw |= (b & np.uint64(0x7F)) << np.uint64(7 * i)
        stop = live & (b < 0x80)
        used[stop] = i + 1
        done |= stop
    return raw, used, done


def _zigzag_vec(raw: np.ndarray, bits: int) -> np.ndarray:
    if bits == 32:
        raw = raw & np.uint64(_MASK32)
    value = (raw >> np.uint64(1)) ^ (np.uint64(0) - (raw & np.uint64(1)))
    if bits == 32:
        return (value & np.uint64(_MASK32)).astype(np.uint32).view(np.int32).astype(np.int64)
    return value.view(np.int64)


def walk_batch(
    data: np.ndarray,
    start: np.ndarray,
    end: np.ndarray,
    program: Program,
    event_time_field: int | None,
    player_id_field: int | None,
    nested: tuple[list, dict] = ([], {}),
):
    """Walk the bodies of many messages of one schema at once.

    ``nested`` holds the fields' full types, needed where a kind is ``unsupported`` by this walk.
    ``data`` holds the messages back to back; message ``i`` is ``data[start[i]:end[i]]``.
    Returns (complete, eventTime, eventTime present, playerId present, playerId start,
    playerId length) as arrays.
    """
    n = len(start)
    pos = start + HEADER_BYTES
    ok = end - start >= HEADER_BYTES
    event_ms = np.zeros(n, dtype=np.int64)
    has_ms = np.zeros(n, dtype=bool)
    pid_present = np.zeros(n, dtype=bool)
    pid_start = np.zeros(n, dtype=np.int64)
    pid_len = np.full(n, -1, dtype=np.int64)
    for k, (is_union, branches) in enumerate(program):
        if is_union:
            raw, used, done = _read_varints(data, pos, end, INT_VARINT_BYTES)
            index = _zigzag_vec(raw, 32)
            ok &= done & (index >= 0) & (index < len(branches))
            pos = pos + used
            choice = np.where(ok, index, -1)
        else:
            choice = np.where(ok, 0, -1)
        for b, kind in enumerate(branches):
            rows = np.nonzero(choice == b)[0]
            if len(rows) == 0:
                continue
            p = pos[rows]
            e = end[rows]
            if kind in ("long", "int", "enum"):
                width = LONG_VARINT_BYTES if kind == "long" else INT_VARINT_BYTES
                raw, used, done = _read_varints(data, p, e, width)
                ok[rows] &= done
                pos[rows] = p + used
                if k == event_time_field and kind == "long":
                    event_ms[rows] = _zigzag_vec(raw, 64)
                    has_ms[rows] = done
            elif kind in ("string", "bytes"):
                raw, used, done = _read_varints(data, p, e, INT_VARINT_BYTES)
                size = _zigzag_vec(raw, 32)
                good = done & (size >= 0) & (p + used + size <= e)
                ok[rows] &= good
                pos[rows] = p + used + np.where(good, size, 0)
                if k == player_id_field and kind == "string":
                    pid_start[rows] = p + used
                    pid_len[rows] = np.where(good, size, -1)
            elif kind in _FIXED_WIDTH:
                pos[rows] = p + _FIXED_WIDTH[kind]
            elif kind.startswith("fixed:"):
                pos[rows] = p + int(kind[6:])
            elif k < len(nested[0]):
                of = nested[0][k][1][b] if is_union else nested[0][k]
                after = [skip(of, nested[1], memoryview(data), *place) for place in zip(p.tolist(), e.tolist())]
                ok[rows] &= np.array(after) >= 0
                pos[rows] = np.maximum(p, after)
            else:
                ok[rows] = False
            if k == player_id_field:
                pid_present[rows] = kind != "null"
        ok &= pos <= end
    return ok, event_ms, has_ms & ok, pid_present & ok, pid_start, pid_len


def _binary_buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bytes of a binary Arrow array as one NumPy buffer, with each row's start and end."""
    offset_type = np.int64 if pa.types.is_large_binary(values.type) else np.int32
    buffers = values.buffers()
    offsets = np.frombuffer(buffers[1], dtype=offset_type)[values.offset : values.offset + len(values) + 1]
    offsets = offsets.astype(np.int64)
    data = np.frombuffer(buffers[2], dtype=np.uint8) if buffers[2] is not None else np.zeros(0, np.uint8)
    return data, offsets[:-1], offsets[1:]


def cut_texts(data: np.ndarray, start: np.ndarray, length: np.ndarray) -> pa.Array:
    """The texts at ``start`` in ``data``, null where ``length`` is negative.

    Bytes that are not UTF-8 become replacement characters.
    """
    sizes = np.maximum(length, 0)
    offsets = np.r_[0, np.cumsum(sizes)]
    places = np.repeat(start - offsets[:-1], sizes) + np.arange(offsets[-1])
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data[places])]
    texts = pc.if_else(pa.array(length >= 0), pa.Array.from_buffers(pa.binary(), len(start), buffers), None)
    try:
        return texts.cast(pa.string())
    except pa.ArrowInvalid:
        return pa.array([None if t is None else t.decode("utf-8", "replace") for t in texts.to_pylist()], pa.string())


def decode_bodies(
    values: pa.Array,
    schema_ids: pa.Array,
    programs: Mapping[int, Program],
    event_time_fields: Mapping[int, int | None],
    player_id_fields: Mapping[int, int | None],
    nested: Mapping[int, tuple[list, dict]] = {},
) -> pa.StructArray:
    """Walk one Arrow batch of framed messages; returns the struct :data:`BODY_SCHEMA`."""
    data, start, end = _binary_buffers(values)
    sids = schema_ids.to_numpy(zero_copy_only=False)
    known = ~schema_ids.is_null().to_numpy(zero_copy_only=False)
    known &= ~values.is_null().to_numpy(zero_copy_only=False)
    n = len(values)
    ok = np.zeros(n, dtype=bool)
    ms = np.zeros(n, dtype=np.int64)
    has_ms = np.zeros(n, dtype=bool)
    present = np.zeros(n, dtype=bool)
    pid_start = np.zeros(n, dtype=np.int64)
    pid_len = np.full(n, -1, dtype=np.int64)
    for sid in np.unique(sids[known]) if known.any() else ():
        program = programs.get(int(sid))
        if program is None:
            continue
        rows = np.nonzero(known & (sids == sid))[0]
        r = walk_batch(
            data,
            start[rows],
            end[rows],
            program,
            event_time_fields.get(int(sid)),
            player_id_fields.get(int(sid)),
            nested.get(int(sid), ([], {})),
        )
        ok[rows], ms[rows], has_ms[rows], present[rows], pid_start[rows], pid_len[rows] = r
    texts = cut_texts(data, pid_start, np.where(present, pid_len, -1))
    return pa.StructArray.from_arrays(
        [
            pa.array(ok),
            pa.array(ms, mask=~has_ms),
            pa.array(present),
            texts,
        ],
        names=["body_ok", "event_ms", "pid_present", "raw_pid"],
    )


def body_decoder(
    programs: Mapping[int, Program],
    event_time_fields: Mapping[int, int | None],
    player_id_fields: Mapping[int, int | None],
    schemas: Mapping[int, str] = {},
):
    """A function of (value, schema_id) columns giving the struct :data:`BODY_SCHEMA`.

    ``programs`` maps schema ids to their field programs; it comes from the (small, bounded)
    schema registry and travels with the function to the executors. Each Arrow batch is
    decoded schema by schema with array operations.
    """
    programs = {int(k): tuple((bool(u), tuple(b)) for u, b in v) for k, v in programs.items()}
    et_fields = dict(event_time_fields)
    pid_fields = dict(player_id_fields)
    has_nested = {k for k, fields in programs.items() if any("unsupported" in b for _, b in fields)}
    nested = {k: parse_record(schemas[k]) for k in has_nested if k in schemas}

    @F.arrow_udf(BODY_SCHEMA)
    def decode_body(values: pa.Array, schema_ids: pa.Array) -> pa.Array:
        return decode_bodies(values, schema_ids, programs, et_fields, pid_fields, nested)

    # Marked nondeterministic only so that Catalyst neither copies the call into pushed-down
    # filters nor evaluates it twice; the walk itself is a pure function of its inputs.
    decode_once = decode_body.asNondeterministic()

    def apply(value: Column, schema_id: Column) -> Column:
        return decode_once(value, schema_id)

    return apply
