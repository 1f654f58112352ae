"""Avro framing and schema facts as Spark column expressions.

A schema-registry message is a magic byte 0, a 4-byte big-endian schema id, then the Avro binary
body. The header is read here with built-in expressions; the registry's JSON schemas are reduced
to per-field decoding "kinds" with ``from_json`` and ``get_json_object``. The body itself is
walked by :mod:`rillet.functions.avro_body`.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Frame layout of a schema-registry message: magic byte 0, then a 4-byte big-endian schema id.
FRAME_MAGIC = 0
FRAME_HEADER_BYTES = 5

def byte_at(data: Column, pos: Column) -> Column:
    """Unsigned value (0-255) of the byte at 1-based ``pos``; NULL past the end."""
    return F.conv(F.hex(data.substr(pos, F.lit(1))), 16, 10).cast("int")


def frame_schema_id(value: Column) -> Column:
    """Bytes 1-4 (0-based) of a framed message as a signed big-endian int; NULL under 5 bytes."""
    unsigned = F.conv(F.hex(value.substr(2, 4)), 16, 10).cast("bigint")
    signed = F.when(unsigned >= 2**31, unsigned - 2**32).otherwise(unsigned)
    return F.when(F.octet_length(value) >= FRAME_HEADER_BYTES, signed.cast("int"))


def frame_is_valid(value: Column) -> Column:
    """True when the message is long enough for a header and starts with the magic byte."""
    return (F.octet_length(value) >= FRAME_HEADER_BYTES) & (byte_at(value, F.lit(1)) == FRAME_MAGIC)


# Avro primitive type names, in the order the specification lists them.
PRIMITIVE_TYPES = ("null", "boolean", "int", "long", "float", "double", "bytes", "string")


def type_kind(type_json: Column) -> Column:
    """Reduce one Avro type (as JSON text, or a bare primitive name) to a decoding kind.

    The kind is a primitive name, ``enum``, ``fixed:<size>``, or ``unsupported`` for nested
    records, arrays, maps and references to named types, whose values differ in shape from message to message.
    """
    declared = F.get_json_object(type_json, "$.type")
    size = F.get_json_object(type_json, "$.size")
    object_kind = (
        F.when(declared.isin(*PRIMITIVE_TYPES), declared)
        .when(declared == "enum", F.lit("enum"))
        .when((declared == "fixed") & size.isNotNull(), F.concat(F.lit("fixed:"), size))
        .otherwise(F.lit("unsupported"))
    )
    return (
        F.when(type_json.isin(*PRIMITIVE_TYPES), type_json)
        .when(type_json.startswith("{"), object_kind)
        .otherwise(F.lit("unsupported"))
    )


def field_spec(type_json: Column) -> Column:
    """Struct ``(is_union, branches)`` describing how to decode a field of the given type.

    A union lists the kinds of its branches in declaration order; any other type is one branch.
    """
    is_union = type_json.startswith("[")
    union_branches = F.transform(F.from_json(type_json, "array<string>"), type_kind)
    branches = F.when(is_union, union_branches).otherwise(F.array(type_kind(type_json)))
    return F.struct(is_union.alias("is_union"), branches.alias("branches"))
