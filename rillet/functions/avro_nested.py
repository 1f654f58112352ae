"""Walk over Avro values of any type: arrays, maps, nested, named and recursive ones.

Flat fields are walked for many messages at once by :mod:`rillet.functions.avro_body`; fields of other
types have a shape of their own in every message and are stepped over here, one at a time.
"""

from __future__ import annotations

import json
from typing import Any

WIDTHS = {"null": 0, "boolean": 1, "float": 4, "double": 8}
PRIMITIVES = {*WIDTHS, "int", "long", "string", "bytes"}

# A type is a primitive's name or a pair: ("named", full name), ("record", types), ("fixed", size),
# ("union", types), ("array", type) or ("map", type).
Type = str | tuple[str, Any]


def parse_record(schema_json: str) -> tuple[list[Type], dict[str, Type]]:
    """The types of a record schema's fields, and all named types in it by full name."""
    names: dict[str, Type] = {}
    root = _parse(json.loads(schema_json), "", names)
    kind, fields = names[root[1]] if root[0] == "named" else ("", [])
    return (fields if kind == "record" else []), names


def _parse(declared: Any, space: str, names: dict[str, Type]) -> Type:
    if isinstance(declared, str):
        full = declared if "." in declared or not space else f"{space}.{declared}"
        return declared if declared in PRIMITIVES else ("named", full)
    if isinstance(declared, list):
        return "union", [_parse(branch, space, names) for branch in declared]
    kind = declared["type"]
    if kind == "array":
        return "array", _parse(declared["items"], space, names)
    if kind == "map":
        return "map", _parse(declared["values"], space, names)
    if kind not in ("record", "error", "enum", "fixed"):
        return _parse(kind, space, names)
    name = declared["name"]
    space = name.rpartition(".")[0] if "." in name else declared.get("namespace", space)
    full = name if "." in name or not space else f"{space}.{name}"
    if kind == "enum":
        names[full] = "int"
    elif kind == "fixed":
        names[full] = ("fixed", declared["size"])
    else:
        names[full] = ("record", [_parse(f["type"], space, names) for f in declared.get("fields", [])])
    return "named", full


def _whole_number(data: memoryview, at: int, end: int, most: int) -> tuple[int, int]:
    """A zig-zag number of at most ``most`` bytes and the place after it."""
    bits = 0
    for i in range(most):
        if at + i >= end:
            break
        byte = data[at + i]
        bits |= (byte & 0x7F) << 7 * i
        if byte < 0x80:
            return bits >> 1 ^ -(bits & 1), at + i + 1
    raise ValueError("incomplete number")


def skip(of: Type, names: dict[str, Type], data: memoryview, at: int, end: int) -> int:
    """The place after the value that starts at ``at``; -1 if it is incomplete or invalid.

    What is still to read is kept in a list, so deeply nested values need no deep recursion.
    """
    left: list[Type] = [of]
    try:
        while left:
            of = left.pop()
            kind, inner = (of, None) if isinstance(of, str) else of
            if kind in WIDTHS:
                at += WIDTHS[kind]
            elif kind in ("int", "long"):
                _, at = _whole_number(data, at, end, 5 if kind == "int" else 10)
            elif kind in ("string", "bytes"):
                size, at = _whole_number(data, at, end, 10)
                at = at + size if size >= 0 else end + 1
            elif kind == "fixed":
                at += inner
            elif kind == "named":
                left.append(names[inner])
            elif kind == "record":
                left.extend(reversed(inner))
            elif kind == "union":
                branch, at = _whole_number(data, at, end, 5)
                if not 0 <= branch < len(inner):
                    return -1
                left.append(inner[branch])
            elif kind in ("array", "map"):
                count, at = _whole_number(data, at, end, 10)
                if count < 0:
                    _, at = _whole_number(data, at, end, 10)
                if count:
                    left += [of, ("items", (abs(count), -1, ["string", inner] if kind == "map" else [inner]))]
            else:
                count, before, item = inner
                # An item that takes no bytes is of a type that never does.
                if count and before != at:
                    left += [("items", (count - 1, at, item)), *reversed(item)]
            if at > end:
                return -1
    except (ValueError, KeyError):
        return -1
    return at
