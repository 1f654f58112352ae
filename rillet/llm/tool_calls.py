"""Turn logged tool calls into training records: calls linked with their results, ordered and checked.

Calls and results are joined by their conversation and identifier. A call may use the result of an earlier one; its level,
the number of calls it rests on, gives an order in which every call follows what it uses. Arguments are
checked against the tool's JSON schema, and each record is canonical JSON, equal for equal content.
"""

from __future__ import annotations

import json
import math
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillet.llm.shared import slices, write_once

KINDS = {"string": str, "integer": int, "number": (int, float), "boolean": bool, "array": list, "object": dict, "null": type(None)}


def schema_errors(value: object, schema: dict, path: str = "$") -> list[str]:
    """Where a value breaks a JSON schema: type, enum, required, properties, additionalProperties, items."""
    kinds = schema.get("type", list(KINDS))
    kinds = [kinds] if isinstance(kinds, str) else kinds
    if not any(isinstance(value, KINDS[k]) and (k in ("boolean",) or not isinstance(value, bool)) for k in kinds):
        return [f"{path}: not {' or '.join(kinds)}"]
    errors = [] if value in schema.get("enum", [value]) else [f"{path}: not in enum"]
    if isinstance(value, dict):
        known = schema.get("properties", {})
        errors += [f"{path}.{name}: missing" for name in schema.get("required", []) if name not in value]
        if schema.get("additionalProperties") is False:
            errors += [f"{path}.{name}: unknown" for name in sorted(value) if name not in known]
        for name in sorted(value.keys() & known.keys()):
            errors += schema_errors(value[name], known[name], f"{path}.{name}")
    if isinstance(value, list) and "items" in schema:
        for i, item in enumerate(value):
            errors += schema_errors(item, schema["items"], f"{path}[{i}]")
    return errors


def canonical(value: object) -> str:
    """JSON with sorted names and no spaces; numbers that aren't finite have no JSON form.

    Half a surrogate pair, as where a log cut an emoji in two, is no character and stays escaped.
    """
    text = json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False, allow_nan=False)
    return re.sub("[\ud800-\udfff]", lambda half: f"\\u{ord(half[0]):04x}", text)


def call_levels(calls: DataFrame) -> DataFrame:
    """Level of every call: 0 if it uses no other, else one more than the call it uses; null in a cycle.

    `calls` has unique call_id, and uses (null, or a call_id). Every round doubles how far a call has
    looked back, so a chain of n calls takes about log2(n) rounds. A call that uses an unknown one has
    level 0.
    """
    known = calls.select(F.col("call_id").alias("uses"))
    seen = calls.join(known, "uses", "left_semi").select("call_id", "uses", F.lit(1).cast("long").alias("level"))
    seen = seen.unionByName(calls.join(known, "uses", "left_anti").select("call_id", F.lit(None).cast("string").alias("uses"), F.lit(0).cast("long").alias("level")))
    for _ in range(math.ceil(math.log2(calls.count() + 1)) + 1):
        seen = write_once(seen, "levels")
        open_ = seen.where("uses IS NOT NULL")
        if open_.isEmpty():
            break
        further = seen.select(F.col("call_id").alias("uses"), F.col("uses").alias("_next"), F.col("level").alias("_more"))
        moved = open_.join(further, "uses").select("call_id", F.col("_next").alias("uses"), (F.col("level") + F.col("_more")).alias("level"))
        seen = seen.where("uses IS NULL").unionByName(moved)
    return seen.select("call_id", F.when(F.col("uses").isNull(), F.col("level")).alias("level"))


def first_of_each(rows: DataFrame, order: list[str]) -> tuple[DataFrame, DataFrame]:
    """Of the rows with the same conv_id and call_id the first by `order`, and all other rows.

    Rows without a call_id are among the others. Both tables have conv_id, call_id and the columns of `order`.
    """
    rows = rows.select("conv_id", "call_id", *order).withColumn("row", F.monotonically_increasing_id())
    rows = write_once(rows, "rows")
    first = rows.where("call_id IS NOT NULL").groupBy("conv_id", "call_id").agg(F.min(F.struct(*order, "row")).alias("c"))
    first = write_once(first.select("conv_id", "call_id", "c.*"), "first")
    return first.drop("row"), rows.join(first, "row", "left_anti").drop("row")


def link_tool_calls(calls: DataFrame, results: DataFrame, schemas: dict[str, dict]) -> DataFrame:
    """One record per call, and per result that isn't linked with a call.

    `calls` has call_id, conv_id, turn, uses (the call whose result it uses, or null), tool and arguments
    (JSON); `results` has conv_id, call_id and output. Identifiers count within their conversation; rows
    without a conv_id are taken as one conversation. Returns conv_id, turn, call_id, level, status and record.
    Within a conversation, `level`, then `turn` is an order in which each call follows what it uses.
    Status is the first that applies of: no_id, repeated_call, repeated_result, no_call, cycle, unknown_tool,
    bad_arguments, no_result, ok. If an identifier is repeated, the call of the earliest turn and the smallest
    output are linked; the others, and calls and results without an identifier, are records without a level.
    Arguments that are no JSON, or nested too deep to be read, are kept as text and count as bad.
    """
    calls, other_calls = first_of_each(calls, ["turn", "uses", "tool", "arguments"])
    results, other_results = first_of_each(results, ["output"])
    # Numbers have no spaces, so the first one ends the conversation's.
    within = lambda name: F.concat(F.coalesce(F.col("conv_id").cast("string"), F.lit("")), F.lit(" "), F.col(name))
    levels = call_levels(calls.select(within("call_id").alias("call_id"), within("uses").alias("uses")))
    leveled = calls.select("*", within("call_id").alias("key"), F.lit(True).alias("has_call")).join(levels.select(F.col("call_id").alias("key"), "level"), "key")
    found = results.select(within("call_id").alias("key"), F.struct("conv_id", "call_id").alias("of"), "output", F.lit(True).alias("has_result"))
    linked = leveled.join(found, "key", "full").withColumns({c: F.coalesce(c, F.col("of")[c]) for c in ("conv_id", "call_id")}).drop("key", "of")
    apart = lambda rows, repeated: rows.withColumn("apart", F.when(F.col("call_id").isNull(), "no_id").otherwise(repeated))
    for others in (apart(other_calls, "repeated_call"), apart(other_results, "repeated_result")):
        linked = linked.unionByName(others, allowMissingColumns=True)

    def serialise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "arguments"):
            status, records = [], []
            for row in part.to_pylist():
                try:
                    arguments, errors = json.loads(row["arguments"] or ""), []
                    canonical([[arguments]])  # nested as deep as in the record
                except (ValueError, RecursionError):
                    arguments, errors = row["arguments"], ["$: not JSON"]
                errors = errors or schema_errors(arguments, schemas.get(row["tool"], {}))
                checks = {"no_call": not row["has_call"], "cycle": row["level"] is None, "unknown_tool": row["tool"] not in schemas, "bad_arguments": errors, "no_result": not row["has_result"]}
                status.append(row["apart"] or next((name for name, failed in checks.items() if failed), "ok"))
                record = {"id": row["call_id"], "tool": row["tool"], "arguments": arguments, "output": row["output"]}
                records.append(canonical(record | ({"errors": errors} if status[-1] == "bad_arguments" else {})))
            kept = part.select(["conv_id", "turn", "call_id", "level"])
            yield kept.append_column("status", pa.array(status, pa.string())).append_column("record", pa.array(records, pa.string()))

    return linked.mapInArrow(serialise, "conv_id long, turn long, call_id string, level long, status string, record string")
