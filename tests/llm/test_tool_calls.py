"""The tool calls in these tests are made up."""

from __future__ import annotations

import json

from rillet.llm.tool_calls import canonical, link_tool_calls, schema_errors

SCHEMAS = {"add": {"type": "object", "required": ["a"], "properties": {"a": {"type": "integer"}}, "additionalProperties": False}}
CALLS = "call_id string, conv_id long, turn long, uses string, tool string, arguments string"
RESULTS = "conv_id long, call_id string, output string"


def test_calls_are_linked_checked_and_ordered(spark):
    chain = [(f"c{i}", 1, i, f"c{i - 1}" if i else None, "add", f'{{"a": {i}}}') for i in range(20)]
    other = [
        ("bad", 2, 0, None, "add", '{"b": 1.5, "a": true}'),
        ("text", 2, 1, "gone", "add", "{"),
        ("what", 2, 2, None, "sub", None),
        ("x", 3, 0, "y", "add", '{"a": 1}'),
        ("y", 3, 1, "x", "add", '{"a": 1}'),
        ("c0", 1, 5, None, "add", '{"a": 99}'),
        (None, 1, 1, None, None, None),
    ]
    results = spark.createDataFrame([(1, f"c{i}", str(i)) for i in range(19)] + [(1, "c1", "0"), (4, "lost", "é"), (1, None, "")], RESULTS)
    found = link_tool_calls(spark.createDataFrame(chain + other, CALLS), results, SCHEMAS).collect()
    apart = [r for r in found if r["status"] in ("no_id", "repeated_call", "repeated_result")]
    rows = {r["call_id"]: r for r in found if r not in apart}
    assert len(rows) == 20 + 5 + 1 and len(found) == len(chain + other) + 3
    assert sorted((r["status"], r["call_id"], json.loads(r["record"])["arguments"], json.loads(r["record"])["output"]) for r in apart if r["call_id"]) == [
        ("repeated_call", "c0", {"a": 99}, None), ("repeated_result", "c1", None, "1")
    ]
    assert [r["status"] for r in apart if not r["call_id"]] == ["no_id"] * 2
    assert [rows[f"c{i}"]["level"] for i in range(20)] == list(range(20))
    assert {k: r["status"] for k, r in rows.items() if r["status"] != "ok"} == {
        "c19": "no_result", "bad": "bad_arguments", "text": "bad_arguments", "what": "unknown_tool", "x": "cycle", "y": "cycle", "lost": "no_call"
    }
    assert rows["c1"]["record"] == '{"arguments":{"a":1},"id":"c1","output":"0","tool":"add"}'
    assert json.loads(rows["bad"]["record"])["errors"] == ["$.b: unknown", "$.a: not integer"]
    empty = link_tool_calls(spark.createDataFrame([], CALLS), results.limit(0), SCHEMAS)
    assert empty.count() == 0


def test_identifiers_count_within_their_conversation(spark):
    conversations = [1, 2, 3, None]
    calls = [(f"call_{i}", c, i, f"call_{i - 1}" if i > 1 else None, "add", f'{{"a": {10 * (c or 0) + i}}}') for c in conversations for i in (1, 2)]
    results = [(c, f"call_{i}", f"{c} {i}") for c in conversations for i in (1, 2)]
    rows = link_tool_calls(spark.createDataFrame(calls, CALLS), spark.createDataFrame(results, RESULTS), SCHEMAS).collect()
    found = {(r["conv_id"], r["call_id"]): (r["status"], r["level"], json.loads(r["record"])) for r in rows}
    assert len(rows) == len(found) == 8
    for c in conversations:
        for i in (1, 2):
            record = {"id": f"call_{i}", "tool": "add", "arguments": {"a": 10 * (c or 0) + i}, "output": f"{c} {i}"}
            assert found[c, f"call_{i}"] == ("ok", i - 1, record)


def test_schema_and_canonical_form():
    schema = {"type": "array", "items": {"enum": ["a", 1]}}
    assert schema_errors(["a", 1, "b"], schema) == ["$[2]: not in enum"]
    assert canonical({"b": [1.0, None], "a": "é"}) == '{"a":"é","b":[1.0,null]}'


def test_damaged_arguments(spark):
    """Half an emoji and very deep nesting, both made up, leave records that can be read."""
    deep = "[" * 100_000 + "]" * 100_000
    calls = [("half", 1, 0, None, "any", '{"a": "cut \\ud83d", "b": "\\ud83d\\ude00"}'), ("deep", 1, 1, None, "any", deep)]
    results = spark.createDataFrame([(1, "half", "x"), (1, "deep", "x")], RESULTS)
    found = {r["call_id"]: r for r in link_tool_calls(spark.createDataFrame(calls, CALLS), results, {"any": {}}).collect()}
    assert (found["half"]["status"], found["deep"]["status"]) == ("ok", "bad_arguments")
    assert '"arguments":{"a":"cut \\ud83d","b":"😀"}' in found["half"]["record"]
    assert json.loads(found["half"]["record"])["arguments"]["a"] == "cut \ud83d"
    assert json.loads(found["deep"]["record"])["arguments"] == deep
