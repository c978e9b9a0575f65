"""Tests for tool call linking and validation. All chat turns are synthetic."""

import json
import random
from collections import Counter
from graphlib import TopologicalSorter

from pyspark.sql.functions import lit, parse_json

from cartlake.llm.json_schema import find_schema_violations
from cartlake.llm.tool_calls import link_tool_calls
from tests.support import get_physical_plan

MESSAGE_SCHEMA = "conv_id long, turn long, role string, text string, tool_calls string, tool_call_id string"
SEARCH_TOOL_SCHEMA = {
    "type": "object",
    "required": ["query"],
    "additionalProperties": False,
    "properties": {
        "query": {"type": "string", "minLength": 1, "maxLength": 5},
        "limit": {"type": ["integer", "null"], "minimum": 1, "maximum": 9},
        "filters": {
            "type": "array",
            "items": {"required": ["by"], "properties": {"by": {"enum": ["date", 7]}}},
        },
    },
}


def call(call_id, *depends_on, name="search", arguments={"query": "q"}):
    return {
        "id": call_id,
        "name": name,
        "arguments": arguments,
        "depends_on": depends_on,
    }


def make_tool_call_message(turn, *calls, conv_id=1):
    return conv_id, turn, "assistant", None, json.dumps(calls), None


def result(turn, call_id, text="done", conv_id=1):
    return conv_id, turn, "tool", text, None, call_id


def run_link_tool_calls(spark, rows):
    extra_columns = [
        f"'extra' AS {name}"
        for name in (
            "slot",
            "place",
            "type",
            "json",
            "position",
            "name",
            "calls",
            "link",
        )
    ]
    messages = spark.createDataFrame(rows, MESSAGE_SCHEMA).selectExpr(
        "*", *extra_columns
    )
    tools = spark.createDataFrame(
        [("search", json.dumps(SEARCH_TOOL_SCHEMA))] * 2 + [(None, None)],
        ["name", "parameters"],
    )
    return link_tool_calls(messages, tools).sort("conv_id", "position")


def test_results_follow_their_calls_in_canonical_json(spark):
    arguments = '{ "query": "é\\n", "filters": [{"z": 1.50, "by": "date"}] }'
    rows = [
        result(2, "b"),
        result(3, "a"),
        make_tool_call_message(1, call("b", "a"), call("a", arguments=arguments)),
    ]
    transcript = run_link_tool_calls(
        spark,
        [
            *rows,
            (1, 0, "user", 'say "hi"', None, None),
            (1, 4, "assistant", "hi", None, None),
        ],
    )
    items = transcript.collect()
    assert [(item.position, item.problems) for item in items] == [
        (position, []) for position in range(1, 8)
    ]
    assert [item.json for item in items] == [
        json.dumps(item, sort_keys=True, separators=(",", ":"), ensure_ascii=False)
        for item in [
            {"type": "message", "role": "user", "content": 'say "hi"'},
            {"type": "message", "role": "assistant"},
            {
                "type": "tool_call",
                "call_id": "a",
                "name": "search",
                "arguments": json.loads(arguments),
            },
            {"type": "tool_result", "call_id": "a", "role": "tool", "content": "done"},
            {
                "type": "tool_call",
                "call_id": "b",
                "name": "search",
                "arguments": {"query": "q"},
                "depends_on": ["a"],
            },
            {"type": "tool_result", "call_id": "b", "role": "tool", "content": "done"},
            {"type": "message", "role": "assistant", "content": "hi"},
        ]
    ]
    assert not any(
        udf_marker in get_physical_plan(transcript)
        for udf_marker in ("Python", "Arrow", "Pandas")
    )


def test_calls_in_random_dags_are_ordered_by_topological_level(spark, like_a_cluster):
    rng, rows, expected = random.Random(1), [], []
    for conv_id in range(30):
        graph = {
            str(node): [str(parent) for parent in range(node) if rng.random() < 0.3]
            for node in range(conv_id)
        }
        input_order = rng.sample(list(graph), len(graph))
        rows.append(
            make_tool_call_message(
                0, *[call(node, *graph[node]) for node in input_order], conv_id=conv_id
            )
        )
        sorter = TopologicalSorter(graph)
        sorter.prepare()
        while ready := sorter.get_ready():
            expected += sorted(ready, key=input_order.index)
            sorter.done(*ready)
    assert [
        item.call_id
        for item in run_link_tool_calls(spark, rows).collect()
        if item.type == "tool_call"
    ] == expected


def test_reports_all_validation_errors_without_dropping_rows(spark):
    invalid_calls = [
        call("a", "b"),
        call("b", "a"),
        call("c", "late"),
        call("d", name="other"),
        call("e", arguments="{"),
    ]
    rows = [
        make_tool_call_message(0, *invalid_calls, call("f", arguments={}), call(None)),
        *[result(1, call_id) for call_id in "abcdef"],
    ]
    rows += [
        make_tool_call_message(2, call("late", "d"), call("f")),
        result(3, "f", "again"),
        result(4, "stray"),
    ]
    rows += [(1, 5, "assistant", None, "[{", None), result(0, "late", conv_id=2)]
    items = run_link_tool_calls(spark, rows).collect()
    assert len(items) == len(rows) + 9
    assert [(item.call_id, *item.problems) for item in items if item.problems] == [
        ("c", "unmet_dependency"),
        ("d", "unknown_tool"),
        ("e", "unreadable_arguments"),
        ("f", "$.query: required"),
        (None, "no_result"),
        ("a", "cyclic_dependency", "unmet_dependency"),
        ("b", "cyclic_dependency"),
        ("late", "no_result"),
        ("f", "repeated_id"),
        ("f", "repeated_id"),
        ("stray", "no_call"),
        (None, "unreadable_tool_calls"),
        ("late", "no_call"),
    ]


def test_handles_edge_case_rows_and_skewed_conversation(spark, like_a_cluster):
    long_text = "word " * 400_000
    rows = [
        (None,) * 6,
        (None,) * 6,
        make_tool_call_message(1, call("a"), conv_id=None),
        result(None, "a", long_text, conv_id=None),
    ]
    rows += [
        (7, turn // 2, "user", "" if turn % 2 else str(turn), None, None)
        for turn in range(3000)
    ]
    items = run_link_tool_calls(spark, rows).collect()
    assert [item.type for item in items[:4]] == [
        "message",
        "tool_call",
        "tool_result",
        "message",
    ]
    assert (
        json.loads(items[2].json)["content"] == long_text
        and items[3].json == '{"type":"message"}'
    )
    assert [item.position for item in items[4:]] == list(range(1, 3001))
    assert [
        text for item in items[4:] if (text := json.loads(item.json)["content"])
    ] == [*map(str, range(0, 3000, 2))]
    assert run_link_tool_calls(spark, rows[::-1]).collect() == items


def test_flags_duplicates_when_all_calls_share_one_id(spark, like_a_cluster):
    rows = [
        row
        for turn in range(0, 4000, 2)
        for row in (make_tool_call_message(turn, call("a")), result(turn + 1, "a"))
    ]
    problem_counts = Counter(
        tuple(item.problems) for item in run_link_tool_calls(spark, rows).collect()
    )
    assert problem_counts == {(): 2002, ("repeated_id",): 3998}


def test_empty_input_returns_no_rows(spark):
    assert run_link_tool_calls(spark, []).isEmpty()


def test_validates_json_schema_keywords(spark):
    cases = {
        '{"query": "q", "limit": 3.0, "filters": [{"by": 7}]}': [],
        '{"query": "q", "limit": null}': [],
        '{"query": 1, "limit": 2.5}': ["$.limit: type", "$.query: type"],
        '{"query": "", "limit": 0}': ["$.limit: minimum", "$.query: minLength"],
        '{"query": "longer", "limit": 10}': ["$.limit: maximum", "$.query: maxLength"],
        '{"limit": "3", "more": 1}': [
            "$.limit: type",
            "$.more: not allowed",
            "$.query: required",
        ],
        '{"query": "q", "filters": [{}, {"by": "7"}]}': [
            "$.filters[0].by: required",
            "$.filters[1].by: enum",
        ],
        "[1]": ["$: type"],
        None: [],
    }
    df = spark.createDataFrame([(value,) for value in cases], "value string")
    violations = find_schema_violations(
        parse_json("value"), parse_json(lit(json.dumps(SEARCH_TOOL_SCHEMA)))
    )
    assert dict(df.select("value", violations).collect()) == cases
