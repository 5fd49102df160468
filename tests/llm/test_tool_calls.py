"""Tests for tool-call linking and JSON Schema validation. All chat turns are synthetic."""

import json
import random

from pyspark.sql import functions as F

from fjordtally.llm.json_schema import schema_violations
from fjordtally.llm.tool_calls import link_tool_calls

MESSAGE_SCHEMA = "conv_id int, turn int, role string, text string, tool_calls string, tool_call_id string"
WEATHER_TOOL_SCHEMA = {
    "type": "object",
    "properties": {
        "city": {"type": "string", "minLength": 2, "maxLength": 9},
        "days": {"type": ["integer", "null"], "minimum": 1, "maximum": 7},
        "unit": {"enum": ["C", 1, {"a": 1, "b": 2}]},
        "v": {"const": True},
        "stops": {
            "minItems": 1,
            "maxItems": 2,
            "items": {"type": "object", "required": ["at"]},
        },
    },
    "required": ["city"],
    "additionalProperties": False,
}


def make_tool_call(call_id, *depends_on, name="any", arguments="{}"):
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


def collect_linked_events(spark, *rows):
    tools = [("weather", json.dumps(WEATHER_TOOL_SCHEMA))] * 2 + [
        ("any", None),
        (None, "{}"),
    ]
    messages_df = spark.createDataFrame(list(rows), MESSAGE_SCHEMA)
    extra_columns_df = messages_df.withColumns(
        {name: F.lit(0) for name in ("message", "calls", "place", "name", "json")}
    )
    events_df = link_tool_calls(
        extra_columns_df, spark.createDataFrame(tools, "name string, parameters string")
    )
    return events_df.orderBy("conv_id", "turn", "message", "step", "problems").collect()


def test_schema_violations_report_path_and_keyword(spark):
    cases = {
        '{"city": "Oslo", "days": 7.0, "unit": {"b": 2, "a": 1}, "v": true}': [],
        '{"city": "Ål", "days": null, "stops": [{"at": 1}]}': [],
        '{"days": "3", "more": 1}': [
            "$.city: required",
            "$.days: type",
            "$.more: not allowed",
        ],
        '{"city": "A", "days": 8.5}': [
            "$.city: minLength",
            "$.days: maximum",
            "$.days: type",
        ],
        '{"city": "Kristiansand", "days": -1}': [
            "$.city: maxLength",
            "$.days: minimum",
        ],
        '{"city": 1234567890, "unit": "1", "v": 1}': [
            "$.city: type",
            "$.unit: enum",
            "$.v: const",
        ],
        '{"city": "Ål", "stops": []}': ["$.stops: minItems"],
        '{"city": "Ål", "stops": [{}, 2, {"at": null}]}': [
            "$.stops: maxItems",
            "$.stops[0].at: required",
            "$.stops[1]: type",
        ],
        "[1]": ["$: type"],
    }
    values_df = spark.createDataFrame([(value,) for value in cases], "value string")
    violations = schema_violations(
        F.parse_json("value"), F.parse_json(F.lit(json.dumps(WEATHER_TOOL_SCHEMA)))
    )
    assert dict(values_df.select("value", violations).collect()) == cases


def test_events_are_ordered_and_serialised_as_canonical_json(spark):
    arguments = '{ "unit": {"b": 2.0, "a": 1}, "city": "\\u00c5l" }'
    events = collect_linked_events(
        spark,
        (1, 0, "user", 'Is it "warm"?\n', None, None),
        make_tool_call_message(
            1,
            make_tool_call("b", "a", name="weather", arguments=arguments),
            make_tool_call("a", arguments={"z": 1, "y": 2}),
        ),
        result(2, "b", '{"temp": 21, "sky": ["clear"]}'),
        result(3, "a"),
    )
    assert not any(event.problems for event in events)
    assert [event.json for event in events] == [
        '{"content":"Is it \\"warm\\"?\\n","role":"user"}',
        '{"arguments":{"y":2,"z":1},"depends_on":[],"name":"any","role":"assistant",'
        '"tool_call_id":"a"}',
        '{"content":"done","name":"any","role":"tool","tool_call_id":"a"}',
        '{"arguments":{"city":"Ål","unit":{"a":1,"b":2}},"depends_on":["a"],"name":"weather",'
        '"role":"assistant","tool_call_id":"b"}',
        '{"content":{"sky":["clear"],"temp":21},"name":"weather","role":"tool","tool_call_id":"b"}',
    ]


def test_topological_order_of_random_graphs_matches_kahns_algorithm(spark):
    rng, rows, expected = random.Random(0), [], []
    for conv_id in range(60):
        ids = list("abcdefgh"[: rng.randint(1, 8)])
        pending = {
            call_id: rng.sample(ids, min(rng.choice([0, 1, 1, 2]), len(ids)))
            for call_id in ids
        }
        rows.append(
            make_tool_call_message(
                0,
                *(make_tool_call(call_id, *deps) for call_id, deps in pending.items()),
                conv_id=conv_id,
            )
        )
        while ready := [
            call_id
            for call_id, deps in pending.items()
            if pending.keys().isdisjoint(deps)
        ]:
            expected += [(conv_id, call_id, False) for call_id in ready]
            pending = {
                call_id: deps
                for call_id, deps in pending.items()
                if call_id not in ready
            }
        expected += [(conv_id, call_id, True) for call_id in pending]
    events = collect_linked_events(spark, *rows)
    actual = [
        (row.conv_id, row.call_id, "dependency_cycle" in row.problems) for row in events
    ]
    assert actual == expected


def test_reports_all_validation_errors_without_dropping_rows(spark):
    events = collect_linked_events(
        spark,
        result(0, "a"),
        make_tool_call_message(
            1,
            make_tool_call("a", "z", "nowhere"),
            make_tool_call("b", name="typo", arguments="{"),
            make_tool_call("a"),
        ),
        result(2, "a", "again"),
        result(3, "stray"),
        make_tool_call_message(4, make_tool_call("z", "a", name="weather")),
        result(5, "z", conv_id=2),
    )
    assert [(event.kind, event.call_id, event.problems) for event in events] == [
        ("call", "a", ["later_dependency", "unknown_dependency"]),
        ("result", "a", ["duplicate_result"]),
        ("result", "a", ["result_before_call"]),
        ("call", "b", ["malformed_arguments", "no_result", "unknown_tool"]),
        ("call", "a", ["duplicate_id"]),
        ("result", "stray", ["orphan_result"]),
        ("call", "z", ["$.city: required", "no_result"]),
        ("result", "z", ["orphan_result"]),
    ]


def test_handles_edge_case_rows(spark):
    long_text = "word " * 400_000
    rows = [
        (None,) * 6,
        make_tool_call_message(None, {}),
        (1, 1, "user", "", "[not json", None),
        result(2, None, long_text),
    ]
    rows += [
        (1, 3, "assistant", None, "[]", None),
        make_tool_call_message(4, make_tool_call("a")),
        result(4, "a", None),
    ]
    events = collect_linked_events(spark, *rows, *rows)
    assert events[::2] == events[1::2]
    assert [(json.loads(event.json), event.problems) for event in events[::2]] == [
        ({}, []),
        ({"arguments": {}, "role": "assistant"}, ["no_result", "unknown_tool"]),
        (
            {"content": "", "role": "user", "tool_calls": "[not json"},
            ["malformed_calls"],
        ),
        ({"content": long_text, "role": "tool"}, ["orphan_result"]),
        ({"role": "assistant"}, []),
        (
            {
                "arguments": {},
                "depends_on": [],
                "name": "any",
                "role": "assistant",
                "tool_call_id": "a",
            },
            [],
        ),
        ({"name": "any", "role": "tool", "tool_call_id": "a"}, []),
    ]


def test_empty_table(spark):
    assert collect_linked_events(spark) == []
