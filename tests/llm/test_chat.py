"""All conversations, tools and tool results in this module are synthetic test data."""

import json

import pytest
from pyspark.sql import functions as F

from tenderflow.llm.chat import TOOL_CALLS_SCHEMA, format_conversations
from tenderflow.llm.json_schema import find_schema_violations
from tests.llm.corpus import get_executed_plan, add_conflicting_columns
from tests.support import make_df

MESSAGES_SCHEMA = (
    f"conv_id long, turn long, role string, text string, tool_calls {TOOL_CALLS_SCHEMA}, "
    "tool_call_id string"
)
FORECAST_SCHEMA = {
    "type": "object",
    "required": ["city"],
    "additionalProperties": False,
    "properties": {
        "city": {"type": "string", "minLength": 2, "maxLength": 9},
        "days": {"type": ["integer", "null"], "minimum": 1, "maximum": 7},
        "unit": {"enum": ["C", 1, {"b": 1, "a": 2}]},
        "stops": {
            "type": "array",
            "minItems": 1,
            "maxItems": 2,
            "items": {"required": ["at"], "properties": {"at": {"type": "boolean"}}},
        },
    },
}
OSLO_ARGUMENTS = '{"city": "Oslo"}'


def make_message(conv_id, turn, text, *tool_calls, role="assistant"):
    return (conv_id, turn, role, text, list(tool_calls) or None, None)


def call(call_id, *depends_on, name="forecast", arguments=OSLO_ARGUMENTS):
    return {
        "id": call_id,
        "name": name,
        "arguments": arguments,
        "depends_on": list(depends_on) or None,
    }


def result(conv_id, turn, call_id, text="sunny"):
    return (conv_id, turn, "tool", text, None, call_id)


def summarize_messages(record: str) -> list:
    """Return each message's tool call IDs, falling back to its ``tool_call_id``, then its content."""
    return [
        [tool_call.get("id") for tool_call in message.get("tool_calls", [])]
        or message.get("tool_call_id", message.get("content"))
        for message in json.loads(record)["messages"]
    ]


def assert_violations(spark, cases: list[tuple]) -> None:
    """Assert that each ``(schema, value, expected)`` case yields the expected sorted violations."""
    rows = [(i, *map(json.dumps, case[:2])) for i, case in enumerate(cases)]
    cases_df = make_df(spark, rows, "no int, schema string, json string")
    violations = find_schema_violations(F.parse_json("json"), F.parse_json("schema"))
    actual = dict(cases_df.select("no", F.sort_array(violations)).collect())
    assert actual == {i: expected for i, (_, _, expected) in enumerate(cases)}


@pytest.fixture(scope="module")
def tools(spark):
    rows = [("forecast", json.dumps(FORECAST_SCHEMA))] * 2 + [
        ("broken", "{"),
        (None, None),
    ]
    return make_df(spark, rows, "name string, parameters string")


@pytest.fixture(scope="module")
def records(spark, tools):
    non_canonical_json = '{ "days": 2.0,\n "city": "K\\u00f6ln" }'
    tool_calls = [
        call("c", "a", "b"),
        call("b", "a"),
        call("a", arguments=non_canonical_json),
        call("d"),
    ]
    rows = [
        make_message(1, 0, 'Say "hi"\n😀', role="user"),
        make_message(1, 1, "Wait.", *tool_calls),
        make_message(1, 3, "Done.", call("e", "c")),
        *(
            result(1, turn, call_id)
            for turn, call_id in zip([0, 9, 2, None, 2], "abcde")
        ),
        make_message(
            2,
            0,
            None,
            call("loop", "back"),
            call("back", "loop"),
            call("early", "late", "none"),
        ),
        make_message(
            2,
            1,
            None,
            call("late", name="other"),
            call("cut", arguments="{"),
            call(None),
        ),
        make_message(2, 2, None, call("late"), call("bad", arguments='{"days": 9}')),
        *(
            result(2, 3, call_id)
            for call_id in "loop back early late cut stray".split()
        ),
        result(2, 4, "cut", "again"),
        *[
            make_message(None, None, "last"),
            make_message(None, 5, "x" * 2_000_000),
            make_message(None, 5, ""),
        ]
        * 2,
        make_message(None, 2, None, role=None),
    ]
    formatted = format_conversations(
        add_conflicting_columns(make_df(spark, rows, MESSAGES_SCHEMA)), tools
    )
    plan = get_executed_plan(formatted)
    assert "ShuffledHashJoin" in plan
    assert "Python" not in plan
    return {
        "last" if row.first_turn is None else row.conv_id: row
        for row in formatted.collect()
    }


def test_orders_tool_calls_after_their_dependencies(records):
    expected_order = [
        'Say "hi"\n😀',
        ["a", "d"],
        "a",
        "d",
        ["b"],
        "b",
        ["c"],
        "c",
        ["e"],
        "e",
    ]
    assert summarize_messages(records[1].record) == expected_order
    assert (records[1].valid, records[1].n_calls, records[1].n_messages) == (
        True,
        5,
        10,
    )
    assert records[1].record.count("Wait.") == 1


def test_records_are_canonical_json(records):
    for row in records.values():
        parsed = json.loads(row.record)
        canonical_json = json.dumps(
            parsed, sort_keys=True, separators=(",", ":"), ensure_ascii=False
        )
        assert row.record == canonical_json
    assert '"arguments":{"city":"Köln","days":2}' in records[1].record


def test_reports_validation_errors_without_dropping_messages(records):
    assert records[2].problems == [
        "back: dependency_cycle",
        "bad: invalid_arguments $.city: required",
        "bad: invalid_arguments $.days: maximum",
        "bad: missing_result",
        "cut: duplicate_result",
        "cut: malformed_arguments",
        "early: unmet_dependency",
        "late: duplicate_call_id",
        "late: unknown_tool",
        "loop: dependency_cycle",
        "missing_result",
        "stray: orphan_result",
    ]
    assert (records[2].valid, records[2].n_calls, records[2].n_messages) == (
        False,
        8,
        11,
    )


def test_handles_nulls_ties_and_duplicate_rows(records):
    first, *tied = summarize_messages(records[None].record)
    assert (first, sorted(map(len, tied))) == (None, [0, 2_000_000])
    assert summarize_messages(records["last"].record) == ["last"]


def test_splits_long_conversation_into_ordered_records(spark, tools):
    rows = [make_message(1, turn, f"turn {turn}") for turn in range(-5, 25)]
    rows += [
        make_message(1, turn, f"tied {i}") for turn in (12, None) for i in range(60)
    ]
    messages = make_df(spark, rows, MESSAGES_SCHEMA).drop("tool_calls", "tool_call_id")

    def collect_chunks(**limits) -> list[list]:
        records = format_conversations(messages, tools, **limits)
        sorted_rows = records.orderBy(F.asc_nulls_last("first_turn"), "piece").collect()
        return [summarize_messages(row.record) for row in sorted_rows]

    small_chunks = collect_chunks(turns_per_record=10, messages_per_record=10)
    assert sum(small_chunks, []) == sum(collect_chunks(), [])
    assert sum(map(len, small_chunks)) == len(rows)
    assert max(map(len, small_chunks)) <= 20


def test_empty_input_returns_no_records(spark, tools):
    assert (
        format_conversations(
            make_df(spark, [], MESSAGES_SCHEMA), tools.limit(0)
        ).collect()
        == []
    )


def test_schema_rules_apply_at_any_depth(spark):
    expected = {
        '{"city": "Oslo", "days": null, "unit": {"a": 2, "b": 1}, "stops": [{"at": true}]}': [],
        '{"city": 12, "days": 1.5, "unit": "1"}': [
            "$.city: type",
            "$.days: type",
            "$.unit: enum",
        ],
        '{"city": "O", "days": 0}': ["$.city: minLength", "$.days: minimum"],
        '{"city": "Ouagadougou", "days": "9"}': ["$.city: maxLength", "$.days: type"],
        '{"town": "Oslo"}': ["$.city: required", "$.town: additionalProperties"],
        '{"city": "Oslo", "stops": []}': ["$.stops: minItems"],
        '{"city": null, "stops": [{"at": 1}, {}, 7]}': [
            "$.city: type",
            "$.stops: maxItems",
            "$.stops[1].at: required",
            "$.stops[0].at: type",
        ],
        "[]": ["$: type"],
    }
    violations = find_schema_violations(
        F.parse_json("json"), F.parse_json(F.lit(json.dumps(FORECAST_SCHEMA)))
    )
    actual = (
        make_df(spark, zip(expected), "json string")
        .select("json", violations)
        .collect()
    )
    assert dict(actual) == expected


def test_validates_refs_composition_and_other_keywords(spark):
    tree_schema = {
        "$ref": "#/$defs/a~1node",
        "$defs": {
            "a/node": {
                "properties": {
                    "size": {"type": "integer"},
                    "below": {"items": {"$ref": "#/$defs/a~1node"}},
                }
            }
        },
    }
    nullable_schema = {"anyOf": [{"type": "null"}, {"type": "string", "minLength": 2}]}
    one_of_schema = {"oneOf": [{"multipleOf": 2}, {"multipleOf": 3}]}
    nested_schema = {
        "items": {
            "anyOf": [{"type": "boolean"}, {"required": ["n"], "not": nullable_schema}]
        }
    }
    cyclic_schema = {"anyOf": [{"$ref": "#"}, {"$ref": "#"}]}
    tuple_schema = {
        "prefixItems": [{"const": "x"}, {"$ref": "#/prefixItems/0"}],
        "items": False,
    }
    cases = [
        (tree_schema, {"below": [{"below": [{"size": 1}]}]}, []),
        (
            tree_schema,
            {"below": [{}, {"below": [{"size": "1"}]}]},
            ["$.below[1].below[0].size: type"],
        ),
        (nullable_schema, None, []),
        (nullable_schema, "ab", []),
        (nullable_schema, "a", ["$: anyOf"]),
        *(
            (one_of_schema, n, [] if n in (4, 9) else ["$: oneOf"])
            for n in (4, 5, 6, 9)
        ),
        (
            nested_schema,
            [True, {"n": 1}, {}, "ab", "a"],
            ["$[2]: anyOf", "$[3]: anyOf"],
        ),
        (
            {"allOf": [{"minimum": 3}, {"not": {"const": 2}}]},
            2,
            ["$: minimum", "$: not"],
        ),
        ({"$ref": "#/absent"}, 1, ["$: $ref"]),
        ({"$ref": "other.json"}, 1, ["$: $ref"]),
        ({"$ref": "#"}, 1, ["$: $ref"]),
        (cyclic_schema, 1, ["$: anyOf"]),
        (tuple_schema, ["x", "x"], []),
        (tuple_schema, ["x", "y", "z"], ["$[1]: const", "$[2]: false"]),
        (
            {"additionalProperties": {"type": "number"}},
            {"a": 1, "b": "2"},
            ["$.b: type"],
        ),
        (
            {"uniqueItems": True},
            [{"a": 1, "b": 2}, {"b": 2, "a": 1}],
            ["$: uniqueItems"],
        ),
        ({"uniqueItems": True}, [1, "1"], []),
        ({"exclusiveMinimum": 0, "exclusiveMaximum": 1}, 1, ["$: exclusiveMaximum"]),
        ({"exclusiveMinimum": True, "multipleOf": 0}, 1, []),
        ({"multipleOf": 0.1}, 0.3, []),
        (True, 1, []),
    ]
    assert_violations(spark, cases)


def test_validates_patterns_and_formats(spark):
    examples_by_format = {
        "date": ("2024-02-29", "2023-02-29"),
        "time": ("23:59:60.5+01:00", "24:00:00Z"),
        "date-time": ("2024-03-05T17:04:09Z", "2024-03-05 17:04:09"),
        "email": ("kim@example.org", "kim at example.org"),
        "ipv4": ("192.0.2.255", "192.0.2.256"),
        "uri": ("https://example.org/a?b", "example.org/a"),
        "uuid": (
            "00000000-0000-4000-A000-00000000000f",
            "00000000-0000-4000-a000-00000000000f\n",
        ),
    }
    cases = [
        ({"pattern": "b+"}, "abbc", []),
        ({"pattern": "^$"}, "", []),
        ({"pattern": "^b"}, "abbc", ["$: pattern"]),
        ({"pattern": "^b", "format": "date"}, 12, []),
        ({"pattern": "("}, "(", ["$: pattern"]),
        ({"pattern": "^[ab]+$"}, "ab" * 500_000, []),
        ({"pattern": "^(a|bc?)+$"}, "ab" * 500_000, ["$: pattern"]),
        ({"format": "colour"}, "anything", []),
    ]
    for name, (valid, invalid) in examples_by_format.items():
        cases += [
            ({"format": name}, valid, []),
            ({"format": name}, invalid, ["$: format"]),
        ]
    assert_violations(spark, cases)


def test_validates_conditional_object_and_array_keywords(spark):
    headers_schema = {
        "properties": {"x-id": {"minimum": 1}},
        "patternProperties": {"^x-": {"type": "integer"}, "(": True},
        "additionalProperties": False,
    }
    mixed_schema = {
        "patternProperties": {"^n": {"type": "number"}},
        "additionalProperties": {"const": ""},
    }
    payment_schema = {
        "if": {"properties": {"by": {"const": "card"}}},
        "then": {"required": ["number"]},
        "else": {"required": ["account"]},
    }
    contains_schema = {"contains": {"minimum": 5}, "maxContains": 2}
    cases = [
        (headers_schema, {"x-id": 1, "x-retries": 2}, []),
        (headers_schema, {"x-id": 0.5}, ["$.x-id: minimum", "$.x-id: type"]),
        (headers_schema, {"y": 1}, ["$.y: additionalProperties"]),
        (mixed_schema, {"n": 1, "a": "", "b": 1}, ["$.b: const"]),
        (
            {"propertyNames": {"maxLength": 2}},
            {"a": "long", "abc": 1},
            ["$.abc (name): maxLength"],
        ),
        ({"minProperties": 1}, {}, ["$: minProperties"]),
        ({"minProperties": 1}, [], []),
        ({"maxProperties": 1}, {"a": 1, "b": 2}, ["$: maxProperties"]),
        (
            {"dependentRequired": {"a": ["b"], "c": ["d"]}},
            {"a": 1},
            ["$.b: dependentRequired"],
        ),
        (payment_schema, {"by": "card", "number": 1}, []),
        (payment_schema, {"by": "card", "account": 1}, ["$: if"]),
        (payment_schema, {"by": "bank", "account": 1}, []),
        (payment_schema, {"by": "bank", "number": 1}, ["$: if"]),
        ({"if": True, "then": {"if": False, "else": False}}, 1, ["$: if"]),
        ({"if": False, "then": False}, 1, []),
        (contains_schema, [1, 5], []),
        (contains_schema, [], ["$: contains"]),
        (contains_schema, [5, 6, 7], ["$: contains"]),
        (contains_schema, "no array", []),
        ({"contains": False, "minContains": 0}, [1], []),
    ]
    assert_violations(spark, cases)
