"""Tests for tool call linking, ordering and validation, using synthetic conversations and tools."""

import json

from pyspark.sql.functions import array_sort, col, lit

from labscreen.llm.chat import format_conversations
from labscreen.llm.json_schema import parse_schema, parse_json_strict, find_violations
from labscreen.operators.columns import create_literal_df
from tests.llm.corpus import table
from tests.support.compare import assert_rows
from tests.support.sessions import physical_plan

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
MESSAGES_SCHEMA = (
    f"{TURNS_SCHEMA}, tool_calls array<struct<id: string, name: string, arguments: string>>, "
    "tool_call_id string"
)
STOP_JSON_SCHEMA = {
    "type": "object",
    "required": ["city"],
    "properties": {"city": {"minLength": 2}},
}
TRIP_JSON_SCHEMA = {
    "type": "object",
    "required": ["days"],
    "additionalProperties": False,
    "properties": {
        "days": {"type": "integer", "minimum": 1, "maximum": 9},
        "by": {"enum": ["rail", 2, None]},
        "note": {"type": ["string", "null"], "maxLength": 3},
        "stops": {
            "type": "array",
            "minItems": 1,
            "maxItems": 2,
            "items": STOP_JSON_SCHEMA,
        },
    },
}


def tools(spark):
    rows = [
        ("f", None),
        ("trip", json.dumps(TRIP_JSON_SCHEMA)),
        ("trip", json.dumps(TRIP_JSON_SCHEMA)),
        ("bad", "{"),
    ]
    return create_literal_df(
        spark, [*rows, (None, None)], "name string, parameters string"
    )


def make_tool_call_message(conv_id, turn, *tool_calls):
    return conv_id, turn, "assistant", None, list(tool_calls), None


def make_tool_result_message(conv_id, turn, call_id, text="done"):
    return conv_id, turn, "tool", text, None, call_id


def test_orders_tool_calls_by_dependency_and_interleaves_results(cluster):
    last_call = ("c", "f", '{"z": "${b.id}", "a": ["${a}", 1.50]}')
    rows = [
        (1, 0, "user", 'Say "é"\n', None, None),
        make_tool_call_message(
            1,
            1,
            last_call,
            ("b", "f", '{ "x" : "${a}" }'),
            ("a", "trip", '{"days": 2}'),
        ),
        (1, 2, "user", "Still there?", [], None),
        *(
            make_tool_result_message(1, 3, "c", "C"),
            make_tool_result_message(1, 4, "a", "A"),
            make_tool_result_message(1, 5000, "b", "B"),
        ),
    ]
    expected = [
        {"role": "user", "content": 'Say "é"\n'},
        {"role": "assistant", "content": ""},
        {"role": "tool_call", "id": "a", "name": "trip", "arguments": {"days": 2}},
        {"role": "tool", "id": "a", "content": "A"},
        {"role": "tool_call", "id": "b", "name": "f", "arguments": {"x": "${a}"}},
        {"role": "tool", "id": "b", "content": "B"},
        {
            "role": "tool_call",
            "id": "c",
            "name": "f",
            "arguments": json.loads(last_call[2]),
        },
        {"role": "tool", "id": "c", "content": "C"},
        {"role": "user", "content": "Still there?"},
    ]
    canonical_json = json.dumps(
        expected, sort_keys=True, separators=(",", ":"), ensure_ascii=False
    )
    result_df = format_conversations(
        table(cluster, rows + rows[::-1], MESSAGES_SCHEMA), tools(cluster)
    )
    assert_rows(result_df, [(1, 0, 9, 3, [], canonical_json)])
    assert "ShuffledHashJoin" in physical_plan(
        result_df
    ) and "Python" not in physical_plan(result_df)


def test_reports_validation_errors_without_dropping_messages(spark):
    def make_calls_with_results(conv_id, *tool_calls):
        return [
            make_tool_call_message(conv_id, 0, *tool_calls),
            *(make_tool_result_message(conv_id, 1, call[0]) for call in tool_calls),
        ]

    simple_call = ("a", "f", "{}")
    dependent_call = ("a", "f", '["${b}"]')
    rows = [
        make_tool_call_message(1, 0, simple_call),
        make_tool_result_message(2, 0, "a"),
        *(
            *make_calls_with_results(3, simple_call),
            make_tool_result_message(3, 2, "a", "again"),
        ),
        *make_calls_with_results(4, simple_call, ("a", "f", "[]")),
        *make_calls_with_results(5, dependent_call, ("b", "f", '["${a}"]')),
        *make_calls_with_results(6, ("a", "nothing", "{}"), ("b", "bad", "{}")),
        *make_calls_with_results(7, ("a", "f", '{"x": 1} and more')),
        *make_calls_with_results(8, ("a", "trip", '{"days": 10}')),
        *make_calls_with_results(9, dependent_call),
        *(
            *make_calls_with_results(10, dependent_call),
            make_tool_call_message(10, 2, ("b", "f", "{}")),
            make_tool_result_message(10, 3, "b"),
        ),
        *(
            make_tool_call_message(11, 0, (None, None, None), None),
            make_tool_result_message(11, 1, None),
        ),
    ]
    results = format_conversations(
        table(spark, rows, MESSAGES_SCHEMA), tools(spark)
    ).collect()
    assert all(len(json.loads(row.json)) == row.n_messages for row in results)
    assert {row.conv_id: (row.n_messages, row.problems) for row in results} == {
        1: (2, ["a: call without result"]),
        2: (1, ["a: result without call"]),
        3: (4, ["a: several results"]),
        4: (4, ["a: repeated id"]),
        5: (5, ["a: circular reference", "b: circular reference"]),
        6: (5, ["a: unknown tool", "b: schema is not JSON"]),
        7: (3, ["a: arguments are not JSON"]),
        8: (3, ["a: $.days: maximum"]),
        9: (3, ["a: reference to no call"]),
        10: (6, ["a: reference to a later turn"]),
        11: (3, ["call without result", "unknown tool", "result without call"]),
    }


def test_plain_chats_handle_nulls_and_split_long_conversations(spark):
    null_key_problems = ["no conversation or turn"]
    rows = [(1, turn, "user", "more") for turn in range(250)]
    rows += [(2, 0, None, None), (2, 0, "user", "x" * 3_000_000)]
    rows += [(None, 0, "user", "a"), (None, 0, "user", "b"), (3, None, "user", "c")]
    result_df = format_conversations(
        table(spark, rows, TURNS_SCHEMA), tools(spark), turns_per_record=100
    )
    assert_rows(
        result_df.select("conv_id", "part", "n_messages", "problems"),
        [(1, 0, 100, []), (1, 1, 100, []), (1, 2, 50, []), (2, 0, 2, ["no role"])]
        + [
            (None, 0, 1, null_key_problems),
            (None, 0, 1, null_key_problems),
            (3, None, 1, null_key_problems),
        ],
    )


def test_splits_skewed_turns_and_calls_without_losing_messages(cluster):
    rows = [(1, 0, "user", f"m{n}", None, None) for n in range(300)]
    rows += [make_tool_call_message(2, 0, ("a", "f", "{}"))]
    rows += [make_tool_result_message(2, 1000 * n, "a", f"m{n}") for n in range(300)]
    rows += [(3, 0, "user", "m0", None, None)] * 300
    rows += [(4, 1000 * (n // 50), "user", f"m{n}", None, None) for n in range(300)]
    messages_df = table(cluster, rows, MESSAGES_SCHEMA)
    results = format_conversations(
        messages_df, tools(cluster), max_messages=50
    ).collect()

    contents = [
        (row.conv_id, m.get("content")) for row in results for m in json.loads(row.json)
    ]
    assert sorted(pair for pair in contents if pair[1]) == sorted(
        {(r[0], r[3]) for r in rows if r[3]}
    )
    assert max(row.n_messages for row in results) < 75
    assert all(
        ("too many messages" in row.problems) == (row.conv_id < 3) for row in results
    )


def test_validates_schema_keywords_at_any_depth(spark):
    cases = {
        '{"days": 9.0, "by": null, "note": null, "stops": [{"city": "Ur"}]}': [],
        '{"days": 1, "by": 2}': [],
        "{}": ["$.days: required"],
        "[]": ["$: type"],
        '{"days": "3", "by": "2"}': ["$.by: enum", "$.days: type"],
        '{"days": 0.5}': ["$.days: minimum", "$.days: type"],
        '{"days": true, "x": null}': ["$.days: type", "$.x: not allowed"],
        '{"days": 1, "note": "long", "stops": []}': [
            "$.note: maxLength",
            "$.stops: minItems",
        ],
        '{"days": 1, "stops": [{}, {"city": "U"}, 3]}': [
            "$.stops: maxItems",
            "$.stops[0].city: required",
            "$.stops[1].city: minLength",
            "$.stops[2]: type",
        ],
    }
    values_df = create_literal_df(spark, zip(cases), "value string")
    violations = find_violations(
        parse_json_strict(col("value")), parse_schema(lit(json.dumps(TRIP_JSON_SCHEMA)))
    )
    assert_rows(values_df.select("value", array_sort(violations)), cases.items())


def test_validates_refs_and_combinators_and_reports_unchecked_keywords(spark):
    string_schema, max_schema, link_ref = (
        {"type": "string"},
        {"maximum": 5},
        {"$ref": "#/$defs/a~1link"},
    )
    node_schema = {
        "properties": {"n": max_schema, "next": {"anyOf": [link_ref, {"type": "null"}]}}
    }
    linked_list_schema = {**link_ref, "$defs": {"a/link": node_schema}}
    tree_schema = {"type": "array", "items": {"$ref": "#"}}
    one_of_schema = {"oneOf": [{"type": "integer"}, max_schema]}
    cases = [
        (linked_list_schema, {"next": {"next": {"next": {"n": 5, "next": None}}}}, []),
        (
            linked_list_schema,
            {"n": 6, "next": {"next": {"next": {"n": 6}}}},
            ["$.n: maximum", "$.next: anyOf"],
        ),
        (tree_schema, [[], [[[[[1]]]]]], ["$[1][0][0][0][0][0]: type"]),
        ({"items": one_of_schema}, [7, 1.5, 3, 7.5], ["$[2]: oneOf", "$[3]: oneOf"]),
        (
            {"items": {"not": {"anyOf": [string_schema, {"const": None}]}}},
            [1, None],
            ["$[1]: not"],
        ),
        (
            {"allOf": [string_schema, max_schema, {"$ref": "#/allOf/1"}]},
            6,
            ["$: maximum", "$: type"],
        ),
        ({"anyOf": [{"$ref": "#"}, {"$ref": "#"}], **max_schema}, 1, []),
        (
            {"items": {"const": {"a": 1, "b": 2}}},
            [{"b": 2, "a": 1}, None],
            ["$[1]: const"],
        ),
        ({"exclusiveMinimum": 1, "exclusiveMaximum": 2}, 1, ["$: exclusiveMinimum"]),
        ({"exclusiveMinimum": 1, "exclusiveMaximum": 2}, 2, ["$: exclusiveMaximum"]),
        ({"items": {"uniqueItems": True}}, [[1, "1"], [[], []]], ["$[1]: uniqueItems"]),
        ({"anyOf": [{"pattern": "^a"}, max_schema]}, "b", ["$: pattern unchecked"]),
        ({"$ref": "#/$defs/absent"}, 1, ["$: $ref unchecked"]),
        ({"$ref": "other.json"}, 1, ["$: $ref unchecked"]),
    ]
    expected = [
        (json.dumps(schema), json.dumps(value), errors)
        for schema, value, errors in cases
    ]
    cases_df = create_literal_df(
        spark, [row[:2] for row in expected], "schema string, value string"
    )
    violations = find_violations(
        parse_json_strict(col("value")), parse_schema(col("schema"))
    )
    assert_rows(cases_df.select("*", array_sort(violations)), expected)


def test_strict_parsing_requires_one_complete_json_value(spark):
    invalid_values = [None, "", "{", "1,2", "{}] x", '{"a": 1, "a": 2}', "{'a': 1}"]
    values_df = create_literal_df(
        spark, zip([*invalid_values, "null", " [1] "]), "value string"
    )
    assert_rows(
        values_df.filter(parse_json_strict(col("value")).isNotNull()),
        [("null",), (" [1] ",)],
    )


def test_empty_input_returns_no_records(spark):
    assert (
        format_conversations(
            table(spark, [], MESSAGES_SCHEMA), tools(spark).limit(0)
        ).collect()
        == []
    )
