"""Tool call tests. All chat turns, calls and results are synthetic."""

import json
import random
import re
from functools import cache

import pytest
from pyspark.sql import functions as F

from starmart.llm.call_order import compute_dependency_depths
from starmart.llm.json_values import canonicalize_json, find_schema_violations
from starmart.llm.tool_calls import format_chats, join_calls_with_results
from tests.support import (
    create_df,
    get_executed_plan,
    collect_records,
    collect_sorted_rows,
)

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
CALLS_SCHEMA = (
    "conv_id long, turn long, call_id string, tool string, arguments string, "
    "depends_on array<string>"
)
RESULTS_SCHEMA = "conv_id long, call_id string, content string"

FORECAST_SCHEMA = {
    "type": "object",
    "required": ["city"],
    "additionalProperties": False,
    "properties": {
        "city": {"type": "string", "minLength": 1, "pattern": "^[A-Z]"},
        "days": {"type": ["integer", "null"], "minimum": 1, "maximum": 7},
        "unit": {"enum": ["C", "F"]},
        "stops": {
            "type": "array",
            "maxItems": 2,
            "items": {"required": ["at"], "type": "object"},
        },
    },
}
TOOL_SCHEMAS = {"forecast": FORECAST_SCHEMA, "ping": {}}


def make_ping_call(call_id, *depends_on, conv_id=1, turn=1):
    return conv_id, turn, call_id, "ping", "{}", list(depends_on)


def table(spark, rows, schema):
    conflicting_columns = {
        name: F.lit("mine")
        for name in ("link", "depth", "faults", "parent", "messages")
    }
    return create_df(spark, rows, schema).withColumns(conflicting_columns)


def run_format_chats(spark, turns, calls, results, **options):
    tables = (
        table(spark, *args)
        for args in (
            (turns, TURNS_SCHEMA),
            (calls, CALLS_SCHEMA),
            (results, RESULTS_SCHEMA),
        )
    )
    return format_chats(*tables, TOOL_SCHEMAS, **options)


def to_canonical_json(value):
    return json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False)


def test_validates_arguments_at_every_nesting_level(spark):
    cases = {
        '{"city": "Oslo", "days": 2.0, "unit": "C", "stops": [{"at": 1}]}': [],
        '{"city": "Oslo", "days": null}': [],
        "[1]": ["$: type"],
        '{"days": "2", "x": 1}': [
            "$: additionalProperties",
            "$.city: required",
            "$.days: type",
        ],
        '{"city": "", "unit": "K"}': [
            "$.city: minLength",
            "$.city: pattern",
            "$.unit: enum",
        ],
        '{"city": null, "days": 7.5}': [
            "$.city: type",
            "$.days: type",
            "$.days: maximum",
        ],
        '{"city": "A", "stops": [{}, 1, {}]}': [
            "$.stops: maxItems",
            "$.stops[].at: required",
            "$.stops[]: type",
        ],
    }
    texts_df = create_df(spark, [(text,) for text in cases], "text string")
    violations_df = texts_df.select(
        "text",
        find_schema_violations(F.parse_json("text"), FORECAST_SCHEMA).alias("found"),
    )
    assert dict(collect_sorted_rows(violations_df)) == cases
    with pytest.raises(ValueError, match="oneOf"):
        find_schema_violations(F.parse_json("text"), {"oneOf": []})


def test_canonical_json(spark):
    cases = {
        ' {"b": [1.50, {"z": null, "y": "\\u00e9"}], "a": 2.0} ': (
            '{"a":2,"b":[1.5,{"y":"é","z":null}]}'
        ),
        '{"a": 1, "a": 2}': None,
        "{oops": None,
    }
    texts_df = create_df(spark, [(text,) for text in cases], "text string")
    assert (
        dict(
            collect_sorted_rows(
                texts_df.select("text", canonicalize_json(F.col("text")).alias("found"))
            )
        )
        == cases
    )


def test_formats_chat_in_dependency_order_without_python_udfs(spark):
    turns = [(1, 1, "assistant", 'Sunny, "warm".\n'), (1, 0, "user", "Weather?")] * 2
    calls = [
        (1, 1, "a", "forecast", '{"days": 2, "city": "Köln"}', ["z"]),
        make_ping_call("z"),
        make_ping_call("z"),
    ]
    result = run_format_chats(spark, turns, calls, [(1, "a", "sunny"), (1, "z", None)])
    assert not re.search("Python|Pandas|Arrow", get_executed_plan(result))
    forecast_call = {"role": "assistant", "name": "forecast", "call_id": "a"}
    messages = [
        {"role": "user", "content": "Weather?"},
        {"role": "assistant", "name": "ping", "arguments": {}, "call_id": "z"},
        {"role": "tool", "content": None, "call_id": "z"},
        {**forecast_call, "arguments": {"city": "Köln", "days": 2}},
        {"role": "tool", "content": "sunny", "call_id": "a"},
        {"role": "assistant", "content": 'Sunny, "warm".\n'},
    ]
    assert collect_sorted_rows(result) == [
        (1, 0, 6, 2, [], to_canonical_json(messages))
    ]


def test_depth_equals_longest_dependency_chain(spark):
    rng = random.Random(1)
    parents = {
        f"c{n}": [f"c{p}" for p in range(n) if rng.random() < 0.06] for n in range(40)
    }
    expected_depth = cache(
        lambda call: max(
            (expected_depth(parent) + 1 for parent in parents[call]), default=0
        )
    )
    calls_df = table(
        spark, [make_ping_call(call, *parents[call]) for call in parents], CALLS_SCHEMA
    )
    joined_df = join_calls_with_results(
        calls_df, table(spark, [], RESULTS_SCHEMA), TOOL_SCHEMAS
    )
    assert "ShuffledHashJoin" in get_executed_plan(joined_df)
    assert dict(collect_sorted_rows(joined_df, "call_id", "depth")) == {
        call: expected_depth(call) for call in parents
    }


@pytest.mark.parametrize("max_in_row", [2, 100])
def test_depths_are_independent_of_max_in_row(spark, max_in_row):
    edges = [(1, *pair) for pair in ("ba", "cb", "ca", "xy", "yx", "zx", "za")] + [
        (2, "q", "p")
    ]
    edges = create_df(spark, edges, "graph int, link string, parent string")
    depths_df = compute_dependency_depths(edges, max_in_row)
    expected = {"b": 1, "c": 2, "q": 1, "x": None, "y": None, "z": None}
    assert dict(collect_sorted_rows(depths_df, "link", "depth")) == expected


def test_invalid_calls_are_retained_and_flagged(spark, like_a_cluster):
    answered_calls = [
        make_ping_call("x", "y"),
        make_ping_call("y", "x"),
        make_ping_call("below", "x"),
        make_ping_call("lost", "nowhere", None),
    ]
    answered_calls += [
        make_ping_call("early", "late"),
        make_ping_call("late", "lost", turn=2),
        make_ping_call("free", conv_id=None),
    ]
    answered_calls += [
        (1, None, "broken", "ping", "{oops", None),
        (1, 1, "odd", None, "{}", None),
    ]
    calls = [
        *answered_calls,
        make_ping_call("silent"),
        make_ping_call("twice"),
        make_ping_call("twice", turn=3),
        make_ping_call(None),
    ]
    results = [(call[0], call[2], "ok") for call in answered_calls] + [
        (1, "twice", ""),
        (2, "x", ""),
    ]
    joined_df = join_calls_with_results(
        table(spark, calls, CALLS_SCHEMA),
        table(spark, results, RESULTS_SCHEMA),
        TOOL_SCHEMAS,
    )
    assert collect_sorted_rows(joined_df, "conv_id", "call_id", "depth", "faults") == [
        (None, "free", 0, []),
        (1, None, 0, ["ambiguous_id"]),
        (1, "below", None, ["circular_dependency"]),
        (1, "broken", 0, ["invalid_json"]),
        (1, "early", 0, ["unmet_dependency"]),
        (1, "late", 0, []),
        (1, "lost", 0, ["unmet_dependency"]),
        (1, "odd", 0, ["unknown_tool"]),
        (1, "silent", 0, ["missing_result"]),
        (1, "twice", None, ["ambiguous_id"]),
        (1, "twice", 0, ["ambiguous_id"]),
        (1, "twice", 0, ["ambiguous_id"]),
        (1, "x", None, ["circular_dependency"]),
        (1, "y", None, ["circular_dependency"]),
        (2, "x", None, ["missing_call"]),
    ]


def test_splits_long_conversation_without_data_loss(spark, like_a_cluster):
    texts = [f"turn {i}" for i in range(300)] + ["x" * 1_000_000]
    turns = [(None, i, "user", text) for i, text in enumerate(texts)]
    turns += [
        (None, None, None, None),
        (2, 0, "user", "tie"),
        (2, 0, "user", "also tie"),
    ]
    result = run_format_chats(spark, turns, [], [], part_bytes=1000).orderBy(
        "conv_id", "part"
    )
    *parts, tied_turns_row = collect_records(result)
    contents = [
        message["content"] for row in parts for message in json.loads(row["transcript"])
    ]
    assert len(parts) > 10 and contents == [*texts, None]
    assert (
        parts[-1]["faults"] == ["incomplete_turn"] and tied_turns_row["n_messages"] == 2
    )


def random_chats(count):
    """Generate turns, calls and results with cycles, ties, nulls and dangling references.

    Call IDs are unique within each conversation.
    """
    rng = random.Random(2)
    turns, calls, results = [], [], []
    for conv_id in range(count):
        call_ids = [f"c{i}" for i in range(rng.randint(1, 12))]
        for call_id in call_ids:
            parents = rng.sample([*call_ids, "nowhere", None], rng.randint(0, 2))
            calls.append(
                make_ping_call(
                    call_id, *parents, conv_id=conv_id, turn=rng.choice([1, 2, None])
                )
            )
        answered_ids = rng.sample([*call_ids, "nowhere"], len(call_ids))
        results += [
            (conv_id, call_id, rng.choice(["ok", None])) for call_id in answered_ids
        ]
        for _ in range(4):
            turn = rng.choice([1, 2, None])
            text = rng.choice(["a", "b", None])
            turns.append((conv_id, turn, "user", text))
    return turns, calls, results


def test_duplicate_calls_do_not_change_transcripts(spark):
    turns, calls, results = random_chats(60)
    baseline = collect_sorted_rows(run_format_chats(spark, turns, calls, results))
    assert baseline == collect_sorted_rows(
        run_format_chats(spark, turns, calls * 2, results)
    )
    assert {fault for row in baseline for fault in row[4]} == {
        "circular_dependency",
        "incomplete_turn",
        "missing_call",
        "missing_result",
        "unmet_dependency",
    }


@pytest.mark.parametrize("conv_id", [1, None])
def test_orders_long_dependency_chain(spark, conv_id):
    call_ids = [f"c{n}" for n in random.Random(3).sample(range(400), 400)]
    calls = [
        make_ping_call(call_id, *call_ids[:i][-1:], conv_id=conv_id)
        for i, call_id in enumerate(call_ids)
    ]
    (row,) = collect_records(run_format_chats(spark, [], calls, []))
    assert [message["call_id"] for message in json.loads(row["transcript"])] == call_ids


def test_part_size_includes_json_escapes(spark):
    turns = [(1, i, "user", "\x01" * 200) for i in range(3)]
    assert collect_sorted_rows(
        run_format_chats(spark, turns, [], [], part_bytes=1200), "part"
    ) == [(0,), (1,), (2,)]


def test_empty_tables(spark):
    assert run_format_chats(spark, [], [], []).collect() == []
