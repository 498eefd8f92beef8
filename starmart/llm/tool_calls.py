"""Format conversations that contain assistant tool calls, using only DataFrame functions.

The inputs are three tables; any other columns are ignored:

- ``turns``: conv_id, turn, role, text
- ``calls``: conv_id, turn, call_id, tool, arguments (JSON text), depends_on (array of call ids)
- ``results``: conv_id, call_id, content

Conversations known to be small and to have valid ids take two shuffles: one to join calls with
results, and one to aggregate each conversation into a row, where it is sorted. The rest fall back
to a distributed sort, so no task holds a whole conversation. Both paths give the same result.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.call_order import (
    depths_in_row,
    compute_dependency_depths,
    find_id_positions,
)
from starmart.llm.json_values import Schema, find_schema_violations
from starmart.llm.rows import evaluate_once, materialize_to_scratch
from starmart.operators.lookup import lookup
from starmart.operators.slices import (
    RunningSum,
    partition_into_slices,
    with_sliced_windows,
)

PART_BYTES = 1 << 20

_TURN_COLUMNS = ("conv_id", "turn", "role", "text")
_CALL_COLUMNS = ("conv_id", "turn", "call_id", "tool", "arguments", "depends_on")
_RESULT_COLUMNS = ("conv_id", "call_id", "content")
_SORT_LAST = 2**63 - 1

# Upper bounds on the JSON size of one escaped byte and of a message's keys.
_ESCAPE_BYTES = 6
_FRAME_BYTES = 80


def _call_join_key(call_id: Column) -> Column:
    return F.to_json(F.struct("conv_id", call_id.alias("call_id")))


def _flag_names(**conditions: Column) -> Column:
    return F.array_compact(
        F.array(*(F.when(condition, name) for name, condition in conditions.items()))
    )


def _with_join_keys(
    calls: DataFrame, results: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Deduplicate rows and add a join key, ``link``, shared by at most one call and one result.

    Rows with a null or ``ambiguous`` id get a unique key, which prevents join skew.
    """
    sides = {
        name: materialize_to_scratch(
            df.select(*columns)
            .distinct()
            .withColumn("link", _call_join_key(F.col("call_id")))
        )
        for name, df, columns in (
            ("call", calls, _CALL_COLUMNS),
            ("result", results, _RESULT_COLUMNS),
        )
    }
    duplicate_keys = (
        df.groupBy("link").count().filter("count > 1") for df in sides.values()
    )
    duplicate_keys = reduce(DataFrame.union, duplicate_keys).select(
        "link", F.lit(True).alias("ambiguous")
    )
    duplicate_keys = materialize_to_scratch(duplicate_keys.distinct())

    def disambiguate_keys(name: str) -> DataFrame:
        unique_key = F.concat(
            F.lit(name), F.sha2(F.to_json(F.struct(*sides[name].columns)), 256)
        )
        is_ambiguous = F.isnotnull("ambiguous") | F.isnull("call_id")
        return lookup(sides[name], duplicate_keys, "link").withColumns(
            {
                "link": F.when(is_ambiguous, unique_key).otherwise(F.col("link")),
                "ambiguous": is_ambiguous,
            }
        )

    return materialize_to_scratch(disambiguate_keys("call")), disambiguate_keys(
        "result"
    )


def _with_dependency_depth(calls: DataFrame) -> DataFrame:
    """Add each call's dependency ``depth`` within its turn, and flag invalid dependencies."""
    edges = calls.select(
        "link", "conv_id", "turn", F.explode("depends_on").alias("parent")
    )
    turn = F.coalesce("turn", F.lit(_SORT_LAST))
    graph_id = F.xxhash64("conv_id", turn).alias("graph")
    edges = edges.select(
        graph_id, "link", "turn", _call_join_key(F.col("parent")).alias("parent")
    )
    parents = calls.selectExpr(
        "link AS parent", f"coalesce(turn, {_SORT_LAST}) AS parent_turn"
    )
    edges = materialize_to_scratch(lookup(edges, parents, "parent"))
    unmet_edges = edges.filter(F.isnull("parent_turn") | (F.col("parent_turn") > turn))
    depths = compute_dependency_depths(
        edges.filter(F.col("parent_turn") == turn)["graph", "link", "parent"]
    )
    return (
        calls.join(
            unmet_edges.select("link", F.lit(True).alias("unmet")).distinct(),
            "link",
            "left",
        )
        .join(depths, "link", "left")
        .withColumn("depth", F.when(F.isnull("waits"), 0).otherwise(F.col("depth")))
    )


def _validate_arguments(arguments: Column, schemas: Mapping[str, Schema]) -> Column:
    faults = F.when(arguments.isNull(), F.lit(["invalid_json"]))
    for tool, schema in schemas.items():
        faults = faults.when(
            F.col("tool") == tool, find_schema_violations(arguments, schema)
        )
    return faults.otherwise(F.lit(["unknown_tool"]))


def _append_dependency_faults(
    faults: Column, is_unmet: Column, is_circular: Column
) -> Column:
    return F.concat(
        faults, _flag_names(unmet_dependency=is_unmet, circular_dependency=is_circular)
    )


def _validate_and_join_calls(
    calls: DataFrame, results: DataFrame, schemas: Mapping[str, Schema], *join_keys: str
) -> DataFrame:
    """Validate the calls and match them to their results with a full outer hash join."""
    parsed = F.col("parsed")
    validated_calls = (
        calls.withColumn("parsed", F.try_parse_json("arguments"))
        .withColumn("faults", _validate_arguments(parsed, schemas))
        .withColumn(
            "arguments",
            F.to_json(F.coalesce(parsed, F.col("arguments").cast("variant"))),
        )
    )
    join_conditions = [
        F.col(f"call.{key}") == F.col(f"result.{key}") for key in join_keys
    ]
    hinted_results = results.alias("result").hint("shuffle_hash")
    has_call = F.isnotnull("call.ambiguous")
    has_result = F.isnotnull("result.ambiguous")
    is_ambiguous = F.coalesce("call.ambiguous", "result.ambiguous")
    faults = _flag_names(
        ambiguous_id=is_ambiguous,
        missing_result=~is_ambiguous & ~has_result,
        missing_call=~is_ambiguous & ~has_call,
    )
    joined = validated_calls.alias("call").join(hinted_results, join_conditions, "full")
    return joined.select(
        F.coalesce("call.conv_id", "result.conv_id").alias("conv_id"),
        F.coalesce("call.call_id", "result.call_id").alias("call_id"),
        has_call.alias("has_call"),
        *(name for name in calls.columns if name not in results.columns),
        has_result.alias("has_result"),
        "content",
        F.concat(faults, F.coalesce("faults", F.array())).alias("faults"),
    )


def join_calls_with_results(
    calls: DataFrame, results: DataFrame, schemas: Mapping[str, Schema]
) -> DataFrame:
    """Return one row per call with its result, plus one row per unmatched result.

    ``depth`` is 0 for a call with no dependencies in its turn, otherwise their maximum depth plus
    one. ``arguments`` is canonical JSON; text that is not valid JSON is kept as a JSON string.
    ``schemas`` maps each tool to the JSON Schema of its arguments. Invalid rows are never dropped;
    ``faults`` lists their schema violations and any of the following:

    - ``ambiguous_id``: the id is null, or different calls or results share it. They are not joined.
    - ``missing_result``, ``missing_call``
    - ``unmet_dependency``: the call depends on an unknown or ambiguous id, or a later turn's call.
    - ``circular_dependency``: the call is in a cycle or depends on one. Its depth is null.
    - ``invalid_json`` (including null arguments), or else ``unknown_tool`` (including a null name).

    Identical rows are deduplicated, and null is treated as a regular conversation id.
    """
    calls, results = _with_join_keys(calls, results)
    is_circular = F.col("has_call") & F.isnull("depth")
    return (
        _validate_and_join_calls(
            _with_dependency_depth(calls).drop("depends_on", "waits"),
            results,
            schemas,
            "link",
        )
        .withColumn(
            "faults",
            _append_dependency_faults(F.col("faults"), F.col("unmet"), is_circular),
        )
        .drop("unmet")
    )


def _to_json_object(**members: Column) -> Column:
    """Serialize columns as a JSON object with sorted keys and explicit nulls."""
    fields = (members[name].alias(name) for name in sorted(members))
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})


def _turn_sort_key() -> Column:
    return F.coalesce(F.col("turn").cast("long"), F.lit(_SORT_LAST)).alias("turn")


def _build_tool_steps(joined_calls: DataFrame, order_col: Column) -> DataFrame:
    """Build the ``messages`` for each tool call, keeping ``order_col`` to sort it within its turn."""
    # The arguments are already canonical JSON, and their key sorts first.
    other_fields = _to_json_object(
        role=F.lit("assistant"), name=F.col("tool"), call_id=F.col("call_id")
    )
    arguments = F.coalesce("arguments", F.lit("null"))
    call = F.concat(
        F.lit('{"arguments":'), arguments, F.lit(","), F.substr(other_fields, F.lit(2))
    )
    result = _to_json_object(
        role=F.lit("tool"), content=F.col("content"), call_id=F.col("call_id")
    )
    messages = F.array(
        F.when(F.col("has_call"), call), F.when(F.col("has_result"), result)
    )
    return joined_calls.select(
        "conv_id",
        _turn_sort_key(),
        order_col,
        "call_id",
        F.array_compact(messages).alias("messages"),
        F.col("has_call").cast("long").alias("n_calls"),
        "faults",
    )


def _build_turn_steps(turns: DataFrame) -> DataFrame:
    """Build the ``messages`` for each turn, with a depth that sorts after all of its calls."""
    is_incomplete = F.isnull("turn") | F.isnull("role") | F.isnull("text")
    return turns.select(
        "conv_id",
        _turn_sort_key(),
        F.lit(_SORT_LAST).alias("depth"),
        F.array(_to_json_object(role=F.col("role"), content=F.col("text"))).alias(
            "messages"
        ),
        F.lit(0).alias("n_calls"),
        _flag_names(incomplete_turn=is_incomplete).alias("faults"),
    )


def _part_columns(messages: Column, n_calls: Column, faults: Column) -> list[Column]:
    return [
        F.size(messages).cast("long").alias("n_messages"),
        n_calls.cast("long").alias("n_calls"),
        F.sort_array(F.array_distinct(F.flatten(faults))).alias("faults"),
        F.concat(F.lit("["), F.array_join(messages, ","), F.lit("]")).alias(
            "transcript"
        ),
    ]


def _find_fallback_conversations(
    turns: DataFrame, calls: DataFrame, results: DataFrame, part_bytes: int
) -> DataFrame:
    """Find conversations that may exceed ``part_bytes`` or that have a null or duplicate id."""

    def with_size_estimate(df: DataFrame, *text_cols: str) -> DataFrame:
        length = F.octet_length(F.concat_ws("", *text_cols)).cast("long")
        return df.withColumn("bytes", _ESCAPE_BYTES * length + _FRAME_BYTES)

    def with_id_hash(df: DataFrame, side: str) -> DataFrame:
        id_hash = F.when(F.isnotnull("call_id"), F.hash(F.lit(side), "call_id"))
        return df.select(
            "conv_id", "bytes", F.lit(side).alias("side"), id_hash.alias("id")
        )

    calls = calls.withColumn("depends_on", F.col("depends_on").cast("string"))
    row_sizes = (
        with_id_hash(
            with_size_estimate(calls, "call_id", "tool", "arguments", "depends_on"),
            "call",
        )
        .union(
            with_id_hash(with_size_estimate(results, "call_id", "content"), "result")
        )
        .unionByName(
            with_size_estimate(turns, "role", "text")["conv_id", "bytes"],
            allowMissingColumns=True,
        )
    )
    can_format_in_row = (F.sum("bytes") <= part_bytes) & (
        F.count_distinct("id") == F.count("side")
    )
    conversations = row_sizes.groupBy("conv_id").agg(can_format_in_row.alias("fits"))
    return materialize_to_scratch(
        conversations.filter("NOT fits OR conv_id IS NULL").select("conv_id")
    )


def _sort_steps_in_row(steps: Column) -> Column:
    """Sort a conversation's array of steps and append any dependency faults."""

    def get_turn(index: Column) -> Column:
        return F.get(steps, index)["turn"]

    def add_sort_keys(parents: Column) -> Column:
        def filter_same_turn(step_parents: Column, index: Column) -> Column:
            return F.filter(
                step_parents, lambda parent: get_turn(parent) == get_turn(index)
            )

        def build_sortable_step(depth: Column, index: Column) -> Column:
            step = steps[index]
            dependencies_met = F.forall(
                parents[index], lambda parent: get_turn(parent) <= step["turn"]
            )
            faults = _append_dependency_faults(
                step["faults"], ~dependencies_met.eqNullSafe(True), depth.isNull()
            )
            return F.struct(
                step["turn"].alias("turn"),
                F.coalesce(
                    step["depth"],
                    F.when(step["n_calls"] > 0, depth),
                    F.lit(_SORT_LAST - 1),
                ),
                step["call_id"].alias("call_id"),
                F.xxhash64(step["messages"]).alias("tie"),
                step["messages"].alias("messages"),
                faults.alias("faults"),
            )

        return F.transform(
            evaluate_once(F.transform(parents, filter_same_turn), depths_in_row),
            build_sortable_step,
        )

    call_ids = F.transform(
        steps, lambda step: F.when(step["n_calls"] > 0, step["call_id"])
    )
    return F.sort_array(
        evaluate_once(find_id_positions(call_ids, steps["depends_on"]), add_sort_keys)
    )


def _format_in_rows(
    turns: DataFrame,
    calls: DataFrame,
    results: DataFrame,
    schemas: Mapping[str, Schema],
) -> DataFrame:
    calls, results = (
        df.withColumn("ambiguous", F.lit(False)) for df in (calls, results)
    )
    tool_steps = _build_tool_steps(
        _validate_and_join_calls(calls, results, schemas, "conv_id", "call_id"),
        F.col("depends_on"),
    )
    steps = tool_steps.unionByName(_build_turn_steps(turns), allowMissingColumns=True)
    conversations = steps.groupBy("conv_id").agg(
        F.collect_set(F.struct(*steps.drop("conv_id").columns)).alias("steps"),
        F.sum("n_calls").alias("n_calls"),
    )
    return conversations.withColumn("steps", _sort_steps_in_row(F.col("steps"))).select(
        "conv_id",
        F.lit(0).cast("long").alias("part"),
        *_part_columns(
            F.flatten("steps.messages"), F.col("n_calls"), F.col("steps.faults")
        ),
    )


def _format_with_joins(
    turns: DataFrame,
    calls: DataFrame,
    results: DataFrame,
    schemas: Mapping[str, Schema],
    part_bytes: int,
) -> DataFrame:
    depth = F.coalesce("depth", F.lit(_SORT_LAST - 1)).alias("depth")
    tool_steps = _build_tool_steps(
        join_calls_with_results(calls, results, schemas), depth
    )
    steps = tool_steps.unionByName(
        _build_turn_steps(turns).distinct(), allowMissingColumns=True
    )
    tiebreakers = {"tie": F.xxhash64("messages"), "last_tie": F.xxhash64("faults")}
    order_cols = ["turn", "depth", "call_id", *tiebreakers]
    step_bytes = F.octet_length(F.array_join("messages", ","))
    sliced = partition_into_slices(
        materialize_to_scratch(steps.withColumns(tiebreakers)), ["conv_id", *order_cols]
    )
    steps_with_offsets = with_sliced_windows(
        sliced, ["conv_id"], order_cols, end=RunningSum(step_bytes)
    )
    messages = F.flatten(
        F.sort_array(F.collect_list(F.struct("end", "messages")))["messages"]
    )
    parts = steps_with_offsets.groupBy(
        "conv_id", F.floor((F.col("end") - step_bytes) / part_bytes).alias("part")
    )
    return parts.agg(
        *_part_columns(messages, F.sum("n_calls"), F.collect_set("faults"))
    )


def format_chats(
    turns: DataFrame,
    calls: DataFrame,
    results: DataFrame,
    schemas: Mapping[str, Schema],
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Format each conversation as a canonical JSON array of messages in replayable order.

    Returns ``conv_id``, ``part``, ``n_messages``, ``n_calls``, the distinct ``faults`` (see
    ``join_calls_with_results``) and the ``transcript``. Within a turn, calls are sorted by depth
    and id, each followed by its result, and the turn's text comes after them. Null turn numbers and
    unmatched results sort last, and ties are broken by a content hash. A turn with a null number,
    role or text is flagged ``incomplete_turn``.

    A conversation is one row, part 0, unless it exceeds ``part_bytes``. It is then split into parts
    so that no task holds all of it. Splits fall between messages, but never between a call and its
    result. Identical turns are deduplicated, and empty input produces empty output.
    """
    tables = [
        turns.select(*_TURN_COLUMNS),
        calls.select(*_CALL_COLUMNS),
        results.select(*_RESULT_COLUMNS),
    ]
    fallback_ids = _find_fallback_conversations(*tables, part_bytes)
    if fallback_ids.isEmpty():
        return _format_in_rows(*tables, schemas)
    in_row_tables, fallback_tables = (
        [lookup(df, fallback_ids, "conv_id", how, null_safe=True) for df in tables]
        for how in ("anti", "semi")
    )
    return _format_in_rows(*in_row_tables, schemas).union(
        _format_with_joins(*fallback_tables, schemas, part_bytes)
    )
