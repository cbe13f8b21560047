"""Convert chat logs with tool calls into canonical JSON training records."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termgrove.llm.canonical_json import canonicalize_json, parse_json_strict
from termgrove.llm.json_schema import schema_violations
from termgrove.llm.topological import UNRESOLVED_LEVEL, dependency_levels
from termgrove.operators.frames import union_all
from termgrove.operators.numbering import number_rows
from termgrove.sources.scratch import Checkpoint, save, clear_partitioning

MESSAGE_ROLES = ("system", "user", "assistant")
CALL, RESULT = "tool_call", "tool_result"

_TOOL_COLUMNS = {"call_id": "string", "tool": "string", "depends_on": "array<string>"}
_CALL_KEY = ["conversation", "call_id"]


def format_conversations(
    messages: DataFrame, tools: Mapping[str, Mapping[str, Any]], *, max_steps: int = 256
) -> DataFrame:
    """Format each conversation as a canonical JSON training record.

    The output columns are ``conv_id``, ``part``, ``messages``, ``tool_calls``, ``problems``, ``json`` and ``parts``.

    ``messages`` has the columns ``conv_id``, ``turn``, ``role`` and ``text``. A row with the role
    ``tool_call`` also has a ``call_id``, a ``tool``, its JSON arguments in ``text``, and the ids of the calls
    that it ``depends_on``. A ``tool_result`` has the ``call_id`` of its call. A log without calls may
    omit these three columns. ``tools`` maps each tool to the JSON Schema of its arguments.

    A step is a plain message, or a call followed by its result, regardless of where the result was logged. Steps
    are ordered by turn. Within a turn, plain messages come first, followed by calls in topological order.
    The JSON has sorted keys and no whitespace, including inside the arguments, where numbers are normalized
    without loss of precision. Arguments that are not exactly one JSON value are kept as a string.

    To bound row size, a conversation with more than ``max_steps`` steps is split into multiple ``parts``,
    numbered from 0. These are not valid JSON individually and must be concatenated in order to form the record.

    Validation errors are listed in each part's sorted ``problems`` array: ``missing_turn`` (ordered last),
    ``missing_text``, ``unknown_role``, ``missing_call_id``, ``duplicate_call``, ``duplicate_result``,
    ``missing_result``, ``orphan_result``, ``unknown_tool``, ``invalid_json``, ``invalid_argument <path:rule>``,
    ``unknown_dependency``, ``forward_dependency`` (on a later turn) and ``cyclic_dependency``. The message
    itself is always retained, even if empty or very long. When calls or results share an id, the earliest is
    linked. Exact duplicate rows count once, other ties are broken by role and then by content, and rows with a null
    ``conv_id`` form one conversation. Other columns are ignored, and empty input returns an empty result.
    """
    if max_steps < 1:
        raise ValueError("max_steps must be at least 1")
    optional_columns = [
        (F.col(name) if name in messages.columns else F.lit(None))
        .cast(data_type)
        .alias(name)
        for name, data_type in _TOOL_COLUMNS.items()
    ]
    rows = messages.select(
        F.struct("conv_id").alias("conversation"),
        "turn",
        "role",
        "text",
        *optional_columns,
    )
    is_tool = F.col("role").isin(CALL, RESULT).eqNullSafe(True)
    steps = _build_message_steps(rows.filter(~is_tool)).unionByName(
        save(
            _build_tool_steps(_join_calls_to_results(rows.filter(is_tool)), tools)
        ).rows
    )

    grouped = _split_into_parts(steps, rows, max_steps).groupBy(
        "conversation", "part", "parts"
    )
    grouped = grouped.agg(
        F.sort_array(F.collect_set(F.struct("place", "json", "step"))).alias("steps")
    )
    return grouped.selectExpr(
        "conversation.conv_id",
        "part",
        "aggregate(steps.step.messages, 0, (total, count) -> total + count) AS messages",
        "size(filter(steps.step.is_call, is_call -> is_call)) AS tool_calls",
        "sort_array(array_distinct(flatten(steps.step.problems))) AS problems",
        """if(part = 0, '{"messages":[', ',') || array_join(steps.json, ',') || if(part = parts - 1, ']}', '') json""",
        "parts",
    )


def _build_message_steps(rows: DataFrame) -> DataFrame:
    role_rank = F.coalesce(
        F.array_position(F.lit(list(MESSAGE_ROLES)), F.col("role")), F.lit(0)
    )
    problems = _collect_flags(
        missing_text=F.isnull("text"), unknown_role=role_rank == 0
    )
    return _build_steps(
        rows,
        role_rank - len(MESSAGE_ROLES) - 1,
        [_to_json_object(content="text", role="role")],
        problems,
        F.lit(False),
    )


def _build_tool_steps(
    calls_with_results: DataFrame, tools: Mapping[str, Mapping[str, Any]]
) -> DataFrame:
    """Build one step for each call with its result, and one for each unmatched result."""
    rows = calls_with_results.selectExpr(
        "*", "coalesce(call.stamp, answer.stamp).turn AS turn", "call.tool", "call.text"
    )
    rows = rows.withColumn("arguments", parse_json_strict(F.col("text")))
    is_call = F.isnotnull("call")
    has_result = F.isnotnull("answer")
    raw_arguments = F.coalesce(F.to_json(F.col("text").cast("variant")), F.lit("null"))
    arguments = F.coalesce(
        F.when(F.isnotnull("arguments"), canonicalize_json(F.col("text"))),
        raw_arguments,
    )
    other_fields = F.substr(_to_json_object(id="call_id", name="tool"), F.lit(2))
    call_json = F.format_string(
        '{"role":"assistant","tool_calls":[{"arguments":%s,%s]}',
        arguments,
        other_fields,
    )
    result_fields = {
        "content": "answer.text",
        "role": F.lit("tool"),
        "tool_call_id": "call_id",
    }
    json_messages = [
        F.when(is_call, call_json).otherwise(_to_json_object(**result_fields)),
        F.when(is_call & has_result, _to_json_object(name="tool", **result_fields)),
    ]

    is_missing_id = F.isnull("call_id")
    is_duplicate = F.isnotnull("call_id") & ~F.col("first")
    call_problems = _collect_flags(
        missing_call_id=is_missing_id,
        duplicate_call=is_duplicate,
        missing_result=F.col("first") & ~has_result,
        missing_text=has_result & F.isnull("answer.text"),
        unknown_tool=~F.col("tool").isin(list(tools)).eqNullSafe(True),
        invalid_json=F.isnull("arguments"),
        unknown_dependency=F.col("unknown"),
        forward_dependency=F.col("forward"),
        cyclic_dependency=F.col("level") == UNRESOLVED_LEVEL,
    )
    result_problems = _collect_flags(
        missing_call_id=is_missing_id,
        duplicate_result=is_duplicate,
        orphan_result=F.col("uncalled"),
    )
    problems = F.when(
        is_call, F.concat(call_problems, _invalid_arguments(tools))
    ).otherwise(result_problems)
    level = F.when(is_call, F.coalesce("level", F.lit(0))).otherwise(UNRESOLVED_LEVEL)
    return _build_steps(rows, level, json_messages, problems, is_call)


def _join_calls_to_results(tool_messages: DataFrame) -> DataFrame:
    """Join each ``call`` to its ``answer`` (either may be null) and to the output of ``_resolve_call_dependencies``.

    Each id is deduplicated to its ``first`` call and result before the join, so a reused id causes neither
    join fan-out nor skew, and the texts are shuffled once. Every other message gets its own row.
    ``uncalled`` is true when no call has the id.
    """
    # xxhash64 skips nulls, so serialize to JSON first to give distinct messages distinct digests.
    digest = "xxhash64(to_json(struct(tool, depends_on)), text) AS digest"
    sort_key = F.expr(f"struct(isnull(turn) AS undated, turn, {digest}) AS stamp")
    message = F.struct(sort_key, "tool", "text")
    is_call = F.col("role") == CALL
    message_columns = F.when(is_call, message).alias("call"), F.when(
        ~is_call, message
    ).alias("answer")
    messages = tool_messages.select(*_CALL_KEY, "role", "depends_on", *message_columns)
    keyed_messages = messages.dropna(subset="call_id")
    first_occurrences = keyed_messages.groupBy(*_CALL_KEY).agg(
        F.min("call.stamp").alias(CALL),
        F.min("answer.stamp").alias(RESULT),
        F.min_by("depends_on", "call.stamp").alias("needs"),
        F.expr(
            "min(call.stamp) <> max(call.stamp) OR min(answer.stamp) <> max(answer.stamp) AS reused"
        ),
    )
    first_occurrences = save(first_occurrences)
    dependency_info = _resolve_call_dependencies(first_occurrences).lookup

    calls = (
        keyed_messages.filter(is_call)
        .groupBy(*_CALL_KEY)
        .agg(F.min("call").alias("call"))
    )
    results = (
        keyed_messages.filter(~is_call)
        .groupBy(*_CALL_KEY)
        .agg(F.min("answer").alias("answer"))
    )
    paired = calls.join(dependency_info, _CALL_KEY, "left").join(
        results.hint("shuffle_hash"), _CALL_KEY, "full"
    )
    paired = paired.withColumns({"first": F.lit(True), "uncalled": F.isnull("call")})

    reused_ids = save(
        first_occurrences.rows.filter("reused").join(dependency_info, _CALL_KEY, "left")
    )
    duplicates = keyed_messages.join(reused_ids.lookup, _CALL_KEY).filter(
        f"call.stamp <> {CALL} OR answer.stamp <> {RESULT}"
    )
    unpaired = union_all([duplicates, messages.filter("call_id IS NULL")])
    unpaired = unpaired.withColumns({"first": F.lit(False), "uncalled": F.isnull(CALL)})
    return paired.unionByName(unpaired.select(paired.columns))


def _resolve_call_dependencies(first_occurrences: Checkpoint) -> Checkpoint:
    """Compute each dependent call's ``level`` within its turn, and flag ``unknown`` or ``forward`` dependencies.

    Turn order already satisfies dependencies on earlier turns, so only same-turn dependencies affect the level.
    """
    dependencies = first_occurrences.rows.select(
        *_CALL_KEY, f"{CALL}.turn", F.explode(F.array_distinct("needs")).alias("needs")
    )
    known_calls = first_occurrences.view(
        first_occurrences.rows.selectExpr(
            "conversation", "call_id AS needs", f"{CALL} AS needed"
        )
    )
    edges = save(
        dependencies.join(
            known_calls.lookup, ["conversation", "needs"], "left"
        ).selectExpr(
            *dependencies.columns,
            "isnull(needed) AS unknown",
            "needed.turn > turn AS forward",
            "isnotnull(needed) AND needed.turn <=> turn AS same_turn",
        )
    )
    same_turn_edges = edges.rows.filter("same_turn").selectExpr(
        "struct(conversation, turn) AS graph", "call_id AS node", "needs"
    )
    levels = dependency_levels(edges.view(same_turn_edges)).selectExpr(
        "graph.conversation", "node AS call_id", "level"
    )
    invalid_edges = edges.rows.filter("unknown OR forward").select(
        *_CALL_KEY, "unknown", "forward"
    )
    max_aggregates = (
        F.max(name).alias(name) for name in ("level", "unknown", "forward")
    )
    return save(
        union_all([levels, invalid_edges]).groupBy(*_CALL_KEY).agg(*max_aggregates)
    )


def _invalid_arguments(tools: Mapping[str, Mapping[str, Any]]) -> Column:
    violations = F.array().cast("array<string>")
    for name, schema in tools.items():
        violations = F.when(
            F.col("tool") == name, schema_violations(schema, F.col("arguments"))
        ).otherwise(violations)
    return F.transform(
        violations, lambda violation: F.concat(F.lit("invalid_argument "), violation)
    )


def _split_into_parts(steps: DataFrame, rows: DataFrame, max_steps: int) -> DataFrame:
    """Assign steps to parts. Only conversations over ``max_steps`` rows are numbered, using range partitioning."""
    long_conversations = save(
        rows.groupBy("conversation")
        .count()
        .filter(F.col("count") > max_steps)
        .select("conversation")
    )
    single_part_columns = {"part": F.lit(0), "parts": F.lit(1)}
    if not long_conversations.count:
        return steps.withColumns(single_part_columns)
    single_part_steps = clear_partitioning(
        steps.join(long_conversations.lookup, "conversation", "left_anti")
    ).withColumns(single_part_columns)
    steps_to_split = clear_partitioning(
        steps.join(long_conversations.lookup, "conversation", "left_semi")
    ).distinct()
    numbered = number_rows(
        steps_to_split, "number", ["place", "json"], ["conversation"]
    )
    split_steps = numbered.withColumn(
        "part", F.expr(f"int((number - 1) div {max_steps})")
    ).drop("number")
    part_counts = save(
        split_steps.groupBy("conversation").agg((F.max("part") + 1).alias("parts"))
    )
    return single_part_steps.unionByName(
        split_steps.join(part_counts.lookup, "conversation")
    )


def _build_steps(
    rows: DataFrame,
    level: Column,
    json_messages: list[Column],
    problems: Column,
    is_call: Column,
) -> DataFrame:
    serialized = rows.withColumn("written", F.array_compact(F.array(*json_messages)))
    problems = F.concat(problems, _collect_flags(missing_turn=F.isnull("turn"))).alias(
        "problems"
    )
    return serialized.select(
        "conversation",
        F.struct(
            F.isnull("turn").alias("undated"), "turn", level.cast("int").alias("level")
        ).alias("place"),
        F.array_join("written", ",").alias("json"),
        F.struct(
            F.size("written").alias("messages"), is_call.alias("is_call"), problems
        ).alias("step"),
    )


def _to_json_object(**fields: Column | str) -> Column:
    columns = (
        (F.col(value) if isinstance(value, str) else value).alias(key)
        for key, value in sorted(fields.items())
    )
    return F.to_json(F.struct(*columns), {"ignoreNullFields": "false"})


def _collect_flags(**conditions: Column) -> Column:
    return F.array_compact(
        F.array(*(F.when(condition, name) for name, condition in conditions.items()))
    )
