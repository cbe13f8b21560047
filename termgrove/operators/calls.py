"""Schedule and log new import calls, and infer the arguments of past ones."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termgrove.functions.concepts import extract_external_concept_id
from termgrove.functions.nodes import run_timestamp
from termgrove.functions.text import match_key
from termgrove.operators.numbering import number_rows
from termgrove.sources.scratch import Checkpoint, save

# Columns that identify the import run a node belongs to.
_RUN_KEY = ["root_id", "add_datetime"]


def schedule_requests(
    requests: DataFrame, previous_calls: DataFrame, tree: DataFrame
) -> Checkpoint:
    """Assign each request an increasing ``position`` and ``run_time``, continuing after ``previous_calls``.

    The timestamps are one microsecond apart, in an interval that contains no ``add_datetime`` from ``tree``.
    """
    numbered = save(number_rows(requests, "position", ["requested_at", "request_id"]))
    last_position, last_time = previous_calls.agg(
        F.max("position"), F.max("run_time")
    ).first()
    candidate_start = max(datetime.now(), last_time or datetime.min)
    while candidate_start:
        start = run_timestamp(candidate_start)
        end = run_timestamp(candidate_start + timedelta(microseconds=numbered.count))
        conflicts = tree.filter(
            (F.col("add_datetime") > start) & (F.col("add_datetime") <= end)
        )
        candidate_start = conflicts.agg(F.max("add_datetime")).first()[0]
    run_time = F.timestamp_add("MICROSECOND", "position", start)
    position = F.col("position") + (last_position or 0)
    return numbered.view(
        numbered.rows.withColumns({"run_time": run_time, "position": position})
    )


def resolve_overwrites(
    accepted: Checkpoint, scheduled: Checkpoint, tree: DataFrame
) -> Checkpoint:
    """Add the schedule to the accepted requests, along with the ``old_external_id`` each overwrites on its target."""
    requests = accepted.view(
        accepted.rows.join(
            scheduled.lookup.select("request_id", "position", "run_time"), "request_id"
        )
    )
    with_targets = tree.selectExpr(
        "id AS target_id", "external_id AS old_external_id"
    ).join(requests.lookup, "target_id")
    previous_external_id = F.lag("root_external_id").over(
        Window.partitionBy("target_id").orderBy("position")
    )
    return save(
        with_targets.withColumn(
            "old_external_id", F.coalesce(previous_external_id, "old_external_id")
        )
    )


def with_run_timestamps(nodes: DataFrame, requests: Checkpoint) -> DataFrame:
    """Set both timestamp columns of each node to the ``run_time`` of its request."""
    joined = nodes.join(requests.lookup.select("request_id", "run_time"), "request_id")
    timestamps = dict.fromkeys(
        ("add_datetime", "content_last_update_datetime"), F.col("run_time")
    )
    return joined.withColumns(timestamps).select(nodes.columns)


def build_call_log(
    scheduled: Checkpoint, validated: Checkpoint, accepted: Checkpoint
) -> DataFrame:
    """Return each scheduled call with its ``status`` and, if accepted, its target's old and new external id."""
    external_ids = accepted.lookup.selectExpr(
        "request_id", "old_external_id", "root_external_id AS new_external_id"
    )
    statuses = validated.lookup.select("request_id", "status")
    return scheduled.rows.join(statuses, "request_id").join(
        external_ids, "request_id", "left"
    )


def infer_import_arguments(tree: DataFrame, concept: DataFrame) -> DataFrame:
    """Return one row per past import, with its node count and the arguments most often implied by its nodes."""
    text = F.col("ui_display_text")
    name = F.col("ui_display_name")
    predicate_column = F.regexp_extract("sql_set_where", r"@\.([A-Za-z0-9_]*)", 1)
    nodes = tree.dropna(subset=["external_parent_id", *_RUN_KEY]).select(
        *_RUN_KEY,
        "parent_id",
        match_key("external_id").alias("own_key"),
        match_key("external_parent_id").alias("key"),
        F.when(
            text.endswith(name), F.left(text, F.length(text) - F.length(name))
        ).alias("display_prefix"),
        F.nullif(predicate_column, F.lit("")).alias("concept_id_column"),
    )
    nodes = save(nodes).rows
    roots = concept.selectExpr("concept_id AS root_concept_id")
    targets = _infer_import_targets(nodes, tree).join(
        roots,
        extract_external_concept_id("external_id") == F.col("root_concept_id"),
        "left",
    )
    runs = (
        nodes.groupBy(*_RUN_KEY)
        .agg(F.count("*").alias("nodes"))
        .join(targets.drop("external_id"), _RUN_KEY, "left")
    )
    for argument in ("display_prefix", "concept_id_column"):
        counts = nodes.dropna(subset=argument).groupBy(*_RUN_KEY, argument).count()
        runs = runs.join(
            counts.groupBy(*_RUN_KEY).agg(
                _most_frequent(argument)[argument].alias(argument)
            ),
            _RUN_KEY,
            "left",
        )
    return runs


def _infer_import_targets(nodes: DataFrame, tree: DataFrame) -> DataFrame:
    """Infer each import's ``target_id`` and that target's ``external_id``.

    The target is a node outside the import that matches an entry key: a parent key that none of the import's own nodes
    has. An import with deleted internal nodes has several entry keys, and then only manually created nodes qualify.
    """
    imported_keys = nodes.selectExpr(*_RUN_KEY, "own_key AS key").distinct()
    entry_keys = save(
        nodes.select(*_RUN_KEY, "key")
        .distinct()
        .join(imported_keys, [*_RUN_KEY, "key"], "left_anti")
    ).rows
    keyed_nodes = tree.dropna(subset="external_id").select(
        F.col("id").alias("target_id"),
        "root_id",
        "external_id",
        match_key("external_id").alias("key"),
        F.col("add_datetime").alias("added"),
        F.isnull("external_parent_id").alias("hand_made"),
    )
    child_counts = nodes.groupBy(
        *_RUN_KEY, F.col("parent_id").alias("target_id")
    ).count()
    referenced = child_counts.join(keyed_nodes, ["target_id", "root_id"]).join(
        entry_keys, [*_RUN_KEY, "key"], "left_semi"
    )

    # Among unreferenced candidates only the lowest id can be selected, or the next if it belongs to the import itself.
    group_keys = ["root_id", "key", "hand_made"]
    matching_nodes = keyed_nodes.join(
        entry_keys.select("root_id", "key").distinct(), ["root_id", "key"], "left_semi"
    )
    lowest = matching_nodes.groupBy(*group_keys, "added").agg(
        F.min(F.struct("target_id", "external_id")).alias("lowest")
    )
    lowest = lowest.withColumn(
        "place", F.row_number().over(Window.partitionBy(*group_keys).orderBy("lowest"))
    )
    fallbacks = lowest.filter("place <= 2").selectExpr(
        *group_keys, "added", "lowest.*", "0L AS count"
    )

    candidates = referenced.unionByName(
        entry_keys.join(fallbacks, ["root_id", "key"])
    ).filter("NOT added <=> add_datetime")
    eligible = candidates.join(
        entry_keys.groupBy(*_RUN_KEY).agg(F.count("*").alias("entries")), _RUN_KEY
    )
    eligible = eligible.filter("hand_made OR entries = 1")
    best = eligible.groupBy(*_RUN_KEY).agg(
        _most_frequent("target_id", "external_id").alias("best")
    )
    return best.select(*_RUN_KEY, "best.target_id", "best.external_id")


def _most_frequent(*columns: str) -> Column:
    """Build an aggregate that selects the values with the highest ``count``, breaking ties by lowest value."""
    return F.min(F.struct(-F.col("count"), *columns))
