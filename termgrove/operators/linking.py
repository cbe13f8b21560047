"""Link pending nodes to their parents by external id.

Many nodes may share an external id and many may reference it, so a direct join would be many-to-many.
To avoid that, candidates are first reduced to the two lowest ids per match scope. Two are needed because
a node may reference its own external id and must not become its own parent.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termgrove.functions.nodes import is_pending, run_timestamp
from termgrove.functions.text import collated_key
from termgrove.operators.frames import prefilter_if_broadcastable
from termgrove.operators.numbering import number_rows
from termgrove.sources.scratch import Checkpoint, save

# Columns on which a candidate may match the pending node, from highest to lowest priority.
_MATCH_SCOPES = (("add_datetime", "root_id"), ("add_datetime",), ("root_id",), ())


def pending_nodes(
    tree: DataFrame, added_at: datetime | None = None, collation: str | None = None
) -> DataFrame:
    """Return pending nodes with their parent's ``external_key``, optionally only those imported at ``added_at``."""
    pending = tree.filter(is_pending())
    if added_at is not None:
        pending = pending.filter(F.col("add_datetime") == run_timestamp(added_at))
    parent_key = collated_key("external_parent_id", collation).alias("external_key")
    return pending.select("id", parent_key, "add_datetime", "root_id")


def nodes_with_external_key(tree: DataFrame, collation: str | None = None) -> DataFrame:
    """Return the nodes that have an external id, with the ``external_key`` derived from it."""
    nodes = tree.filter("external_id IS NOT NULL")
    return nodes.select(
        "id",
        collated_key("external_id", collation).alias("external_key"),
        "add_datetime",
        "root_id",
    )


def prune_candidates(candidates: DataFrame) -> DataFrame:
    """Reduce ``nodes_with_external_key`` output to the possible parents: the two lowest ids per key, import and root."""
    window = Window.partitionBy("external_key", *_MATCH_SCOPES[0]).orderBy("id")
    return (
        candidates.withColumn("rank", F.dense_rank().over(window))
        .filter("rank <= 2")
        .drop("rank")
        .distinct()
    )


def select_best_parents(pending: Checkpoint, candidates: DataFrame) -> DataFrame:
    """Return ``id`` and ``parent_id`` for each pending node. ``parent_id`` is null if there is no candidate.

    Candidates are ranked by same import, then same root, then lowest id.
    """
    window = Window.partitionBy("scope").orderBy("id")
    candidates = prefilter_if_broadcastable(candidates, pending, "external_key")
    ranked = _explode_scopes(candidates).withColumn("rank", F.dense_rank().over(window))
    top_candidates = save(
        ranked.filter("rank <= 2").selectExpr("scope", "id AS parent_id").distinct()
    )
    matches = _explode_scopes(pending.rows).join(top_candidates.lookup, "scope", "left")
    sort_key = F.when(
        F.col("parent_id") != F.col("id"), F.struct("scope.preference", "parent_id")
    )
    return matches.groupBy("id").agg(F.min(sort_key)["parent_id"].alias("parent_id"))


def count_candidates(pending: Checkpoint, candidates: DataFrame) -> DataFrame:
    """Return each pending node's ``id`` and the number of ``candidates`` matching its parent key, excluding itself."""
    candidates = prefilter_if_broadcastable(candidates, pending, "external_key")
    key_counts = save(
        candidates.groupBy("external_key").agg(F.count("*").alias("holders"))
    )
    self_matches = candidates.selectExpr("id", "external_key", "1 AS own")
    joined = pending.rows.join(key_counts.lookup, "external_key", "left").join(
        self_matches, ["id", "external_key"], "left"
    )
    return joined.selectExpr(
        "id", "coalesce(holders, 0) - coalesce(own, 0) AS candidates"
    )


def limit_links(links: DataFrame, limit: int) -> DataFrame:
    """Return the first ``limit`` links by id that have a ``parent_id``, with their ``position``.

    Filters on a row number instead of using ``DataFrame.limit``, which would move the rows to a single partition.
    """
    return number_rows(
        links.filter("parent_id IS NOT NULL"), "position", ["id"]
    ).filter(F.col("position") <= limit)


def _explode_scopes(nodes: DataFrame) -> DataFrame:
    """Return one row per node and match scope, skipping scopes with a null column because nulls never match."""
    scopes = []
    for preference, scope_columns in enumerate(_MATCH_SCOPES):
        fields = (
            F.when(F.lit(name in scope_columns), F.col(name)).alias(name)
            for name in _MATCH_SCOPES[0]
        )
        scope = F.struct("external_key", F.lit(preference).alias("preference"), *fields)
        all_not_null = " AND ".join(
            f"{name} IS NOT NULL" for name in ("external_key", *scope_columns)
        )
        scopes.append(F.when(F.expr(all_not_null), scope))
    return nodes.select("id", F.explode(F.array(*scopes)).alias("scope")).filter(
        "scope IS NOT NULL"
    )
