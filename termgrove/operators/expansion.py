"""Expand import requests over the vocabulary hierarchy and validate them.

Traversal starts at a request's root concept and visits only children that pass both allow lists, so concepts
reachable only through a filtered-out concept are excluded too. All requests are expanded in the same joins.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termgrove.functions.allow_lists import parse_allow_list, is_allowed
from termgrove.functions.concepts import (
    concept_validation_errors,
    external_id,
    is_identifier,
    is_readable,
    is_invalid_concept,
)
from termgrove.functions.text import match_key
from termgrove.operators.frames import union_all
from termgrove.operators.vocabulary import (
    CHILD,
    PARENT,
    SUBSUMES,
    Hierarchy,
    build_hierarchy,
    downward,
)
from termgrove.operators.walks import Hop, make_hop, measure_paths, reach
from termgrove.sources.scratch import Checkpoint, run_concurrently, save

log = logging.getLogger(__name__)

# Maximum number of levels that an import or delete may traverse below its starting node.
MAX_DEPTH = 101
DEFAULT_BATCH_SIZE = 100_000

# Rejection reason for each status other than "ok", in validation order.
REJECTION_REASONS = {
    "bad_argument": "the batch size is below 1, or the concept id column is no plain identifier",
    "bad_target": "the target node does not exist or has no root_id",
    "unknown_root": "the root concept is not in the vocabulary",
    "empty": "no child of the root concept is allowed",
    "too_deep": f"the hierarchy holds a cycle or a path of more than {MAX_DEPTH} links",
    "bad_concept": "a concept in the hierarchy has a missing or over-long name or code",
}

# Traversal rows carry their request's allow lists to avoid joining back to the requests on every hop.
_TRAVERSAL_COLUMNS = ("request_id", "domains", "classes")


@dataclass(frozen=True)
class Expansion:
    """Validated import requests and the distinct links ``reached`` by each one.

    ``requests`` contains the arguments, ``status``, ``levels`` (the longest path), ``links_found``, the
    target's ``root_id`` and ``sql_set_id``, and the root concept's ``root_external_id``.
    """

    requests: Checkpoint
    reached: Checkpoint
    hierarchy: Hierarchy
    concept: DataFrame

    @property
    def accepted(self) -> Checkpoint:
        """The requests whose status is ``ok``."""
        return self.requests.view(self.requests.rows.filter("status = 'ok'"))

    @property
    def adds_nodes(self) -> bool:
        """Whether any request is accepted."""
        return self.requests.metrics["accepted"] > 0

    @property
    def rejected(self) -> DataFrame:
        """The ``request_id``, ``status`` and human-readable ``reason`` of each rejected request."""
        reasons = F.create_map(
            *(F.lit(text) for entry in REJECTION_REASONS.items() for text in entry)
        )
        rejected = self.requests.rows.filter("status <> 'ok'")
        return rejected.select(
            "request_id", "status", reasons[F.col("status")].alias("reason")
        )

    def links_of(self, selected_requests: Checkpoint) -> Checkpoint:
        """Return the ``request_id``, parent and child of each link reached by ``selected_requests``."""
        links = self.reached.rows.select("request_id", PARENT, CHILD)
        return self.reached.view(
            links.join(
                selected_requests.lookup.select("request_id"), "request_id", "left_semi"
            )
        )


def expand_requests(
    requests: DataFrame,
    concept: DataFrame,
    relationship: DataFrame,
    tree: DataFrame,
    *,
    case_sensitive: bool = False,
    max_depth: int = MAX_DEPTH,
    hierarchy: Hierarchy | None = None,
) -> Expansion:
    """Expand and validate each request independently against ``tree``. See ``REJECTION_REASONS`` for the statuses.

    To reuse one hierarchy across batches of requests, pass the result of ``build_import_hierarchy``.
    """
    parsed_requests = prevalidate_requests(requests, concept, tree).withColumns(
        _allow_lists(case_sensitive)
    )
    if hierarchy is None:
        hierarchy, prevalidated = _prepare_inputs(
            concept, relationship, parsed_requests, case_sensitive
        )
    else:
        prevalidated = save(parsed_requests)
    seeds = prevalidated.rows.filter("status IS NULL").withColumnRenamed(
        "root_concept_id", "node"
    )
    parents = measure_paths(
        seeds, allowed_hop(hierarchy.inner), _TRAVERSAL_COLUMNS, max_depth
    )
    links = _outgoing_links(parents.rows, hierarchy, "unusable")
    reached = save(
        links.select("request_id", PARENT, CHILD, "max_depth", "open", "unusable")
    )

    traversal_stats = reached.rows.groupBy("request_id").agg(
        F.count("*").alias("links_found"),
        (F.max("max_depth") + 1).alias("levels"),
        F.bool_or("open").alias("endless"),
        F.bool_or("unusable").alias("unusable"),
    )
    status = (
        F.when(F.isnotnull("status"), F.col("status"))
        .when(F.isnull("links_found"), "empty")
        .when(F.col("endless") | (F.col("levels") > max_depth), "too_deep")
        .when(F.col("unusable") | F.col("unusable_root"), "bad_concept")
        .otherwise("ok")
    )
    validated = prevalidated.rows.join(
        traversal_stats, "request_id", "left"
    ).withColumn("status", status)
    validated = save(
        validated.drop("endless", "unusable", "unusable_root"),
        accepted=F.expr("count_if(status = 'ok')"),
        links=F.expr("coalesce(sum(if(status = 'ok', links_found, 0)), 0)"),
    )
    log.info(
        "Valid import requests: %(accepted)d; links that they reach: %(links)d",
        validated.metrics,
    )
    return Expansion(validated, reached, hierarchy, concept)


def prevalidate_requests(
    requests: DataFrame, concept: DataFrame, tree: DataFrame
) -> DataFrame:
    """Look up each request's target and root and check its arguments. ``status`` is null if it depends on traversal."""
    targets = tree.selectExpr("id AS target_id", "root_id", "sql_set_id")
    roots = concept.select(
        F.col("concept_id").alias("root_concept_id"),
        external_id(F.col("concept_id"), F.col("concept_code")).alias(
            "root_external_id"
        ),
        is_invalid_concept("concept_name", "concept_code").alias("unusable_root"),
    )
    enriched = requests.selectExpr(
        *_TRAVERSAL_COLUMNS,
        "target_id",
        "display_prefix",
        "root_concept_id",
        "concept_id_column",
        f"coalesce(batch_size, {DEFAULT_BATCH_SIZE}L) AS batch_size",
    )
    for table, key in ((targets, "target_id"), (roots, "root_concept_id")):
        # The semi join leaves at most one row per request, so the large table is never shuffled.
        enriched = enriched.join(
            table.join(requests.select(key), key, "left_semi"), key, "left"
        )
    status = (
        F.when(
            (F.col("batch_size") < 1) | ~is_identifier("concept_id_column"),
            "bad_argument",
        )
        .when(F.isnull("root_id"), "bad_target")
        .when(F.isnull("unusable_root"), "unknown_root")
    )
    return enriched.withColumn("status", status)


def build_import_hierarchy(
    concept: DataFrame, relationship: DataFrame, case_sensitive: bool = False
) -> Hierarchy:
    """Checkpoint the hierarchy links with the child attributes that imports filter and validate on."""
    if case_sensitive:
        relationship = relationship.filter(
            match_key("relationship_id", case_sensitive) == SUBSUMES
        )
    child_columns = [
        *_domain_class_keys(case_sensitive),
        is_invalid_concept("concept_name", "concept_code").alias("unusable"),
    ]
    return build_hierarchy(concept, relationship, *child_columns)


def allowed_hop(links: Checkpoint, *extra: str) -> Hop:
    """Build a parent-to-child hop that filters children by each row's allow lists."""
    hop = make_hop(links, PARENT, CHILD, "domain_key", "class_key", *extra)
    allowed = _is_allowed()
    return lambda rows: hop(rows).filter(allowed)


def summarize(expansion: Expansion) -> DataFrame:
    """Return the node counts, concept counts and number of levels that each accepted request would add."""
    links = expansion.links_of(expansion.accepted).rows
    endpoints = links.selectExpr(
        "request_id",
        f"stack(2, {CHILD}, 1, 0, {PARENT}, 0, 1) AS (concept_id, enters, exits)",
    )
    concept_stats = endpoints.groupBy("request_id", "concept_id").agg(
        F.sum("enters").alias("nodes"), F.max("exits").alias("is_parent")
    )
    label_flags = expansion.concept.select(
        "concept_id", (~is_readable("concept_name")).cast("int").alias("shows_code")
    )
    totals = (
        concept_stats.filter("nodes > 0")
        .join(label_flags, "concept_id")
        .groupBy("request_id")
        .agg(
            F.sum("nodes").alias("nodes"),
            F.count("*").alias("concepts"),
            F.sum(F.col("nodes") * F.col("is_parent")).alias("parent_nodes"),
            F.count_if(F.col("nodes") > 1).alias("shared_concepts"),
            F.sum(F.col("nodes") * F.col("shows_code")).alias("code_labelled_nodes"),
        )
    )
    return totals.join(
        expansion.accepted.lookup.select("request_id", "levels"), "request_id"
    )


def find_excluded_concepts(expansion: Expansion) -> DataFrame:
    """Return ``request_id`` and ``concept_id`` for descendants of imported concepts that are not imported."""
    imported = save(
        expansion.links_of(expansion.accepted)
        .rows.selectExpr("request_id", f"{CHILD} AS node")
        .distinct()
    )
    descendants = expansion.hierarchy.reach_below(
        imported.rows, ["request_id"], downward
    )
    excluded = descendants.filter("depth > 0").join(
        imported.lookup, ["request_id", "node"], "left_anti"
    )
    return excluded.selectExpr("request_id", "node AS concept_id")


def find_invalid_links(
    requests: DataFrame, concept: DataFrame, relationship: DataFrame
) -> DataFrame:
    """Return one row per name or code ``problem`` in the parent or child of each link that a request reaches."""
    hierarchy, seeds = _prepare_inputs(concept, relationship, _seed_nodes(requests))
    reached = _outgoing_links(
        reach(seeds.rows, allowed_hop(hierarchy.inner), _TRAVERSAL_COLUMNS).rows,
        hierarchy,
    )
    problems = F.explode(
        concept_validation_errors("concept_name", "concept_code")
    ).alias("problem")
    errors = save(
        concept.filter(is_invalid_concept("concept_name", "concept_code")).select(
            "concept_id", problems
        )
    )
    invalid_links = (
        reached.join(
            errors.lookup.selectExpr(
                f"concept_id AS {key}", f"'{endpoint}_' || problem AS problem"
            ),
            key,
        )
        for endpoint, key in (("parent", PARENT), ("child", CHILD))
    )
    return union_all(invalid_links).select("request_id", PARENT, CHILD, "problem")


def find_concepts_blocked_by_filters(
    requests: DataFrame, concept: DataFrame, relationship: DataFrame
) -> DataFrame:
    """Return allowed concepts that are reachable only through filtered-out concepts, with their ``depth``.

    Each filtered request is traversed twice in the same joins: once with its allow lists and once without.
    """
    has_filters = F.isnotnull("domains") | F.isnotnull("classes")
    filtered = _seed_nodes(requests).filter(has_filters)
    hierarchy, seeds = _prepare_inputs(
        concept,
        relationship,
        union_all([filtered, filtered.select("request_id", "node")]),
    )
    reached = hierarchy.reach_below(seeds.rows, _TRAVERSAL_COLUMNS, allowed_hop)
    concepts = reached.groupBy("request_id", F.col("node").alias("concept_id")).agg(
        F.bool_or(has_filters).alias("imported"), F.min("depth").alias("depth")
    )
    excluded = concepts.filter("NOT imported").join(
        concept.select("concept_id", *_domain_class_keys()), "concept_id"
    )
    blocked = excluded.join(seeds.lookup.filter(has_filters), "request_id").filter(
        _is_allowed()
    )
    return blocked.select("request_id", "concept_id", "depth")


def count_by_domain_and_class(members: DataFrame, concept: DataFrame) -> DataFrame:
    """Count each root's descendants, excluding the root, by domain and class normalized for allow list matching."""
    group_columns = ("domain_id", "concept_class_id")
    normalized = concept.select(
        "concept_id",
        *(F.coalesce(match_key(name), F.lit("")).alias(name) for name in group_columns),
    )
    descendants = members.filter("depth > 0").join(normalized, "concept_id")
    return descendants.groupBy("root_concept_id", *group_columns).agg(
        F.count("*").alias("concepts"), F.min("depth").alias("min_depth")
    )


def _prepare_inputs(
    concept: DataFrame,
    relationship: DataFrame,
    requests: DataFrame,
    case_sensitive: bool = False,
) -> tuple[Hierarchy, Checkpoint]:
    """Checkpoint the hierarchy and the requests concurrently."""
    hierarchy, saved_requests = run_concurrently(
        concept.sparkSession,
        lambda: build_import_hierarchy(concept, relationship, case_sensitive),
        lambda: save(requests),
    )
    return hierarchy, saved_requests


def _seed_nodes(requests: DataFrame) -> DataFrame:
    return (
        requests.selectExpr(*_TRAVERSAL_COLUMNS, "root_concept_id AS node")
        .dropna(subset="node")
        .withColumns(_allow_lists())
    )


def _allow_lists(case_sensitive: bool = False) -> dict[str, Column]:
    return {
        name: parse_allow_list(name, case_sensitive) for name in ("domains", "classes")
    }


def _outgoing_links(parents: DataFrame, hierarchy: Hierarchy, *extra: str) -> DataFrame:
    children = allowed_hop(hierarchy.links, *extra)(
        parents.withColumn(PARENT, F.col("node"))
    )
    return children.withColumnRenamed("node", CHILD)


def _domain_class_keys(case_sensitive: bool = False) -> list[Column]:
    return [
        match_key("domain_id", case_sensitive).alias("domain_key"),
        match_key("concept_class_id", case_sensitive).alias("class_key"),
    ]


def _is_allowed() -> Column:
    return is_allowed(F.col("domains"), F.col("domain_key")) & is_allowed(
        F.col("classes"), F.col("class_key")
    )
