"""Jobs that import vocabulary hierarchies into the tree, and their dry runs."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termgrove.errors import RequestRejectedError
from termgrove.functions.guids import new_seed
from termgrove.operators import batching, calls, expansion
from termgrove.operators.expansion import (
    DEFAULT_BATCH_SIZE,
    REJECTION_REASONS,
    Expansion,
    expand_requests,
)
from termgrove.operators.grafting import (
    Run,
    import_log,
    last_per_target,
    new_nodes,
    target_stamps,
    unfold_paths,
    with_node_counts,
)
from termgrove.operators.ids import require_unused
from termgrove.operators.vocabulary import concepts_under_roots, with_endpoint_names
from termgrove.plans.editing import patch_table, publish_updates, update
from termgrove.plans.indexes import (
    ORDERED_LINKS,
    bucket_hierarchy_links,
    order_links_by_hierarchy,
    load_stored_hierarchy,
    load_vocabulary_subset,
)
from termgrove.sources.origins import is_current
from termgrove.sources.schemas import (
    COLUMNS,
    CONCEPT,
    IMPORT_REQUEST,
    RELATIONSHIP,
    TREE,
    conform_to_schema,
)
from termgrove.sources.scratch import Checkpoint, run_concurrently
from termgrove.sources.store import StoredTable
from termgrove.sources.workspace import Workspace

# Every imported node as originally written, with its source request and link.
IMPORTED_NODES = "imported_nodes"
IMPORT_LOG = "import_log"
IMPORT_CALLS = "import_calls"
REJECTED_IMPORTS = "rejected_imports"
IMPORT_STAGING = "import_staging"


def import_hierarchy(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    vocabulary_dir: str | None = None,
    case_sensitive: bool = False,
    seed: str | None = None,
    run_time: datetime | None = None,
) -> DataFrame:
    """Run every valid request in ``import_request`` and return the new nodes.

    Each link below a request's root concept becomes a labelled node below its target, and the target is
    assigned the root's external id. Not idempotent: rerunning adds duplicate nodes. Publishes the tree and
    appends one row per request to ``import_log``. ``seed`` and ``run_time`` make ids and timestamps
    deterministic. ``case_sensitive`` enables case-sensitive matching of allow lists and the relationship
    label. ``vocabulary_dir`` overrides the vocabulary location, which defaults to ``data_dir``.
    """
    workspace = Workspace(spark, data_dir, store_dir, vocabulary_dir=vocabulary_dir)
    expanded = expand_import_requests(workspace, case_sensitive=case_sensitive)
    return _publish_import(workspace, write_import(workspace, expanded, seed, run_time))


def import_branch(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    target_id: str,
    display_prefix: str | None,
    root_concept_id: int,
    concept_id_column: str,
    batch_size: int | None = DEFAULT_BATCH_SIZE,
    domains: str | None = "",
    classes: str | None = "",
    vocabulary_dir: str | None = None,
    case_sensitive: bool = False,
    seed: str | None = None,
    run_time: datetime | None = None,
) -> DataFrame:
    """Import a single root concept's hierarchy under a target node and return the new nodes.

    ``domains`` and ``classes`` are comma-separated allow lists. ``concept_id_column`` is the fact column
    that the node predicates filter on. If no child of the root is allowed, the tree is unchanged. Any
    other validation failure raises ``RequestRejectedError`` before anything is written. See
    ``import_hierarchy`` for the remaining options.
    """
    workspace = Workspace(spark, data_dir, store_dir, vocabulary_dir=vocabulary_dir)
    arguments = (
        target_id,
        display_prefix,
        root_concept_id,
        concept_id_column,
        batch_size,
        domains,
        classes,
    )
    expanded = expand_single_request(
        workspace, 1, *arguments, case_sensitive=case_sensitive
    )
    return _publish_import(workspace, write_import(workspace, expanded, seed, run_time))


def log_import_calls(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    vocabulary_dir: str | None = None,
) -> DataFrame:
    """Run the rows of ``import_request`` as calls in timestamp order and return the full call log.

    Every call, even a rejected one, is logged in ``import_calls`` with its arguments and a unique ``run_time``.
    All of its nodes, and no others, have that timestamp as ``add_datetime``. The row also records the external
    id that the call overwrote on its target. Later calls on the same store append to the log.
    """
    workspace = Workspace(spark, data_dir, store_dir, vocabulary_dir=vocabulary_dir)
    requests, tree = workspace.tables(IMPORT_REQUEST, TREE)
    previous_calls = workspace.table_or_empty(
        IMPORT_CALLS, "position bigint, run_time timestamp_ntz"
    )
    expanded, scheduled_requests = run_concurrently(
        spark,
        lambda: expand_import_requests(workspace, requests),
        lambda: calls.schedule_requests(
            requests.select(*COLUMNS[IMPORT_REQUEST]), previous_calls, tree
        ),
    )
    accepted = calls.resolve_overwrites(expanded.accepted, scheduled_requests, tree)
    nodes = calls.with_run_timestamps(new_nodes(expanded, accepted, Run()), accepted)
    latest_requests = (
        last_per_target(accepted, "position") if expanded.adds_nodes else None
    )
    written = _write_nodes_and_targets(workspace, nodes, accepted, latest_requests)
    call_log = calls.build_call_log(scheduled_requests, expanded.requests, accepted)
    written |= workspace.write(
        {
            IMPORT_CALLS: with_node_counts(
                call_log, workspace.store.read(written[IMPORTED_NODES])
            )
        }
    )
    workspace.commit(written, append=(IMPORTED_NODES, IMPORT_CALLS))
    return workspace.table(IMPORT_CALLS).select(
        *(
            "request_id",
            "position",
            "status",
            "target_id",
            "old_external_id",
            "new_external_id",
        ),
        *("nodes_added", "parents_linked", "run_time"),
    )


def recover_import_calls(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Infer the target, root concept, prefix and fact column of each past import from its nodes.

    A refresh needs these arguments, but imports that predate the log did not record them. An import is
    identified by the ``root_id`` and ``add_datetime`` of its nodes. Values that cannot be inferred are null.
    """
    return calls.infer_import_arguments(
        *Workspace(spark, data_dir, store_dir).tables(TREE, CONCEPT)
    )


def write_import(
    workspace: Workspace,
    expanded: Expansion,
    seed: str | None = None,
    run_time: datetime | None = None,
    stamps: Checkpoint | None = None,
) -> dict[str, StoredTable]:
    """Write the updated tree, the new nodes for the accepted requests, and a log of all requests.

    ``stamps`` holds the requests that update their target nodes, by default the last accepted one per target.
    If no request is accepted, the tree is not written.
    """
    accepted = expanded.accepted
    run = Run(seed or new_seed(), run_time or datetime.now())
    nodes = new_nodes(expanded, accepted, run)
    if seed is not None:
        require_unused(nodes, workspace.table(TREE))
    stamps = (stamps or last_per_target(accepted)) if expanded.adds_nodes else None
    written = _write_nodes_and_targets(workspace, nodes, accepted, stamps)
    stored_nodes = workspace.store.read(written[IMPORTED_NODES])
    return written | workspace.write(
        {IMPORT_LOG: import_log(expanded.requests.rows, stored_nodes, run)}
    )


def write_nodes(
    workspace: Workspace, nodes: DataFrame, requests: Checkpoint
) -> StoredTable:
    """Write new nodes partitioned by request, with at most the request's ``batch_size`` records per file."""
    write = partial(workspace.store.write, IMPORTED_NODES, partition_by="request")
    write_tasks = (
        partial(
            write,
            _with_request_column(df),
            options={"maxRecordsPerFile": max_records} if max_records else {},
        )
        for max_records, df in batching.by_file_limit(nodes, requests).items()
    )
    first_table, *other_tables = run_concurrently(workspace.spark, *write_tasks)
    return sum(other_tables, first_table)


def _with_request_column(nodes: DataFrame) -> DataFrame:
    return nodes.withColumn("request", F.col("request_id"))


def _write_nodes_and_targets(
    workspace: Workspace,
    nodes: DataFrame,
    requests: Checkpoint,
    stamps: Checkpoint | None,
) -> dict[str, StoredTable]:
    """Write the nodes and, if ``stamps`` is given, rewrite the tree directories that contain an updated target."""
    if stamps is None:
        return {IMPORTED_NODES: write_nodes(workspace, nodes, requests)}

    def update_targets() -> StoredTable:
        return patch_table(workspace, TREE, update(target_stamps(stamps))).table

    patched_tree, stored_nodes = run_concurrently(
        workspace.spark, update_targets, lambda: write_nodes(workspace, nodes, requests)
    )
    return {
        TREE: workspace.store.extend(TREE, patched_tree, stored_nodes),
        IMPORTED_NODES: stored_nodes,
    }


def _publish_import(
    workspace: Workspace, written: Mapping[str, StoredTable]
) -> DataFrame:
    workspace.commit(written, append=(IMPORTED_NODES, IMPORT_LOG))
    return workspace.store.read(written[IMPORTED_NODES]).select(
        "request_id",
        "external_parent_id",
        "external_id",
        "id",
        "parent_id",
        "root_id",
        "is_parent",
        "sql_set_id",
        "sql_set_where",
        "ui_display_name",
        "ui_display_text",
    )


def expand_import_requests(
    workspace: Workspace,
    requests: DataFrame | None = None,
    *,
    case_sensitive: bool = False,
    all_links: bool = False,
) -> Expansion:
    """Validate and expand import requests against the workspace's tree, reusing stored links if they are up to date.

    ``requests`` defaults to the workspace's ``import_request`` table. Unless ``all_links`` is set, the result
    may contain only the concepts and links at or below the requested roots.
    """
    if requests is None:
        requests, concept, relationship, tree = workspace.tables(
            IMPORT_REQUEST, CONCEPT, RELATIONSHIP, TREE
        )
    else:
        concept, relationship, tree = workspace.tables(CONCEPT, RELATIONSHIP, TREE)
    if case_sensitive:
        hierarchy = None
    elif all_links:
        hierarchy = load_stored_hierarchy(workspace, concept, relationship)
    else:
        concept, hierarchy = load_vocabulary_subset(
            workspace, requests.select("root_concept_id"), concept, relationship
        )
    return expand_requests(
        requests,
        concept,
        relationship,
        tree,
        case_sensitive=case_sensitive,
        hierarchy=hierarchy,
    )


def expand_single_request(
    workspace: Workspace,
    request_id: int,
    *arguments: object,
    case_sensitive: bool = False,
) -> Expansion:
    """Validate and expand one request, with ``arguments`` in ``import_request`` column order.

    Raises ``RequestRejectedError`` unless its status is ``ok`` or ``empty``.
    """
    column_values = zip(
        COLUMNS[IMPORT_REQUEST], (request_id, None, *arguments), strict=True
    )
    request = workspace.spark.range(0, 1, numPartitions=1).select(
        *(F.lit(value).alias(name) for name, value in column_values)
    )
    expanded = expand_import_requests(
        workspace,
        conform_to_schema(IMPORT_REQUEST, request),
        case_sensitive=case_sensitive,
    )
    status = expanded.requests.rows.first()["status"]
    if status not in ("ok", "empty"):
        raise RequestRejectedError(status, REJECTION_REASONS[status])
    return expanded


def expand_stored_links(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """List the reachable links for each valid request by traversing the bucketed links.

    Runs ``bucket_hierarchy_links`` first if the bucketed links are missing or stale.
    """
    workspace = Workspace(spark, data_dir, store_dir)
    if not load_stored_hierarchy(workspace, *workspace.tables(CONCEPT, RELATIONSHIP)):
        bucket_hierarchy_links(spark, data_dir, workspace.store_dir)
    expanded = expand_import_requests(workspace.reopened())
    return expanded.links_of(expanded.accepted).rows


def expand_links_by_range(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """List the reachable links for each valid request by traversing only the links in the roots' ranges.

    Runs ``order_links_by_hierarchy`` first if the ordered links are missing or stale.
    """
    workspace = Workspace(spark, data_dir, store_dir)
    if not is_current(
        workspace, ORDERED_LINKS, *workspace.tables(CONCEPT, RELATIONSHIP)
    ):
        order_links_by_hierarchy(spark, data_dir, workspace.store_dir)
    expanded = expand_import_requests(workspace.reopened())
    return expanded.links_of(expanded.accepted).rows


def validate_import_requests(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Validate every import request without modifying the tree.

    ``status`` is ``ok`` or the first of ``expansion.REJECTION_REASONS`` that applies. Requests that are
    not ``ok`` are published to ``rejected_imports`` with their rejection reason.
    """
    workspace = Workspace(spark, data_dir, store_dir)
    expanded = expand_import_requests(workspace)
    workspace.publish({REJECTED_IMPORTS: expanded.rejected})
    return expanded.requests.rows.select("request_id", "status")


def import_report(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Dry run: count the nodes, concepts and levels that each valid import request would add."""
    return expansion.summarize(
        expand_import_requests(Workspace(spark, data_dir, store_dir))
    )


def stage_import_links(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    collation: str | None = None,
) -> DataFrame:
    """Sort each valid request's links by name and assign row numbers and batches.

    Publishes them as ``import_staging``, overwriting any previous staging table. Names are sorted in lower case by
    code point unless a Spark ``collation`` is given, such as ``UTF8_BINARY`` or ``UNICODE_CI_AI``.
    """
    workspace = Workspace(spark, data_dir, store_dir)
    expanded = expand_import_requests(workspace)
    named_links = with_endpoint_names(
        expanded.links_of(expanded.accepted).rows, expanded.concept
    )
    staged_links = batching.assign_batches(
        batching.number_links(named_links, collation), expanded.accepted
    )
    endpoint_columns = (
        f"{endpoint}_concept_{field}"
        for endpoint in ("parent", "child")
        for field in ("id", "name", "code")
    )
    workspace.publish(
        {
            IMPORT_STAGING: staged_links.select(
                "request_id", "row_id", "batch", *endpoint_columns
            )
        }
    )
    return workspace.table(IMPORT_STAGING)


def stage_links_by_exact_name(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Stage the links in binary collation order, where uppercase sorts before lowercase."""
    return stage_import_links(spark, data_dir, store_dir, collation="UTF8_BINARY")


def import_batch_progress(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """List the batches of each valid import request, with their row ranges and progress metrics."""
    return batching.batch_progress(
        expand_import_requests(Workspace(spark, data_dir, store_dir)).accepted.rows
    )


def stamp_import_targets(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Update each valid request's target with its root concept's external id, and mark it as a parent.

    If several requests share a target, the one with the highest id is applied. Publishes the tree, rewriting only
    directories with a changed target, and returns every node with the ``request_id`` that updated it, if any.
    """
    workspace = Workspace(spark, data_dir, store_dir)
    latest_requests = last_per_target(expand_import_requests(workspace).accepted)
    publish_updates(workspace, target_stamps(latest_requests))
    updated_tree = workspace.table(TREE).join(
        latest_requests.lookup.selectExpr("target_id AS id", "request_id"), "id", "left"
    )
    return updated_tree.select(
        "id", "request_id", "external_id", "is_parent", "content_last_update_datetime"
    )


def unfold_hierarchy_paths(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """List every path from each valid request's root, repeating a concept's subtree under each of its occurrences."""
    expanded = expand_import_requests(Workspace(spark, data_dir, store_dir))
    return unfold_paths(expanded.links_of(expanded.accepted), expanded.accepted)


def find_bad_links(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """List the reachable links that fail a request because a name or code is missing or too long."""
    return expansion.find_invalid_links(
        *Workspace(spark, data_dir, store_dir).tables(
            IMPORT_REQUEST, CONCEPT, RELATIONSHIP
        )
    )


def hidden_concepts(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """List the concepts that a request allows but cannot reach, because every path contains an excluded concept."""
    tables = Workspace(spark, data_dir, store_dir).tables(
        IMPORT_REQUEST, CONCEPT, RELATIONSHIP
    )
    return expansion.find_concepts_blocked_by_filters(*tables)


def allow_list_profile(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Count the concepts under each requested root by domain and class, as a guide to writing its allow lists."""
    workspace = Workspace(spark, data_dir, store_dir)
    requests, concept, relationship = workspace.tables(
        IMPORT_REQUEST, CONCEPT, RELATIONSHIP
    )
    return expansion.count_by_domain_and_class(
        concepts_under_roots(requests, concept, relationship), concept
    )
