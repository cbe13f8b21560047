"""Jobs that write derived tables in layouts that let later jobs avoid a full scan, a shuffle or a traversal.

Each job records its input files as lineage. Jobs on the same store use the derived tables while those files are
unchanged, and otherwise fall back to the source tables with identical results.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termgrove.errors import TermgroveError
from termgrove.operators.concept_ranges import (
    covered_ranges,
    assign_concept_positions,
    assign_new_concept_positions,
    remap_covered_ranges,
)
from termgrove.operators.expansion import build_import_hierarchy
from termgrove.operators.frames import union_all
from termgrove.operators.partitioning import MAX_PARTS
from termgrove.operators.ranges import FIRST, LAST, RangeLookup
from termgrove.operators.shelving import (
    POSITION,
    PARTITION_COLUMNS,
    count_in_ranges,
    facts_in_ranges,
    current_facts,
    partition_facts,
    find_new_facts,
    find_pending_facts,
)
from termgrove.operators.structure import condense
from termgrove.operators.subtree_ranges import Outline
from termgrove.operators.vocabulary import CHILD, PARENT, Hierarchy, build_hierarchy
from termgrove.sources.buckets import (
    SALT_COLUMN,
    BucketedTable,
    find_skewed_keys,
    read_bucketed,
    write_bucketed,
)
from termgrove.sources.origins import (
    is_current,
    record_incremental_lineage,
    record_lineage,
    read_new_rows,
)
from termgrove.sources.parts import write_partitions
from termgrove.sources.schemas import (
    COLUMNS,
    CONCEPT,
    FACT_CONCEPT_COLUMNS,
    FACTS,
    RELATIONSHIP,
    TREE,
)
from termgrove.sources.scratch import (
    Checkpoint,
    run_concurrently,
    save,
    save_with_subset,
)
from termgrove.sources.store import PART, StoredTable
from termgrove.sources.workspace import Workspace

log = logging.getLogger(__name__)

CONCEPT_POSITIONS = "concept_positions"
CONCEPT_RANGES = "concept_ranges"
SHELVED_FACTS = {column: f"facts_by_{column}" for column in FACT_CONCEPT_COLUMNS}

BUCKETED_LINKS = "links_by_parent"
BUCKETED_INNER_LINKS = "inner_links_by_parent"
SKEWED_PARENTS = "crowded_parents"

ORDERED_LINKS = "links_by_position"
ORDERED_CONCEPTS = "concepts_by_position"
LINK_RANGES = "link_ranges"

OUTLINE_POSITIONS = "outline_places"
OUTLINE_BRANCHES = "outline_branches"

# Lineage key for the index's fact files only, excluding the vocabulary files.
_FACT_FILES = "indexed facts"

_BUCKET_BYTES = 128 << 20
# When the roots cover more than this fraction of all links, prefer the bucketed tables, which need no shuffle.
_MAX_RANGE_SCAN_FRACTION = 0.25
_MIN_POSITIONS_PER_PARTITION = 10_000


@dataclass(frozen=True)
class _IndexLayout:
    """Partition and row group sizes, which determine the granularity of data skipping."""

    facts_per_shelf: int = 20_000
    facts_per_row_group: int = 500_000

    def write(
        self, workspace: Workspace, facts: DataFrame, column: str, positions: Checkpoint
    ) -> StoredTable:
        partitioned_df = partition_facts(facts, column, positions, self.facts_per_shelf)
        options = {"parquet.block.row.count.limit": self.facts_per_row_group}
        return workspace.store.write(
            SHELVED_FACTS[column],
            partitioned_df,
            partition_by=PARTITION_COLUMNS,
            options=options,
        )

    def add(
        self, workspace: Workspace, facts: DataFrame, column: str, positions: Checkpoint
    ) -> StoredTable:
        """Append a batch to the stored facts, compacting the smallest batches into it once there are too many."""
        table = workspace.version.tables[SHELVED_FACTS[column]]
        to_compact = workspace.store.due_for_merging(table, arriving=1)
        if to_compact.folders:
            facts = facts.unionByName(
                current_facts(workspace.store.read(to_compact), column, positions)
            )
        return table - to_compact + self.write(workspace, facts, column, positions)


def index_facts_by_hierarchy(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    source_concepts: bool = False,
    vocabulary_dir: str | None = None,
    facts_per_shelf: int = _IndexLayout.facts_per_shelf,
    facts_per_row_group: int = _IndexLayout.facts_per_row_group,
) -> DataFrame:
    """Assign positions so that each concept's descendants form a few ranges, and write the facts sorted by position.

    Publishes ``concept_positions``, ``concept_ranges`` and ``facts_by_condition_concept_id``, which holds each fact
    once with its ``concept_position``. A second copy, sorted by the billing code's concept, is written if
    ``source_concepts`` is set or the store already has one. Lookups skip whole partitions and row groups. Partitions
    grow beyond ``facts_per_shelf`` rows if there would otherwise be thousands of them. Returns each concept's ranges
    with the number of ``facts`` in each.
    """
    workspace = Workspace(spark, data_dir, store_dir, vocabulary_dir=vocabulary_dir)
    columns = _ordering_columns(workspace, source_concepts)
    return _build_fact_index(
        workspace, columns, _IndexLayout(facts_per_shelf, facts_per_row_group)
    )


def extend_fact_index(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    vocabulary_dir: str | None = None,
    facts_per_shelf: int = _IndexLayout.facts_per_shelf,
    facts_per_row_group: int = _IndexLayout.facts_per_row_group,
) -> DataFrame:
    """Incrementally update the stored index, sorting only the fact files added since the last run.

    New facts are appended in separate partitions, and facts that are already indexed are skipped. Once there are too
    many batches, the smallest are compacted into the new one. The index is rebuilt if it is missing, or if the
    vocabulary, a previously indexed fact file or the fact schema has changed. Returns the concepts whose counts are
    now stale, with the number of ``new_facts`` at or below each. After a rebuild, all facts count as new. Use
    ``adapt_fact_index`` to avoid the rebuild after a vocabulary change.
    """
    workspace = Workspace(spark, data_dir, store_dir, vocabulary_dir=vocabulary_dir)
    columns = _ordering_columns(workspace)
    layout = _IndexLayout(facts_per_shelf, facts_per_row_group)
    sources = workspace.tables(FACTS, CONCEPT, RELATIONSHIP)
    name = SHELVED_FACTS[columns[0]]
    batch_df = read_new_rows(workspace, name, *sources)
    if (
        batch_df is not None
        and batch_df.dtypes == workspace.table(name).drop(POSITION).dtypes
    ):
        range_counts = _add_to_fact_index(
            workspace,
            columns,
            layout,
            sources,
            find_new_facts(batch_df, workspace.table(name)),
        )
    else:
        log.info(
            "The store holds no index that these facts only add to; building it anew"
        )
        range_counts = _build_fact_index(workspace, columns, layout)
    return (
        range_counts.filter("facts > 0")
        .groupBy("concept_id")
        .agg(F.sum("facts").alias("new_facts"))
    )


def adapt_fact_index(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    vocabulary_dir: str | None = None,
    facts_per_shelf: int = _IndexLayout.facts_per_shelf,
    facts_per_row_group: int = _IndexLayout.facts_per_row_group,
) -> DataFrame:
    """Migrate the fact index to a new vocabulary release without rewriting the stored facts.

    Existing concepts keep their positions, new concepts are numbered after them, and only the ranges are recomputed.
    Facts that were stored while their concept was unknown are written again with a position, along with any facts
    added since the last run. The index is rebuilt if it is missing, or if a previously indexed fact file or the fact
    schema has changed. Returns each concept with the number of ``facts`` at or below it and its number of ``ranges``.
    Lookups stay exact, but read more data as the ranges fragment; ``index_facts_by_hierarchy`` resets them.
    """
    workspace = Workspace(spark, data_dir, store_dir, vocabulary_dir=vocabulary_dir)
    columns = _ordering_columns(workspace)
    layout = _IndexLayout(facts_per_shelf, facts_per_row_group)
    sources = workspace.tables(FACTS, CONCEPT, RELATIONSHIP)
    name = SHELVED_FACTS[columns[0]]
    batch_df = read_new_rows(workspace, _FACT_FILES, sources[0])
    if (
        batch_df is not None
        and batch_df.dtypes == workspace.table(name).drop(POSITION).dtypes
    ):
        range_counts = _refresh_ranges(
            workspace,
            columns,
            layout,
            sources,
            find_new_facts(batch_df, workspace.table(name)),
        )
    else:
        log.info("The store holds no index of these facts; building it anew")
        range_counts = _build_fact_index(workspace, columns, layout)
    return range_counts.groupBy("concept_id").agg(
        F.sum("facts").alias("facts"), F.count("*").alias("ranges")
    )


def _refresh_ranges(
    workspace: Workspace,
    columns: list[str],
    layout: _IndexLayout,
    sources: list[DataFrame],
    new_facts: Checkpoint,
) -> DataFrame:
    spark, (_, concept, relationship), old_positions = (
        workspace.spark,
        sources,
        workspace.table(CONCEPT_POSITIONS),
    )
    hierarchy = build_hierarchy(concept, relationship)
    branches, condensed = run_concurrently(
        spark,
        lambda: assign_concept_positions(concept, hierarchy),
        lambda: condense(hierarchy),
    )
    new_positions = assign_new_concept_positions(branches, old_positions)
    # Concepts removed from the vocabulary keep their positions, so their facts are still indexed if they are restored.
    positions = save(old_positions.unionByName(new_positions.rows))

    def write_numbering() -> dict[str, StoredTable]:
        return _write_numbering(
            workspace, positions, remap_covered_ranges(positions, branches, condensed)
        )

    def write_facts(column: str) -> dict[str, StoredTable]:
        facts = new_facts + save(
            find_pending_facts(
                read_partitioned_facts(workspace, column), column, new_positions
            )
        )
        return (
            {
                SHELVED_FACTS[column]: layout.add(
                    workspace, facts.rows, column, positions
                )
            }
            if facts.count
            else {}
        )

    written = run_concurrently(
        spark, write_numbering, *(partial(write_facts, column) for column in columns)
    )
    _record_index_lineage(workspace, columns, *sources)
    workspace.commit(
        {name: table for tables in written for name, table in tables.items()}
    )
    log.info("Numbered %d new concepts", new_positions.count)
    return count_in_ranges(
        workspace.table(SHELVED_FACTS[columns[0]]),
        positions,
        workspace.table(CONCEPT_RANGES),
    )


def _record_index_lineage(
    workspace: Workspace, columns: list[str], facts: DataFrame, *vocabulary: DataFrame
) -> None:
    record_incremental_lineage(workspace, _FACT_FILES, facts)
    for column in columns:
        record_incremental_lineage(workspace, SHELVED_FACTS[column], facts, *vocabulary)


def _write_numbering(
    workspace: Workspace, positions: Checkpoint, ranges: DataFrame
) -> dict[str, StoredTable]:
    tables = {CONCEPT_POSITIONS: positions.rows, CONCEPT_RANGES: ranges}
    return workspace.write(
        {name: df.orderBy(df.columns) for name, df in tables.items()}
    )


def _ordering_columns(workspace: Workspace, source_concepts: bool = False) -> list[str]:
    concept_col, source_col = FACT_CONCEPT_COLUMNS
    return (
        [concept_col, source_col]
        if source_concepts or workspace.is_stored(SHELVED_FACTS[source_col])
        else [concept_col]
    )


def _build_fact_index(
    workspace: Workspace, columns: list[str], layout: _IndexLayout
) -> DataFrame:
    spark, (concept, relationship, facts) = workspace.spark, workspace.tables(
        CONCEPT, RELATIONSHIP, FACTS
    )
    _record_index_lineage(workspace, columns, facts, concept, relationship)
    hierarchy = build_hierarchy(concept, relationship)
    branches, condensed = run_concurrently(
        spark,
        lambda: assign_concept_positions(concept, hierarchy),
        lambda: condense(hierarchy),
    )
    positions = branches.view(branches.rows.select("concept_id", "position"))

    def write_numbering() -> dict[str, StoredTable]:
        return _write_numbering(
            workspace, positions, covered_ranges(branches, condensed)
        )

    writes = (
        partial(layout.write, workspace, facts, column, positions) for column in columns
    )
    numbering_tables, *fact_tables = run_concurrently(spark, write_numbering, *writes)
    workspace.commit(
        numbering_tables | dict(zip(map(SHELVED_FACTS.get, columns), fact_tables))
    )
    return count_in_ranges(
        workspace.table(SHELVED_FACTS[columns[0]]),
        positions,
        workspace.table(CONCEPT_RANGES),
    )


def _add_to_fact_index(
    workspace: Workspace,
    columns: list[str],
    layout: _IndexLayout,
    sources: list[DataFrame],
    new_facts: Checkpoint,
) -> DataFrame:
    table_names = [SHELVED_FACTS[column] for column in columns]
    positions = save(workspace.table(CONCEPT_POSITIONS))
    if not is_current(workspace, table_names[0], *sources):
        writes = (
            partial(layout.add, workspace, new_facts.rows, column, positions)
            for column in columns
            if new_facts.count
        )
        written = run_concurrently(workspace.spark, *writes)
        _record_index_lineage(workspace, columns, *sources)
        workspace.commit(dict(zip(table_names, written)))
    log.info("Added %d facts to the index", new_facts.count)
    positioned_facts = new_facts.rows.select(columns[0]).join(
        positions.lookup.toDF(columns[0], POSITION), columns[0]
    )
    return count_in_ranges(positioned_facts, positions, workspace.table(CONCEPT_RANGES))


def facts_below(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    concept_id: int,
    concept_id_column: str = FACT_CONCEPT_COLUMNS[0],
) -> DataFrame:
    """Return the full fact rows for a concept and its descendants, reading only the stored index.

    Results reflect the last time the index was built or extended. An unknown concept returns no rows.
    """
    workspace = Workspace(spark, data_dir, store_dir)
    indexed_facts = read_partitioned_facts(workspace, concept_id_column)
    ranges = (
        workspace.table(CONCEPT_RANGES)
        .filter(F.col("concept_id") == concept_id)
        .select(FIRST, LAST)
    )
    return facts_in_ranges(indexed_facts, ranges).drop(POSITION)


def read_partitioned_facts(workspace: Workspace, column: str) -> DataFrame:
    """Read the facts indexed by the concepts in ``column``, including their partition columns."""
    if not workspace.is_stored(SHELVED_FACTS.get(column)):
        raise TermgroveError(
            f"the store holds no facts ordered by {column}; run index_facts_by_hierarchy first"
        )
    table = workspace.version.tables[SHELVED_FACTS[column]]
    reader = workspace.spark.read.schema(
        ", ".join([table.schema, *(f"{name} bigint" for name in PARTITION_COLUMNS)])
    )
    # Spark's partition discovery requires a single root path, so each batch is scanned separately.
    return union_all(
        reader.parquet(str(workspace.store.root / folder)) for folder in table.folders
    )


def bucket_hierarchy_links(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    vocabulary_dir: str | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Write the vocabulary's links bucketed by parent and return them. Run once per release.

    Imports then avoid recomputing or shuffling the links; a traversal shuffles only its frontier. Each link includes
    the child attributes that imports filter on. By default, buckets are about 128 MB, with at least one per core.
    """
    workspace = Workspace(spark, data_dir, store_dir, vocabulary_dir=vocabulary_dir)
    vocabulary = workspace.tables(CONCEPT, RELATIONSHIP)
    record_lineage(workspace, BUCKETED_LINKS, *vocabulary)
    hierarchy = build_import_hierarchy(*vocabulary)
    buckets = buckets or max(
        hierarchy.links.size_bytes // _BUCKET_BYTES + 1,
        spark.sparkContext.defaultParallelism,
    )
    skewed_keys = find_skewed_keys(hierarchy.links, PARENT, buckets)
    tables = {BUCKETED_LINKS: hierarchy.links, BUCKETED_INNER_LINKS: hierarchy.inner}
    writes = (
        partial(
            write_bucketed,
            workspace.store,
            name,
            links.rows,
            PARENT,
            skewed_keys,
            buckets,
        )
        for name, links in tables.items()
    )
    written = dict(zip(tables, run_concurrently(spark, *writes))) | workspace.write(
        {SKEWED_PARENTS: skewed_keys.rows}
    )
    sizes = {name: [links.count, links.size_bytes] for name, links in tables.items()}
    workspace.commit(
        written,
        notes={
            "link buckets": {
                "count": buckets,
                "crowded": skewed_keys.count,
                "sizes": sizes,
            }
        },
    )
    return workspace.table(BUCKETED_LINKS).drop(SALT_COLUMN, "is_inner")


def load_stored_hierarchy(
    workspace: Workspace, concept: DataFrame, relationship: DataFrame
) -> Hierarchy | None:
    """Load the links written by ``bucket_hierarchy_links``, or return None if missing or stale for this vocabulary."""
    if not is_current(workspace, BUCKETED_LINKS, concept, relationship):
        return None
    layout = workspace.version.notes["link buckets"]
    skewed_keys = workspace.table(SKEWED_PARENTS) if layout["crowded"] else None

    def load_bucketed_table(name: str) -> BucketedTable:
        df = read_bucketed(
            workspace.store, workspace.version.tables[name], PARENT, layout["count"]
        )
        return BucketedTable(
            df, *layout["sizes"][name], key=PARENT, crowded=skewed_keys
        )

    return Hierarchy(
        load_bucketed_table(BUCKETED_LINKS), load_bucketed_table(BUCKETED_INNER_LINKS)
    )


def order_links_by_hierarchy(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    vocabulary_dir: str | None = None,
    links_per_row_group: int = 100_000,
) -> DataFrame:
    """Write the links clustered by hierarchy position, so that a small import reads only the links it needs.

    Concepts are numbered as in ``index_facts_by_hierarchy``. Publishes ``links_by_position`` sorted by parent
    position, the names and codes as ``concepts_by_position``, and each concept's ``link_ranges``. Returns each
    concept with the number of ``links`` in its ranges, which is how many an import rooted at that concept reads.
    """
    workspace = Workspace(spark, data_dir, store_dir, vocabulary_dir=vocabulary_dir)
    concept, relationship = workspace.tables(CONCEPT, RELATIONSHIP)
    record_lineage(workspace, ORDERED_LINKS, concept, relationship)
    hierarchy = build_import_hierarchy(concept, relationship)
    branches, condensed = run_concurrently(
        spark,
        lambda: assign_concept_positions(concept, hierarchy),
        lambda: condense(hierarchy),
    )
    positions = branches.lookup.selectExpr("concept_id", f"position AS {POSITION}")
    positioned_links = hierarchy.links.rows.join(
        positions.toDF(PARENT, POSITION), PARENT
    )
    positioned_concepts = concept.select(*COLUMNS[CONCEPT]).join(
        positions, "concept_id"
    )
    write = partial(
        workspace.store.write,
        options={"parquet.block.row.count.limit": links_per_row_group},
    )

    def write_ranges() -> StoredTable:
        range_counts = count_in_ranges(
            positioned_links, branches, covered_ranges(branches, condensed), "links"
        )
        return write(
            LINK_RANGES, range_counts.drop("position").orderBy("concept_id", FIRST)
        )

    writes = {
        ORDERED_LINKS: partial(
            write, ORDERED_LINKS, positioned_links.orderBy(POSITION, CHILD)
        ),
        ORDERED_CONCEPTS: partial(
            write, ORDERED_CONCEPTS, positioned_concepts.orderBy(POSITION)
        ),
        LINK_RANGES: write_ranges,
    }
    workspace.commit(dict(zip(writes, run_concurrently(spark, *writes.values()))))
    return (
        workspace.table(LINK_RANGES)
        .groupBy("concept_id")
        .agg(F.sum("links").alias("links"))
    )


def load_vocabulary_subset(
    workspace: Workspace, roots: DataFrame, concept: DataFrame, relationship: DataFrame
) -> tuple[DataFrame, Hierarchy | None]:
    """Load concepts and stored links covering ``roots``, a single-column DataFrame of ids, and all their descendants.

    Both are read with a range scan, unless using the bucketed links and the full ``concept`` table is cheaper. The
    hierarchy is None if the store has no current links in either layout.
    """
    bucketed = load_stored_hierarchy(workspace, concept, relationship)
    if not is_current(workspace, ORDERED_LINKS, concept, relationship):
        return concept, bucketed
    root_ids = save(
        roots.toDF("concept_id").distinct(),
        lowest=F.min("concept_id"),
        highest=F.max("concept_id"),
    )
    in_id_bounds = F.col("concept_id").between(
        root_ids.metrics["lowest"], root_ids.metrics["highest"]
    )
    ranges = (
        workspace.table(LINK_RANGES)
        .filter(in_id_bounds)
        .join(root_ids.lookup, "concept_id", "left_semi")
    )
    if (
        bucketed
        and (ranges.agg(F.sum("links")).first()[0] or 0)
        > _MAX_RANGE_SCAN_FRACTION * bucketed.links.count
    ):
        return concept, bucketed
    lookup = RangeLookup.of(ranges.select(FIRST, LAST))

    def scan_ranges(name: str) -> DataFrame:
        return lookup.join(workspace.table(name), POSITION).drop(POSITION).distinct()

    concept_subset, links = run_concurrently(
        workspace.spark,
        lambda: save(scan_ranges(ORDERED_CONCEPTS)),
        lambda: save_with_subset(scan_ranges(ORDERED_LINKS), "is_inner"),
    )
    return concept_subset.rows, Hierarchy(*links)


def outline_tree(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Store a depth-first numbering of the tree, so that deletes can find their nodes without a traversal.

    Deletes keep the numbering up to date. After any other change to the tree, it is stale and ignored until this job
    is rerun. Returns each id that has children with the position range of its descendants.
    """
    workspace = Workspace(spark, data_dir, store_dir)
    tree = workspace.table(TREE)
    record_lineage(workspace, OUTLINE_POSITIONS, tree)
    workspace.commit(write_outline(workspace, Outline.of(tree)))
    return workspace.table(OUTLINE_BRANCHES)


def write_outline(workspace: Workspace, outline: Outline) -> dict[str, StoredTable]:
    """Write the node positions range-partitioned by position, and the branches sorted by node id."""
    partition_size = max(
        outline.places.count() // MAX_PARTS + 1, _MIN_POSITIONS_PER_PARTITION
    )
    partitioned_df = outline.places.withColumn(
        PART, F.expr(f"position div {partition_size}")
    )
    positions, branches = run_concurrently(
        workspace.spark,
        lambda: write_partitions(workspace.store, OUTLINE_POSITIONS, partitioned_df),
        lambda: workspace.store.write(
            OUTLINE_BRANCHES, outline.branches.orderBy("node_id")
        ),
    )
    return {OUTLINE_POSITIONS: positions, OUTLINE_BRANCHES: branches}


def load_stored_outline(workspace: Workspace, tree: DataFrame) -> Outline | None:
    """Load the stored outline, or return None if it is missing or stale for this tree."""
    if not is_current(workspace, OUTLINE_POSITIONS, tree):
        return None
    return Outline(*workspace.tables(OUTLINE_POSITIONS, OUTLINE_BRANCHES))
