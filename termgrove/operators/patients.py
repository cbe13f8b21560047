"""Fact counts and exact distinct patient counts over the concept hierarchy.

Patient counts are not additive across a hierarchy, because a patient may occur under several children.
Facts are therefore first aggregated into bitmaps: one row per concept and block of 64 person ids, whose
``members`` column has a bit for each patient. The more the table is skewed toward a concept or patient, the
better those rows compress. Bitmaps are merged with a bitwise OR and intersected with a bitwise AND.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termgrove.functions.concepts import (
    extract_external_concept_id,
    extract_predicate_column,
    extract_predicate_concept_id,
)
from termgrove.operators.ancestry import ANCESTOR, DESCENDANT
from termgrove.operators.frames import (
    prefilter_if_broadcastable,
    salted_join,
    count_by_key,
    task_count,
    union_all,
)
from termgrove.operators.sieve import prefilter_by_hash
from termgrove.operators.vocabulary import CHILD, PARENT, downward, parent_hop
from termgrove.operators.walks import nearest_seed, reach
from termgrove.sources.schemas import FACT_CONCEPT_COLUMNS
from termgrove.sources.scratch import Checkpoint, run_concurrently, save, spilled

FACT_ID = "condition_occurrence_id"

# A term is a (fact column, concept id) pair. It is the join key between facts and node predicates.
TERM_KEYS = ["column_number", "concept_id"]

# Takes a DataFrame of ancestors and returns their ancestor-descendant pairs, possibly along with others.
Closure = Callable[[DataFrame], DataFrame]

_ANCESTORS_PER_ROW = 4096
# Facts with a null person_id get one block per concept, outside the range used for person ids.
_BLOCK_SQL = f"coalesce(shiftright(person_id, 6), {1 << 62} + shiftrightunsigned(xxhash64(concept_id), 2)) AS block"


def column_number(name: Column) -> Column:
    """Return the 1-based index of a column name in ``FACT_CONCEPT_COLUMNS``; 0 or null for any other name."""
    return F.array_position(F.lit(list(FACT_CONCEPT_COLUMNS)), name).cast("int")


def node_terms(tree: DataFrame) -> DataFrame:
    """Return the nodes whose predicate filters a fact column by a concept, with the term columns added."""
    term_cols = (
        column_number(extract_predicate_column("sql_set_where")),
        extract_predicate_concept_id("sql_set_where"),
    )
    return tree.withColumns(dict(zip(TERM_KEYS, term_cols))).filter("column_number > 0")


def fact_terms(facts: DataFrame) -> DataFrame:
    """Unpivot the non-null concept columns into rows of fact id, ``person_id`` and term, keeping duplicates."""
    stack_args = ", ".join(
        f"{number}, {column}" for number, column in enumerate(FACT_CONCEPT_COLUMNS, 1)
    )
    stack_sql = f"stack({len(FACT_CONCEPT_COLUMNS)}, {stack_args}) AS (column_number, concept_id)"
    return facts.selectExpr(FACT_ID, "person_id", stack_sql).filter(
        "concept_id IS NOT NULL"
    )


def select_facts(facts: DataFrame, wanted: Checkpoint) -> DataFrame:
    """Join each row of ``wanted`` to the distinct facts that match its term."""
    return _distinct_terms(facts, wanted).join(wanted.lookup, TERM_KEYS)


def count_direct_facts(facts: DataFrame, wanted: Checkpoint) -> DataFrame:
    """Return the rows of ``wanted`` whose exact term occurs in the facts, with ``facts`` and ``patients`` counts."""
    return _aggregate_counts(
        _build_bitmaps(_distinct_terms(facts, wanted), *TERM_KEYS), *TERM_KEYS
    ).join(wanted.lookup, TERM_KEYS)


def count_by_node(tree: DataFrame, closure: Closure, facts: DataFrame) -> DataFrame:
    """Return ``id``, ``facts`` and ``patients`` for each node in ``node_terms``, evaluating each term once."""
    nodes = save(node_terms(tree).select("id", *TERM_KEYS))
    totals = save(
        _aggregate_counts(
            _descendant_bitmaps(nodes.rows, closure, facts, count_facts=True),
            *TERM_KEYS,
        )
    )
    return (
        nodes.rows.join(totals.lookup, TERM_KEYS, "left")
        .select("id", "facts", "patients")
        .fillna(0)
    )


def build_term_bitmaps(facts: DataFrame) -> DataFrame:
    """Build bitmaps per term from the deduplicated facts. Bitmaps from separate loads can be merged."""
    return _build_bitmaps(_distinct_terms(facts), *TERM_KEYS)


def merge_descendant_bitmaps(
    terms: DataFrame, closure: Closure, bitmaps: DataFrame
) -> DataFrame:
    """Merge the ``build_term_bitmaps`` output for each term and its descendants, also grouping by any extra columns."""
    ancestor_arrays = _term_ancestor_arrays(terms, closure, bitmaps)
    return _roll_up_bitmaps(
        prefilter_if_broadcastable(bitmaps, ancestor_arrays, TERM_KEYS), ancestor_arrays
    )


def count_by_year(ancestors: DataFrame, facts: DataFrame) -> DataFrame:
    """Count ``facts``, ``patients`` and first-time ``new_patients`` under each concept by ``start_year``."""
    dated_facts = facts.selectExpr(
        FACT_ID,
        "person_id",
        "condition_concept_id AS concept_id",
        "year(condition_start_datetime) AS start_year",
    ).dropna(subset=["concept_id", "start_year"])
    bitmaps = _build_bitmaps(
        _deduplicate(dated_facts, facts), "concept_id", "start_year"
    )
    rollup = _roll_up_bitmaps(
        bitmaps,
        _collect_ancestor_arrays(ancestors.select(ANCESTOR, DESCENDANT), dated_facts),
    )

    year_window = Window.partitionBy("concept_id", "block").orderBy("start_year")
    prior_members = F.coalesce(
        F.bit_or("members").over(
            year_window.rowsBetween(Window.unboundedPreceding, -1)
        ),
        F.lit(0),
    )
    rollup = rollup.withColumn(
        "newcomers", F.col("members").bitwiseAND(F.bitwise_not(prior_members))
    )
    return rollup.groupBy("concept_id", "start_year").agg(
        F.sum("facts").alias("facts"),
        _count_patients("members").alias("patients"),
        _count_patients("newcomers").alias("new_patients"),
    )


def cohort_sizes(
    dependencies: DataFrame, tree: DataFrame, closure: Closure, facts: DataFrame
) -> DataFrame:
    """Count each saved query's ``criteria`` in ``node_terms`` and the ``patients`` who meet all of them.

    A query's other terms are looked up only in the blocks where its rarest term has patients, and
    single-term queries skip the lookup entirely.
    """
    terms = _query_terms(dependencies, tree)
    with spilled(
        facts.sparkSession,
        _descendant_bitmaps(terms.rows, closure, facts, count_facts=False),
    ) as bitmaps:
        count_exprs = {"patients": "members"}
        return save(
            _intersect_term_bitmaps(
                terms, bitmaps, _term_sizes(bitmaps, count_exprs), count_exprs
            )
        ).rows


def cohort_changes(
    dependencies: DataFrame,
    tree: DataFrame,
    old_closure: Closure,
    new_closure: Closure,
    facts: DataFrame,
) -> DataFrame:
    """Count patients ``gained``, ``lost`` and ``kept`` for saved queries whose cohort differs between two hierarchies.

    A term's old and new bitmaps are stored in the same row, so both cohorts come from the same joins. Only
    queries with a term that gains or loses a patient are intersected.
    """
    spark = facts.sparkSession
    terms = _query_terms(dependencies, tree)
    with spilled(
        spark, _old_and_new_bitmaps(terms.rows, old_closure, new_closure, facts)
    ) as bitmaps:
        count_exprs = {
            "gained": "new & ~old",
            "lost": "old & ~new",
            "kept": "old & new",
        }
        sizes = _term_sizes(bitmaps, count_exprs)
        changed_terms = sizes.lookup.filter("gained + lost > 0")
        affected_queries = (
            terms.rows.join(changed_terms, TERM_KEYS, "left_semi")
            .select("query_id")
            .distinct()
        )
        changes = _intersect_term_bitmaps(
            save(terms.rows.join(affected_queries, "query_id")),
            bitmaps,
            sizes,
            count_exprs,
        )
        return save(changes.filter("gained + lost > 0").drop("criteria")).rows


def _query_terms(dependencies: DataFrame, tree: DataFrame) -> Checkpoint:
    """Return each saved query's distinct terms, with the number of its ``nodes`` that reference each term."""
    query_nodes = (
        dependencies.selectExpr("query_id", "depends_on AS id").dropna().distinct()
    )
    criteria = query_nodes.join(node_terms(tree).select("id", *TERM_KEYS), "id")
    return save(
        criteria.groupBy("query_id", *TERM_KEYS).agg(F.count("*").alias("nodes"))
    )


def _intersect_term_bitmaps(
    terms: Checkpoint,
    bitmaps: DataFrame,
    sizes: Checkpoint,
    count_exprs: Mapping[str, str],
) -> DataFrame:
    """Return each query's ``criteria`` and the counts of patients who match all its terms.

    Each bitmap column in ``bitmaps`` is intersected independently. See ``_term_sizes`` for ``count_exprs``.
    """
    queries = _rarest_terms(terms.rows, sizes)
    multi_term = queries.view(queries.rows.filter("terms > 1"))
    # The rarest terms account for few of the bitmaps, so filter out the rest before the shuffle.
    term_hash = F.xxhash64(*(F.col(name).cast("long") for name in TERM_KEYS))
    prefiltered = (
        bitmaps
        if multi_term.is_small
        else prefilter_by_hash(bitmaps, multi_term.rows, term_hash)
    )
    blocks = prefiltered.join(multi_term.lookup, TERM_KEYS).select(
        "query_id", "terms", "block"
    )
    bitmap_aggs = (
        F.bit_and(name).alias(name)
        for name in bitmaps.drop(*TERM_KEYS, "block").columns
    )
    intersection_counts = (
        blocks.join(terms.lookup, "query_id")
        .join(bitmaps, [*TERM_KEYS, "block"])
        .groupBy("query_id", "terms", "block")
        .agg(*bitmap_aggs, F.count("*").alias("terms_met"))
        .filter("terms_met = terms")
        .groupBy("query_id")
        .agg(
            *(
                _count_patients(F.expr(bitmap_sql)).alias(f"shared_{name}")
                for name, bitmap_sql in count_exprs.items()
            )
        )
    )
    totals = (
        f"if(terms = 1, {name}, coalesce(shared_{name}, 0)) AS {name}"
        for name in count_exprs
    )
    return queries.rows.join(intersection_counts, "query_id", "left").selectExpr(
        "query_id", "criteria", *totals
    )


def _term_sizes(bitmaps: DataFrame, count_exprs: Mapping[str, str]) -> Checkpoint:
    """Count each term's ``blocks`` and patients. ``count_exprs`` maps output names to SQL for the bitmaps to count."""
    patient_counts = (
        _count_patients(F.expr(bitmap_sql)).alias(name)
        for name, bitmap_sql in count_exprs.items()
    )
    return save(
        bitmaps.groupBy(*TERM_KEYS).agg(F.count("*").alias("blocks"), *patient_counts)
    )


def _rarest_terms(terms: DataFrame, sizes: Checkpoint) -> Checkpoint:
    """Return each query's ``criteria`` and ``terms`` counts, its term with the fewest blocks, and that term's size."""
    size_cols = sizes.rows.drop(*TERM_KEYS).columns
    terms_with_sizes = terms.join(sizes.lookup, TERM_KEYS, "left").fillna(0, size_cols)
    queries = terms_with_sizes.groupBy("query_id").agg(
        F.sum("nodes").alias("criteria"),
        F.count("*").alias("terms"),
        F.min(F.struct(*size_cols, *TERM_KEYS)).alias("rarest"),
    )
    return save(queries.select("query_id", "criteria", "terms", "rarest.*"))


def unused_nodes(
    tree: DataFrame, concept: DataFrame, links: Checkpoint, facts: DataFrame
) -> DataFrame:
    """Return the nodes whose predicate matches no fact, using one upward traversal from the recorded concepts."""
    recorded_terms = (
        fact_terms(facts)
        .select(*TERM_KEYS)
        .distinct()
        .join(concept, "concept_id")
        .select(*TERM_KEYS)
    )
    used_terms = reach(
        save(recorded_terms.withColumnRenamed("concept_id", "node")).rows,
        parent_hop(links),
        ["column_number"],
    )
    return node_terms(tree).join(
        used_terms.lookup.withColumnRenamed("node", "concept_id"),
        TERM_KEYS,
        "left_anti",
    )


def find_diagnoses_without_nodes(
    tree: DataFrame, concept: DataFrame, links: DataFrame, facts: DataFrame
) -> DataFrame:
    """Return recorded concepts without a node, with their counts and nearest in-tree ancestor (``nearest_concept_id``)."""
    known_concepts = concept.selectExpr("concept_id", "true AS is_known")
    referenced_ids = tree.select(
        extract_external_concept_id("external_id").alias("concept_id")
    ).distinct()
    tree_concepts = save(
        referenced_ids.join(known_concepts, "concept_id").selectExpr(
            "concept_id", "true AS is_placed"
        )
    )

    diagnoses = facts.selectExpr(
        FACT_ID, "person_id", "condition_concept_id AS concept_id"
    ).dropna(subset="concept_id")
    diagnoses = prefilter_if_broadcastable(
        diagnoses, tree_concepts, "concept_id", "left_anti"
    ).distinct()
    return (
        _aggregate_counts(_build_bitmaps(diagnoses, "concept_id"), "concept_id")
        .join(tree_concepts.lookup, "concept_id", "left")
        .filter("is_placed IS NULL")
        .join(known_concepts, "concept_id", "left")
        .fillna(False, "is_known")
        .join(
            find_nearest_ancestors_in_tree(links, tree_concepts), "concept_id", "left"
        )
        .select(
            "concept_id",
            "is_known",
            "facts",
            "patients",
            "nearest_concept_id",
            "levels",
        )
    )


def find_nearest_ancestors_in_tree(
    links: DataFrame, tree_concepts: Checkpoint
) -> DataFrame:
    """Return ``concept_id``, ``nearest_concept_id`` and ``levels`` for descendants of ``tree_concepts`` not in the tree.

    Runs a multi-source downward traversal from the tree concepts. The seed concepts are included with 0 levels.
    """
    # An anti join would be pushed down into the plan that builds the links, where a skewed child key cannot be split.
    flagged = links.join(
        tree_concepts.lookup.withColumnRenamed("concept_id", CHILD), CHILD, "left"
    )
    unmatched_links = save(flagged.filter("is_placed IS NULL").select(PARENT, CHILD))
    parents = unmatched_links.rows.selectExpr(f"{PARENT} AS concept_id").distinct()
    seeds = save(
        parents.join(tree_concepts.lookup, "concept_id").selectExpr(
            "concept_id AS node"
        )
    )
    nearest = nearest_seed(seeds.rows, downward(unmatched_links))
    return nearest.lookup.selectExpr(
        "node AS concept_id", "seed AS nearest_concept_id", "depth AS levels"
    )


def _distinct_terms(facts: DataFrame, wanted: Checkpoint | None = None) -> DataFrame:
    """Return deduplicated ``fact_terms``. If ``wanted`` has few terms, filter to those before the shuffle."""
    if wanted is not None and not wanted.is_small:
        wanted = save(wanted.distinct(*TERM_KEYS).rows)
    if wanted is not None and wanted.is_small:
        return _deduplicate(
            fact_terms(facts).join(wanted.lookup, TERM_KEYS, "left_semi"), facts
        )
    return fact_terms(
        _deduplicate(facts.select(FACT_ID, "person_id", *FACT_CONCEPT_COLUMNS), facts)
    )


def _deduplicate(df: DataFrame, facts: DataFrame) -> DataFrame:
    """Deduplicate ``df``, deriving the partition count from the row count of the source ``facts``."""
    return df.repartition(
        task_count(facts.sparkSession, facts.count()), FACT_ID
    ).distinct()


def _build_bitmaps(facts: DataFrame, *keys: str) -> DataFrame:
    """Aggregate ``members`` and ``facts`` by ``keys`` and ``block``. The bitmap is null for facts without a person."""
    return facts.groupBy(*keys, F.expr(_BLOCK_SQL)).agg(
        F.expr("bit_or(shiftleft(1L, CAST(person_id & 63 AS int))) AS members"),
        F.count("*").alias("facts"),
    )


def _descendant_bitmaps(
    terms: DataFrame, closure: Closure, facts: DataFrame, *, count_facts: bool
) -> DataFrame:
    """Build bitmaps of all facts at or below each term. Only ``count_facts`` requires a deduplication pass."""
    ancestor_arrays = _term_ancestor_arrays(terms, closure, fact_terms(facts))
    if count_facts:
        return _roll_up_bitmaps(
            _build_bitmaps(_distinct_terms(facts, ancestor_arrays), *TERM_KEYS),
            ancestor_arrays,
        )
    return _roll_up_patients(ancestor_arrays, facts)


def _old_and_new_bitmaps(
    terms: DataFrame, old_closure: Closure, new_closure: Closure, facts: DataFrame
) -> DataFrame:
    """Return each term's rolled-up patient bitmaps in the ``old`` and ``new`` hierarchies, by ``block``.

    Two releases share most ancestor pairs, so each pair is flagged with the releases that contain it and processed once.
    """
    wanted = _wanted_ancestors(terms)
    old_pairs, new_pairs = run_concurrently(
        facts.sparkSession,
        *(
            partial(_ancestor_pairs, wanted, closure)
            for closure in (old_closure, new_closure)
        ),
    )
    pairs = union_all(
        [
            old_pairs.withColumn("in_old", F.lit(True)),
            new_pairs.withColumn("in_new", F.lit(True)),
        ]
    )
    pairs = pairs.groupBy(old_pairs.columns).agg(
        *(F.bool_or(name).alias(name) for name in ("in_old", "in_new"))
    )
    bitmap_aggs = (
        F.expr(f"bit_or(if(in_{name}, members, 0)) AS {name}")
        for name in ("old", "new")
    )
    return (
        _roll_up_patients(_collect_ancestor_arrays(pairs, fact_terms(facts)), facts)
        .groupBy(*TERM_KEYS, "block")
        .agg(*bitmap_aggs)
    )


def _roll_up_patients(ancestor_arrays: Checkpoint, facts: DataFrame) -> DataFrame:
    patient_terms = prefilter_if_broadcastable(
        fact_terms(facts.dropna(subset="person_id")), ancestor_arrays, TERM_KEYS
    )
    return _roll_up_bitmaps(
        _build_bitmaps(patient_terms, *TERM_KEYS), ancestor_arrays
    ).drop("facts")


def _term_ancestor_arrays(
    terms: DataFrame, closure: Closure, recorded_terms: DataFrame
) -> Checkpoint:
    """Map each term to its ancestors in ``terms``, itself included; see ``_collect_ancestor_arrays``."""
    return _collect_ancestor_arrays(
        _ancestor_pairs(_wanted_ancestors(terms), closure), recorded_terms
    )


def _wanted_ancestors(terms: DataFrame) -> Checkpoint:
    return save(
        terms.selectExpr("column_number", f"concept_id AS {ANCESTOR}").distinct()
    )


def _ancestor_pairs(wanted: Checkpoint, closure: Closure) -> DataFrame:
    return (
        closure(wanted.lookup.select(ANCESTOR))
        .select(ANCESTOR, DESCENDANT)
        .join(wanted.lookup, ANCESTOR)
    )


def _collect_ancestor_arrays(pairs: DataFrame, recorded_terms: DataFrame) -> Checkpoint:
    """Collect ancestor pairs into ``ancestors`` arrays by ``concept_id``. A concept may span several rows.

    If the pairs are too large to broadcast, they are filtered to ``recorded_terms`` and packed into chunks, and the
    ``sizes`` metric holds the row count of each recorded term. The ``raised`` metric is the row count of
    ``recorded_terms`` after exploding by ancestor. Any other column of ``pairs`` that is not in ``recorded_terms``
    becomes an array aligned with ``ancestors``.
    """
    checkpoint = save(
        pairs.withColumnsRenamed({DESCENDANT: "concept_id", ANCESTOR: "ancestors"})
    )
    join_keys = [
        name for name in checkpoint.rows.columns if name in recorded_terms.columns
    ]
    array_cols = [name for name in checkpoint.rows.columns if name not in join_keys]
    if checkpoint.is_small:
        singleton_arrays = checkpoint.rows.withColumns(
            {name: F.array(name) for name in array_cols}
        )
        return replace(
            checkpoint,
            rows=singleton_arrays,
            metrics={
                "raised": recorded_terms.join(checkpoint.lookup, join_keys).count()
            },
        )
    key_counts = count_by_key(recorded_terms, *join_keys)
    matched_pairs = checkpoint.rows.join(key_counts.lookup, join_keys)
    chunks = matched_pairs.orderBy(*join_keys, "ancestors").withColumn(
        "piece", F.expr(f"monotonically_increasing_id() div {_ANCESTORS_PER_ROW}")
    )
    packed = chunks.groupBy(*join_keys, "count", "piece").agg(
        F.collect_list(F.struct(*array_cols)).alias("items")
    )
    packed = packed.select(
        *join_keys, "count", *(f"items.{name}" for name in array_cols)
    )
    packed = save(packed, raised=F.expr("coalesce(sum(count * size(ancestors)), 0)"))
    return replace(
        packed,
        rows=packed.rows.drop("count"),
        metrics={**packed.metrics, "sizes": key_counts},
    )


def _roll_up_bitmaps(bitmaps: DataFrame, ancestor_arrays: Checkpoint) -> DataFrame:
    """Merge each concept's bitmaps into those of its ancestors.

    Partitioning by block lets the rows be exploded by ancestor after the last shuffle. The partition count is
    therefore based on the exploded row count rather than the input row count.
    """
    join_keys = [
        name for name in ancestor_arrays.rows.columns if name in bitmaps.columns
    ]
    num_partitions = task_count(bitmaps.sparkSession, ancestor_arrays.metrics["raised"])
    if ancestor_arrays.is_small:
        joined = bitmaps.repartition(num_partitions, "block").join(
            ancestor_arrays.lookup, join_keys
        )
    else:
        joined = salted_join(
            bitmaps, ancestor_arrays, ancestor_arrays.metrics["sizes"], "block"
        ).repartition(num_partitions, "block")
    ancestor_cols = F.inline(
        F.arrays_zip(
            *(name for name in ancestor_arrays.rows.columns if name not in join_keys)
        )
    )
    exploded = joined.select(*bitmaps.columns, ancestor_cols).withColumn(
        "concept_id", F.col("ancestors")
    )
    group_keys = [
        name
        for name in exploded.columns
        if name not in ("members", "facts", "ancestors")
    ]
    return exploded.groupBy(group_keys).agg(
        F.bit_or("members").alias("members"), F.sum("facts").alias("facts")
    )


def _aggregate_counts(bitmaps: DataFrame, *keys: str) -> DataFrame:
    return bitmaps.groupBy(*keys).agg(
        F.sum("facts").alias("facts"), _count_patients("members").alias("patients")
    )


def _count_patients(bitmap: Column | str) -> Column:
    return F.coalesce(F.sum(F.bit_count(bitmap)), F.lit(0))
