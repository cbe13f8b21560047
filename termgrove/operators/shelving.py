"""Sort and partition facts by concept position, so that the facts under a concept are stored together.

The sorted facts are split into range partitions of roughly equal row count. Each is identified by its first and last
position, ``shelf_first`` and ``shelf_last``, which are intended as the stored table's partition columns. A lookup can
then prune whole partitions and use row group statistics to skip data within a partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termgrove.operators.frames import (
    repartition_if_large,
    is_large,
    salted_join,
    count_by_key,
    task_count,
)
from termgrove.operators.numbering import split_by_weight, add_prefix_sum
from termgrove.operators.patients import FACT_ID
from termgrove.operators.ranges import FIRST, LAST, RangeLookup
from termgrove.sources.scratch import Checkpoint, save

POSITION = "concept_position"
PARTITION_COLUMNS = ("shelf_first", "shelf_last")

MAX_PARTITIONS = 4096


def partition_facts(
    facts: DataFrame,
    concept_column: str,
    positions: Checkpoint,
    facts_per_partition: int,
) -> DataFrame:
    """Deduplicate and sort facts, adding ``POSITION`` and ``PARTITION_COLUMNS`` based on ``concept_column``.

    Facts with a null or unknown concept get a null position and go to partition 0. A concept that far exceeds the
    target partition size gets its own partition, written by multiple tasks. The sort's shuffle colocates duplicates,
    so deduplication needs no extra shuffle.
    """
    spark = facts.sparkSession
    concept_counts = count_by_key(facts, concept_column)
    known_concepts = concept_counts.rows.withColumnRenamed(
        concept_column, "concept_id"
    ).join(positions.lookup, "concept_id")
    assignments = split_by_weight(
        known_concepts,
        "shelf",
        "count",
        ["position"],
        facts_per_partition,
        MAX_PARTITIONS,
    )
    bounds = assignments.groupBy("shelf").agg(
        F.min("position").alias(PARTITION_COLUMNS[0]),
        F.max("position").alias(PARTITION_COLUMNS[1]),
    )
    partition_map = assignments.join(F.broadcast(bounds), "shelf")
    partition_map = save(
        partition_map.selectExpr(
            f"concept_id AS {concept_column}",
            f"position AS {POSITION}",
            *PARTITION_COLUMNS,
        )
    )
    positioned_facts = salted_join(
        facts, partition_map, concept_counts, FACT_ID, "left"
    ).fillna(0, PARTITION_COLUMNS)
    sort_keys = [*PARTITION_COLUMNS, POSITION, FACT_ID]
    fact_count = concept_counts.metrics["total"]
    # When one task per core is enough, let adaptive execution coalesce partitions so small batches produce few files.
    partition_args = (
        [task_count(spark, fact_count)] if is_large(spark, fact_count) else []
    )
    repartitioned = positioned_facts.repartitionByRange(*partition_args, *sort_keys)
    return repartitioned.dropDuplicates(sort_keys).sortWithinPartitions(*sort_keys)


def find_new_facts(batch: DataFrame, stored: DataFrame) -> Checkpoint:
    """Return the deduplicated facts in ``batch`` that are not already in ``stored``.

    Duplicate facts are identical in every column, so only stored rows within the batch's id and load time ranges are
    checked. Row group statistics let the scan skip earlier batches, and only ids are shuffled.
    """
    bounds = {
        name: F.struct(F.min(name), F.max(name)) for name in (FACT_ID, "loaded_at")
    }
    incoming = save(batch.dropDuplicates([FACT_ID]), **bounds)
    for name, (lower, upper) in incoming.metrics.items():
        # Pass the bounds as strings, since a datetime literal would be converted to the session time zone.
        data_type = batch.schema[name].dataType
        stored = stored.filter(
            F.col(name).between(
                *(F.lit(str(bound)).try_cast(data_type) for bound in (lower, upper))
            )
        )
    existing_ids = save(
        stored.select(FACT_ID).join(
            incoming.lookup.select(FACT_ID), FACT_ID, "left_semi"
        )
    )
    return (
        save(incoming.rows.join(existing_ids.lookup, FACT_ID, "left_anti"))
        if existing_ids.count
        else incoming
    )


def find_pending_facts(
    partitioned_facts: DataFrame, concept_column: str, new_concepts: Checkpoint
) -> DataFrame:
    """Return the facts in partition 0 whose concept is in ``new_concepts``. No other partition is scanned."""
    unassigned = partitioned_facts.filter(F.col(PARTITION_COLUMNS[0]) == 0).drop(
        POSITION, *PARTITION_COLUMNS
    )
    return unassigned.join(
        *_concept_join_args(concept_column, new_concepts), "left_semi"
    )


def current_facts(
    stored: DataFrame, concept_column: str, positions: Checkpoint
) -> DataFrame:
    """Return the stored facts without their position column, excluding superseded rows.

    A row in partition 0 is superseded once it has been picked up by ``find_pending_facts`` and rewritten.
    """
    unassigned = stored.filter(F.isnull(POSITION)).join(
        *_concept_join_args(concept_column, positions), "left_anti"
    )
    return stored.dropna(subset=POSITION).unionByName(unassigned).drop(POSITION)


def _concept_join_args(
    concept_column: str, concepts: Checkpoint
) -> tuple[DataFrame, Column]:
    return concepts.lookup.selectExpr("concept_id AS _concept"), F.col(
        concept_column
    ) == F.col("_concept")


def count_in_ranges(
    df: DataFrame,
    positions: Checkpoint,
    ranges: DataFrame,
    output_column: str = "facts",
) -> DataFrame:
    """Add the number of ``df`` rows in each position range as ``output_column``, using a difference of prefix sums."""
    position_counts = df.groupBy(F.col(POSITION).alias("position")).count()
    all_positions = repartition_if_large(
        positions.rows.select("position"), positions.count, "position"
    )
    position_counts = all_positions.join(position_counts, "position", "left").fillna(0)
    prefix_sums = save(
        add_prefix_sum(
            position_counts, "before", "count", ["position"], count=positions.count
        )
    )
    result = ranges
    for bound, sum_expr in ((FIRST, "before"), (LAST, "before + count AS through")):
        # Estimate the size from the concept count: every concept has at least one range, and most have exactly one.
        result = (
            result
            if prefix_sums.is_small
            else repartition_if_large(result, 2 * positions.count, bound)
        )
        result = result.join(
            prefix_sums.lookup.selectExpr(f"position AS {bound}", sum_expr), bound
        )
    return result.selectExpr(*ranges.columns, f"through - before AS {output_column}")


def facts_in_ranges(partitioned_facts: DataFrame, ranges: DataFrame) -> DataFrame:
    """Join each fact to every range that contains its position, adding the range's other columns."""
    lookup = RangeLookup.of(ranges)
    return lookup.join(
        partitioned_facts.filter(lookup.may_touch(*PARTITION_COLUMNS)).drop(
            *PARTITION_COLUMNS
        ),
        POSITION,
    )
