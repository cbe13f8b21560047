"""Incrementally update exact patient counts from a batch of facts.

A patient is new to a term if they have a fact for that term or its descendants in this batch and in no previous batch.
Only the existing bitmaps of the batch's patients affect this, so only those are shuffled and rolled up the hierarchy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termgrove.operators.frames import union_all
from termgrove.operators.patients import TERM_KEYS, Closure, merge_descendant_bitmaps
from termgrove.sources.scratch import save

_PATIENT_BLOCK_KEYS = ["column_number", "block"]


def update_term_counts(
    terms: DataFrame,
    closure: Closure,
    counts: DataFrame,
    existing: DataFrame,
    batch: DataFrame,
) -> DataFrame:
    """Return the distinct non-null ``terms`` with their ``facts``, ``patients``, ``new_facts`` and ``new_patients``.

    ``existing`` and ``batch`` come from ``build_term_bitmaps`` and must have no facts in common. ``counts`` holds the
    ``facts`` and ``patients`` already computed from ``existing`` for some terms. Any other term is counted from both
    tables, and all of its matches are reported as new.
    """
    baseline = save(
        terms.select(*TERM_KEYS).dropna().distinct().join(counts, TERM_KEYS, "left"),
        counted=F.count("facts"),
    )
    increments = []
    if baseline.metrics["counted"]:
        bitmaps = union_all(
            [
                _with_is_new(batch, is_new=True),
                _with_is_new(_filter_to_loaded_patients(existing, batch), is_new=False),
            ]
        )
        increments.append(
            _count_increments(
                baseline.rows.filter("facts IS NOT NULL"), closure, bitmaps
            )
        )
    if baseline.metrics["counted"] < baseline.count or not increments:
        bitmaps = _with_is_new(existing.unionByName(batch), is_new=True)
        increments.append(
            _count_increments(baseline.rows.filter("facts IS NULL"), closure, bitmaps)
        )
    joined = baseline.rows.join(union_all(increments), TERM_KEYS, "left").fillna(0)
    return joined.withColumns(
        {name: F.col(name) + F.col(f"new_{name}") for name in ("facts", "patients")}
    )


def _filter_to_loaded_patients(existing: DataFrame, batch: DataFrame) -> DataFrame:
    """Mask the ``existing`` bitmaps to keep only the patients present in ``batch``."""
    batch_patients = save(
        batch.dropna(subset="members")
        .groupBy(*_PATIENT_BLOCK_KEYS)
        .agg(F.bit_or("members").alias("seen"))
    )
    masked = existing.join(batch_patients.lookup, _PATIENT_BLOCK_KEYS).withColumn(
        "members", F.expr("members & seen")
    )
    return masked.filter("members <> 0").drop("seen")


def _with_is_new(bitmaps: DataFrame, *, is_new: bool) -> DataFrame:
    return bitmaps.withColumn("is_new", F.lit(is_new))


def _count_increments(
    terms: DataFrame, closure: Closure, bitmaps: DataFrame
) -> DataFrame:
    """Count the new facts, and the patients found only in new bitmaps, for each term including its descendants."""
    blocks = merge_descendant_bitmaps(terms, closure, bitmaps).groupBy(
        *TERM_KEYS, "block"
    )
    blocks = blocks.agg(
        F.expr("sum(if(is_new, facts, 0)) AS facts"),
        F.expr(
            "bit_count(bit_or(if(is_new, members, 0)) & ~bit_or(if(is_new, 0, members))) AS patients"
        ),
    )
    return blocks.groupBy(*TERM_KEYS).agg(
        F.sum("facts").alias("new_facts"), F.sum("patients").alias("new_patients")
    )
