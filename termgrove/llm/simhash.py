"""Detect near-duplicate documents by the Hamming distance between their SimHash fingerprints."""

from __future__ import annotations

from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termgrove.llm.components import component_roots
from termgrove.llm.documents import document_key, deduplicate_by_key, pack_rows
from termgrove.llm.pigeonhole import BITS, bit_matrix, link_similar_fingerprints
from termgrove.llm.tasks import apply_text_udf, pieces
from termgrove.operators.sieve import split_possible_matches
from termgrove.sources.scratch import Checkpoint, save

HASH_SEED = 42


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Return the SimHash of the full text as a signed 64-bit integer.

    Text is split on ASCII whitespace, with A-Z lowercased. A bit is set if it is set in the XXH64 of more than half
    the shingles, including duplicates. A text shorter than ``shingle_words`` forms one shingle; a blank text gives 0.
    """
    bit_counts, shingle_count, words = np.zeros(BITS, np.int64), 0, []
    for chunk in pieces(text):
        words = words[max(0, len(words) - shingle_words + 1) :] + chunk.lower().split()
        shingles = map(
            b" ".join, zip(*(words[start:] for start in range(shingle_words)))
        )
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64
        )
        bit_counts += bit_matrix(hashes).sum(axis=0, dtype=np.int32)
        shingle_count += len(hashes)
    if words and not shingle_count:
        return fingerprint(b" ".join(words), len(words))
    return int(
        np.packbits(2 * bit_counts > shingle_count, bitorder="little").view("<i8")[0]
    )


def near_duplicate_groups(
    documents: DataFrame,
    *,
    shingle_words: int = 3,
    max_distance: int = 3,
    bucket_size: int = 2048,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the id, ``fingerprint`` and near-duplicate group (``component_id``) of each input row.

    Fingerprints that differ in at most ``max_distance`` bits are linked. Each group is a connected component,
    labelled with its smallest id. ``bucket_size`` only limits the work per task.

    Null and blank texts have fingerprint zero and are linked as usual. Long texts are hashed in chunks, not
    truncated. Duplicate rows are preserved. Rows with null ids are linked too; a group with only null ids has
    a null ``component_id``. Other columns are ignored, and empty input gives an empty result.
    """
    fingerprints = _compute_fingerprints(
        documents, shingle_words, id_column, text_column
    )
    components_df = _group_fingerprints(fingerprints, max_distance, bucket_size)
    component_ids = save(
        components_df.groupBy("root").agg(F.min("first.key.id").alias("component_id"))
    )
    assignments = save(
        components_df.join(component_ids.lookup, "root").select(
            "fingerprint", "component_id"
        )
    )
    groups_df = fingerprints.rows.join(assignments.lookup, "fingerprint")
    return groups_df.select(
        F.col("key.id").alias(id_column), "fingerprint", "component_id"
    )


def drop_near_duplicates(
    documents: DataFrame,
    *,
    shingle_words: int = 3,
    max_distance: int = 3,
    bucket_size: int = 2048,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group found by ``near_duplicate_groups``.

    The row with the smallest id is kept (nulls last). Ties are broken by content hash, so results are deterministic.
    """
    fingerprints = _compute_fingerprints(
        documents, shingle_words, id_column, text_column
    )
    canonical_df = (
        _group_fingerprints(fingerprints, max_distance, bucket_size)
        .groupBy("root")
        .agg(F.min("first").alias("first"))
    )
    key_status_df = (
        fingerprints.rows.groupBy("key")
        .count()
        .join(canonical_df.selectExpr("first.key", "true AS stays"), "key", "left")
    )
    duplicate_keys = save(key_status_df.filter("stays IS NULL OR count > 1"))
    unique_df, candidates_df = split_possible_matches(
        pack_rows(documents, document_key(id_column, text_column)), duplicate_keys
    )
    deduplicated_df = deduplicate_by_key(candidates_df).join(
        duplicate_keys.rows.filter("stays IS NULL"), "key", "left_anti"
    )
    return unique_df.unionByName(deduplicated_df).select("row.*")


def _compute_fingerprints(
    documents: DataFrame, shingle_words: int, id_column: str, text_column: str
) -> Checkpoint:
    if shingle_words < 1:
        raise ValueError("shingle_words must be at least 1")
    fingerprint_expr = apply_text_udf(
        partial(fingerprint, shingle_words=shingle_words), pa.int64(), text_column
    )
    return save(
        documents.select(
            document_key(id_column, text_column), fingerprint_expr.alias("fingerprint")
        )
    )


def _group_fingerprints(
    fingerprints: Checkpoint, max_distance: int, bucket_size: int
) -> DataFrame:
    """Return each distinct fingerprint with its ``first`` row and the ``root`` of its connected component."""
    if not 0 <= max_distance < BITS:
        raise ValueError(f"max_distance must lie between 0 and {BITS - 1}")
    first_row_expr = F.expr("min(struct(isnull(key.id) AS nameless, key)) AS first")
    distinct_fingerprints = save(
        fingerprints.rows.groupBy("fingerprint").agg(first_row_expr)
    )
    roots = component_roots(
        link_similar_fingerprints(distinct_fingerprints, max_distance, bucket_size)
    )
    components_df = distinct_fingerprints.rows.join(
        roots.lookup, F.expr("fingerprint = node"), "left"
    )
    return components_df.selectExpr(
        "fingerprint", "first", "coalesce(root, fingerprint) AS root"
    )
