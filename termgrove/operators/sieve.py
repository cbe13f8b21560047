"""Prefilter rows before a shuffle with a broadcast single-hash Bloom filter, whose size is bounded for any key count."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termgrove.sources.scratch import Checkpoint

# The bitmap has at most 2 ** 20 words of 64 bits. With more keys than half its bits, false positives are too frequent.
_FILTER_INDEX_BITS = 20
_MAX_FILTER_KEYS = 32 << _FILTER_INDEX_BITS


def prefilter_by_hash(
    df: DataFrame, keys: DataFrame, key_hash: Column, how: str = "left_semi"
) -> DataFrame:
    """Return rows whose 64-bit ``key_hash`` may occur in ``keys``, or the definite non-matches with ``left_anti``."""
    word_idx = F.shiftright(key_hash, 64 - _FILTER_INDEX_BITS).cast("int")
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), key_hash.bitwiseAND(63).cast("int")
    )
    bitmap = keys.groupBy(word_idx.alias("_cell")).agg(
        F.bit_or(bit_mask).alias("_bits")
    )
    return df.join(
        F.broadcast(bitmap),
        (F.col("_cell") == word_idx) & (F.col("_bits").bitwiseAND(bit_mask) != 0),
        how,
    )


def split_possible_matches(
    df: DataFrame, keys: Checkpoint, join_key: str = "key"
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into definite non-matches and possible matches for ``keys``. Only the latter need to be joined."""
    if keys.count > _MAX_FILTER_KEYS:
        return df.limit(0), df
    return prefilter_by_hash(
        df, keys.rows, F.xxhash64(join_key), "left_anti"
    ), filter_possible_matches(df, keys, join_key)


def filter_possible_matches(
    df: DataFrame, keys: Checkpoint, join_key: str
) -> DataFrame:
    """Return all rows whose ``join_key`` is in ``keys``. The result may include false positives."""
    return (
        df
        if keys.count > _MAX_FILTER_KEYS
        else prefilter_by_hash(df, keys.rows, F.xxhash64(join_key))
    )


def apply_to_possible_matches(
    df: DataFrame,
    keys: Mapping[str, Checkpoint],
    transform: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply a ``transform`` that joins each named column to its ``keys`` and leaves unmatched rows unchanged.

    If the joins need a shuffle, most rows bypass it. All columns share one split, since each split reads its input twice.
    """
    if all(table.is_small for table in keys.values()) or any(
        table.count > _MAX_FILTER_KEYS for table in keys.values()
    ):
        return transform(df)
    flagged = df.withColumn("_suspect", F.lit(False))
    for join_key, table in keys.items():
        probed = prefilter_by_hash(flagged, table.rows, F.xxhash64(join_key), "left")
        flagged = probed.withColumn(
            "_suspect", F.col("_suspect") | F.isnotnull("_cell")
        ).drop("_cell", "_bits")
    candidates, unmatched = (
        flagged.filter(predicate).drop("_suspect")
        for predicate in ("_suspect", "NOT _suspect")
    )
    return transform(candidates).unionByName(unmatched)
