"""Bloom filter cascades: exact membership tests over a known universe of keys, as a native column expression.

The first level contains the members. The second contains the first level's false positives, the third the
members that are false positives of the second, and so on until a level has no false positives (Larisch et al.,
"CRLite", 2017). A key is a member if it matches an odd number of consecutive levels, starting from the first.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termgrove.sources.scratch import Checkpoint, save

# Size of a bitmap returned by Spark's bitmap_construct_agg.
_CHUNK_BYTES = 4096
_DEEPER_ERROR_RATE = 1 / 64


@dataclass(frozen=True)
class BloomFilter:
    """One level of a cascade. Its ``seed`` makes its false positives independent of the other levels'."""

    bits: bytes
    hashes: int
    seed: int

    def places(self) -> Column:
        return F.sequence(F.lit(1), F.lit(self.hashes))

    def position(self, key: Column, hash_index: Column) -> Column:
        return F.pmod(
            F.xxhash64(F.lit(self.seed), hash_index, key), F.lit(8 * len(self.bits))
        )

    def might_contain(self, key: Column) -> Column:
        def is_bit_set(hash_index: Column) -> Column:
            position = self.position(key, hash_index)
            byte = F.substring(
                F.lit(self.bits), F.shiftright(position, 3).cast("int") + 1, 1
            )
            return (
                F.getbit(
                    F.ascii(F.decode(byte, "ISO-8859-1")), (position % 8).cast("int")
                )
                == 1
            )

        return F.forall(self.places(), is_bit_set)


@dataclass(frozen=True)
class BloomCascade:
    """A sequence of Bloom filters that gives exact membership for keys in the universe."""

    levels: Sequence[BloomFilter]

    def contains(self, key: Column) -> Column:
        """Check whether ``key`` is a member. Keys outside the universe may be false positives."""
        return reduce(
            lambda acc, level: level.might_contain(key) & ~acc,
            reversed(self.levels),
            F.lit(False),
        )


def build_cascade(
    members: DataFrame, universe: DataFrame, universe_size: int, max_bytes: int
) -> BloomCascade:
    """Build a cascade from two single-column DataFrames. Nulls are ignored and duplicate keys are allowed.

    ``universe_size`` is an upper bound on the distinct keys in ``universe``. The first level is sized to yield
    fewer false positives than there are members, so the cascade takes a few bytes per member however large the
    universe is. The universe is scanned once. A cascade exceeding ``max_bytes`` is rejected before it is collected.
    """
    positives = save(members.toDF("key").dropna().distinct())
    candidates = universe.toDF("key").dropna()
    levels = []
    error_rate = min(
        _DEEPER_ERROR_RATE, positives.count / (math.sqrt(2) * max(universe_size, 1))
    )
    while positives.count:
        level = _build_filter(
            positives,
            error_rate,
            len(levels),
            max_bytes - sum(len(bloom.bits) for bloom in levels),
        )
        matches = candidates.filter(level.might_contain(F.col("key"))).selectExpr(
            "key", "false AS held"
        )
        tagged_keys = matches.unionByName(
            positives.rows.selectExpr("key", "true AS held")
        )
        false_positives = (
            tagged_keys.groupBy("key")
            .agg(F.max("held").alias("held"))
            .filter("NOT held")
            .select("key")
        )
        positives, candidates, error_rate = (
            save(false_positives),
            positives.rows,
            _DEEPER_ERROR_RATE,
        )
        levels.append(level)
    return BloomCascade(levels)


def _build_filter(
    keys: Checkpoint, error_rate: float, seed: int, max_bytes: int
) -> BloomFilter:
    num_hashes = math.ceil(-math.log2(error_rate))
    num_bytes = math.ceil(keys.count * num_hashes / math.log(2) / 8)
    if num_bytes > max_bytes:
        raise ValueError(
            f"a filter for {keys.count} keys needs {num_bytes} bytes, but only {max_bytes} are allowed"
        )
    empty_filter = BloomFilter(bytes(num_bytes), num_hashes, seed)
    positions = keys.rows.select("key", F.explode(empty_filter.places()).alias("place"))
    positions = positions.select(
        empty_filter.position(F.col("key"), F.col("place")).alias("position")
    )
    chunks = positions.groupBy(F.expr(f"position div {8 * _CHUNK_BYTES}"))
    chunks = dict(
        chunks.agg(
            F.bitmap_construct_agg(F.col("position") % (8 * _CHUNK_BYTES))
        ).collect()
    )
    bits = b"".join(
        chunks.get(index, bytes(_CHUNK_BYTES))
        for index in range(-(-num_bytes // _CHUNK_BYTES))
    )
    return BloomFilter(bits[:num_bytes], num_hashes, seed)
