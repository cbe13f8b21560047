"""Exact Hamming-distance search over 64-bit fingerprints using the generalised pigeonhole principle.

Split the bits into m partitions and assign each a threshold of at least -1. If the thresholds sum to
``max_distance - m + 1``, two fingerprints within ``max_distance`` are within the threshold on at least
one partition (Qin et al., "GPH: Similarity Search in Hamming Space", 2018). Thresholds are chosen per
fingerprint to avoid probing partitions that would return many false positives.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termgrove.llm.components import spanning_links
from termgrove.llm.tasks import sum_over_batches
from termgrove.sources.scratch import Checkpoint, save, clear_partitioning

BITS = 64

# Shuffling one probe costs about as much as verifying this many candidates.
_PROBE_COST = 16
_HISTOGRAM_BITS = 11
_PROBES_PER_BATCH = 1 << 18
_PROBES_PER_FOREST = 1 << 11


def bit_matrix(fingerprints: np.ndarray) -> np.ndarray:
    """Unpack each 64-bit integer into a row of bits, least significant bit first."""
    return np.unpackbits(
        fingerprints.astype("<u8").view(np.uint8), bitorder="little"
    ).reshape(-1, BITS)


def link_similar_fingerprints(
    fingerprints: Checkpoint, max_distance: int, bucket_size: int
) -> DataFrame:
    """Return edges that connect similar, distinct ``fingerprint`` values.

    The edges form the same connected components as the set of all pairs within ``max_distance``.

    To handle skew, a bucket with more than ``bucket_size`` fingerprints is salted on both sides of the join:
    members by ``slice`` and probes by ``lane``, with the same number of salt values. Every (slice, lane)
    combination is joined, so the bucket is still searched exhaustively, but across many tasks.
    """
    df = fingerprints.rows.select("fingerprint")
    plan = fit_probe_plan(df, fingerprints.count, max_distance)
    key_exprs = ", ".join(
        f"fingerprint & {_bit_mask(bits)}L" for bits in plan.partitions
    )
    index_df = df.selectExpr(
        "fingerprint", f"posexplode(array({key_exprs})) AS (part, key)"
    )
    oversized_df = (
        index_df.groupBy("part", "key").count().filter(F.col("count") > bucket_size)
    )
    skewed_keys = save(
        oversized_df.selectExpr(
            "part", "key", f"int(ceil(count / {bucket_size})) AS slices"
        )
    )

    def add_salt(side_df: DataFrame, salt_column: str) -> DataFrame:
        joined_df = clear_partitioning(
            side_df.join(skewed_keys.lookup, ["part", "key"], "left")
        ).fillna({"slices": 1})
        return joined_df.withColumn(
            salt_column, F.expr("int(pmod(xxhash64(fingerprint), slices))")
        )

    all_salts = F.expr("explode(sequence(0, slices - 1))")
    buckets_df = add_salt(index_df, "slice").groupBy("part", "key", "slice", "slices")
    buckets_df = buckets_df.agg(
        F.collect_list("fingerprint").alias("members")
    ).withColumn("lane", all_salts)
    probes_df = add_salt(
        df.mapInArrow(plan.probes, "fingerprint long, part int, key long"), "lane"
    )
    matches_df = (
        probes_df.withColumn("slice", all_salts)
        .join(buckets_df, ["part", "key", "slice", "lane"])
        .selectExpr(
            "fingerprint",
            f"filter(members, m -> m < fingerprint AND bit_count(m ^ fingerprint) <= {max_distance}) AS close",
        )
    )
    return matches_df.filter("size(close) > 0").mapInArrow(
        _build_spanning_forests, "node long, root long"
    )


@dataclass(frozen=True)
class ProbePlan:
    """Bit partitions and the fingerprint statistics used to estimate the cost of probing them.

    Each partition is split into runs of bits. ``shares[r, d, v]`` is the fraction of all ``count`` fingerprints
    at Hamming distance exactly d from value v on run r.
    """

    partitions: Sequence[Sequence[int]]
    shares: np.ndarray
    count: int
    max_distance: int

    def costs(self, fingerprints: np.ndarray) -> np.ndarray:
        """Estimate the combined cost of probing and verifying candidates.

        ``costs[f, p, t + 1]`` is the cost for fingerprint f in partition p at threshold t.
        """
        bits = bit_matrix(fingerprints)
        num_radii = self.max_distance + 1
        candidates = np.zeros((len(self.partitions), num_radii, len(fingerprints)))
        candidates[:, 0] = self.count
        for (part, run), frequencies in zip(
            _split_bit_runs(self.partitions), self.shares
        ):
            distance_pmf = frequencies[:, _bit_run_values(bits, run)]
            candidates[part] = [
                (candidates[part, : d + 1] * distance_pmf[d::-1]).sum(axis=0)
                for d in range(num_radii)
            ]
        num_probes = np.array(
            [
                [math.comb(len(part), d) for d in range(num_radii)]
                for part in self.partitions
            ],
            float,
        )
        cumulative_costs = (
            candidates.transpose(2, 0, 1) + _PROBE_COST * num_probes
        ).cumsum(axis=2)
        return np.pad(cumulative_costs, [(0, 0), (0, 0), (1, 0)])

    def probes(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the bucket keys to probe for each fingerprint, using its minimum-cost thresholds."""
        for batch in batches:
            fingerprints = batch["fingerprint"].to_numpy()
            thresholds = allocate_thresholds(self.costs(fingerprints))
            for part, bits in enumerate(self.partitions):
                for distance in range(thresholds[:, part].max(initial=-1) + 1):
                    masks = np.array(
                        [
                            _bit_mask(flipped)
                            for flipped in combinations(bits, distance)
                        ],
                        np.int64,
                    )
                    queries = fingerprints[thresholds[:, part] >= distance]
                    for chunk in np.array_split(
                        queries, -(-len(queries) * len(masks) // _PROBES_PER_BATCH)
                    ):
                        keys = ((chunk[:, None] ^ masks) & _bit_mask(bits)).reshape(-1)
                        parts = np.full(len(keys), part, np.int32)
                        yield pa.record_batch(
                            {
                                "fingerprint": chunk.repeat(len(masks)),
                                "part": parts,
                                "key": keys,
                            }
                        )


def fit_probe_plan(df: DataFrame, count: int, max_distance: int) -> ProbePlan:
    """Choose the bit partitions and compute their histograms in two passes over all ``count`` fingerprints."""

    def count_cooccurrences(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        bits = bit_matrix(batch["fingerprint"].to_numpy()).astype(float)
        yield bits.T @ bits

    def compute_histograms(batch: pa.RecordBatch) -> Iterator[list[np.ndarray]]:
        bits = bit_matrix(batch["fingerprint"].to_numpy())
        yield [
            np.bincount(_bit_run_values(bits, run), minlength=len(values))
            for _, run in runs
        ]

    cooccurrence = sum_over_batches(df, (BITS, BITS), count_cooccurrences) / max(
        count, 1
    )
    partitions = group_bits(cooccurrence, choose_partition_count(count, max_distance))
    runs = _split_bit_runs(partitions)
    values = np.arange(1 << _HISTOGRAM_BITS)
    frequencies = np.zeros((len(runs), max_distance + 1, len(values)), np.float32)
    frequencies[:, 0] = sum_over_batches(
        df, (len(runs), len(values)), compute_histograms
    ) / max(count, 1)
    for bit in range(_HISTOGRAM_BITS):
        frequencies[:, 1:] += frequencies[:, :-1, values ^ (1 << bit)]
    return ProbePlan(partitions, frequencies, count, max_distance)


def choose_partition_count(count: int, max_distance: int) -> int:
    """Return the number of bit partitions with the lowest estimated cost for ``count`` random fingerprints.

    The optimal number decreases as the corpus grows.
    """

    def estimate_cost(num_partitions: int) -> float:
        width = BITS // num_partitions
        num_probes = sum(
            math.comb(width, step // num_partitions) for step in range(max_distance + 1)
        )
        return num_probes * (_PROBE_COST + count / 2**width)

    return min(range(1, min(max_distance + 1, BITS) + 1), key=estimate_cost)


def group_bits(cooccurrence: np.ndarray, num_partitions: int) -> list[list[int]]:
    """Build evenly sized bit partitions, greedily adding the unassigned bit most correlated with each partition.

    ``cooccurrence[i, j]`` is the fraction of fingerprints with both bits set. Concentrating redundant bits in a
    few partitions keeps the others selective, and threshold allocation then favours the selective ones.
    """
    mean = np.diag(cooccurrence)
    std = np.sqrt(mean * (1 - mean))
    scale = np.outer(std, std)
    correlation = np.divide(
        np.abs(cooccurrence - np.outer(mean, mean)),
        scale,
        np.zeros_like(scale),
        where=scale > 0,
    )
    correlation[np.outer(std == 0, std == 0)] = 1
    unassigned, partitions = list(range(BITS)), []
    for remaining in range(num_partitions, 0, -1):
        group: list[int] = []
        for _ in range(len(unassigned) // remaining):
            group.append(
                unassigned.pop(
                    int(
                        correlation[np.ix_(unassigned, group or unassigned)]
                        .sum(axis=1)
                        .argmax()
                    )
                )
            )
        partitions.append(group)
    return partitions


def allocate_thresholds(costs: np.ndarray) -> np.ndarray:
    """Return the minimum-cost thresholds that keep the search exact, for each row of ``ProbePlan.costs``.

    Every threshold starts at -1, and ``max_distance + 1`` increments are allocated by dynamic programming. The
    DP table holds the minimum cost of allocating each number of increments to the partitions processed so far.
    """
    count, num_partitions, num_states = costs.shape
    min_costs = np.where(np.arange(num_states) == 0, 0.0, np.inf) + np.zeros((count, 1))
    choices = np.zeros((num_partitions, count, num_states), np.int8)
    for part in range(num_partitions):
        for total in reversed(range(num_states)):
            option_costs = min_costs[:, total::-1] + costs[:, part, : total + 1]
            choices[part, :, total], min_costs[:, total] = option_costs.argmin(
                axis=1
            ), option_costs.min(axis=1)
    increments = np.zeros((count, num_partitions), int)
    remaining = np.full(count, num_states - 1)
    for part in reversed(range(num_partitions)):
        increments[:, part] = choices[part, np.arange(count), remaining]
        remaining -= increments[:, part]
    return increments - 1


def _build_spanning_forests(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, _PROBES_PER_FOREST):
            chunk = batch.slice(start, _PROBES_PER_FOREST)
            queries = (
                chunk["fingerprint"]
                .to_numpy()
                .repeat(chunk["close"].value_lengths().to_numpy())
            )
            yield pa.record_batch(
                list(spanning_links(queries, chunk["close"].flatten().to_numpy())),
                ["node", "root"],
            )


def _split_bit_runs(
    partitions: Sequence[Sequence[int]],
) -> list[tuple[int, Sequence[int]]]:
    return [
        (part, bits[start : start + _HISTOGRAM_BITS])
        for part, bits in enumerate(partitions)
        for start in range(0, len(bits), _HISTOGRAM_BITS)
    ]


def _bit_run_values(bits: np.ndarray, run: Sequence[int]) -> np.ndarray:
    return bits[:, run] @ (1 << np.arange(len(run)))


def _bit_mask(bits: Sequence[int]) -> int:
    return sum(-(1 << bit) if bit == BITS - 1 else 1 << bit for bit in bits)
