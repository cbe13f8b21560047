"""Fit word vectors by random indexing (Kanerva et al., 2000) and pool them into document features.

Every token has a fixed, sparse, random index vector. Its word vector is the sum of the index vectors of
its neighbours across the corpus, so tokens in similar contexts get similar vectors. Tokens are hashed into a
fixed number of buckets, so there is no vocabulary to build and unseen tokens still have a vector.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termgrove.llm.tasks import pieces, sum_over_batches, iter_texts

# Preserve case and treat runs of punctuation as tokens, since both are strong quality signals.
_TOKEN = re.compile(rb"[\w\x80-\xff]+|[^\w\s\x80-\xff]+")
_NONZEROS = 4
_CONTEXT_OFFSETS = (1, 2)
_TOKENS_PER_BATCH = 1 << 19


@dataclass(frozen=True)
class WordVectors:
    """The unit vector and corpus surprisal (in nats) of each hash bucket."""

    vectors: np.ndarray
    surprisal: np.ndarray

    @property
    def feature_count(self) -> int:
        return self.vectors.shape[1] + len(_CONTEXT_OFFSETS) + 4

    def pool(self, text: bytes) -> np.ndarray | None:
        """Return the feature vector for the full text, or None if it has no tokens.

        Features are the mean vector, the mean token similarity at offsets one and two and across all pairs (these
        increase with repetition), the mean and standard deviation of the surprisal, and the log token count.
        """
        vector_sum = np.zeros(self.vectors.shape[1])
        similarity_sums = np.zeros(len(_CONTEXT_OFFSETS))
        count, surprisal_sums = 0, np.zeros(2)
        for token_ids, overlap in _iter_slot_chunks(text, len(self.vectors)):
            vectors, surprisal = (
                self.vectors.take(token_ids, axis=0),
                self.surprisal[token_ids[overlap:]],
            )
            vector_sum += np.ones(len(surprisal), np.float32) @ vectors[overlap:]
            similarity_sums += [
                np.vdot(*_skip_gram_pairs(vectors, offset, overlap))
                for offset in _CONTEXT_OFFSETS
            ]
            surprisal_sums += surprisal.sum(), surprisal @ surprisal
            count += len(surprisal)
        if not count:
            return None
        surprisal_mean, mean_square = surprisal_sums / count
        pairwise_similarity = (vector_sum @ vector_sum - count) / count**2
        surprisal_std = np.sqrt(max(mean_square - surprisal_mean**2, 0))
        return np.concatenate(
            [
                vector_sum / count,
                similarity_sums / count,
                [pairwise_similarity, surprisal_mean, surprisal_std, np.log(count)],
            ]
        )


def fit_word_vectors(
    documents: DataFrame,
    text_column: str = "text",
    num_buckets: int = 1 << 14,
    dimensions: int = 64,
    seed: int = 0,
) -> WordVectors:
    """Fit word vectors by summing every token's contexts. Integer sums make the result independent of partitioning."""
    rng = np.random.default_rng(seed)
    nonzero_indices = rng.integers(dimensions, size=(_NONZEROS, num_buckets))

    def sum_contexts(tokens: np.ndarray, neighbours: np.ndarray) -> np.ndarray:
        """Sum neighbour index vectors (non-zeros are half +1, half -1). The last column counts the neighbours."""
        sums = np.zeros(num_buckets * (dimensions + 1), np.int64)
        row_offsets = tokens * (dimensions + 1)
        for i, indices in enumerate(nonzero_indices):
            sums += (-1) ** i * np.bincount(
                row_offsets + indices[neighbours], minlength=len(sums)
            )
        sums[dimensions :: dimensions + 1] = np.bincount(tokens, minlength=num_buckets)
        return sums

    def aggregate_batch(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for left, right in _neighbour_pairs(batch["text"], num_buckets):
            yield sum_contexts(
                np.concatenate([left, right]), np.concatenate([right, left])
            )

    texts_df = documents.select(
        F.col(text_column).cast("string").cast("binary").alias("text")
    )
    sums, counts = np.split(
        sum_over_batches(texts_df, (num_buckets, dimensions + 1), aggregate_batch),
        [dimensions],
        axis=1,
    )
    # Subtract the mean context shared by all words. Small random noise gives unseen buckets distinct directions.
    vectors = (
        sums
        - counts * sums.sum(axis=0) / max(counts.sum(), 1)
        + rng.normal(0, 0.1, sums.shape)
    )
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    return WordVectors(
        vectors.astype(np.float32),
        -np.log((counts[:, 0] + 1) / (counts.sum() + num_buckets)),
    )


def _iter_slot_chunks(
    text: bytes, num_buckets: int
) -> Iterator[tuple[np.ndarray, int]]:
    """Yield chunks of hashed token ids, each with the length of its overlap with the previous chunk."""
    token_ids = np.zeros(0, np.int64)
    for chunk in pieces(text):
        overlap_ids = token_ids[-max(_CONTEXT_OFFSETS) :]
        token_ids = np.concatenate(
            [
                overlap_ids,
                np.fromiter(map(zlib.crc32, _TOKEN.findall(chunk)), np.int64)
                % num_buckets,
            ]
        )
        yield token_ids, len(overlap_ids)


def _skip_gram_pairs(
    chunk: np.ndarray, offset: int, overlap: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return pairs of elements ``offset`` apart, excluding pairs already emitted for the previous chunk."""
    remaining = chunk[max(overlap - offset, 0) :]
    return remaining[:-offset], remaining[offset:]


def _neighbour_pairs(
    texts: pa.Array, num_buckets: int
) -> Iterator[tuple[np.ndarray, ...]]:
    buffer, token_count = [], 0
    for text in iter_texts(texts):
        for token_ids, overlap in _iter_slot_chunks(text, num_buckets):
            buffer += [
                _skip_gram_pairs(token_ids, offset, overlap)
                for offset in _CONTEXT_OFFSETS
            ]
            token_count += len(token_ids)
            if token_count >= _TOKENS_PER_BATCH:
                yield tuple(map(np.concatenate, zip(*buffer)))
                buffer, token_count = [], 0
    if buffer:
        yield tuple(map(np.concatenate, zip(*buffer)))
