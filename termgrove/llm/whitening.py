"""Whitening by shifted CholeskyQR (Fukaya et al., SIAM J. Sci. Comput. 42, 2020).

Eigendecomposition of a covariance matrix loses the low-variance directions, because forming that matrix squares the
condition number. This module computes a QR factorization of the centred rows instead. Each pass solves the rows
against the previous triangular factors, sums the Gram matrix of the result, and takes its Cholesky factor.
Orthogonality improves with each pass, and the product of the factors is an R with the same singular values as the
centred data. Q is never materialized, and no vectors are shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from termgrove.llm.tasks import to_list_array
from termgrove.llm.vectors import (
    to_long_array,
    blocks,
    is_valid_vector,
    max_abs,
    sum_over_blocks,
    widen_if_overflow,
)

# Each pass collects one square matrix of doubles, which takes 32 MB at this limit.
MAX_DIMENSIONS = 2048

_MAX_PASSES = 3


@dataclass(frozen=True)
class Mean:
    """The mean of ``count`` vectors as ``whole + remainder / count``. For integer vectors both parts are exact."""

    count: int
    whole: np.ndarray
    remainder: np.ndarray

    def centred(self, block: np.ndarray) -> np.ndarray:
        """Subtract the mean, starting with ``whole`` so that a large common offset does not reduce precision."""
        return (block - self.whole) - self.remainder / self.count

    def deviations(self, block: np.ndarray) -> np.ndarray:
        """Return each integer vector's exact squared distance from the mean, scaled by ``count ** 2``."""
        offsets = block - self.whole
        offsets = widen_if_overflow(
            offsets, block.shape[1] * (self.count * (max_abs(offsets) + 1)) ** 2
        )
        return ((offsets * self.count - self.remainder) ** 2).sum(axis=1)


@dataclass(frozen=True)
class Whitening:
    """A fitted whitening transform.

    ``axes`` holds one unit vector per row, in descending order of ``variances``. ``total_variance`` is the sum over
    all axes, including those that were not retained.
    """

    mean: Mean
    axes: np.ndarray
    variances: np.ndarray
    total_variance: float

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each axis."""
        return self.variances / self.total_variance

    def project(self, block: np.ndarray) -> np.ndarray:
        return self.mean.centred(block) @ self.axes.T / np.sqrt(self.variances)

    def transform(
        self,
        embeddings: DataFrame,
        vector_column: str = "embedding",
        output_column: str = "whitened",
    ) -> DataFrame:
        """Return the rows that have a valid vector of the fitted length, with the whitened vector added.

        An existing ``output_column`` is overwritten. Other columns and duplicate rows are preserved.
        """

        def whiten(vectors: pa.Array) -> pa.Array:
            chunks = [to_list_array(self.project(block)) for block in blocks(vectors)]
            return pa.chunked_array(chunks, pa.list_(pa.float64())).combine_chunks()

        # Mark the UDF as nondeterministic so that Spark does not evaluate it again for a filter on its output.
        whitened = F.arrow_udf(whiten, "array<double>").asNondeterministic()(
            vector_column
        )
        return self._fitting(embeddings, vector_column).withColumn(
            output_column, whitened
        )

    def deviation(self, vector_column: str) -> Column:
        """Return ``Mean.deviations`` for the integer vectors of transformed rows, or null on 64-bit overflow."""
        mean = self.mean

        def compute_deviations(vectors: pa.Array) -> pa.Array:
            chunks = [
                to_long_array(mean.deviations(block)) for block in blocks(vectors)
            ]
            return pa.chunked_array(chunks, pa.int64()).combine_chunks()

        return F.arrow_udf(compute_deviations, "long")(vector_column)

    def identity_error(
        self, embeddings: DataFrame, vector_column: str = "embedding"
    ) -> float:
        """Return the largest absolute difference between the whitened covariance and the identity matrix.

        The result is 0 if there are no valid vectors.
        """
        num_components = len(self.variances)

        def compute_moments(block: np.ndarray) -> np.ndarray:
            augmented = np.column_stack([self.project(block), np.ones(len(block))])
            return augmented.T @ augmented

        sums = sum_over_blocks(
            self._fitting(embeddings, vector_column).select(vector_column),
            (num_components + 1,) * 2,
            compute_moments,
        )
        if not sums[-1, -1]:
            return 0.0
        second_moments = sums[:-1, :-1] / sums[-1, -1]
        means = sums[-1, :-1] / sums[-1, -1]
        return float(
            np.abs(
                second_moments - np.outer(means, means) - np.eye(num_components)
            ).max(initial=0)
        )

    def _fitting(self, embeddings: DataFrame, vector_column: str) -> DataFrame:
        return embeddings.filter(
            is_valid_vector(F.col(vector_column))
            & (F.size(vector_column) == len(self.mean.whole))
        )


def fit_whitening(
    embeddings: DataFrame,
    *,
    components: int | None = None,
    vector_column: str = "embedding",
) -> Whitening:
    """Fit a whitening transform with the top ``components`` axes (all by default), using population variance.

    Vectors may contain floats or integers. Null or empty vectors and those with a null or non-finite element are
    skipped. Only vectors of the most common length are used, with ties going to the longer length. Rows are not
    deduplicated, and other columns are ignored. Zero-variance directions cannot be whitened and are dropped, so an
    empty table or a table of identical vectors yields no components. Axes of equal variance have an arbitrary
    rotation. Each axis is oriented so that its largest-magnitude entry is positive. The input is scanned four times,
    or five if any direction has zero or very low variance.
    """
    valid_vectors = embeddings.select(F.col(vector_column).alias("vector")).filter(
        is_valid_vector(F.col("vector"))
    )
    length_counts = valid_vectors.groupBy(F.size("vector").alias("length")).count()
    dimensions, count = length_counts.orderBy(
        F.desc("count"), F.desc("length")
    ).first() or (0, 0)
    if dimensions > MAX_DIMENSIONS:
        raise ValueError(f"vectors may have at most {MAX_DIMENSIONS} components")
    if not count:
        return Whitening(
            Mean(0, np.zeros(0), np.zeros(0)), np.zeros((0, 0)), np.zeros(0), 0.0
        )
    vectors = valid_vectors.filter(F.size("vector") == dimensions)
    mean = _compute_mean(vectors, count, dimensions)

    factors: list[np.ndarray] = []
    for _ in range(_MAX_PASSES):
        gram = _compute_gram_matrix(vectors, mean, factors)
        if not gram.any():
            return Whitening(mean, np.zeros((0, dimensions)), np.zeros(0), 0.0)
        factors.append(_shifted_cholesky(gram, count, always_shift=not factors))
        # Eigenvalues converge to 1 for directions with variance and stay near 0 otherwise. Once all are near 1, the
        # factorization is accurate to rounding error, and another pass would only produce the identity.
        rank = int((np.linalg.eigvalsh(gram) > 0.5).sum())
        if len(factors) > 1 and rank == dimensions:
            break
    _, singular_values, axes = np.linalg.svd(reduce(np.matmul, reversed(factors)))
    axes = axes[:rank][:components]
    variances = singular_values[:rank] ** 2 / count
    signs = np.sign(axes[np.arange(len(axes)), np.abs(axes).argmax(axis=1)])
    return Whitening(
        mean, axes * signs[:, None], variances[:components], float(variances.sum())
    )


def _compute_mean(vectors: DataFrame, count: int, dimensions: int) -> Mean:
    """Compute the mean. Floats are summed as offsets from one input vector to avoid spurious variance from rounding."""
    if not isinstance(vectors.schema["vector"].dataType.elementType, IntegralType):
        reference = np.array(vectors.first()["vector"], float)
        return Mean(
            count,
            reference,
            sum_over_blocks(
                vectors, (dimensions,), lambda block: (block - reference).sum(axis=0)
            ),
        )

    def sum_block(block: np.ndarray) -> np.ndarray:
        return widen_if_overflow(block, len(block) * max_abs(block)).sum(axis=0)

    sums = sum_over_blocks(vectors, (dimensions,), sum_block, exact=True)
    return Mean(
        count, (sums // count).astype(np.int64), (sums % count).astype(np.int64)
    )


def _compute_gram_matrix(
    vectors: DataFrame, mean: Mean, factors: Sequence[np.ndarray]
) -> np.ndarray:
    """Compute the Gram matrix of the centred rows after solving them against each of the ``factors`` in order."""

    def compute_block_gram(block: np.ndarray) -> np.ndarray:
        columns = reduce(
            _solve_triangular_in_place,
            factors,
            np.ascontiguousarray(mean.centred(block).T),
        )
        return columns @ columns.T

    return sum_over_blocks(vectors, (len(mean.whole),) * 2, compute_block_gram)


def _solve_triangular_in_place(columns: np.ndarray, upper: np.ndarray) -> np.ndarray:
    """Solve ``Q @ upper = A`` by forward substitution, overwriting the ``columns`` of A with those of Q."""
    for i in range(len(upper)):
        columns[i] = (columns[i] - upper[:i, i] @ columns[:i]) / upper[i, i]
    return columns


def _shifted_cholesky(gram: np.ndarray, count: int, always_shift: bool) -> np.ndarray:
    """Return the upper Cholesky factor of ``gram``, using a diagonal shift that dominates its rounding errors.

    The published shift assumes worst-case error accumulation and would dominate the matrix at billions of rows. This
    shift scales with the square root of the row count. After the first pass it is needed only for a singular matrix.
    """
    size = len(gram)
    shift = (
        11
        * (np.sqrt(count) * size + size * (size + 1))
        * np.finfo(float).eps
        / 2
        * np.trace(gram)
    )
    if always_shift or np.linalg.eigvalsh(gram)[0] < shift:
        gram = gram + shift * np.eye(size)
    return np.linalg.cholesky(gram).T
