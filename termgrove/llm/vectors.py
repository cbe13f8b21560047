"""Vector quantisation, exact integer arithmetic and distributed sums."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termgrove.llm.tasks import to_matrix

LONG_LIMIT = 2**63

_BLOCK_ROWS = 4096
_EXACT_DECIMAL_TYPE = pa.decimal128(38, 0)


def is_valid_vector(vector: Column) -> Column:
    """Return whether a vector is non-empty and all its components are finite. Spark sorts NaN above infinity."""
    is_finite = (F.array_max(vector) < float("inf")) & (
        F.array_min(vector) > float("-inf")
    )
    # A finite vector never contains infinity, so array_contains returns null exactly when a component is null.
    return (is_finite & ~F.array_contains(vector, float("inf"))).eqNullSafe(True)


def quantise(vector: Column, scale: int, offset: int = 0) -> Column:
    """Map each component ``c`` to the 64-bit integer ``floor(scale * c) + offset``, computed in double precision."""
    return F.transform(
        vector, lambda component: F.floor(component.cast("double") * scale) + offset
    )


def widen_if_overflow(values: np.ndarray, max_result: int) -> np.ndarray:
    """Cast ``values`` to arbitrary-precision Python integers if ``max_result`` overflows int64, else to int64."""
    return values.astype(np.int64 if max_result < LONG_LIMIT else object, copy=False)


def max_abs(values: np.ndarray) -> int:
    return max(int(values.max()), -int(values.min()))


def to_long_array(values: np.ndarray) -> pa.Array:
    """Convert non-negative integers to an Arrow int64 array, with null for values that overflow."""
    if values.dtype == object:
        return pa.array(
            [value if value < LONG_LIMIT else None for value in values], pa.int64()
        )
    return pa.array(values, pa.int64())


def blocks(vectors: pa.Array) -> Iterator[np.ndarray]:
    """Yield equal-length vectors as matrices of at most ``_BLOCK_ROWS`` rows."""
    return (
        to_matrix(vectors.slice(start, _BLOCK_ROWS))
        for start in range(0, len(vectors), _BLOCK_ROWS)
    )


def sum_over_blocks(
    vectors: DataFrame,
    shape: tuple[int, ...],
    block_fn: Callable[[np.ndarray], np.ndarray],
    *,
    exact: bool = False,
) -> np.ndarray:
    """Sum ``block_fn`` over all blocks of the single column in ``vectors``, as doubles or ``exact`` integers.

    Each task computes a partial sum and an aggregation merges them, so only one array of ``shape`` is collected
    regardless of the number of vectors. Exact sums support up to 38 digits.
    """
    dtype = object if exact else float
    size = int(np.prod(shape))

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(size, dtype)
        for batch in batches:
            for block in blocks(batch.column(0)):
                sums += block_fn(block).astype(dtype).reshape(size)
        indices = np.flatnonzero(sums)
        values = (
            pa.array(map(Decimal, sums[indices]), _EXACT_DECIMAL_TYPE)
            if exact
            else pa.array(sums[indices])
        )
        yield pa.record_batch({"place": indices, "value": values})

    partial_sums = vectors.mapInArrow(
        sum_partition, f"place long, value {'decimal(38, 0)' if exact else 'double'}"
    )
    table = partial_sums.groupBy("place").agg(F.sum("value").alias("value")).toArrow()
    result = np.zeros(size, dtype)
    result[table["place"].to_numpy()] = [
        *map(int if exact else float, table["value"].to_pylist())
    ]
    return result.reshape(shape)
