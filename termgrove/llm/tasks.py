"""Helpers for running Python inside Spark tasks with bounded memory."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

PIECE_BYTES = 1 << 18

_SPACE = re.compile(rb"\s")
_SUMS_PER_ROW = 64


def pieces(text: bytes) -> Iterator[bytes]:
    """Yield all of ``text`` in chunks of about ``PIECE_BYTES`` bytes, splitting before whitespace."""
    start = 0
    while boundary := _SPACE.search(text, start + PIECE_BYTES):
        yield text[start : boundary.start()]
        start = boundary.start()
    yield text[start:]


def iter_texts(column: pa.Array) -> Iterator[bytes]:
    """Iterate over the values of a binary column, treating nulls as empty bytes."""
    return (value.as_py() or b"" for value in column)


def apply_text_udf(
    func: Callable[..., Any], return_type: pa.DataType, text: str, *extra_columns: str
) -> Column:
    """Apply ``func(text as UTF-8 bytes, *extra_columns)`` as an Arrow UDF. Null texts are passed as empty bytes."""

    def apply_batch(texts: pa.Array, *extra_arrays: pa.Array) -> pa.Array:
        return pa.array(
            list(
                map(
                    func,
                    iter_texts(texts),
                    *(array.to_pylist() for array in extra_arrays),
                )
            ),
            return_type,
        )

    return F.arrow_udf(apply_batch, from_arrow_type(return_type))(
        F.col(text).cast("string").cast("binary"), *extra_columns
    )


def sum_over_batches(
    rows: DataFrame,
    shape: tuple[int, ...],
    aggregate_batch: Callable[[pa.RecordBatch], Iterable],
) -> np.ndarray:
    """Sum the integer arrays of the given ``shape`` that ``aggregate_batch`` yields across all batches of ``rows``.

    Each task computes a partial sum and Spark aggregates them, so only one array is collected to the driver.
    """
    size = int(np.prod(shape))
    row_count = -(-size // _SUMS_PER_ROW)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((row_count, _SUMS_PER_ROW), np.int64)
        for batch in batches:
            for partial_sum in aggregate_batch(batch):
                sums.reshape(-1)[:size] += np.asarray(partial_sum, np.int64).reshape(-1)
        nonzero_rows = np.flatnonzero(sums.any(axis=1))
        yield pa.record_batch(
            {"place": nonzero_rows, "sums": to_list_array(sums[nonzero_rows])}
        )

    sums_expr = F.expr(
        f"array({', '.join(f'sum(sums[{i}])' for i in range(_SUMS_PER_ROW))}) AS sums"
    )
    table = (
        rows.mapInArrow(sum_partition, "place long, sums array<long>")
        .groupBy("place")
        .agg(sums_expr)
        .toArrow()
    )
    result = np.zeros((row_count, _SUMS_PER_ROW), np.int64)
    if table.num_rows:
        result[table["place"].to_numpy()] = to_matrix(table["sums"])
    return result.reshape(-1)[:size].reshape(shape)


def to_matrix(list_array: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty Arrow array of equal-length lists to a matrix with one row per list."""
    combined = (
        list_array.combine_chunks()
        if isinstance(list_array, pa.ChunkedArray)
        else list_array
    )
    return combined.flatten().to_numpy(zero_copy_only=False).reshape(len(combined), -1)


def to_list_array(rows: np.ndarray, keep: np.ndarray | None = None) -> pa.ListArray:
    """Convert matrix rows to an Arrow list array, omitting elements where the ``keep`` mask is false."""
    keep = np.ones(rows.shape, bool) if keep is None else keep
    return pa.ListArray.from_arrays(
        np.append(0, keep.sum(axis=1).cumsum()).astype(np.int32), rows[keep]
    )
