"""Compute row numbers and running totals without sorting a whole group in one task.

A window function shuffles each group to a single task. These helpers range-partition the rows instead, so a large
group spans many partitions (slices) and only the per-partition totals are combined in a window. Callers can pass an
estimated row ``count`` to keep the partition size bounded.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termgrove.operators.frames import is_large, task_count
from termgrove.sources.scratch import save

_SERIES_BLOCK = 65_536


def number_rows(
    df: DataFrame,
    output_col: str,
    order_by: Sequence[Column | str],
    by: Sequence[str] = (),
    count: int = 0,
) -> DataFrame:
    """Add a 1-based row number within each non-null ``by`` group. ``order_by`` must define a total order."""
    return _number_slices(
        *_sorted_slices(df, order_by, by, count), df.columns, output_col
    )


def number_in_saved_order(df: DataFrame, output_col: str) -> DataFrame:
    """Like ``number_rows``, but in stored order. ``df`` must come from a saved table with no shuffle in between."""
    return _number_slices(*_as_slices(df, ()), df.columns, output_col)


def _number_slices(
    slices: DataFrame, by: Sequence[str], columns: Sequence[str], output_col: str
) -> DataFrame:
    sizes = slices.groupBy("_slice", *by).agg(
        F.count("*").alias("_total"), F.min("_serial").alias("_first")
    )
    offset = _prefix_sum("_total", ["_slice"], by) - F.col("_first") + 1
    offsets = save(sizes.select("_slice", *by, offset.alias("_shift")))
    joined = slices.join(offsets.lookup, ["_slice", *by])
    return joined.select(
        *columns, (F.col("_serial") + F.col("_shift")).alias(output_col)
    )


def add_prefix_sum(
    df: DataFrame,
    output_col: str,
    weight_col: str,
    order_by: Sequence[Column | str],
    by: Sequence[str] = (),
    count: int = 0,
) -> DataFrame:
    """Add ``output_col``, the exclusive prefix sum of ``weight_col`` within each non-null ``by`` group."""
    slices, by = _sorted_slices(df, order_by, by, count)
    totals = slices.groupBy("_slice", *by).agg(F.sum(weight_col).alias("_total"))
    offsets = totals.select(
        "_slice", *by, _prefix_sum("_total", ["_slice"], by).alias("_carried")
    )
    # Only the first group in a partition can have started in an earlier one, so the others need no offset.
    offsets = save(offsets.filter("_carried <> 0"))
    running_total = F.coalesce("_carried", F.lit(0)) + _prefix_sum(
        weight_col, order_by, ["_slice", *by]
    )
    slices = slices.join(offsets.lookup, ["_slice", *by], "left")
    if is_large(df.sparkSession, count):
        slices = slices.repartitionById(task_count(df.sparkSession, count), "_slice")
    return slices.select(*df.columns, running_total.alias(output_col))


def split_by_weight(
    df: DataFrame,
    output_col: str,
    weight_col: str,
    order_by: Sequence[Column | str],
    min_weight: int,
    max_buckets: int,
) -> DataFrame:
    """Add ``output_col``, which assigns rows to at most ``max_buckets`` contiguous buckets of roughly equal weight.

    ``order_by`` must define a total order. The target bucket weight is at least ``min_weight``. Each row is assigned
    by the midpoint of its cumulative weight range, so a very heavy row gets its own bucket.
    """
    checkpoint = save(df, total=F.coalesce(F.sum(weight_col), F.lit(0)))
    bucket_weight = max(checkpoint.metrics["total"] // max_buckets + 1, min_weight)
    cumulative = add_prefix_sum(checkpoint.rows, output_col, weight_col, order_by)
    return cumulative.withColumn(
        output_col, F.expr(f"({output_col} + {weight_col} div 2) div {bucket_weight}")
    )


def explode_sequence(df: DataFrame, output_col: str, stop: Column) -> DataFrame:
    """Repeat each row with ``output_col`` from 0 to ``stop`` inclusive, spreading long sequences across tasks."""
    blocks = df.withColumn("_last", stop.cast("bigint")).filter("_last >= 0")
    blocks = blocks.withColumn(
        "_start", F.explode(F.sequence(F.lit(0), "_last", F.lit(_SERIES_BLOCK)))
    )
    sequence = F.sequence(
        "_start", F.least("_last", F.col("_start") + (_SERIES_BLOCK - 1))
    )
    return blocks.repartition("_start", *df.columns).select(
        *df.columns, F.explode(sequence).alias(output_col)
    )


def _sorted_slices(
    df: DataFrame, order_by: Sequence[Column | str], by: Sequence[str], count: int
) -> tuple[DataFrame, list[str]]:
    """Return the sorted rows with a partition id (``_slice``) and counter (``_serial``), plus the grouping columns.

    ``_serial`` is consecutive within each partition. Range boundaries are sampled, so the result is checkpointed to
    give both downstream readers the same partitions.
    """
    if is_large(df.sparkSession, count):
        partitioned = df.repartitionByRange(
            task_count(df.sparkSession, count), *by, *order_by
        )
        ordered = partitioned.sortWithinPartitions(*by, *order_by)
    else:
        ordered = df.orderBy(*by, *order_by)
    slices, by = _as_slices(ordered, by)
    return save(slices).rows, by


def _as_slices(df: DataFrame, by: Sequence[str]) -> tuple[DataFrame, list[str]]:
    default_group = {} if by else {"_group": F.lit(0)}
    index_columns = {
        "_slice": F.spark_partition_id(),
        "_serial": F.monotonically_increasing_id(),
        **default_group,
    }
    return df.withColumns(index_columns), [*by, *default_group]


def _prefix_sum(
    weight_col: str, order_by: Sequence[Column | str], by: Sequence[str]
) -> Column:
    window = (
        Window.partitionBy(*by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return F.coalesce(F.sum(weight_col).over(window), F.lit(0))
