"""Ranges of integer positions, from ``first_position`` to ``last_position`` inclusive."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termgrove.operators.frames import repartition_if_large
from termgrove.operators.numbering import number_rows, explode_sequence, add_prefix_sum
from termgrove.sources.scratch import Checkpoint, run_concurrently, save

FIRST, LAST = "first_position", "last_position"

# Maximum number of spans in a pushed-down scan filter, and of grid cells used to compute them.
MAX_SPANS, _CELLS = 64, 4096
_MAX_BIN_WIDTH = 256


def merge_ranges(ranges: DataFrame, key: str, row_count: int = 0) -> DataFrame:
    """Merge overlapping and adjacent ranges for each ``key``.

    A prefix sum over start and end events finds the merged boundaries. It is computed over range partitions, so
    one key may have any number of ranges. ``row_count``, if known, determines the number of partitions.
    """
    endpoints = ranges.selectExpr(
        key, f"stack(2, {FIRST}, 1, {LAST} + 1, -1) AS (point, change)"
    )
    point_keys = [key, "point"]
    row_count = 2 * row_count
    deltas = (
        repartition_if_large(endpoints, row_count, *point_keys)
        .groupBy(point_keys)
        .agg(F.sum("change").alias("change"))
    )
    coverage = add_prefix_sum(
        deltas.filter("change <> 0"), "layers", "change", point_keys, count=row_count
    )
    boundaries = number_rows(
        coverage.filter("layers = 0 OR layers + change = 0"),
        "border",
        point_keys,
        count=row_count,
    )
    boundaries = boundaries.withColumn("run", F.expr("(border - 1) div 2"))
    runs = repartition_if_large(boundaries, row_count, "run").groupBy(key, "run")
    return runs.agg(
        F.min("point").alias(FIRST), (F.max("point") - 1).alias(LAST)
    ).select(key, FIRST, LAST)


@dataclass(frozen=True)
class RangeLookup:
    """Ranges indexed for a range join against a table sorted by position.

    A few ``spans`` cover all the ranges and enable data skipping. ``bins`` has one row per range for each
    bin of ``width`` positions that it overlaps, which turns the range join into an equi-join.
    """

    spans: Sequence[tuple[int, int]]
    bins: Checkpoint
    width: int

    @classmethod
    def of(cls, ranges: DataFrame) -> RangeLookup:
        checkpoint = save(
            ranges, highest=F.max(FIRST), length=F.avg(F.col(LAST) - F.col(FIRST) + 1)
        )
        width = min(int(checkpoint.metrics["length"] or 0) // 4 + 1, _MAX_BIN_WIDTH)
        cell = F.expr(
            f"{FIRST} div {(checkpoint.metrics['highest'] or 0) // _CELLS + 1}"
        )
        cell_bounds = (
            checkpoint.rows.groupBy(cell)
            .agg(F.min(FIRST).alias(FIRST), F.max(LAST).alias(LAST))
            .select(FIRST, LAST)
        )
        bins = explode_sequence(
            checkpoint.rows, "_bin", F.expr(f"{LAST} div {width} - {FIRST} div {width}")
        )
        bins = bins.withColumn("_bin", F.expr(f"_bin + {FIRST} div {width}"))
        collected_bounds, saved_bins = run_concurrently(
            ranges.sparkSession, cell_bounds.collect, lambda: save(bins)
        )
        return cls(covering_spans(collected_bounds, MAX_SPANS), saved_bins, width)

    def may_touch(self, lower_col: str, upper_col: str) -> Column:
        """Build a pushdown-friendly predicate that is false only if no range overlaps ``[lower_col, upper_col]``."""
        return _balanced_or(
            [
                (F.col(upper_col) >= first) & (F.col(lower_col) <= last)
                for first, last in self.spans
            ]
        )

    def join(self, df: DataFrame, position_col: str) -> DataFrame:
        """Join each row to every range that contains its ``position_col``, adding the range's other columns."""
        binned = df.filter(self.may_touch(position_col, position_col))
        binned = binned.withColumn(
            "_bin", F.expr(f"{position_col} div {self.width}")
        ).join(self.bins.lookup, "_bin")
        return binned.filter(
            F.col(position_col).between(F.col(FIRST), F.col(LAST))
        ).drop("_bin", FIRST, LAST)


def covering_spans(
    ranges: Iterable[tuple[int, int]], max_spans: int
) -> list[tuple[int, int]]:
    """Cover the ranges as tightly as possible with at most ``max_spans`` spans, splitting at the widest gaps."""
    starts, ends = [], []
    for start, end in sorted(ranges):
        if ends and start <= ends[-1] + 1:
            ends[-1] = max(ends[-1], end)
        else:
            starts.append(start)
            ends.append(end)
    gaps = sorted(
        sorted(zip(ends, starts[1:]), key=lambda gap: gap[0] - gap[1])[: max_spans - 1]
    )
    boundaries = [
        *starts[:1],
        *(boundary for gap in gaps for boundary in gap),
        *ends[-1:],
    ]
    return list(zip(boundaries[::2], boundaries[1::2]))


def _balanced_or(conditions: Sequence[Column]) -> Column:
    """Combine conditions into a balanced OR tree to limit depth, since Spark traverses expressions recursively."""
    if len(conditions) < 2:
        return conditions[0] if conditions else F.lit(False)
    middle = len(conditions) // 2
    return _balanced_or(conditions[:middle]) | _balanced_or(conditions[middle:])
