"""Copy-on-write updates that rewrite only the folders of a stored table that contain changed rows.

Affected folders are identified using Spark's ``_metadata`` column. This is most effective for tables partitioned by
the ``PART`` column, whose numbered partitions are written to separate subfolders.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termgrove.sources.store import PART, Store, StoredTable

MAX_FOLDERS_PER_PARTITION = 4

_FOLDER_PATTERN = rf".*/(data/[^/]+/\p{{XDigit}}{{32}}(/{PART}=[^/]+)?)/"


@dataclass(frozen=True)
class Edit:
    """A row-level change: ``touched`` selects the affected rows; ``applied`` updates or deletes each independently."""

    touched: Callable[[DataFrame], DataFrame]
    applied: Callable[[DataFrame], DataFrame]

    def then(self, other: Edit) -> Edit:
        return Edit(
            lambda df: self.touched(df).unionByName(other.touched(df)),
            lambda df: other.applied(self.applied(df)),
        )


@dataclass(frozen=True)
class Patch:
    """The result of an edit: the unchanged (``kept``), superseded (``replaced``) and new (``written``) folders."""

    kept: StoredTable
    replaced: StoredTable
    written: StoredTable

    @property
    def table(self) -> StoredTable:
        return self.kept + self.written


def partition_numbers(table: StoredTable) -> list[int | None]:
    """Return the partition number of each folder, with None for unpartitioned folders."""
    return [
        int(number) if (number := folder.partition(f"/{PART}=")[2]) else None
        for folder in table.folders
    ]


def select_partitions(
    table: StoredTable, predicate: Callable[[int | None], bool]
) -> StoredTable:
    return replace(
        table,
        folders=[
            folder
            for folder, partition in zip(table.folders, partition_numbers(table))
            if predicate(partition)
        ],
    )


def unpartitioned_folders(table: StoredTable) -> StoredTable:
    """Return the folders that do not belong to a partition."""
    return select_partitions(table, lambda partition: partition is None)


def read_partitions(store: Store, partitioned_table: StoredTable) -> DataFrame:
    """Read partition folders, deriving each row's ``PART`` column from its file path."""
    partition_number = F.expr(
        f"CAST(substring_index(substring_index(_metadata.file_path, '/{PART}=', -1), '/', 1) AS long)"
    )
    return store.read(partitioned_table).withColumn(PART, partition_number)


def write_partitions(
    store: Store, name: str, df: DataFrame, presorted: bool = False
) -> StoredTable:
    """Write one folder per ``PART`` value. Adaptive query execution can split a large partition across tasks.

    If ``df`` is ``presorted`` by partition, it is written without a rebalance shuffle.
    """
    written = store.write(
        name, df if presorted else df.hint("rebalance", PART), partition_by=PART
    )
    return sum(store.partitions(written).values(), replace(written, folders=[]))


def compact_partitions(store: Store, name: str, table: StoredTable) -> StoredTable:
    """Compact each partition with more than ``MAX_FOLDERS_PER_PARTITION`` folders into a single folder."""
    folder_counts = Counter(partition_numbers(table))
    fragmented = select_partitions(
        table,
        lambda partition: partition is not None
        and folder_counts[partition] > MAX_FOLDERS_PER_PARTITION,
    )
    return (
        table
        - fragmented
        + write_partitions(store, name, read_partitions(store, fragmented))
        if fragmented.folders
        else table
    )


def find_affected_folders(store: Store, table: StoredTable, edit: Edit) -> StoredTable:
    """Return the folders containing rows affected by ``edit``. Only the columns it filters on are read."""
    if not table.folders:
        return table
    affected_df = edit.touched(
        store.read(table).withColumn("_file", F.col("_metadata.file_path"))
    )
    (folders,) = affected_df.agg(
        F.collect_set(F.regexp_extract("_file", _FOLDER_PATTERN, 1))
    ).first()
    return replace(table, folders=sorted(folders))


def rewrite(
    store: Store, name: str, table: StoredTable, touched: StoredTable, edit: Edit
) -> Patch:
    """Apply ``edit`` to the ``touched`` folders of ``table``. Partitioned rows keep their partition number."""
    written = replace(table, folders=[])
    if (
        partitioned := select_partitions(
            touched, lambda partition: partition is not None
        )
    ).folders:
        written += write_partitions(
            store, name, edit.applied(read_partitions(store, partitioned))
        )
    if (unpartitioned := unpartitioned_folders(touched)).folders:
        written += store.write(name, edit.applied(store.read(unpartitioned)))
    return Patch(table - touched, touched, written)
