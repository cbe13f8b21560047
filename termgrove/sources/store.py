"""Versioned Parquet storage with atomic multi-table commits.

Tables are written to new directories under ``data/``. They become visible when a small manifest that
references them, ``versions/<number>/manifest.json``, is renamed into place. Nothing is overwritten, so a
job that fails midway leaves the previous version intact.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from termgrove.errors import VersionConflictError, VersionExpiredError
from termgrove.sources.files import SharedPath

# Compact a table's smaller directories before the directory count exceeds this limit.
MAX_FOLDERS = 16
# Partitions on this column split a table intentionally and are excluded from compaction.
PART = "table_part"

_MANIFEST, _EXPIRED = "manifest.json", "expired"


@dataclass(frozen=True)
class StoredTable:
    """A table's schema and the directories that contain its data files."""

    schema: str
    folders: Sequence[str]

    def __add__(self, other: StoredTable) -> StoredTable:
        """Append ``other`` without copying data. Its rows are read with this table's schema."""
        return replace(self, folders=[*self.folders, *other.folders])

    def __sub__(self, other: StoredTable) -> StoredTable:
        """Return this table without the directories of ``other``."""
        excluded = set(other.folders)
        return replace(
            self, folders=[folder for folder in self.folders if folder not in excluded]
        )


@dataclass(frozen=True)
class Version:
    """A consistent snapshot of tables, with metadata such as job progress in ``notes``. Version 0 is empty."""

    number: int = 0
    tables: Mapping[str, StoredTable] = field(default_factory=dict)
    notes: Mapping[str, Any] = field(default_factory=dict)


class Store:
    """A versioned table store. ``history`` is the subdirectory that contains the manifests."""

    def __init__(self, spark: SparkSession, root: str, history: str = "versions"):
        self.spark = spark
        self.root = SharedPath(spark, root)
        self._history = self.root / history

    def latest(self) -> Version:
        return self.version(max(self._numbers(), default=0))

    def readable(self) -> list[int]:
        """Return the unexpired version numbers, oldest first."""
        return [
            number
            for number in self._numbers()
            if not (self._folder(number) / _EXPIRED).exists()
        ]

    def expire(self, number: int) -> None:
        (self._folder(number) / _EXPIRED).create_text("")

    def version(self, number: int) -> Version:
        if number == 0:
            return Version()
        if (self._folder(number) / _EXPIRED).exists():
            raise VersionExpiredError(f"version {number} of {self.root} has expired")
        manifest = json.loads((self._folder(number) / _MANIFEST).read_text())
        tables = {
            name: StoredTable(**table) for name, table in manifest["tables"].items()
        }
        return Version(number, tables, manifest["notes"])

    def read(self, table: StoredTable) -> DataFrame:
        reader = self.spark.read.schema(table.schema).option(
            "recursiveFileLookup", True
        )
        return reader.parquet(*(str(self.root / folder) for folder in table.folders))

    def unused_folder(self, name: str) -> str:
        return f"data/{name}/{uuid.uuid4().hex}"

    def write(
        self,
        name: str,
        df: DataFrame,
        *,
        partition_by: str | Sequence[str] = (),
        options: Mapping | None = None,
    ) -> StoredTable:
        """Stage ``df`` as Parquet with the given writer ``options``. Readers cannot see it until it is committed.

        Each ``partition_by`` value gets a subdirectory. Partition columns are not read back.
        """
        folder = self.unused_folder(name)
        cols = [partition_by] if isinstance(partition_by, str) else list(partition_by)
        df.write.options(**options or {}).parquet(
            str(self.root / folder), partitionBy=cols or None
        )
        return StoredTable((df.drop(*cols) if cols else df).schema.toDDL(), [folder])

    def partitions(self, table: StoredTable) -> dict[str, StoredTable]:
        """Return the partitions of a table just written with ``partition_by``, keyed by partition value."""
        (folder,) = table.folders
        partition_dirs = (name for name in (self.root / folder).names() if "=" in name)
        return {
            name.partition("=")[2]: replace(table, folders=[f"{folder}/{name}"])
            for name in partition_dirs
        }

    def extend(
        self, name: str, table: StoredTable, new_data: StoredTable
    ) -> StoredTable:
        """Append ``new_data`` to ``table``, first compacting its smaller directories if there would be too many."""
        to_compact = self.due_for_merging(table, len(new_data.folders))
        if not to_compact.folders:
            return table + new_data
        return table - to_compact + self.write(name, self.read(to_compact)) + new_data

    def due_for_merging(self, table: StoredTable, arriving: int) -> StoredTable:
        """Select the directories to compact before appending ``arriving`` more, or none if within the limit.

        Compaction is size-tiered: a directory is only merged with others of a similar combined size, so
        each row is rewritten a logarithmic number of times.
        """
        candidates = [folder for folder in table.folders if f"/{PART}=" not in folder]
        if len(candidates) < 2 or len(candidates) + arriving <= MAX_FOLDERS:
            return replace(table, folders=[])
        sizes, folders = zip(
            *sorted(((self.root / folder).size(), folder) for folder in candidates)
        )
        count = max(
            n
            for n in range(2, len(sizes) + 1)
            if n == 2 or sizes[n - 1] <= sum(sizes[: n - 1])
        )
        return replace(table, folders=folders[:count])

    def commit(
        self, base: Version, tables: Mapping[str, StoredTable], notes: Mapping[str, Any]
    ) -> Version:
        """Commit the next version after ``base``, carrying over any tables and notes not overridden here.

        Uses optimistic concurrency: if two jobs start from the same version, only the first commit succeeds.
        """
        version = Version(
            base.number + 1, {**base.tables, **tables}, {**base.notes, **notes}
        )
        attempt_id = uuid.uuid4().hex
        manifest = json.dumps({"attempt": attempt_id, **asdict(version)}, indent=2)
        version_dir = self._folder(version.number)
        if not version_dir.exists():
            staging_dir = self._history / f"draft-{attempt_id}"
            (staging_dir / _MANIFEST).create_text(manifest)
            # If a concurrent writer commits first, the rename nests under its directory and overwrites nothing.
            staging_dir.rename(version_dir)
        if (version_dir / _MANIFEST).read_text() != manifest:
            raise VersionConflictError(
                f"version {version.number} of {self.root} already exists"
            )
        return version

    def _numbers(self) -> list[int]:
        return sorted(int(name) for name in self._history.names() if name.isdigit())

    def _folder(self, number: int) -> SharedPath:
        return self._history / f"{number:010d}"
