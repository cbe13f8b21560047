"""Read a job's input tables and publish its output tables."""

from __future__ import annotations

import logging
from collections.abc import Collection, Mapping
from dataclasses import replace
from functools import partial
from typing import Any, TypeVar

from pyspark.sql import DataFrame, SparkSession

from termgrove.sources.schemas import (
    CATALOG_TABLES,
    CONCEPT,
    RELATIONSHIP,
    Catalog,
    conform_to_schema,
    get_schema_ddl,
)
from termgrove.sources.scratch import run_concurrently, new_scratch_path
from termgrove.sources.store import Store, StoredTable

log = logging.getLogger(__name__)

_DATABASE = "database:"

_Rows = TypeVar("_Rows", DataFrame, StoredTable)


class Workspace:
    """Input tables in ``data_dir``, overlaid with the tables published to ``store_dir``.

    ``data_dir`` contains ``<table>.parquet`` files or directories, or is ``database:<name>`` to read from
    a database in one of the session's catalogs. The two vocabulary tables can be read from a separate
    ``vocabulary_dir`` in either format. Inputs are read-only. Jobs that share a ``store_dir``
    build on each other's results. If it is omitted, a new store is created under ``spark.checkpoint.dir``.
    Reads are pinned to the version the workspace was opened at (the latest by default) until it commits
    a new one.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        store_dir: str | None = None,
        *,
        vocabulary_dir: str | None = None,
        version: int | None = None,
        history: str = "versions",
    ):
        self.spark = spark
        self.data_dir = str(data_dir).rstrip("/")
        self.vocabulary_dir = str(vocabulary_dir or data_dir).rstrip("/")
        self.store_dir = str(store_dir or new_scratch_path(spark, "store"))
        self.store = Store(spark, self.store_dir, history)
        self.version = (
            self.store.latest() if version is None else self.store.version(version)
        )

    def reopened(self) -> Workspace:
        """Open a new workspace at the latest published version."""
        return self._open("versions")

    def journal(self, run_id: str) -> Workspace:
        """Open a separate version history for a long-running job's progress, hidden from catalog readers."""
        return self._open(f"runs/{run_id}")

    def is_stored(self, name: str) -> bool:
        return name in self.version.tables

    def table(self, name: str) -> DataFrame:
        """Read a published table, falling back to the input table cast to its declared schema."""
        if self.is_stored(name):
            return self.store.read(self.version.tables[name])
        location = self._location(name)
        if location.startswith(_DATABASE):
            return conform_to_schema(
                name, self.spark.table(f"{location.removeprefix(_DATABASE)}.{name}")
            )
        return conform_to_schema(
            name, self.spark.read.parquet(f"{location}/{name}.parquet")
        )

    def table_or_empty(self, name: str, schema: str) -> DataFrame:
        """Read a published table, or return an empty DataFrame with ``schema`` if it is not published yet."""
        return (
            self.table(name)
            if self.is_stored(name)
            else self.store.read(StoredTable(schema, []))
        )

    def tables(self, *names: str) -> list[DataFrame]:
        return run_concurrently(
            self.spark, *(partial(self.table, name) for name in names)
        )

    def catalog(self) -> Catalog:
        """Read the tree and its six dependent tables."""
        return dict(zip(CATALOG_TABLES, self.tables(*CATALOG_TABLES)))

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read an input table as a streaming DataFrame that picks up new files."""
        reader = self.spark.readStream
        location = self._location(name)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        if location.startswith(_DATABASE):
            return conform_to_schema(
                name, reader.table(f"{location.removeprefix(_DATABASE)}.{name}")
            )
        # Use a glob so the path can match either a single file or a directory.
        return conform_to_schema(
            name,
            reader.schema(get_schema_ddl(name)).parquet(
                f"{location}/{{{name}.parquet}}"
            ),
        )

    def note(self, name: str, value: Any) -> None:
        """Set a metadata value to include in this workspace's next commit."""
        self.version = replace(self.version, notes={**self.version.notes, name: value})

    def write(self, tables: Mapping[str, DataFrame]) -> dict[str, StoredTable]:
        """Stage tables concurrently without committing them."""
        writes = (partial(self.store.write, name, df) for name, df in tables.items())
        return dict(zip(tables, run_concurrently(self.spark, *writes)))

    def commit(
        self,
        staged: Mapping[str, StoredTable],
        *,
        append: Collection[str] = (),
        notes: Mapping[str, Any] | None = None,
    ) -> None:
        """Commit staged tables atomically. Tables listed in ``append`` keep their existing rows."""
        tables = dict(staged)
        for name in filter(self.is_stored, append):
            tables[name] = self.store.extend(
                name, self.version.tables[name], staged[name]
            )
        self.version = self.store.commit(self.version, tables, notes or {})
        log.info(
            "Published %s as version %d in %s",
            ", ".join(tables),
            self.version.number,
            self.store_dir,
        )

    def publish(
        self,
        tables: Mapping[str, DataFrame] | None = None,
        *,
        append: Mapping[str, DataFrame] | None = None,
        notes: Mapping[str, Any] | None = None,
    ) -> None:
        """Overwrite ``tables`` and append to the tables in ``append`` in one atomic commit."""
        self.commit(
            self.write({**(tables or {}), **(append or {})}),
            append=append or (),
            notes=notes,
        )

    def _location(self, name: str) -> str:
        return self.vocabulary_dir if name in (CONCEPT, RELATIONSHIP) else self.data_dir

    def _open(self, history: str) -> Workspace:
        return Workspace(
            self.spark,
            self.data_dir,
            self.store_dir,
            vocabulary_dir=self.vocabulary_dir,
            history=history,
        )


def name_quarantine_tables(tables: Mapping[str, _Rows]) -> dict[str, _Rows]:
    """Add the ``_quarantine`` suffix to each table name for publishing quarantined rows."""
    return {f"{name}_quarantine": table for name, table in tables.items()}
