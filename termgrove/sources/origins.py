"""File-level lineage tracking, used to check whether a derived table is up to date with its sources."""

from __future__ import annotations

import re
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termgrove.sources.workspace import Workspace

_FINGERPRINT_SQL = "coalesce(bit_xor(xxhash64(path, length, modificationTime)), 0)"


def record_lineage(
    workspace: Workspace, table_name: str, *source_dfs: DataFrame
) -> None:
    """Record a fingerprint of the current input files of ``source_dfs`` for ``table_name`` in the next version."""
    workspace.note(f"origin of {table_name}", _compute_fingerprint(*source_dfs))


def record_incremental_lineage(
    workspace: Workspace,
    table_name: str,
    append_only_df: DataFrame,
    *static_dfs: DataFrame,
) -> None:
    """Like ``record_lineage``, but also record a watermark so ``read_new_rows`` can find newly appended files."""
    record_lineage(workspace, table_name, append_only_df, *static_dfs)
    files_df = _list_input_files(append_only_df)
    watermark_ms = (
        None
        if files_df is None
        else files_df.selectExpr("unix_millis(max(modificationTime))").first()[0]
    )
    workspace.note(f"newest file of {table_name}", watermark_ms)


def is_current(workspace: Workspace, table_name: str, *source_dfs: DataFrame) -> bool:
    """Return whether ``source_dfs`` read exactly the files that ``table_name`` was built from.

    Always returns False if a source has no input files.
    """
    recorded_fingerprint = workspace.version.notes.get(f"origin of {table_name}")
    return (
        recorded_fingerprint is not None
        and recorded_fingerprint == _compute_fingerprint(*source_dfs)
    )


def read_new_rows(
    workspace: Workspace,
    table_name: str,
    append_only_df: DataFrame,
    *static_dfs: DataFrame,
) -> DataFrame | None:
    """Return rows from files added to ``append_only_df`` since ``table_name`` was built, scanning only those files.

    Returns None on any other change: a file was modified or deleted, or a late file arrived with a modification time
    at or before the watermark.
    """
    notes = workspace.version.notes
    files_df = _list_input_files(append_only_df)
    static_fingerprint = _compute_fingerprint(*static_dfs) if static_dfs else 0
    watermark_ms = notes.get(f"newest file of {table_name}")
    if watermark_ms is None or files_df is None or static_fingerprint is None:
        return None
    watermark = F.timestamp_millis(F.lit(watermark_ms))
    (processed_fingerprint,) = (
        files_df.filter(F.col("modificationTime") <= watermark)
        .selectExpr(_FINGERPRINT_SQL)
        .first()
    )
    if processed_fingerprint ^ static_fingerprint != notes[f"origin of {table_name}"]:
        return None
    return append_only_df.filter(F.col("_metadata.file_modification_time") > watermark)


def read_processed_rows(
    workspace: Workspace, table_name: str, append_only_df: DataFrame
) -> DataFrame:
    """Return the rows that ``table_name`` was built from. Only valid if ``read_new_rows`` does not return None."""
    watermark = F.timestamp_millis(
        F.lit(workspace.version.notes[f"newest file of {table_name}"])
    )
    return append_only_df.filter(F.col("_metadata.file_modification_time") <= watermark)


def _compute_fingerprint(*source_dfs: DataFrame) -> int | None:
    """Hash the paths, sizes and modification times of the input files."""
    files_df = _list_input_files(*source_dfs)
    return (
        None if files_df is None else files_df.selectExpr(_FINGERPRINT_SQL).first()[0]
    )


def _list_input_files(*source_dfs: DataFrame) -> DataFrame | None:
    """List the input files of ``source_dfs`` without opening them. Return None if any source has no files."""
    listings = [df.inputFiles() for df in source_dfs]
    if not all(listings):
        return None
    paths = [
        re.sub(r"[\\{}\[\]*?]", r"\\\g<0>", unquote(path))
        for listing in listings
        for path in listing
    ]
    return (
        source_dfs[0]
        .sparkSession.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(paths)
    )
