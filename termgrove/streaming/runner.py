"""Run a streaming query with exactly-once writes to the store."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termgrove.sources.store import StoredTable
from termgrove.sources.workspace import Workspace

# A keyed table is compacted once it has this many increments.
MAX_INCREMENTS = 16


def run_stream(
    workspace: Workspace,
    name: str,
    rows: DataFrame,
    apply_batch: Callable[[Workspace, DataFrame], None],
    interval: str | None = None,
) -> Workspace:
    """Call ``apply_batch`` on each micro-batch of the stateless stream ``rows`` and return the updated workspace.

    ``apply_batch`` must commit exactly one version. The batch ID is recorded in that same version,
    so a batch that Spark replays after a crash is detected and skipped. With a trigger ``interval``,
    such as ``"5 minutes"``, the stream runs until it is stopped.
    """
    last_batch_key = f"last batch of {name}"

    def apply_batch_if_new(batch_df: DataFrame, batch_id: int) -> None:
        current_workspace = workspace.reopened()
        if batch_id > current_workspace.version.notes.get(last_batch_key, -1):
            current_workspace.note(last_batch_key, batch_id)
            apply_batch(current_workspace, batch_df)

    writer = rows.writeStream.foreachBatch(apply_batch_if_new)
    writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    query = writer.start(
        checkpointLocation=str(workspace.store.root / "streams" / name)
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()

    current_workspace = workspace.reopened()
    if last_batch_key not in current_workspace.version.notes:
        # No data has arrived yet. Apply an empty batch so that the output tables exist for readers.
        current_workspace.note(last_batch_key, -1)
        apply_batch(current_workspace, workspace.spark.createDataFrame([], rows.schema))
    return current_workspace


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table that supports upserts by key.

    An upsert appends only the changed rows, and readers select the latest row for each key. Write
    volume is therefore proportional to the batch size, apart from an occasional compaction.
    """

    name: str
    keys: Sequence[str]

    def read(self, workspace: Workspace, among: DataFrame | None = None) -> DataFrame:
        """Return the latest row for each key, optionally restricted to the keys in ``among``."""
        df = workspace.table(self.name)
        if among is not None:
            df = df.join(among, list(self.keys), "left_semi")
        if len(workspace.version.tables[self.name].folders) > 1:
            df = self._newest(df)
        return df.drop("written_in")

    def upsert(self, workspace: Workspace, rows: DataFrame) -> dict[str, StoredTable]:
        """Write ``rows``, which must have unique keys, and return the tables to pass to ``Workspace.commit``."""
        rows = rows.withColumn("written_in", F.lit(workspace.version.number + 1))
        stored_table = workspace.version.tables.get(self.name)
        if stored_table is None:
            return workspace.write({self.name: rows})
        if len(stored_table.folders) >= MAX_INCREMENTS:
            return workspace.write(
                {self.name: self._newest(workspace.table(self.name).unionByName(rows))}
            )
        return {self.name: stored_table + workspace.store.write(self.name, rows)}

    def _newest(self, rows: DataFrame) -> DataFrame:
        latest_first = Window.partitionBy(*self.keys).orderBy(F.desc("written_in"))
        return (
            rows.withColumn("_age", F.row_number().over(latest_first))
            .filter("_age = 1")
            .drop("_age")
        )
