"""Bucketed tables, which let a join on the bucket key shuffle only the other side.

Adaptive query execution (AQE) cannot split a bucket, so skewed keys that would fill one on their own are salted on
write, and the table is bucketed by key and salt. There are always fewer skewed keys than buckets.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termgrove.sources.scratch import Checkpoint, save
from termgrove.sources.store import Store, StoredTable

SALT_COLUMN = "key_slice"

# Keep each (key, salt) group well below the bucket size, since several may hash to the same bucket.
_SALTS_PER_BUCKET = 4


@dataclass(frozen=True, kw_only=True)
class BucketedTable(Checkpoint):
    """A table bucketed by ``key`` and ``SALT_COLUMN``. ``crowded`` holds the keys from ``find_skewed_keys``, if any."""

    key: str
    crowded: DataFrame | None

    def to_slices(self, rows: DataFrame, key: str) -> DataFrame:
        """Replicate each row on the other side of a join once per salt value of its join ``key``."""
        if self.crowded is None:
            # A literal would be constant-folded into a filter, and the join would no longer use all bucket columns.
            return rows.withColumn(SALT_COLUMN, F.explode(F.array(F.lit(0))))
        joined_df = rows.join(
            F.broadcast(self.crowded.toDF(key, "_slices")), key, "left"
        )
        return joined_df.withColumn(
            SALT_COLUMN, F.expr("explode(sequence(0, coalesce(_slices, 1) - 1))")
        ).drop("_slices")

    def view(self, rows: DataFrame) -> Checkpoint:
        if {self.key, SALT_COLUMN} <= set(rows.columns):
            return replace(self, rows=rows)
        return Checkpoint(rows, self.count, self.size_bytes)


def find_skewed_keys(table: Checkpoint, key: str, buckets: int) -> Checkpoint:
    """Return each ``key`` with more rows than an average bucket, and the number of salts it needs (``slices``)."""
    rows_per_bucket = table.count // buckets + 1
    skewed_keys_df = (
        table.rows.groupBy(key).count().filter(F.col("count") > rows_per_bucket)
    )
    return save(
        skewed_keys_df.selectExpr(
            key,
            f"CAST({_SALTS_PER_BUCKET} * count div {rows_per_bucket} AS int) AS slices",
        )
    )


def write_bucketed(
    store: Store,
    name: str,
    rows: DataFrame,
    key: str,
    crowded: Checkpoint,
    buckets: int,
) -> StoredTable:
    """Salt the skewed keys in ``crowded`` and write one sorted file per bucket."""
    salt = F.pmod(F.hash(*rows.columns), F.coalesce("slices", F.lit(1))).alias(
        SALT_COLUMN
    )
    salted_df = rows.join(F.broadcast(crowded.rows), key, "left").select(
        *rows.columns, salt
    )
    folder = store.unused_folder(name)
    writer = (
        salted_df.repartition(buckets, key, SALT_COLUMN)
        .write.bucketBy(buckets, key, SALT_COLUMN)
        .sortBy(key, SALT_COLUMN)
    )
    with _temporary_table_name(store.spark) as temp_table:
        writer.saveAsTable(
            temp_table, format="parquet", path=str(store.root.qualified() / folder)
        )
    return StoredTable(salted_df.schema.toNullable().toDDL(), [folder])


def read_bucketed(
    store: Store, stored_table: StoredTable, key: str, buckets: int
) -> DataFrame:
    """Read the output of ``write_bucketed`` in any session, declaring its bucket spec to Spark."""
    (folder,) = stored_table.folders
    location = (
        str(store.root.qualified() / folder).replace("\\", "\\\\").replace("'", "\\'")
    )
    with _temporary_table_name(store.spark) as temp_table:
        store.spark.sql(
            f"CREATE TABLE {temp_table} ({stored_table.schema}) USING parquet"
            f" CLUSTERED BY ({key}, {SALT_COLUMN}) SORTED BY ({key}, {SALT_COLUMN}) INTO {buckets} BUCKETS LOCATION '{location}'"
        )
        return store.spark.table(temp_table)


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit.

    Bucketing requires a catalog entry. Dropping an external table leaves its files and existing query plans intact.
    """
    name = f"termgrove_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
