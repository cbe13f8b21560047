"""DataFrame helpers shared by several operators."""

from __future__ import annotations

import json
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from termgrove.sources.scratch import Checkpoint, save

# A task that aggregates or sorts this many narrow rows needs a few hundred megabytes at most.
ROWS_PER_TASK = 500_000
# Salt buckets are this many times smaller than a task, since several may hash to the same partition.
_SHARES_PER_TASK = 20


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def literal_rows(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Create a small DataFrame without running Python on the executors. Short rows are padded with nulls."""
    row_type = StructType.fromDDL(schema)
    row_array = F.from_json(
        F.lit(json.dumps([dict(zip(row_type.names, row)) for row in rows])),
        ArrayType(row_type),
    )
    return spark.range(0, 1, numPartitions=1).select(F.inline(row_array))


def task_count(spark: SparkSession, rows: int) -> int:
    """Return the number of tasks needed to use every core and process ``rows`` rows at most ``ROWS_PER_TASK`` per task.

    The session's shuffle partition count does not scale with the data, and adaptive execution only reduces it.
    """
    return max(spark.sparkContext.defaultParallelism, -(-rows // ROWS_PER_TASK))


def repartition_by_key(table: Checkpoint, key: str, fanout: int = 1) -> DataFrame:
    """Repartition by ``key`` before a step that is expensive per row or emits about ``fanout`` rows per input row.

    Adaptive execution sizes partitions by bytes and would coalesce a small table into a single task.
    """
    return table.rows.repartition(
        task_count(table.rows.sparkSession, table.count * fanout), key
    )


def is_large(spark: SparkSession, rows: int) -> bool:
    """Return whether the given number of ``rows`` needs more than one task per core."""
    return task_count(spark, rows) > spark.sparkContext.defaultParallelism


def repartition_if_large(rows: DataFrame, count: int, *keys: str) -> DataFrame:
    """Repartition by ``keys`` if the estimated row ``count`` is large.

    The keys must not be skewed. Small inputs are left to adaptive execution.
    """
    spark = rows.sparkSession
    return (
        rows.repartition(task_count(spark, count), *keys)
        if is_large(spark, count)
        else rows
    )


def count_by_key(rows: DataFrame, *keys: str) -> Checkpoint:
    """Checkpoint the row ``count`` grouped by ``keys``, recording the overall count in the ``total`` metric."""
    return save(rows.groupBy(*keys).count(), total=F.expr("coalesce(sum(count), 0)"))


def salted_join(
    rows: DataFrame,
    table: Checkpoint,
    sizes: Checkpoint,
    salt_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join ``rows`` to ``table``, salting hot keys so that task size stays bounded under skew.

    ``sizes`` is the ``count_by_key`` result for ``rows`` and defines the join keys. Rows with a hot key are bucketed
    by a hash of their ``salt_by`` column, and the matching rows of ``table`` are replicated to each bucket.
    """
    join_keys = sizes.rows.columns[:-1]
    bucket_size = ROWS_PER_TASK // _SHARES_PER_TASK
    columns = [
        *(f"`{name}`" for name in rows.columns),
        *table.rows.drop(*join_keys).columns,
    ]
    if table.is_small:
        return rows.join(table.lookup, join_keys, how).select(columns)
    hot_keys = sizes.rows.filter(F.col("count") > bucket_size)
    hot_keys = F.broadcast(
        hot_keys.select(
            F.struct(*join_keys).alias("_key"),
            F.ceil(F.col("count") / bucket_size).alias("_shares"),
        )
    )
    num_buckets = F.coalesce("_shares", F.lit(1))
    num_tasks = task_count(rows.sparkSession, sizes.metrics["total"] + table.count)

    def salt_and_repartition(df: DataFrame, salt: Column) -> DataFrame:
        salted = df.join(
            hot_keys, F.struct(*join_keys) == F.col("_key"), "left"
        ).withColumn("_share", salt)
        return salted.drop("_key", "_shares").repartition(
            num_tasks, *join_keys, "_share"
        )

    replicated = salt_and_repartition(
        table.rows, F.explode(F.sequence(F.lit(0), num_buckets - 1))
    ).hint("shuffle_hash")
    return (
        salt_and_repartition(rows, F.pmod(F.xxhash64(salt_by), num_buckets))
        .join(replicated, [*join_keys, "_share"], how)
        .select(columns)
    )


def prefilter_if_broadcastable(
    rows: DataFrame, keys: Checkpoint, on: str | list[str], how: str = "left_semi"
) -> DataFrame:
    """Apply a semi or anti join before an aggregation, but only if ``keys`` is small enough to broadcast.

    Shuffling raw rows by a hot key would cost more than it saves, so a later step must filter as well.
    """
    return rows.join(keys.lookup.select(on), on, how) if keys.is_small else rows


def prune_lookup(table: Checkpoint, key: str, required_keys: DataFrame) -> Checkpoint:
    """Filter a large lookup table to the values in the single column of ``required_keys``.

    This helps when that column has low cardinality, as root ids do: the result can be broadcast,
    which avoids shuffling all rows with a hot key to one partition.
    """
    if table.is_small:
        return table
    return save(
        table.rows.join(
            save(required_keys.toDF(key).distinct()).lookup, key, "left_semi"
        )
    )


def update_by_id(table: DataFrame, changes: DataFrame) -> DataFrame:
    """Overwrite the columns present in ``changes`` on rows with a matching ``id``. Ids must be unique in ``changes``."""
    columns = [name for name in changes.columns if name != "id"]
    joined = table.join(
        changes.select("id", F.struct(*columns).alias("_change")), "id", "left"
    )
    is_matched = F.isnotnull("_change")
    updates = {
        name: F.when(is_matched, F.col(f"_change.{name}")).otherwise(F.col(name))
        for name in columns
    }
    return joined.withColumns(updates).drop("_change")


def changed_by(table: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the rows of ``table`` in which ``update_by_id`` would change a value."""
    values = F.struct(*(name for name in changes.columns if name != "id"))
    updates = changes.select(F.col("id").alias("_id"), values.alias("_change"))
    return table.join(
        updates,
        (F.col("id") == F.col("_id")) & (values != F.col("_change")),
        "left_semi",
    )
