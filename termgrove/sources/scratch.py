"""Checkpoint intermediate results to shared storage so they survive executor loss."""

from __future__ import annotations

import atexit
import re
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass, field, replace
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from termgrove.errors import TermgroveError
from termgrove.sources.files import SharedPath

_WORD_BYTES = 8
# Maximum build-side size for a shuffle hash join, as a multiple of the broadcast threshold.
_HASH_JOIN_FACTOR = 16
_PARTITION_COUNT_UPPER_BOUND = 2**24


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave that unset.

    It then gets a temporary folder that lasts as long as the process.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise TermgroveError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="termgrove-")
        atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_scratch_path(spark: SparkSession, prefix: str) -> SharedPath:
    """Return a unique path under the checkpoint directory."""
    return SharedPath(spark, get_checkpoint_dir(spark)) / f"{prefix}-{uuid.uuid4().hex}"


def clear_partitioning(rows: DataFrame) -> DataFrame:
    """Clear the known output partitioning of ``rows`` without a shuffle.

    Adaptive query execution (AQE) only splits a skewed key when the join itself shuffles both sides,
    which is not the case if one side comes directly from an aggregation or join on the same key.
    """
    return rows.coalesce(_PARTITION_COUNT_UPPER_BOUND)


@dataclass(frozen=True)
class Checkpoint:
    """A checkpointed DataFrame and the metrics observed while writing it."""

    rows: DataFrame
    count: int
    size_bytes: int
    metrics: Mapping[str, Any] = field(default_factory=dict)

    @property
    def is_small(self) -> bool:
        """Whether the measured size is within ``spark.sql.autoBroadcastJoinThreshold``."""
        return self.size_bytes <= _get_broadcast_threshold(self.rows.sparkSession)

    @property
    def lookup(self) -> DataFrame:
        """The DataFrame as the lookup side of a join, with a join strategy chosen by observed size.

        It is broadcast only if within the broadcast threshold. Otherwise it is shuffled so AQE can split skewed
        keys, using a shuffle hash join if all rows would fit in one task and a sort-merge join if not.
        """
        threshold = _get_broadcast_threshold(self.rows.sparkSession)
        if self.size_bytes <= threshold:
            return F.broadcast(self.rows)
        df = clear_partitioning(self.rows)
        return (
            df.hint("shuffle_hash")
            if self.size_bytes <= threshold * _HASH_JOIN_FACTOR
            else df
        )

    def __add__(self, other: Checkpoint) -> Checkpoint:
        """Union two checkpoints by column name, summing their row counts and sizes."""
        return Checkpoint(
            self.rows.unionByName(other.rows),
            self.count + other.count,
            self.size_bytes + other.size_bytes,
        )

    def distinct(self, *expressions: str) -> Checkpoint:
        """Return a deduplicated projection. Semi and anti joins cannot split skewed keys on the lookup side."""
        return self.view(self.rows.selectExpr(*expressions).distinct())

    def view(self, rows: DataFrame) -> Checkpoint:
        """Wrap a filter or projection of this checkpoint, keeping its statistics as upper bounds."""
        return replace(self, rows=rows)


def save(rows: DataFrame, **metrics: Column) -> Checkpoint:
    """Write a reliable checkpoint of ``rows``, computing row count, size and ``metrics`` in the same pass."""
    get_checkpoint_dir(rows.sparkSession)
    observation = Observation()
    checkpointed = rows.observe(
        observation,
        F.expr("count(1) AS _count"),
        _estimate_total_bytes(rows).alias("_bytes"),
        *(metric.alias(name) for name, metric in metrics.items()),
    ).checkpoint()
    observed_metrics = dict(observation.get)
    return Checkpoint(
        checkpointed,
        observed_metrics.pop("_count"),
        observed_metrics.pop("_bytes"),
        observed_metrics,
    )


def save_with_subset(rows: DataFrame, flag: str) -> tuple[Checkpoint, Checkpoint]:
    """Checkpoint ``rows`` once. Return all rows and the subset where ``flag`` is true, each with its own statistics."""
    checkpoint = save(
        rows, count=F.count_if(flag), size_bytes=_estimate_total_bytes(rows, flag)
    )
    return checkpoint, Checkpoint(checkpoint.rows.filter(flag), **checkpoint.metrics)


def save_afresh(rows: DataFrame, **metrics: Column) -> Checkpoint:
    """Like ``save``, but round-trip through Parquet first to reset the optimizer's size estimate.

    A checkpoint inherits the estimate, and every join multiplies it. With iterative self-joins, the
    estimate soon has so many digits that query planning takes longer than execution.
    """
    with spilled(rows.sparkSession, rows) as df:
        return save(df, **metrics)


@contextmanager
def spilled(spark: SparkSession, rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize ``rows`` as a temporary Parquet table that is deleted when the context exits."""
    path = new_scratch_path(spark, "spill")
    try:
        rows.write.parquet(str(path))
        yield spark.read.schema(rows.schema).parquet(str(path))
    finally:
        path.remove()


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in input order."""
    if len(actions) < 2:
        return [action() for action in actions]
    get_checkpoint_dir(spark)
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def checkpoint_all(*dfs: DataFrame) -> list[Checkpoint]:
    """Checkpoint independent DataFrames concurrently."""
    return run_concurrently(
        dfs[0].sparkSession, *(lambda rows=rows: save(rows) for rows in dfs)
    )


def _estimate_total_bytes(rows: DataFrame, condition: str = "true") -> Column:
    row_size_sql = " + ".join(
        _build_size_sql(f"`{column.name}`", column.dataType) for column in rows.schema
    )
    return F.expr(
        f"coalesce(sum(if({condition}, {_WORD_BYTES}L + {row_size_sql}, 0)), 0)"
    )


def _build_size_sql(expr: str, dtype: DataType) -> str:
    if isinstance(dtype, (StringType, BinaryType)):
        size_sql = f"octet_length({expr})"
    elif isinstance(dtype, StructType):
        size_sql = " + ".join(
            _build_size_sql(f"{expr}.`{subfield.name}`", subfield.dataType)
            for subfield in dtype
        )
    elif isinstance(dtype, ArrayType):
        size_sql = f"aggregate({expr}, 0L, (total, item) -> total + {_build_size_sql('item', dtype.elementType)})"
    else:
        return str(_WORD_BYTES)
    return f"{_WORD_BYTES} + coalesce({size_sql}, 0)"


def _get_broadcast_threshold(spark: SparkSession) -> int:
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    number, unit = re.fullmatch(
        r"(-?\d+)([kmgtp]?)b?", setting.strip().lower()
    ).groups()
    return int(number) * 1024 ** ["", "k", "m", "g", "t", "p"].index(unit)
