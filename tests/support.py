"""Helpers for building small test tables and comparing results."""

from __future__ import annotations

import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Mapping
from contextlib import AbstractContextManager
from datetime import datetime
from functools import partial
from itertools import product
from pathlib import Path
from typing import Any
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from termgrove.sources.schemas import COLUMNS, DEPENDENT_REFERENCES, TREE
from termgrove.sources.store import Store
from termgrove.sources.workspace import Workspace
from termgrove.statements import prepend_shared_ctes

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "guid": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


class JobRun:
    """A job run against an isolated store, with its result and the tables before and after the run."""

    def __init__(
        self, job: Callable[..., DataFrame], spark: SparkSession, data_dir: str
    ):
        self.data_dir = data_dir
        self.given = Workspace(spark, data_dir)
        self.again = partial(job, spark, data_dir, self.given.store_dir)
        self.result = self.again()
        self.rows = self.result.collect()
        self.published = self.given.reopened()


def runs(jobs: Callable | Iterable[Callable], *datasets: str) -> pytest.MarkDecorator:
    """Parametrize a test that uses the ``run`` fixture over every combination of job and named dataset."""
    return pytest.mark.parametrize(
        ("job", "tables"), list(product([jobs] if callable(jobs) else jobs, datasets))
    )


def guid(name: object) -> str | None:
    """Return a deterministic GUID for a short node name."""
    return None if name is None else str(uuid.uuid5(uuid.NAMESPACE_OID, str(name)))


def concept(
    concept_id: int, name: str | None = "Term", code: str | None = "C", **columns
) -> dict:
    return {
        "concept_id": concept_id,
        "concept_name": name,
        "concept_code": code,
        **columns,
    }


def link(parent: int, child: int, relationship: str = "Subsumes", **columns) -> dict:
    return {
        "concept_id_1": parent,
        "concept_id_2": child,
        "relationship_id": relationship,
        **columns,
    }


def node(name: object, parent: object = None, root: object = "T", **columns) -> dict:
    return {
        "id": guid(name),
        "parent_id": guid(parent),
        "root_id": guid(root),
        **columns,
    }


def import_request(
    request_id: int, target: object, root: int | None, day: int = 1, **columns
) -> dict:
    return {
        "request_id": request_id,
        "requested_at": datetime(2025, 1, day),
        "target_id": guid(target),
        "display_prefix": "Had ",
        "root_concept_id": root,
        "concept_id_column": "condition_concept_id",
        **columns,
    }


def delete_request(request_id: int, name: object, day: int = 1) -> dict:
    return {
        "request_id": request_id,
        "requested_at": datetime(2025, 1, day),
        "node_id": guid(name),
    }


def write_rows(path: Path, table: str, rows: Iterable[dict]) -> None:
    """Write rows to one Parquet file using the table's declared schema. Missing columns are null."""
    schema = pa.schema(
        [(name, _ARROW_TYPES[dtype]) for name, dtype in COLUMNS[table].items()]
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), schema), path)


def write_tables(folder: Path, **tables: Iterable[dict]) -> str:
    """Write each input table as a Parquet directory, empty by default, and return the ``data_dir``."""
    for table in COLUMNS:
        write_rows(
            folder / f"{table}.parquet" / "first.parquet", table, tables.get(table, ())
        )
    return str(folder)


def create_df(spark: SparkSession, rows: Iterable[tuple], **columns: str) -> DataFrame:
    schema = pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in columns.items()])
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(columns, row)) for row in rows], schema)
    )


def bag(rows: DataFrame | Iterable) -> Counter:
    """Return rows as a multiset for order-independent comparison."""
    return Counter(
        tuple(row) for row in (rows.collect() if isinstance(rows, DataFrame) else rows)
    )


def index_by_key(rows: DataFrame | list, key: str = "id") -> dict:
    """Index rows by ``key``, asserting that the key is unique."""
    collected_rows = rows.collect() if isinstance(rows, DataFrame) else rows
    rows_by_key = {row[key]: row for row in collected_rows}
    assert len(rows_by_key) == len(collected_rows)
    return rows_by_key


def query(data_dir: str, sql: str) -> duckdb.DuckDBPyRelation:
    """Run ``sql`` in DuckDB over the input tables."""
    connection = duckdb.connect()
    for table in COLUMNS:
        path = Path(data_dir) / f"{table}.parquet"
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(table)
    return connection.sql(sql)


def query_expected_rows(data_dir: str, cte_names: str, sql: str) -> list[tuple]:
    """Run ``sql`` with the shared CTEs listed in ``cte_names`` and return its rows."""
    return query(
        data_dir, prepend_shared_ctes(f"-- uses: {cte_names}\n{sql}")
    ).fetchall()


def find_dangling_ids(workspace: Workspace) -> set[str]:
    """Return ids that are referenced by a ``parent_id`` or a dependent row but missing from the tree."""
    catalog = workspace.catalog()
    foreign_keys = [(TREE, "parent_id"), *DEPENDENT_REFERENCES]
    referenced_ids = {
        row[0]
        for table, column in foreign_keys
        for row in catalog[table].select(column).collect()
    }
    return referenced_ids - index_by_key(catalog[TREE]).keys() - {None}


def assert_linked_below_targets(nodes: Iterable, targets: Mapping[int, str]) -> None:
    """Assert each new node's parent is the same request's node for its parent concept, or else the request's target."""
    nodes = list(nodes)
    nodes_by_id = {row.id: row for row in nodes}
    imported_keys = {(row.request_id, row.external_id) for row in nodes}
    assert nodes and len(nodes_by_id) == len(nodes)
    for row in nodes:
        assert str(uuid.UUID(row.id)) == row.id
        if (row.request_id, row.external_parent_id) in imported_keys:
            parent = nodes_by_id[row.parent_id]
            assert (parent.request_id, parent.external_id) == (
                row.request_id,
                row.external_parent_id,
            )
        else:
            assert row.parent_id == targets[row.request_id]


def get_request_targets(data_dir: str) -> dict[int, str]:
    return dict(
        query(
            data_dir, "SELECT request_id, lower(target_id) FROM import_request"
        ).fetchall()
    )


def sum_scan_metric(rows: DataFrame, metric: str) -> int:
    """Sum ``metric`` over the Parquet scans of ``rows``, which must have been collected with AQE disabled."""
    leaves = rows._jdf.queryExecution().executedPlan().collectLeaves()
    scans = (leaves.apply(index) for index in range(leaves.size()))
    return sum(
        scan.metrics().apply(metric).value()
        for scan in scans
        if "parquet" in scan.nodeName()
    )


def measure_rows_read(
    spark: SparkSession, action: Callable[[], Any]
) -> tuple[Any, int]:
    """Run ``action`` and return its result and the number of input records its Spark jobs read."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        result = action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty(120_000)
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    stages = {
        stage
        for job in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job).stageIds
    }
    tracked_stages = filter(tracker.getStageInfo, stages)
    return result, sum(
        status_store.lastStageAttempt(stage).inputRecords() for stage in tracked_stages
    )


def simulate_commit_crash(
    store_dir: str, after_commit: bool = False
) -> AbstractContextManager:
    """Patch commits to this store to fail just before publishing a version, or just after if ``after_commit``."""
    original_commit = Store.commit

    def failing_commit(store: Store, *args):
        if str(store.root) != store_dir:
            return original_commit(store, *args)
        if after_commit:
            original_commit(store, *args)
        raise OSError("crash made up for the test")

    return mock.patch.object(Store, "commit", failing_commit)
