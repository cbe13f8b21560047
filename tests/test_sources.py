"""Tests for schema enforcement, versioned publishing and checkpoints."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from termgrove.errors import SchemaError, TermgroveError, VersionConflictError
from termgrove.plans.maintenance import link_pending_nodes, publish_catalog
from termgrove.sources.files import SharedPath
from termgrove.sources.schemas import QUERY_DEPENDENCY, TREE, conform_to_schema
from termgrove.sources.scratch import save, get_checkpoint_dir, spilled
from termgrove.sources.workspace import Workspace
from termgrove.streaming.hierarchy import stream_link_parents
from tests.support import bag, create_df


def test_conform_to_schema_casts_lowercases_and_preserves_extra_columns(spark):
    df = create_df(
        spark,
        [("Mine", "AB-12", 1, 2)],
        note="string",
        DEPENDS_ON="string",
        row_key="int",
        query_id="int",
    )
    conformed_df = conform_to_schema(
        QUERY_DEPENDENCY, df.withColumnRenamed("note", "Site.Note")
    )
    declared_dtypes = [
        ("row_key", "bigint"),
        ("query_id", "bigint"),
        ("depends_on", "string"),
    ]
    assert conformed_df.dtypes == [*declared_dtypes, ("Site.Note", "string")]
    assert tuple(conformed_df.first()) == (1, 2, "ab-12", "Mine")


def test_missing_column_raises_schema_error(spark, tmp_path):
    create_df(spark, [(1,)], row_key="bigint").write.parquet(
        str(tmp_path / f"{QUERY_DEPENDENCY}.parquet")
    )
    with pytest.raises(SchemaError, match="query_id, depends_on"):
        Workspace(spark, str(tmp_path)).table(QUERY_DEPENDENCY)


def test_reads_inputs_from_database_tables(spark, odd_dir, tmp_path):
    spark.sql(f"CREATE DATABASE explorer LOCATION '{tmp_path}'")
    spark.catalog.createTable(f"explorer.{TREE}", f"{odd_dir}/{TREE}.parquet")
    expected = bag(link_pending_nodes(spark, odd_dir).drop("candidates"))
    for job in (link_pending_nodes, stream_link_parents):
        assert bag(job(spark, "database:explorer").drop("candidates")) == expected


def test_publish_overwrites_appends_and_keeps_old_versions_readable(
    spark, empty_dir, store_dir
):
    workspace = Workspace(spark, empty_dir, store_dir)
    workspace.publish(
        {"a": spark.range(2), "kept": spark.range(1)}, append={"log": spark.range(1)}
    )
    workspace.publish({"a": spark.range(5)}, append={"log": spark.range(2)})
    latest = workspace.reopened()
    first = Workspace(spark, empty_dir, store_dir, version=1)
    assert [latest.table(name).count() for name in ("a", "kept", "log")] == [5, 1, 3]
    assert [first.table(name).count() for name in ("a", "kept", "log")] == [2, 1, 1]


def test_failed_write_publishes_nothing(spark, empty_dir, store_dir):
    workspace = Workspace(spark, empty_dir, store_dir)
    workspace.publish({"a": spark.range(2)})
    with pytest.raises(PySparkException):
        workspace.publish(
            {"a": spark.range(5), "b": spark.range(1).selectExpr("1 div id AS broken")}
        )
    assert workspace.reopened().version.number == 1
    assert workspace.reopened().table("a").count() == 2


@pytest.mark.parametrize("same_instant", [False, True])
def test_second_concurrent_writer_raises_version_conflict(
    spark, empty_dir, store_dir, monkeypatch, same_instant
):
    first_writer = Workspace(spark, empty_dir, store_dir)
    second_writer = Workspace(spark, empty_dir, store_dir)
    first_writer.publish({"a": spark.range(2)})
    if same_instant:
        real_exists = SharedPath.exists
        hidden_path = f"{store_dir}/versions/0000000001"
        monkeypatch.setattr(
            SharedPath,
            "exists",
            lambda path: str(path) != hidden_path and real_exists(path),
        )
    with pytest.raises(VersionConflictError):
        second_writer.publish({"a": spark.range(5)})
    assert second_writer.reopened().table("a").count() == 2


def test_republishing_catalog_leaves_contents_unchanged(spark, odd_dir, store_dir):
    assert bag(publish_catalog(spark, odd_dir, store_dir)) == bag(
        publish_catalog(spark, "no such folder", store_dir)
    )
    assert Workspace(spark, odd_dir, store_dir).version.number == 2


def test_broadcasts_only_when_measured_size_is_below_threshold(spark, capsys):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "2KB")
    narrow = save(session.range(10), highest=F.max("id"))
    wide = save(
        session.range(10).selectExpr("id", "struct(array(repeat('x', 500))) AS nested")
    )
    assert (narrow.count, narrow.metrics) == (10, {"highest": 9})
    for saved, should_broadcast in ((narrow, True), (wide, False)):
        saved.lookup.explain(extended=True)
        assert (
            ("strategy=broadcast" in capsys.readouterr().out)
            is saved.is_small
            is should_broadcast
        )


def test_spilled_table_is_deleted_on_context_exit(spark):
    with spilled(spark, spark.range(3)) as df:
        path = Path(df.inputFiles()[0].removeprefix("file://"))
        assert df.count() == 3 and path.is_relative_to(
            spark.conf.get("spark.checkpoint.dir")
        )
    assert not path.exists()


def test_cluster_requires_explicit_checkpoint_dir():
    fake_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(TermgroveError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(fake_spark)
