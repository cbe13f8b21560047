"""Tests for the tables that repair jobs publish. The changes they return are covered by ``test_statements``."""

from __future__ import annotations

import json
from datetime import date, datetime
from functools import partial

from termgrove.plans import maintenance
from termgrove.plans.tree_reports import search_index_gaps
from termgrove.plans.vocabulary import (
    ANCESTORS,
    LINKS,
    load_vocabulary,
    update_concept_ancestor,
)
from termgrove.sources.schemas import (
    CATALOG_TABLES,
    DEPENDENT_TABLES,
    TOKEN_INDEX,
    TREE,
    WORD_INDEX,
)
from termgrove.sources.workspace import Workspace
from tests.support import (
    bag,
    index_by_key,
    find_dangling_ids,
    query_expected_rows,
    guid,
    node,
    runs,
    write_tables,
)

RUN_TIME = datetime(2025, 5, 5)
NODE_CHANGES = {
    maintenance.repair_parent_flags: lambda row: {"is_parent": row.is_parent},
    maintenance.repair_root_ids: lambda row: {"root_id": row.root_id},
    maintenance.link_pending_nodes: lambda row: {"parent_id": row.parent_id},
    partial(maintenance.link_top_n, n=2): lambda row: {"parent_id": row.parent_id},
    partial(maintenance.relabel_nodes, run_time=RUN_TIME): lambda row: {
        "ui_display_name": row.new_name,
        "ui_display_text": row.new_text,
        "content_last_update_datetime": RUN_TIME,
    },
}
NODE_REMOVALS = [
    maintenance.merge_duplicate_nodes,
    maintenance.roll_back_stopped_imports,
    maintenance.sweep_detached_nodes,
    maintenance.prune_unused_nodes,
]
OTHER_REPAIRS = [
    maintenance.repair_parent_flags,
    maintenance.repair_root_ids,
    maintenance.relabel_nodes,
    maintenance.sweep_orphan_dependents,
]


@runs(NODE_CHANGES, "odd")
def test_applies_exactly_the_reported_changes_to_tree(job, run):
    changes = {
        node_id: NODE_CHANGES[job](row)
        for node_id, row in index_by_key(run.rows).items()
    }
    expected = (
        row.asDict() | changes.get(row.id, {})
        for row in run.given.table(TREE).collect()
    )
    assert changes and bag(run.published.table(TREE)) == bag(
        row.values() for row in expected
    )


@runs(NODE_REMOVALS, "odd")
def test_node_removal_adds_no_dangling_references(run):
    removed_ids = index_by_key(run.rows).keys()
    assert (
        index_by_key(run.published.table(TREE)).keys()
        == index_by_key(run.given.table(TREE)).keys() - removed_ids
    )
    assert find_dangling_ids(run.published) <= find_dangling_ids(run.given)


@runs(NODE_REMOVALS + OTHER_REPAIRS, "odd")
def test_repair_jobs_are_idempotent(run):
    assert run.rows and run.again().isEmpty()


@runs([maintenance.sweep_detached_nodes, maintenance.sweep_orphan_dependents], "odd")
def test_sweep_quarantines_every_removed_row(job, run):
    for name in (
        CATALOG_TABLES if job is maintenance.sweep_detached_nodes else DEPENDENT_TABLES
    ):
        retained, quarantined = map(
            bag, run.published.tables(name, f"{name}_quarantine")
        )
        assert retained + quarantined == bag(run.given.table(name))


@runs(maintenance.merge_duplicate_nodes, "odd")
def test_merge_remaps_all_references_to_surviving_node(run):
    id_map = {row.id: row.kept_id for row in run.rows}
    for name, df in run.given.catalog().items():
        expected = (
            [id_map.get(value, value) for value in row]
            for row in df.collect()
            if row[0] not in id_map
        )
        assert bag(run.published.table(name)) == bag(expected)


def test_links_pending_nodes_with_skewed_external_id(spark, tmp_path):
    shared_ids = {"external_id": "OMOP:1:C", "external_parent_id": "omop:1:c "}
    nodes = (
        node(number, add_datetime=None if number % 2 else RUN_TIME, **shared_ids)
        for number in range(60_000)
    )
    data_dir = write_tables(tmp_path, concept_tree=nodes)
    lowest_id, second_lowest_id = sorted(map(guid, range(0, 60_000, 2)))[:2]
    grouped = maintenance.link_pending_nodes(
        spark, data_dir, added_at=RUN_TIME
    ).groupBy("parent_id", "candidates")
    assert bag(grouped.count()) == bag(
        [(lowest_id, 59_999, 29_999), (second_lowest_id, 59_999, 1)]
    )


def test_index_update_rewrites_only_unindexed_and_stale_nodes(
    spark, odd_dir, store_dir
):
    token_counts = dict(
        maintenance.update_search_index(
            spark, odd_dir, store_dir, run_time=RUN_TIME
        ).collect()
    )
    source = Workspace(spark, odd_dir)
    published = Workspace(spark, odd_dir, store_dir)
    new_rows = {}
    for name in (TOKEN_INDEX, WORD_INDEX):
        before, after = index_by_key(source.table(name), "row_key"), index_by_key(
            published.table(name), "row_key"
        )
        new_rows[name] = [row for key, row in after.items() if key not in before]
        unchanged_rows = [
            row for row in before.values() if row.concept_id not in token_counts
        ]
        assert bag(after.values()) == bag(unchanged_rows + new_rows[name])
    tokens = {
        row.concept_id: json.loads(row.json_tokens) for row in new_rows[TOKEN_INDEX]
    }
    assert {node_id: len(words) for node_id, words in tokens.items()} == token_counts
    assert bag((row.concept_id, row.word) for row in new_rows[WORD_INDEX]) == bag(
        (node_id, word) for node_id, words in tokens.items() for word in words
    )
    assert all(tokens.values())
    tokenless_nodes_sql = (
        "SELECT id FROM index_gaps ANTI JOIN node_words ON id = node_key"
    )
    expected_gaps = query_expected_rows(
        odd_dir, "index_gaps, node_words", tokenless_nodes_sql
    )
    assert bag(search_index_gaps(spark, odd_dir, store_dir).select("id")) == bag(
        expected_gaps
    )


def test_index_update_uses_fallback_text_skips_tokenless_nodes_and_is_idempotent(
    spark, tmp_path, store_dir
):
    data_dir = write_tables(
        tmp_path / "data",
        concept_tree=[
            node("text", ui_display_name="---", ui_display_text="Had Gout"),
            node(
                "code",
                external_id="OMOP:7:K21.9",
                content_last_update_datetime=datetime(2999, 1, 1),
            ),
            node("mute"),
        ],
        concept_forward_index=[
            {"row_key": 1, "concept_id": guid("mute"), "word": "kept"}
        ],
    )
    assert maintenance.update_search_index(spark, data_dir, store_dir).count() == 2
    assert maintenance.update_search_index(spark, data_dir, store_dir).isEmpty()
    published = Workspace(spark, data_dir, store_dir)
    words = [
        ("text", "had"),
        ("text", "gout"),
        ("code", "k21"),
        ("code", "9"),
        ("mute", "kept"),
    ]
    assert published.version.number == 1
    assert bag(published.table(WORD_INDEX).select("concept_id", "word")) == bag(
        (guid(n), word) for n, word in words
    )


@runs(load_vocabulary, "odd")
def test_load_vocabulary_quarantines_invalid_links(run):
    valid, invalid = map(bag, run.published.tables(LINKS, f"{LINKS}_quarantine"))
    assert valid + invalid == bag(run.rows)
    assert {row[-1] for row in valid} == {"ok"} and {row[-1] for row in invalid} == {
        "unknown_end",
        "bad_concept",
    }


def test_ancestor_table_update_is_idempotent_and_reversible(spark, odd_dir, store_dir):
    dates = {"old_day": date(2020, 1, 1), "new_day": date(2024, 12, 31)}
    changes = bag(update_concept_ancestor(spark, odd_dir, store_dir, **dates))
    assert (
        changes
        and update_concept_ancestor(spark, odd_dir, store_dir, **dates).isEmpty()
    )
    update_concept_ancestor(
        spark, odd_dir, store_dir, old_day=dates["new_day"], new_day=dates["old_day"]
    )
    versions = (
        Workspace(spark, odd_dir, store_dir, version=number) for number in (1, 2, 3)
    )
    initial, updated, reverted = (bag(version.table(ANCESTORS)) for version in versions)
    assert initial == reverted != updated
