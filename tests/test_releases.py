"""Tests for stored results across successive vocabulary releases."""

from __future__ import annotations

from datetime import date

from termgrove.plans.facts import node_patient_counts
from termgrove.plans.tree_reports import lapsed_link_nodes
from termgrove.plans.vocabulary import ANCESTORS, update_concept_ancestor
from termgrove.sources.workspace import Workspace
from tests.support import bag, concept, guid, link, write_tables
from tests.worked_tables import imported


def test_ancestor_table_reflects_deleted_and_backdated_rows(spark, tmp_path, store_dir):
    old_release_dir = write_tables(
        tmp_path / "first",
        concept=map(concept, [1, 2, 3, 4, 5]),
        concept_relationship=[link(1, 2), link(1, 4), link(2, 5), link(5, 3)],
    )
    new_release_dir = write_tables(
        tmp_path / "second",
        concept=map(concept, [1, 2, 3, 4, 6]),
        concept_relationship=[
            link(1, 2),
            link(2, 3, valid_start_date=date(1970, 1, 1)),
            link(2, 5),
            link(3, 6),
        ],
    )
    assert update_concept_ancestor(
        spark, old_release_dir, store_dir, new_day=date(2023, 12, 31)
    ).isEmpty()
    changes = update_concept_ancestor(spark, new_release_dir, store_dir).collect()
    assert {row[:2]: row.action for row in changes} == {
        (1, 3): "update",
        **dict.fromkeys([(1, 4), (1, 5), (2, 5), (5, 3), (5, 5)], "delete"),
        **dict.fromkeys([(1, 6), (2, 6), (3, 6), (6, 6)], "insert"),
        (2, 3): "update",
    }
    published = Workspace(spark, new_release_dir, store_dir)
    chain = [1, 2, 3, 6]
    closure = [
        (chain[start], chain[end], end - start)
        for end in range(4)
        for start in range(end + 1)
    ]
    assert bag(published.table(ANCESTORS)) == bag([*closure, (4, 4, 0)])

    assert update_concept_ancestor(spark, new_release_dir, store_dir).isEmpty()
    assert published.reopened().version == published.version


def test_patient_counts_can_use_published_ancestor_table(spark, data_dirs, store_dir):
    update_concept_ancestor(spark, data_dirs["worked"], store_dir)
    counts_df = node_patient_counts(
        spark, data_dirs["worked"], store_dir, stored_ancestors=True
    )
    assert (guid("alpha"), 3, 2) in bag(counts_df)


def test_link_validity_includes_boundary_dates_and_requires_both_concepts(
    spark, tmp_path
):
    data_dir = write_tables(
        tmp_path,
        concept=map(concept, [1, 2, 3]),
        concept_relationship=[
            link(
                1, 2, valid_start_date=date(2020, 5, 2), valid_end_date=date(2020, 5, 3)
            ),
            link(1, 4),
        ],
        concept_tree=[
            imported("dated", "T", 1, 2),
            imported("unstated", "T", 1, 3),
            imported("gone", "T", 1, 4),
        ],
    )
    for day, date_problems in [
        (1, {2: "not_in_force"}),
        (2, {}),
        (3, {}),
        (4, {2: "not_in_force"}),
    ]:
        report_df = lapsed_link_nodes(spark, data_dir, day=date(2020, 5, day)).select(
            "child_concept_id", "problem"
        )
        assert dict(report_df.collect()) == {
            3: "withdrawn",
            4: "unknown_end",
            **date_problems,
        }
