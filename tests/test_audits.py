"""Tests for tree audits against manually computed results."""

from __future__ import annotations

from termgrove.functions.concepts import PREDICATE_FORMAT
from termgrove.plans import tree_reports
from tests.support import bag, concept, guid, link, node, write_tables


def imported(
    name: str, parent: int, child: int, root: str | None = "T", **columns
) -> dict:
    return node(
        name,
        "T",
        root,
        external_parent_id=f"OMOP:{parent}:C",
        external_id=f"OMOP:{child}:C",
        **columns,
    )


def test_missing_links_are_listed_once_per_root(shuffling_spark, tmp_path):
    links = [
        link(*edge)
        for edge in [(1, 2), (1, 3), (1, 3), (2, 4), (1, 4), (3, 5), (2, 99)]
    ]
    tree = [
        node("T", external_id="OMOP:1:C"),
        *(imported(name, 1, 2) for name in ("first copy", "second copy")),
        imported("shortcut", 1, 4),
        imported("elsewhere", 1, 2, root="U"),
        imported("rootless", 1, 3, root=None),
    ]
    data_dir = write_tables(
        tmp_path,
        concept=map(concept, range(1, 6)),
        concept_relationship=links,
        concept_tree=tree,
    )
    assert bag(tree_reports.missing_child_nodes(shuffling_spark, data_dir)) == bag(
        [(guid("T"), 1, 3, False), (guid("T"), 2, 4, True), (guid("U"), 2, 4, False)]
    )


def test_siblings_are_confusable_only_if_their_predicates_differ(spark, tmp_path):
    specs = [
        ("T", "Fever", "a"),
        ("T", "FEVER ", "b"),
        ("T", "fever", "b"),
        ("U", "Fever", "c"),
    ]
    specs += [
        ("T", "Cough", "a"),
        ("T", "Cough", "a"),
        ("T", "Cough", None),
        ("T", None, "a"),
        ("T", None, "b"),
    ]
    tree = [
        node(i, parent, ui_display_name=name, sql_set_where=sql)
        for i, (parent, name, sql) in enumerate(specs)
    ]
    result_df = tree_reports.confusable_siblings(
        spark, write_tables(tmp_path, concept_tree=tree)
    )
    assert bag(result_df) == bag([(guid("T"), "fever", 3, 2, min(map(guid, range(3))))])


def test_classifies_edited_predicates(spark, tmp_path):
    predicates = {
        "intact": PREDICATE_FORMAT % ("any_column", 2),
        "other_concept": PREDICATE_FORMAT % ("any_column", 3),
        "hand_written": PREDICATE_FORMAT % ("any_column", 2) + " AND @.person_id > 0",
        "removed": None,
    }
    tree = [
        node("T", external_id="OMOP:1:C"),
        *(imported(n, 1, 2, sql_set_where=sql) for n, sql in predicates.items()),
    ]
    deps = [
        (1, "removed"),
        (1, "removed"),
        (2, "removed"),
        (None, "hand_written"),
        (3, "intact"),
    ]
    deps = [
        {"row_key": i, "query_id": query, "depends_on": guid(name).upper()}
        for i, (query, name) in enumerate(deps)
    ]
    data_dir = write_tables(tmp_path, concept_tree=tree, query_concept_dependency=deps)
    assert bag(tree_reports.edited_predicate_nodes(spark, data_dir)) == bag(
        (guid(edit), 2, edit, count)
        for edit, count in [("removed", 2), ("hand_written", 0), ("other_concept", 0)]
    )
