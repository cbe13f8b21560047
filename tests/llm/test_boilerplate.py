"""Tests for detecting and removing boilerplate lines that appear on many sites."""

from __future__ import annotations

from termgrove.llm import queries, statements
from termgrove.llm.boilerplate import remove_boilerplate, find_frequent_lines
from tests.llm.support import run_duckdb_query, table, with_clashing_columns
from tests.support import bag

# Synthetic test pages.
PAGES = [
    (1, "Accept cookies\nfirst story\nOur motto", "a"),
    (2, "second story\n\n  Accept cookies\r\nOur motto\nAccept cookies", "a"),
    (3, "Our motto\nBy two sites", "a"),
    (4, "Accept cookies\n\nBy two sites", "b"),
    (5, "Accept cookies\n\naccept cookies", "c"),
]


def test_removes_only_lines_meeting_min_sites(shuffling_spark):
    cleaned_df = remove_boilerplate(table(shuffling_spark, PAGES), min_sites=3)
    assert bag(cleaned_df) == bag(
        [
            (1, "first story\nOur motto", "a", 1),
            (2, "second story\n\nOur motto", "a", 2),
            (3, "Our motto\nBy two sites", "a", 0),
            (4, "\nBy two sites", "b", 1),
            (5, "\naccept cookies", "c", 1),
        ]
    )


def test_keep_first_preserves_line_in_first_document(spark):
    cleaned_df = remove_boilerplate(
        table(spark, [(None, "Accept cookies", "a"), *PAGES]),
        min_sites=3,
        keep_first=True,
    )
    assert {row.doc_id: row.lines_removed for row in cleaned_df.collect()} == {
        None: 1,
        1: 0,
        2: 2,
        3: 0,
        4: 1,
        5: 1,
    }


def test_frequent_lines_are_exact_near_threshold_with_low_precision_sketch(spark):
    site_counts = [1, 40, *range(290, 311), 900, 5000]
    df = table(
        spark,
        [(n, n * 10_000 + site) for n in site_counts for site in range(n)] * 2,
        "line long, site long",
    )
    frequent_lines = find_frequent_lines(
        df, min_sites=300, sketch_bits=7
    ).rows.collect()
    assert sorted(row.line for row in frequent_lines) == [
        n for n in site_counts if n >= 300
    ]


def test_handles_edge_case_rows(spark):
    long_text = "\n".join(f"line {i}" for i in range(50_000))
    rows = [
        (1, None, "a"),
        (2, "", "b"),
        (3, "x", "a"),
        (3, "x", "a"),
        (3, "y\nx", "b"),
        (None, "x\ny", None),
    ]
    documents_df = with_clashing_columns(
        table(spark, [*rows, (4, f"{long_text}\nx", "a")])
    )
    cleaned_df = remove_boilerplate(documents_df, min_sites=2)
    assert cleaned_df.columns == documents_df.columns
    expected = [
        (1, None, 0),
        (2, "", 0),
        (3, "", 1),
        (3, "", 1),
        (3, "y", 1),
        (None, "y", 1),
        (4, long_text, 1),
    ]
    assert bag(cleaned_df.select("doc_id", "text", "lines_removed", "cuts")) == bag(
        (*r, "own cuts") for r in expected
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_boilerplate(table(spark, []), keep_first=True).collect() == []


def test_sample_documents_match_reference_sql(spark, data_dirs):
    expected = run_duckdb_query(
        data_dirs["medium"], statements.TEXTS_WITHOUT_BOILERPLATE, "documents"
    )
    assert any(removed for _, _, removed in expected)
    assert bag(queries.texts_without_boilerplate(spark, data_dirs["medium"])) == bag(
        expected
    )
