"""Tests for URL filtering rules and the underlying Bloom filter cascade. All hosts are synthetic."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from termgrove.llm import queries, statements
from termgrove.llm.bloom import build_cascade
from termgrove.llm.url_filter import apply_url_rules
from tests.llm.support import run_duckdb_query, table, with_clashing_columns
from tests.support import bag

RULE_SCHEMA = "host string, path string, verdict string"
EXPECTED_VERDICTS = [
    (
        "https://WWW.Example.com/en/a?x=/fr/",
        "www.example.com",
        "/en/a",
        "www.example.com/en/",
        "allow",
    ),
    (
        "http://a.b.example.com/en/#top",
        "a.b.example.com",
        "/en/",
        "example.com/en/",
        "block",
    ),
    ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
    ("http://badexample.com/en/", "badexample.com", "/en/", "com/", "allow"),
    ("http://example.com?/en/", "example.com", "", None, "allow"),
    ("http://example.com:80/en/", "example.com:80", "/en/", None, "allow"),
    (
        "://net/es/x://example.com/en/",
        "net",
        "/es/x://example.com/en/",
        "net/es/",
        "block",
    ),
    ("ftp://É.example.net/fr/\n", "É.example.net", "/fr/\n", "net/fr/", "block"),
    ("http://example.net/fr", "example.net", "/fr", None, "allow"),
    ("example.com/en/", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
    (
        "x://" + "a." * 50_000 + "net" + "/es" * 50_000,
        "a." * 50_000 + "net",
        "/es" * 50_000,
        "net/es/",
        "block",
    ),
]


def test_applies_longest_matching_rule_to_edge_case_and_duplicate_rows(spark):
    pages = with_clashing_columns(
        table(spark, [row[:1] for row in EXPECTED_VERDICTS * 2], "url string")
    )
    result = apply_url_rules(pages, table(spark, queries.URL_RULES, RULE_SCHEMA))
    assert result.columns == pages.columns
    assert bag(result.select("url", "host", "path", "rule", "verdict")) == bag(
        EXPECTED_VERDICTS * 2
    )


def test_handles_edge_case_rules(spark):
    rules = [
        ("A.test", None, "allow"),
        ("a.test", "", "block"),
        ("test", "/x", "allow"),
        (None, "/", "block"),
    ]
    rules += [("b.tes", "t", "block"), ("b.test", "/", None), ("b.test", "/", "ask")]
    pages = table(spark, [("h://a.test/x",), ("h://b.test/y",)], "url string")
    result = apply_url_rules(pages, table(spark, rules, RULE_SCHEMA)).select(
        "rule", "verdict"
    )
    assert bag(result) == bag([("a.test", "block"), (None, "allow")])


def test_random_rules_match_brute_force_search(spark):
    rng = random.Random(5)

    def generate_host_and_path() -> tuple[str, str]:
        labels, segments = (
            rng.choices("abcdef", k=rng.randint(min_count, 3)) for min_count in (1, 0)
        )
        return ".".join([*labels, "test"]), "".join(
            f"/{segment}" for segment in segments
        )

    rules = {
        generate_host_and_path(): rng.choice(["allow", "block"]) for _ in range(300)
    }
    urls = [generate_host_and_path() for _ in range(1500)]
    expected = []
    for host, path in urls:
        matching_rules = [
            rule
            for rule in rules
            if f".{host}".endswith(f".{rule[0]}") and path.startswith(rule[1])
        ]
        longest_match = max(
            matching_rules,
            key=lambda rule: (len("".join(rule)), len(rule[0])),
            default=None,
        )
        expected.append(
            (
                host,
                path,
                longest_match and "".join(longest_match),
                rules.get(longest_match, "block"),
            )
        )
    pages = table(
        spark, [(f"http://{host}{path}",) for host, path in urls], "url string"
    )
    rules_df = table(
        spark, [(*rule, verdict) for rule, verdict in rules.items()], RULE_SCHEMA
    )
    assert bag(apply_url_rules(pages, rules_df, default="block").drop("url")) == bag(
        expected
    )


def test_cascade_corrects_first_level_false_positives(spark):
    universe = spark.range(60_000)
    members = spark.range(0, 70_000, 20)
    cascade = build_cascade(members, universe, 60_000, max_bytes=20_000)
    assert len(cascade.levels) > 2
    assert universe.filter(cascade.levels[0].might_contain(F.col("id"))).count() > 3000
    assert (
        universe.filter(
            cascade.contains(F.col("id")) != (F.col("id") % 20 == 0)
        ).count()
        == 0
    )
    with pytest.raises(ValueError, match="bytes"):
        build_cascade(members, universe, 60_000, max_bytes=100)


def test_handles_empty_tables(spark):
    assert (
        apply_url_rules(
            table(spark, [], "url string"), table(spark, queries.URL_RULES, RULE_SCHEMA)
        ).collect()
        == []
    )
    result = apply_url_rules(
        table(spark, [("h://a.test/",)], "url string"), table(spark, [], RULE_SCHEMA)
    )
    assert bag(result.select("rule", "verdict")) == bag([(None, "allow")])


def test_stored_pages_match_duckdb_and_plan_has_no_join(spark, data_dirs, capsys):
    result = queries.url_verdicts(spark, data_dirs["medium"])
    assert bag(result) == bag(
        run_duckdb_query(data_dirs["medium"], statements.URL_VERDICTS, "pages")
    )
    result.explain()
    plan = capsys.readouterr().out
    assert not any(
        keyword in plan for keyword in ("Join", "Exchange", "Python", "html")
    )
