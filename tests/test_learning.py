"""Tests for held-out model accuracy and the absence of label leakage."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from itertools import product

import pytest
from pyspark.sql import functions as F

from termgrove.operators import parent_model
from termgrove.operators.domain_model import predict_domains
from termgrove.operators.parent_model import suggest_parents
from termgrove.operators.vocabulary import CHILD, PARENT, hierarchy_links
from termgrove.plans.learning import (
    DOMAIN_QUALITY,
    PARENT_QUALITY,
    predict_concept_domains,
    suggest_missing_parents,
)
from termgrove.sources.schemas import CONCEPT, RELATIONSHIP
from termgrove.sources.scratch import save
from termgrove.sources.workspace import Workspace
from tests.support import (
    bag,
    index_by_key,
    concept,
    query_expected_rows,
    link,
    runs,
    write_tables,
)


@runs(predict_concept_domains, "medium")
def test_domain_model_outperforms_majority_class_baseline(run):
    rows = index_by_key(run.rows, "concept_id").values()
    label_counts = Counter(row.label for row in rows if row.label)
    error_count = sum(row.predicted != row.label for row in rows if row.label)
    assert len(rows) == run.given.table(CONCEPT).count()
    assert all(
        row.predicted in label_counts and 0 < row.confidence <= 1 for row in rows
    )
    assert error_count <= (label_counts.total() - max(label_counts.values())) / 2
    metrics = run.published.table(DOMAIN_QUALITY).first()
    assert metrics.accuracy == pytest.approx(1 - error_count / label_counts.total())


def test_domain_prediction_is_independent_of_own_label(spark, odd_dir):
    concepts_df = Workspace(spark, odd_dir).table(CONCEPT)
    is_target = F.col("concept_id") == 0
    predictions = set()
    for label in ("Condition", "Drug", "Unheard of", None):
        input_df = concepts_df.withColumn(
            "domain_id", F.when(is_target, F.lit(label)).otherwise(F.col("domain_id"))
        )
        row = predict_domains(input_df).filter(is_target).first()
        predictions.add((row.predicted, f"{row.confidence:.6f}"))
    assert len(predictions) == 1


@pytest.mark.parametrize(
    ("domains", "predicted"),
    [([], []), ([None, " "], [None, None]), (["Drug ", ""], [None, "drug"])],
)
def test_no_prediction_without_training_labels(spark, tmp_path, domains, predicted):
    data_dir = write_tables(
        tmp_path,
        concept=(
            concept(n, None, domain_id=domain) for n, domain in enumerate(domains)
        ),
    )
    assert [
        row.predicted
        for row in sorted(predict_concept_domains(spark, data_dir).collect())
    ] == predicted


@runs(suggest_missing_parents, "odd", "deep_script", "crowded", "empty")
def test_ranks_candidate_parents_for_every_leaf_concept(run):
    links = set(
        query_expected_rows(run.data_dir, "links", "SELECT parent, child FROM links")
    )
    parents = {parent for parent, _ in links}
    suggestions = defaultdict(list)
    for row in sorted(run.rows):
        suggestions[row.concept_id].append(row)
        assert math.isfinite(row.score) and row.is_link == (
            (row.parent_concept_id, row.concept_id) in links
        )
    assert (
        suggestions.keys()
        == index_by_key(run.given.table(CONCEPT), "concept_id").keys() - parents
    )
    for rows in suggestions.values():
        assert [row.place for row in rows] == [1, 2, 3][: len(parents)]
        assert len({row.parent_concept_id for row in rows} & parents) == len(rows)
        assert [row.score for row in rows] == sorted(
            (row.score for row in rows), reverse=True
        )


@runs(suggest_missing_parents, "medium")
def test_parent_model_meets_minimum_hit_rate(run):
    hits = {row.concept_id for row in run.rows if row.is_link}
    leaves = query_expected_rows(
        run.data_dir, "links", "SELECT child FROM links EXCEPT SELECT parent FROM links"
    )
    assert len(hits) >= 0.4 * len(leaves)
    metrics = run.published.table(PARENT_QUALITY).first()
    assert metrics.hit_rate == pytest.approx(len(hits) / len(leaves))


def test_finds_parent_by_combination_of_frequent_tokens(spark, tmp_path):
    names = [f"a{i} b{j} c{k}" for i, j, k in product(range(12), repeat=3)]
    data_dir = write_tables(
        tmp_path,
        concept=[
            concept(n, name)
            for n, name in enumerate([*names, *(f"{name} left" for name in names)])
        ],
        concept_relationship=[link(n, n + len(names)) for n in range(len(names))],
    )
    assert suggest_missing_parents(spark, data_dir).filter(
        "is_link AND place = 1"
    ).count() == len(names)


def test_finds_parent_sharing_only_frequent_features(spark, tmp_path):
    pairs = list(product(range(20), repeat=2))
    names = [*(f"a{i} b{j}" for i, j in pairs), *(f"b{j} of a{i}" for i, j in pairs)]
    data_dir = write_tables(
        tmp_path,
        concept=[concept(n, name) for n, name in enumerate(names)],
        concept_relationship=[link(n, n + len(pairs)) for n in range(len(pairs))],
    )
    assert suggest_missing_parents(spark, data_dir).filter(
        "is_link AND place = 1"
    ).count() == len(pairs)


def test_suggestions_match_brute_force_scoring(spark, data_dirs, monkeypatch):
    concepts_df, relationship_df = Workspace(spark, data_dirs["medium"]).tables(
        CONCEPT, RELATIONSHIP
    )
    links = save(hierarchy_links(concepts_df, relationship_df))
    monkeypatch.setattr(parent_model, "BLOCK_HOLDERS", 10)
    suggestions = bag(suggest_parents(concepts_df, links))
    monkeypatch.setattr(parent_model, "RARE_HOLDERS", concepts_df.count())
    assert suggestions == bag(suggest_parents(concepts_df, links))


def test_suggestions_match_brute_force_scoring_with_only_frequent_tokens(
    shuffling_spark, tmp_path, monkeypatch
):
    rng = random.Random(1)
    names = (" ".join(rng.choices("abcdef", k=rng.randint(3, 7))) for _ in range(600))
    data_dir = write_tables(
        tmp_path,
        concept=[concept(n, name) for n, name in enumerate(names)],
        concept_relationship=[link(n, n + 300) for n in range(300)],
    )
    suggestions = bag(suggest_missing_parents(shuffling_spark, data_dir))
    monkeypatch.setattr(parent_model, "RARE_HOLDERS", 600)
    assert suggestions == bag(suggest_missing_parents(shuffling_spark, data_dir))


def test_suggestions_are_independent_of_own_links(spark, data_dirs):
    concepts_df, relationship_df = Workspace(spark, data_dirs["small"]).tables(
        CONCEPT, RELATIONSHIP
    )
    links = save(hierarchy_links(concepts_df, relationship_df))
    leaf = (
        links.rows.select(CHILD)
        .subtract(links.rows.select(PARENT))
        .agg(F.min(CHILD))
        .first()[0]
    )
    extended_df = (
        links.rows.select(PARENT, F.lit(leaf).cast("bigint").alias(CHILD))
        .unionByName(links.rows)
        .distinct()
    )
    before, after = (
        bag(
            suggest_parents(concepts_df, input_links)
            .filter(F.col("concept_id") == leaf)
            .drop("is_link")
        )
        for input_links in (links, save(extended_df))
    )
    assert len(before) == 3 and before == after
