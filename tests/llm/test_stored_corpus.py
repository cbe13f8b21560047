"""Tests for mixing, quality, toxicity and line deduplication on the stored documents against Python references."""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter, defaultdict
from fractions import Fraction
from functools import cache
from itertools import cycle

import numpy as np
import pytest

from termgrove.llm import queries
from termgrove.llm.lexicon import allowed_edits
from termgrove.llm.quality import fit_quality_classifier
from termgrove.llm.toxicity import ADDRESSING_WORDS, REPORTING_WORDS, ToxicityScorer
from tests.llm.support import edit_distance
from tests.support import bag, index_by_key


@pytest.fixture(scope="module")
def documents(spark, data_dirs):
    return queries.read_table(spark, data_dirs["medium"], "documents")


def test_mix_sizes_and_targets_match_reference(spark, data_dirs, documents):
    rows = documents.collect()
    source_sizes = Counter()
    doc_sizes = {row.doc_id: len(row.text.encode().split()) for row in rows}
    for row in rows:
        source_sizes[row.source] += doc_sizes[row.doc_id]
    weights, capped = dict(zip(sorted(source_sizes), cycle([3, 1, 2]))), {}
    while True:
        remaining_budget = Fraction(3, 2) * source_sizes.total() - sum(capped.values())
        shares = {
            source: remaining_budget * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        if not (
            newly_capped := {
                source: 2 * source_sizes[source]
                for source in shares
                if shares[source] > 2 * source_sizes[source]
            }
        ):
            break
        weights, capped = {
            source: weights[source] for source in weights.keys() - newly_capped.keys()
        }, capped | newly_capped

    plan = index_by_key(queries.source_mix(spark, data_dirs["medium"]), "doc_id")
    for row in rows:
        target = float((shares | capped)[row.source])
        assert plan[row.doc_id][1:4] == (
            doc_sizes[row.doc_id],
            source_sizes[row.source],
            pytest.approx(target),
        )


def test_quality_scores_from_pooled_features_match_reference(
    spark, data_dirs, documents
):
    model = fit_quality_classifier(
        documents, queries.training_labels(spark, data_dirs["medium"])
    )
    scores = index_by_key(queries.quality_scores(spark, data_dirs["medium"]), "doc_id")
    network = model.network
    for row in documents.collect():
        tokens = re.findall(rb"[\w\x80-\xff]+|[^\w\s\x80-\xff]+", row.text.encode())
        buckets = [zlib.crc32(token) % len(model.words.vectors) for token in tokens]
        vectors, surprisal, count = (
            model.words.vectors[buckets].astype(float),
            model.words.surprisal[buckets],
            len(buckets),
        )
        mean = sum(vectors) / count
        similarities = [
            sum(left @ right for left, right in zip(vectors, vectors[lag:])) / count
            for lag in (1, 2)
        ]
        features = np.array(
            [
                *mean,
                *similarities,
                mean @ mean - 1 / count,
                surprisal.mean(),
                surprisal.std(),
                math.log(count),
            ]
        )
        inputs = (features - network.centre) / network.scale
        hidden = [
            max(inputs @ unit_weights + bias, 0)
            for unit_weights, bias in zip(network.hidden_weights.T, network.hidden_bias)
        ]
        logit = (
            float(np.dot(hidden, network.output_weights) + network.output_bias)
            / network.temperature
        )
        assert scores[row.doc_id].score == pytest.approx(
            (1 + math.tanh(logit / 2)) / 2, abs=1e-3
        )


def test_toxicity_scores_match_brute_force_term_matching(spark, data_dirs):
    term_weights = {
        "idiot": 1.0,
        "stupid": 0.8,
        "moron": 0.9,
        "worthless": 0.7,
        "there": 0.1,
    }

    @cache
    def score_word(word: str) -> float:
        distances = {
            term: edit_distance(term, word)
            for term in term_weights
            if abs(len(term) - len(word)) <= 2
        }
        return max(
            [
                0,
                *(
                    term_weights[term] * 0.6**distance
                    for term, distance in distances.items()
                    if distance <= allowed_edits(term)
                ),
            ]
        )

    scored = (
        ToxicityScorer(term_weights)
        .score(queries.read_table(spark, data_dirs["small"], "documents"))
        .collect()
    )
    unquoted = [row for row in scored if not re.search('["“„«>]', row.text)]
    for row in unquoted:
        evidence = 0
        for sentence in re.split(r"[.!?]\s|\n", row.text.lower()):
            words = re.findall(r"\w+(?:[*@$]\w+)*", sentence)
            for position, word in enumerate(words):
                context_words = set(words[max(position - 4, 0) : position + 5])
                evidence += score_word(word) * (
                    2
                    if context_words & ADDRESSING_WORDS
                    else 0.4 if context_words & REPORTING_WORDS else 1
                )
        assert row.score == pytest.approx(
            evidence and 1 / (1 + math.exp(5 - 6 * math.log1p(evidence)))
        )
    assert len(unquoted) > len(scored) / 2 and any(row.score > 0.5 for row in unquoted)


def test_removes_boilerplate_lines_shared_across_sources(spark, data_dirs, documents):
    rows = documents.collect()
    sources_by_line = defaultdict(set)
    expected = []
    for row in rows:
        for line in row.text.split("\n"):
            sources_by_line[line.strip()].add(row.source)
    for row in rows:
        retained_lines = [
            line
            for line in row.text.split("\n")
            if not line.strip() or len(sources_by_line[line.strip()]) < 5
        ]
        expected.append(
            (
                row.doc_id,
                "\n".join(retained_lines),
                row.text.count("\n") + 1 - len(retained_lines),
            )
        )
    assert bag(queries.texts_without_boilerplate(spark, data_dirs["medium"])) == bag(
        expected
    )
