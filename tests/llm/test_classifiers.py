"""Tests for the quality and toxicity classifiers. All insults and low-quality texts are synthetic."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from termgrove.llm import queries, tasks
from termgrove.llm.lexicon import FuzzyLexicon, allowed_edits
from termgrove.llm.network import fit_network, fit_temperature, sigmoid
from termgrove.llm.quality import fit_quality_classifier
from termgrove.llm.random_indexing import fit_word_vectors
from termgrove.llm.toxicity import ToxicityScorer
from termgrove.llm.toxicity_fitting import fit_toxicity_scorer
from termgrove.llm.training import is_held_out, labelled_sample
from tests.llm.support import edit_distance, generate_text, table, with_clashing_columns
from tests.support import bag

LABEL_SCHEMA = "doc_id long, quality int, toxic int"
SCORER = ToxicityScorer(
    {"idiot": 1.0, "loser": 1.0, "worthless": 1.0, "moron*": 1.0}, frozenset({"closer"})
)


def generate_toxic_text(seed: int) -> str:
    return f"{generate_text(seed, 20)} nitwit {generate_text(-seed, 20)} blockhead {generate_text(seed + 0.5, 20)} nitwit"


@pytest.mark.parametrize(
    ("query", "label", "accuracy"),
    [
        (queries.quality_scores, "quality", 0.97),
        (queries.toxicity_scores, "toxic", 0.94),
    ],
)
def test_predicts_held_out_labels_without_leakage(
    spark, data_dirs, tmp_path, query, label, accuracy
):
    documents_df, labels_df = (
        queries.read_table(spark, data_dirs["medium"], name)
        for name in ("documents", "labels")
    )
    scores = query(spark, data_dirs["medium"]).collect()
    y_true = dict(labels_df.select("doc_id", label).collect())
    assert len(scores) == documents_df.count() and all(
        0 <= row.score <= 1 for row in scores
    )
    assert (
        np.mean(
            [
                r.predicted == y_true[r.doc_id]
                for r in scores
                if r.held_out and r.doc_id in y_true
            ]
        )
        >= accuracy
    )

    flipped_label = F.when(is_held_out("doc_id"), 1 - F.col(label)).otherwise(
        F.col(label)
    )
    labels_df.withColumn(label, flipped_label).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    documents_df.select("doc_id", "text").repartition(3).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert bag(query(spark, str(tmp_path))) == bag(scores)


def test_toxicity_recall_and_precision_on_large_dataset(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    documents_df, labels_df = (
        queries.read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    scorer = fit_toxicity_scorer(documents_df, queries.training_labels(spark, data_dir))
    held_out_df = scorer.score(
        documents_df.join(labels_df.filter(is_held_out("doc_id")), "doc_id")
    )
    confusion_matrix = bag(held_out_df.selectExpr("toxic = 1", "score >= 0.5"))
    assert confusion_matrix[True, True] >= 9 * max(
        confusion_matrix[True, False], confusion_matrix[False, True], 1
    )
    assert (
        min(
            map(
                scorer.probability,
                [b"Mark my words you idiot.", b"You idoit, you wortlhess morno."],
            )
        )
        >= 0.5
    )


def test_labelled_sample_respects_limit_and_skips_invalid_labels(spark):
    documents = table(spark, [(i, "text") for i in [None, *range(30)]])
    labels = table(
        spark,
        [(None, 1), (0, None), (1, 7), (2, 0), (2, 1), (3, 1), (3, 1), (4, 0), (99, 1)],
        LABEL_SCHEMA,
    )
    sample = labelled_sample(documents, labels, 5, "doc_id", "text", "quality")
    assert bag(sample.select("id", "label")) == bag([(3, 1), (4, 0)])
    assert (
        labelled_sample(documents, labels, 1, "doc_id", "text", "quality").count() == 1
    )


def test_similar_contexts_give_similar_vectors_and_pooling_is_independent_of_chunk_size(
    spark, monkeypatch
):
    texts = [f"the {pet} sleeps here" for pet in ("cat", "dog")] + [
        "we pay taxes each spring"
    ]
    word_vectors = fit_word_vectors(
        table(spark, enumerate(texts * 20 + [generate_text(0, 3000)]))
    )
    cat, dog, taxes = (
        word_vectors.pool(word)[:64] for word in (b"cat", b"dog", b"taxes")
    )
    assert cat @ dog > 0.9 > 0.5 > cat @ taxes
    expected = word_vectors.pool(generate_text(1, 500).encode())
    monkeypatch.setattr(tasks, "PIECE_BYTES", 5)
    assert word_vectors.pool(generate_text(1, 500).encode()) == pytest.approx(
        expected, abs=1e-5
    )


def test_network_learns_nonlinear_decision_boundary():
    features = np.random.default_rng(8).normal(size=(1500, 4))
    labels = (features[:, 0] * features[:, 1] > 0).astype(int)
    network = fit_network(features[:1000], labels[:1000], hidden_units=16, seed=0)
    assert (
        np.mean((network.probabilities(features[1000:]) > 0.5) == labels[1000:]) > 0.93
    )


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(9)
    logits = rng.normal(0, 2, 20_000)
    assert fit_temperature(
        3 * logits, rng.binomial(1, sigmoid(logits))
    ) == pytest.approx(3, rel=0.1)


@pytest.mark.parametrize("fit", [fit_quality_classifier, fit_toxicity_scorer])
def test_handles_edge_case_rows(spark, fit):
    def make_text(i: int) -> str:
        return (
            generate_toxic_text(i)
            if i % 4 == 0
            else generate_text(i).replace(" ", "### ")
        )

    edge_cases = [
        (200, None),
        (201, ""),
        (202, " \n"),
        (None, make_text(204)),
        (4, make_text(4)),
        (203, generate_text(0, 99) * 3000),
    ]
    documents_df = with_clashing_columns(
        table(spark, [*((i, make_text(i)) for i in range(160)), *edge_cases])
    )
    labels = [
        (i, int(i % 4 == 0), int(i % 4 == 0)) for i in [*range(120), 4, 200, 201]
    ] + [(None, 1, 1), (130,)]
    scored_df = fit(
        documents_df, with_clashing_columns(table(spark, labels, LABEL_SCHEMA))
    ).score(documents_df)
    assert scored_df.columns == documents_df.columns
    rows = scored_df.select("doc_id", "score").collect()
    scores = dict(rows)
    assert len(rows) == 166 and len(set(rows)) == 165 and 0 <= scores[203] <= 1
    assert [scores[i] for i in (200, 201, 202)] == [0, 0, 0] and scores[None] > 0.5
    assert all((scores[i] > 0.5) == (i % 4 == 0) for i in range(120, 160))


@pytest.mark.parametrize(
    ("fit", "score"), [(fit_quality_classifier, 0.5), (fit_toxicity_scorer, 0.0)]
)
def test_handles_empty_input(spark, fit, score):
    model = fit(table(spark, []), table(spark, [], LABEL_SCHEMA))
    assert model.score(table(spark, [])).collect() == []
    assert model.probability(b"any words") == score


def test_single_class_training_predicts_smoothed_prior():
    network = fit_network(np.ones((8, 3)), np.ones(8, int), hidden_units=4, seed=0)
    assert network.probabilities(np.zeros(3)) == pytest.approx(0.9)


def test_fuzzy_lexicon_matches_reference_edit_distance():
    rng = random.Random(10)
    words = ["".join(rng.choices("abé", k=rng.randint(1, 11))) for _ in range(460)]
    terms = set(words[:60])
    lexicon = FuzzyLexicon(terms)
    for word in words:
        distances = ((term, edit_distance(term, word)) for term in sorted(terms))
        assert lexicon.matches(word) == tuple(
            match for match in distances if match[1] <= allowed_edits(match[0])
        )


@pytest.mark.parametrize(
    ("text", "is_abuse"),
    [
        ("You are an idiot.", True),
        ("You id1ot, you wrthles l*ser!", True),
        ("What a moronic, worthless crowd.", True),
        ('He said "hello". Worthless loser, and "goodbye" too.', True),
        (f"{generate_text(0, 100_000)}. You idiot.", True),
        ("Mark my words you idiot.", True),
        ("You idoit, you wortlhess lsoer.", True),
        (
            f'The letter ran: "{generate_text(0, 5000)}, you worthless idiot, {generate_text(1, 5000)}"',
            False,
        ),
        ('The notice read: "You are an idiot and a worthless loser."', False),
        ("> you worthless idiot\nThat reply was removed.", False),
        ("The word idiot once meant a private person.", False),
        ("Come closer, you are closer than you think.", False),
    ],
    ids=lambda value: str(value)[-30:],
)
def test_flags_misspelt_abuse_but_not_quotations(text, is_abuse):
    assert (SCORER.probability(text.encode()) >= 0.5) == is_abuse


def test_matches_obfuscated_short_terms_but_not_similar_words():
    scorer = ToxicityScorer({"scum": 1.0, "git": 1.0, "idiot": 1.0})
    # Synthetic examples of masked and misspelt insults.
    obfuscated = ["sc*m", "sc@m", "5cum", "sc*um", "scumm", "sccum", "g1t"]
    assert {scorer.weight(word) for word in obfuscated} == {scorer.weight("id1ot")}
    assert not any(
        map(scorer.weight, ["scam", "sum", "scrum", "sc4n", "5c0m", "get", "2024"])
    )
    assert (
        scorer.weight("scum") == 1
        and scorer.probability(b"You sc*m, you scumm!") >= 0.5
    )


def test_near_duplicate_toxic_texts_do_not_add_rare_words_to_lexicon(spark):
    toxic = [generate_toxic_text(i) for i in range(40)] + [
        f"{generate_toxic_text(0)} of the marmalade sort {generate_text(i, 2)}"
        for i in range(60)
    ]
    texts = toxic + [generate_text(i) for i in range(100, 500)]
    labels_df = table(
        spark, [(i, None, int(i < len(toxic))) for i in range(len(texts))], LABEL_SCHEMA
    )
    scorer = fit_toxicity_scorer(
        table(spark, enumerate(texts)), labels_df, known_terms=["Dunce"]
    )
    assert min(map(scorer.weight, ["nitwit", "blockhead", "dunce"])) > 0.9
    assert scorer.weight("marmalade") == 0
    with pytest.raises(ValueError, match="max_lexicon_words"):
        fit_toxicity_scorer(
            table(spark, enumerate(texts)), labels_df, max_lexicon_words=1
        )
