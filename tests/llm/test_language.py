"""Tests for language identification on held-out texts, with components checked against Python references."""

from __future__ import annotations

import random
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from termgrove.llm import language, queries
from termgrove.llm.language_fitting import MAX_CLASSIFIERS, fit_language_identifier
from termgrove.llm.svm import fit_svm
from tests.llm.support import table, with_clashing_columns
from tests.support import bag, index_by_key

SCHEMA = "doc_id long, text string, lang string"

# Synthetic languages. Languages in the same family share all but two of their syllables.
SYLLABLES = {
    "es": "la de co ra men to si ba ción ue",
    "pt-BR": "la de co ra men to si ba ção nh",
    "it": "la de co ra men to si ba zio gli",
    "de": "ver st en ge lich er an be sch ü",
    "nl": "ver st en ge lich er an be ij oo",
    "zz": "ко ра ни ло ст ва же ду пр ы",
}


def generate_sentence(label: str, seed: int, num_words: int = 30) -> str:
    rng = random.Random(f"{label}{seed}")
    syllables = SYLLABLES[label].split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


@pytest.fixture(scope="module")
def identifier(spark):
    rows = [
        (seed, generate_sentence(label, seed), label)
        for label in SYLLABLES
        for seed in range(200 if label == "es" else 40)
    ]
    rows += [
        (None, None, "fr"),
        (1, "12 34", "fr"),
        (2, "unlabelled", None),
        *[rows[0]] * 300,
    ]
    return fit_language_identifier(
        with_clashing_columns(table(spark, rows, SCHEMA)), max_rows_per_side=60
    )


def test_identifies_language_of_held_out_stored_documents(spark, data_dirs):
    documents = pq.read_table(f"{data_dirs['medium']}/documents.parquet").to_pylist()
    predictions = index_by_key(
        queries.document_languages(spark, data_dirs["medium"]), "doc_id"
    )
    assert len(predictions) == len(documents) and all(
        0 <= row.score <= 1 for row in predictions.values()
    )
    assert all(
        row.held_out == (zlib.crc32(str(doc_id).encode()) % 3 == 1)
        for doc_id, row in predictions.items()
    )
    alphabetic_doc_labels = {
        row["doc_id"]: row["lang"]
        for row in documents
        if any(map(str.isalpha, row["text"]))
    }
    assert all(
        (row.lang_pred == "und") == (doc_id not in alphabetic_doc_labels)
        for doc_id, row in predictions.items()
    )
    is_correct = [
        predictions[doc_id].lang_pred == label
        for doc_id, label in alphabetic_doc_labels.items()
        if predictions[doc_id].held_out
    ]
    assert np.mean(is_correct) >= 0.98


def test_held_out_labels_and_sources_do_not_affect_predictions(
    spark, data_dirs, tmp_path
):
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    overrides = {
        "lang": F.when(is_held_out, "xx").otherwise(F.col("lang")),
        "source": F.lit("elsewhere"),
    }
    documents = queries.read_table(spark, data_dirs["small"], "documents").withColumns(
        overrides
    )
    documents.repartition(3).write.parquet(str(tmp_path / "documents.parquet"))
    before, after = (
        bag(queries.document_languages(spark, str(path)))
        for path in (data_dirs["small"], tmp_path)
    )
    assert before == after


def test_each_family_has_one_classifier_per_language_pair(identifier):
    shapes = {
        family.name: (family.languages, family.duels.shape[1])
        for family in identifier.families
    }
    assert shapes == {
        "Germanic": (["de", "nl"], 1),
        "Romance": (["es", "it", "pt-BR"], 3),
        "zz": (["zz"], 0),
    }


def test_distinguishes_similar_languages_and_scores_ambiguous_text_lower(identifier):
    for label in SYLLABLES:
        predicted, scores = zip(
            *(
                identifier.predict(generate_sentence(label, seed).encode())
                for seed in range(1000, 1050)
            )
        )
        assert set(predicted) == {label} and np.mean(scores) > 0.85
    predicted, score = identifier.predict(b"verst genlich eran")
    assert predicted in ("de", "nl") and score < 0.85


def test_handles_edge_case_rows(spark, identifier):
    mostly_dutch = (
        generate_sentence("es", 0, 3000) + " " + generate_sentence("nl", 0, 120_000)
    )
    texts = [
        None,
        "",
        " \n",
        "12 ² Ⅷ !?",
        generate_sentence("it", 999).upper(),
        mostly_dutch,
        "коры" * 200_000,
    ]
    rows = [*enumerate(texts), (4, texts[4]), (None, texts[4])]
    documents = with_clashing_columns(table(spark, rows, SCHEMA))
    result = identifier.identify(documents).collect()
    assert [row.lang_pred for row in result] == ["und"] * 4 + [
        "it",
        "nl",
        "zz",
        "it",
        "it",
    ]
    assert [row.score for row in result[:4]] == [0] * 4 and result[4].score == result[
        7
    ].score == result[8].score
    assert {(row.verdict, row.row) for row in result} == {("own verdict", "own row")}
    assert identifier.identify(documents.limit(0)).collect() == []


def test_fits_with_zero_or_one_language(spark):
    assert fit_language_identifier(table(spark, [], SCHEMA)).predict(b"word") == (
        "und",
        0,
    )
    assert fit_language_identifier(table(spark, [(1, "mot", "fr")], SCHEMA)).predict(
        b"word"
    ) == ("fr", 1)


def test_raises_when_labels_require_too_many_classifiers(spark):
    with pytest.raises(ValueError, match="machines"):
        fit_language_identifier(
            spark.range(MAX_CLASSIFIERS + 1).selectExpr("'word' AS text", "id AS lang")
        )


@pytest.mark.parametrize("piece_bytes", [1, 7, 1 << 18])
def test_features_count_all_byte_ngrams_regardless_of_chunk_size(
    monkeypatch, piece_bytes
):
    monkeypatch.setattr(language, "PIECE_BYTES", piece_bytes)
    normalized = language.normalize_letters("Grüße,  aus 2 Städten".encode())
    assert normalized.decode() == "grüße   aus   städten"
    padded = b" " + normalized + b"    "
    ngrams = [
        padded[start : start + length]
        for start in range(len(normalized) + 1)
        for length in range(1, 5)
    ]
    counts = Counter(
        int.from_bytes(ngram, "big") * 0x9E3779B1 % 2**32 >> 16
        for ngram in ngrams
        if ngram.strip()
    )
    expected = {
        bucket: (count / counts.total()) ** 0.5 for bucket, count in counts.items()
    }
    assert dict(zip(*language.gram_features(normalized))) == pytest.approx(expected)


def test_svm_loss_matches_gradient_descent_optimum():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(200, 6)) / 3
    labels = np.sign(features[:, 0] + rng.normal(size=200) / 5)

    def loss(weights: np.ndarray) -> float:
        return (
            weights @ weights / 2
            + (np.maximum(1 - labels * (features @ weights), 0) ** 2).sum()
        )

    reference_weights = np.zeros(6)
    for _ in range(3000):
        reference_weights -= 0.005 * (
            reference_weights
            - 2
            * (np.maximum(1 - labels * (features @ reference_weights), 0) * labels)
            @ features
        )
    assert loss(
        fit_svm([(np.arange(6), row) for row in features], labels, 6, 1.0)
    ) == pytest.approx(loss(reference_weights), rel=1e-3)
