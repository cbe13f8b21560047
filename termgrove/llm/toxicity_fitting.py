"""Fit a toxicity scorer's lexicon and coefficients on labelled documents."""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import replace
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from termgrove.llm.network import sigmoid
from termgrove.llm.tasks import to_matrix, apply_text_udf, iter_texts
from termgrove.llm.toxicity import (
    PRIOR_COEFFICIENTS,
    ToxicityScorer,
    stems,
    iter_word_batches,
)
from termgrove.llm.training import labelled_sample
from termgrove.sources.scratch import Checkpoint, save

# Each view is a training split: split k holds out fold k, and the last split uses the full sample.
_FOLDS = 8
_VIEWS = range(_FOLDS + 1)
# Assumed fraction of a toxic term's documents that are labelled toxic, and the expected number of such terms.
_TERM_PRECISION, _EXPECTED_TERMS = 0.95, 50
_MIN_TERM_WEIGHT = 0.05
_WORDS_PER_BATCH = 1 << 18


def fit_toxicity_scorer(
    documents: DataFrame,
    labels: DataFrame,
    *,
    known_terms: Iterable[str] = (),
    max_training_rows: int = 10_000,
    max_lexicon_words: int = 200_000,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
) -> ToxicityScorer:
    """Fit a scorer on at most ``max_training_rows`` documents labelled 1 or 0 in ``labels``.

    The lexicon contains ``known_terms`` plus all words and stems that occur in many distinct contexts in
    toxic documents and rarely in clean ones. Counting distinct contexts prevents duplicates of one toxic
    text from turning all its rare words into terms. Words in clean documents that merely resemble a term
    are allowlisted. The coefficients are cross-fitted: each document is scored with an out-of-fold lexicon.
    Raises ``ValueError`` rather than truncating if the terms or allowlisted words exceed ``max_lexicon_words``.

    Null ids, null texts and null or conflicting labels are skipped, and rows are deduplicated by id.
    Other columns are ignored. With empty input, the scorer matches only ``known_terms``.
    """
    sample = labelled_sample(
        documents, labels, max_training_rows, id_column, text_column, label_column
    )
    sample = (
        sample.dropna(subset="text")
        .groupBy("id", "label")
        .agg(F.min("text").cast("binary").alias("text"))
    )
    sample = save(sample.withColumn("fold", F.pmod(F.hash("id"), F.lit(_FOLDS)))).rows
    word_stats = _word_statistics(sample)
    known_weights = {term.lower(): 1.0 for term in known_terms}
    lexicons = [
        terms | known_weights
        for terms in _select_toxic_terms(word_stats, max_lexicon_words)
    ]
    scorers = list(
        map(
            ToxicityScorer,
            lexicons,
            _select_harmless_words(word_stats.rows, lexicons, max_lexicon_words),
        )
    )

    features = apply_text_udf(
        lambda text, fold: scorers[fold].features(text),
        pa.list_(pa.float64()),
        "text",
        "fold",
    )
    table = (
        sample.select("id", "label", features.alias("features")).toArrow().sort_by("id")
    )
    if not table.num_rows:
        return scorers[-1]
    return replace(
        scorers[-1],
        coefficients=_fit_coefficients(
            to_matrix(table["features"]), table["label"].to_numpy()
        ),
    )


def _word_statistics(sample: DataFrame) -> Checkpoint:
    """Count distinct ``toxic`` contexts and ``clean`` documents per ``word`` and training split."""
    contexts = sample.filter("label = 1").mapInArrow(
        _extract_word_contexts, "word string, around long, family long, fold long"
    )
    toxic_df = contexts.groupBy("word", "family").agg(
        F.min("around").alias("around"), F.min("fold").alias("fold")
    )
    toxic_df = toxic_df.groupBy("word", "around").agg(
        F.min("fold").alias("fold"), F.lit(1).alias("toxic")
    )
    clean_df = sample.filter("label = 0").mapInArrow(
        _document_frequencies, "word string, clean long, fold long"
    )
    split_counts = [
        F.array(
            *(
                F.expr(f"coalesce(sum({name}) FILTER (WHERE fold <> {split}), 0)")
                for split in _VIEWS
            )
        ).alias(name)
        for name in ("toxic", "clean")
    ]
    word_stats = (
        toxic_df.unionByName(clean_df, allowMissingColumns=True)
        .groupBy("word")
        .agg(*split_counts)
    )
    return save(
        word_stats,
        **{
            name: F.expr(f"coalesce(sum({name}[{_FOLDS}]), 0)")
            for name in ("toxic", "clean")
        },
    )


def _select_toxic_terms(word_stats: Checkpoint, limit: int) -> list[dict[str, float]]:
    """Return a lexicon per split, weighting words by the probability that their link to toxicity is not chance."""
    base_rate = min(
        (word_stats.metrics["toxic"] + 1) / (sum(word_stats.metrics.values()) + 2),
        _TERM_PRECISION,
    )
    prior = np.log(min(_EXPECTED_TERMS / max(word_stats.count, 1), _MIN_TERM_WEIGHT))
    toxic_llr, clean_llr = np.log(
        [_TERM_PRECISION / base_rate, (1 - _TERM_PRECISION) / (1 - base_rate)]
    )
    odds = f"zip_with(toxic, clean, (t, c) -> if(t > 1, {prior}D + t * {toxic_llr}D + c * {clean_llr}D, NULL)) AS odds"
    candidates = word_stats.rows.filter(f"toxic[{_FOLDS}] > 1").selectExpr("word", odds)
    candidates = candidates.filter(
        F.array_max("odds") >= float(np.log(_MIN_TERM_WEIGHT))
    )
    lexicons: list[dict[str, float]] = [{} for _ in _VIEWS]
    for word, log_odds in _collect_with_limit(candidates, limit):
        for terms, weight in zip(lexicons, sigmoid(np.array(log_odds, float)).tolist()):
            if weight >= _MIN_TERM_WEIGHT:
                terms[word] = weight
    return lexicons


def _select_harmless_words(
    stats: DataFrame, lexicons: list[Mapping[str, float]], limit: int
) -> list[frozenset[str]]:
    """Return an allowlist per split: words that fuzzy-match a term but are more common in clean documents."""
    matcher = ToxicityScorer({term: 1.0 for terms in lexicons for term in terms})
    matches_term = apply_text_udf(
        lambda word: matcher.weight(word.decode()) > 0, pa.bool_(), "word"
    )
    rows = _collect_with_limit(
        stats.filter(F.col("clean")[_FOLDS] > 0).filter(matches_term), limit
    )
    return [
        frozenset(
            row.word
            for row in rows
            if row.clean[split] > row.toxic[split] and row.word not in terms
        )
        for split, terms in enumerate(lexicons)
    ]


def _collect_with_limit(words_df: DataFrame, limit: int) -> list[Row]:
    rows = words_df.orderBy("word").limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(
            f"the lexicon would hold more than {limit} words; raise max_lexicon_words"
        )
    return rows


def _extract_word_contexts(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each text's distinct words and stems, with a context hash in ``around``.

    ``family`` is a MinHash of the text's contexts, which near-duplicates usually share.
    """
    for batch in batches:
        for text, fold in zip(iter_texts(batch["text"]), batch["fold"].to_pylist()):
            hashes: dict[str, int] = {}
            for words in iter_word_batches(text):
                for before, word, after in zip(["", *words], words, [*words[1:], ""]):
                    hashes[word] = zlib.crc32(f"{before} {word} {after}".encode())
            if hashes:
                hashes |= {
                    stem: context_hash
                    for word, context_hash in hashes.items()
                    for stem in stems(word)
                }
                yield _word_batch(
                    hashes, "around", family=min(hashes.values()), fold=fold
                )


def _document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    counts_by_fold = [Counter() for _ in range(_FOLDS)]
    for batch in batches:
        for text, fold in zip(iter_texts(batch["text"]), batch["fold"].to_pylist()):
            words = set(chain.from_iterable(iter_word_batches(text)))
            counts_by_fold[fold].update(words.union(*map(stems, words)))
            if len(counts_by_fold[fold]) * _FOLDS >= _WORDS_PER_BATCH:
                yield _word_batch(counts_by_fold[fold], "clean", fold=fold)
                counts_by_fold[fold].clear()
    yield from (
        _word_batch(counts, "clean", fold=fold)
        for fold, counts in enumerate(counts_by_fold)
        if counts
    )


def _word_batch(
    values: Mapping[str, int], value_column: str, **constants: int
) -> pa.RecordBatch:
    constant_columns = {
        column: np.full(len(values), value, np.int64)
        for column, value in constants.items()
    }
    return pa.record_batch(
        {"word": list(values), value_column: list(values.values()), **constant_columns}
    )


def _fit_coefficients(features: np.ndarray, labels: np.ndarray) -> tuple[float, ...]:
    """Fit a logistic regression, L2-regularised towards the prior. A Hessian bound keeps steps from overshooting."""
    prior = np.array(PRIOR_COEFFICIENTS)
    l2_penalty = 0.1
    inverse_hessian_bound = np.linalg.inv(
        features.T @ features / 4 + l2_penalty * np.eye(len(prior))
    )
    coefficients = prior.copy()
    for _ in range(1000):
        error = sigmoid(features @ coefficients) - labels
        coefficients -= inverse_hessian_bound @ (
            error @ features + l2_penalty * (coefficients - prior)
        )
    return tuple(coefficients.tolist())
