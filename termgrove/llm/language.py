"""Two-stage language identification: predict the language family, then the language within that family.

Features that separate Spanish from German do not help separate Spanish from Portuguese. Each pair of languages in
a family therefore has its own one-vs-one classifier, which focuses on the few features that distinguish them.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termgrove.llm.network import sigmoid
from termgrove.llm.svm import SparseRow
from termgrove.llm.tasks import PIECE_BYTES, apply_text_udf

UNDETERMINED = "und"
FEATURE_BITS = 16
FEATURES = 1 << FEATURE_BITS

_MAX_NGRAM_LENGTH = 4
# 32-bit golden ratio constant for multiplicative hashing.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_NON_LETTER_BYTES = bytes(
    code for code in range(128) if chr(code) not in string.ascii_letters
)
_NON_LETTERS_TO_SPACES = bytes.maketrans(
    _NON_LETTER_BYTES, b" " * len(_NON_LETTER_BYTES)
)
_PREDICTION_TYPE = pa.struct({"language": pa.string(), "score": pa.float64()})


def normalize_letters(text: bytes) -> bytes:
    """Lowercase the text and replace ASCII non-letters with spaces. Return ``b""`` if it has no Unicode letters."""
    decoded = text.decode(errors="replace")
    return (
        decoded.lower().encode().translate(_NON_LETTERS_TO_SPACES)
        if any(map(str.isalpha, decoded))
        else b""
    )


def gram_features(spaced: bytes) -> SparseRow:
    """Extract hashed byte n-gram features (n = 1 to 4) from the output of ``normalize_letters``.

    Values are the square roots of the relative frequencies, so the sparse vector has unit L2 norm.
    """
    padded = np.frombuffer(b" " + spaced + b" " * _MAX_NGRAM_LENGTH, np.uint8)
    offsets = range(0, len(spaced) + 1, PIECE_BYTES)
    chunk_hashes = (
        _hash_ngrams(padded[offset : offset + PIECE_BYTES + _MAX_NGRAM_LENGTH - 1])
        for offset in offsets
    )
    if len(offsets) == 1:
        indices, counts = np.unique(next(chunk_hashes), return_counts=True)
    else:
        counts = sum(np.bincount(hashes, minlength=FEATURES) for hashes in chunk_hashes)
        indices = np.flatnonzero(counts)
        counts = counts[counts > 0]
    return indices.astype(np.int32), np.sqrt(counts / counts.sum(), dtype=np.float32)


def _hash_ngrams(chunk: np.ndarray) -> np.ndarray:
    """Hash the n-grams starting at each byte of ``chunk`` except the last three.

    N-grams made up entirely of spaces carry no information and are skipped.
    """
    count = len(chunk) - _MAX_NGRAM_LENGTH + 1
    packed = np.zeros(count, np.uint32)
    all_spaces = 0
    ngrams = []
    for offset in range(_MAX_NGRAM_LENGTH):
        packed = packed << 8 | chunk[offset : offset + count]
        all_spaces = all_spaces << 8 | ord(" ")
        ngrams.append(packed[packed != all_spaces])
    return np.concatenate(ngrams) * _HASH_MULTIPLIER >> (32 - FEATURE_BITS)


@dataclass(frozen=True)
class LanguageFamily:
    """A group of related ``languages`` and their one-vs-one classifiers.

    ``duels`` has one weight column per language pair. A positive margin favours the first language of the pair.
    """

    name: str
    languages: Sequence[str]
    duels: np.ndarray

    def choose(self, places: np.ndarray, values: np.ndarray) -> tuple[str, float]:
        """Return the language with the most one-vs-one votes and its probability from pairwise coupling.

        ``places`` and ``values`` are the indices and values of a sparse feature vector. Ties are broken by
        highest probability, then by label sort order.
        """
        votes_against = [0] * len(self.languages)
        odds_against = [0.0] * len(self.languages)
        pairwise_odds = np.exp(
            np.clip(values @ self.duels.take(places, axis=0), -30, 30)
        ).tolist()
        for (first, second), odds in zip(
            combinations(range(len(self.languages)), 2), pairwise_odds
        ):
            votes_against[second if odds >= 1 else first] += 1
            odds_against[first] += 1 / odds
            odds_against[second] += odds
        _, best_odds_against, language = min(
            zip(votes_against, odds_against, self.languages)
        )
        return language, 1 / (1 + best_odds_against)


@dataclass(frozen=True)
class LanguageIdentifier:
    """Hierarchical language classifier, trained with ``language_fitting.fit_language_identifier``.

    ``router`` has one weight column per entry in ``families``. All weights are scaled to produce log-odds.
    """

    families: Sequence[LanguageFamily]
    router: np.ndarray

    def identify(self, documents: DataFrame, text_column: str = "text") -> DataFrame:
        """Add or overwrite the columns ``lang_pred`` (predicted language) and ``score`` (its probability).

        Predictions depend only on the text and need no shuffle, so identical texts get identical results, duplicate
        rows are preserved and empty input gives empty output. Long texts are processed in chunks, without truncation.
        Null texts and texts without letters get ``und`` with a score of 0, as do all texts if the model has no
        languages.
        """
        prediction = apply_text_udf(self.predict, _PREDICTION_TYPE, text_column)
        scored_df = documents.select(
            F.struct("*").alias("row"), prediction.alias("verdict")
        )
        row = (
            F.col("row")
            .withField("lang_pred", F.col("verdict.language"))
            .withField("score", F.col("verdict.score"))
        )
        return scored_df.select(row.alias("row")).select("row.*")

    def predict(self, text: bytes) -> tuple[str, float]:
        """Return the predicted language and its probability, P(family) * P(language | family)."""
        normalized = normalize_letters(text)
        if not normalized or not self.families:
            return UNDETERMINED, 0.0
        indices, values = gram_features(normalized)
        margins = (values @ self.router.take(indices, axis=0)).astype(float)
        family_probs = sigmoid(margins)
        best_family = margins.argmax()
        language, language_prob = self.families[best_family].choose(indices, values)
        return language, float(
            family_probs[best_family] / family_probs.sum() * language_prob
        )
