"""Score toxicity by fuzzy-matching lexicon terms and weighting each match by its context."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, replace
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from termgrove.llm.lexicon import FuzzyLexicon
from termgrove.llm.network import sigmoid
from termgrove.llm.tasks import apply_text_udf, pieces

# Markers of reported speech and of direct address in English, German, French and Spanish.
REPORTING_WORDS = frozenset("""
    said says wrote writes called quoted quote reported described word words term phrase slur insult means
    sagte schrieb nannte wort begriff
    écrit appelé terme insulte
    dijo escribió llamó palabra término
    """.split())
ADDRESSING_WORDS = frozenset(
    "you your yours yourself dich dein deine bist toi vous tú eres usted".split()
)

_WORD = re.compile(r"\w+(?:[*@$]\w+)*")
_QUOTATION = re.compile(
    r'(?<!\w)"[^"\n]+"|[“„][^“”„\n]+[”“]|«[^«»\n]+»|^>.*', re.MULTILINE
)
_SENTENCE_END = re.compile(r"[.!?]\s|\n")
_CONTEXT_WORDS, _CONTEXT_CHARACTERS = 4, 120
# Term weight multipliers: per edit, inside a quotation, near a reporting word and in direct address.
_PER_EDIT = 0.6
_QUOTED = 0.2
_REPORTED = 0.4
_AIMED = 2.0
# Priors for the intercept, log(1 + evidence) and log(1 + length in kB). Two plain matches classify a text as toxic.
PRIOR_COEFFICIENTS = (-5.0, 6.0, 0.0)
_STEM_LENGTHS = (5, 7)
_CACHED_WORDS = 1 << 18


@dataclass(frozen=True)
class ToxicityScorer:
    """Lexicon-based toxicity scorer.

    ``terms`` maps lowercase words to weights up to 1. ``harmless`` is an allowlist of words that never match.
    A term may also be a five- or seven-letter stem followed by ``*``, which matches all longer words with that
    prefix. Construct a scorer directly, or fit one with ``toxicity_fitting.fit_toxicity_scorer``.
    """

    terms: Mapping[str, float]
    harmless: frozenset[str] = frozenset()
    coefficients: tuple[float, ...] = PRIOR_COEFFICIENTS

    def score(self, documents: DataFrame, text_column: str = "text") -> DataFrame:
        """Add the toxicity probability as a ``score`` column, overwriting any existing column of that name.

        Scores depend only on the text and need no shuffle, so identical texts score the same, duplicate rows are
        kept and empty input gives an empty result. Null texts, empty texts and texts with no matching term
        score 0. Long texts are not truncated.
        """
        return documents.withColumn(
            "score",
            apply_text_udf(replace(self).probability, pa.float64(), text_column),
        )

    def probability(self, text: bytes) -> float:
        features = self.features(text)
        return (
            float(sigmoid(np.dot(features, self.coefficients))) if features[1] else 0.0
        )

    def features(self, text: bytes) -> list[float]:
        return [
            1.0,
            float(np.log1p(self.evidence(text))),
            float(np.log1p(len(text) / 1000)),
        ]

    def evidence(self, text: bytes) -> float:
        """Sum the weights of all words that match a term, scaling each by its context."""
        matched_words = {
            word
            for words in iter_word_batches(text)
            for word in filter(self.weight, words)
        }
        if not matched_words:
            return 0.0
        lower_text = text.decode(errors="replace").lower()
        total = 0.0
        quotations = _QUOTATION.finditer(lower_text)
        quotation = next(quotations, None)
        for match in _WORD.finditer(lower_text):
            if match[0] in matched_words:
                while quotation and quotation.end() <= match.start():
                    quotation = next(quotations, None)
                is_quoted = quotation is not None and quotation.start() < match.start()
                total += self.weight(match[0]) * _context_factor(match, is_quoted)
        return total

    @cached_property
    def weight(self) -> Callable[[str], float]:
        """Cached function that returns the weight of a word's best match, or 0 if there is none."""
        lexicon = FuzzyLexicon(term for term in self.terms if not term.endswith("*"))

        @lru_cache(_CACHED_WORDS)
        def get_weight(word: str) -> float:
            matches = [*lexicon.matches(word), *lexicon.unmasked(word)]
            matches += [(stem, 0) for stem in stems(word) if stem in self.terms]
            if not matches or word in self.harmless:
                return 0.0
            return max(
                self.terms[term] * _PER_EDIT**edit_distance
                for term, edit_distance in matches
            )

        return get_weight


def stems(word: str) -> list[str]:
    """Return the wildcard stems that match ``word`` and its other inflections."""
    return [word[:length] + "*" for length in _STEM_LENGTHS if len(word) > length]


def iter_word_batches(text: bytes) -> Iterator[list[str]]:
    """Yield a text's lowercase words in bounded batches. Masking characters inside a word are kept as part of it."""
    return (
        _WORD.findall(chunk.decode(errors="replace").lower()) for chunk in pieces(text)
    )


def _context_factor(match: re.Match, is_quoted: bool) -> float:
    """Return a match's weight multiplier, based on the surrounding words in the same sentence.

    Outside quotations, direct address takes precedence over reported speech.
    """
    before = _SENTENCE_END.split(
        match.string[max(0, match.start() - _CONTEXT_CHARACTERS) : match.start()]
    )[-1]
    after = _SENTENCE_END.split(
        match.string[match.end() : match.end() + _CONTEXT_CHARACTERS]
    )[0]
    window = {
        *_WORD.findall(before)[-_CONTEXT_WORDS:],
        *_WORD.findall(after)[:_CONTEXT_WORDS],
    }
    if not is_quoted and not window.isdisjoint(ADDRESSING_WORDS):
        return _AIMED
    return (_QUOTED if is_quoted else 1.0) * (
        1.0 if window.isdisjoint(REPORTING_WORDS) else _REPORTED
    )
