"""Count SentencePiece tokens without materialising the token sequence.

An Aho-Corasick automaton finds every piece ending at each position of a word. A single dynamic programming
pass over those matches tracks only the state needed for the next step and the running token count.
Each task processes a batch's distinct words in sorted order, so every word reuses the previous word's
state for their common prefix.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import cached_property, lru_cache
from itertools import chain, count
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termgrove.llm.tasks import PIECE_BYTES, to_list_array, iter_texts

# SentencePiece's whitespace marker, and its unknown-character penalty relative to the lowest piece score.
_SPACE = "▁"
_UNKNOWN_PENALTY = 10.0
_WORD = re.compile(f"{_SPACE}+[^{_SPACE}]*|[^{_SPACE}]+")
_WORD_END = re.compile(f"[^{_SPACE}](?={_SPACE})")
_CACHED_PAIRS = 1 << 18

# (inclusive end index, (length, score, piece)). The piece is empty for an unknown character.
Match = tuple[int, tuple[int, float, str]]


def count_tokens(
    documents: DataFrame,
    model_path: str,
    outputs: Mapping[str, str] | None = None,
    *,
    text_column: str = "text",
) -> DataFrame:
    """Add token count columns to ``documents``, preserving all rows and columns.

    ``model_path`` is a SentencePiece model file on the driver. The model's normalisation is applied, and
    BOS and EOS tokens are not counted. ``outputs`` maps each output column to a segmentation rule and defaults
    to ``{"tokens": "unigram"}``. ``unigram`` is Viterbi segmentation by piece score. For a BPE model,
    ``merges`` matches the counts of the model's own encoder.

    Null and empty texts count as 0, and long texts are not truncated. Invalid UTF-8 bytes count as
    replacement characters. Counts depend only on the text and need no shuffle, so duplicate rows are kept and
    empty input gives an empty result. Output columns overwrite existing columns of the same name.
    """
    outputs = outputs or {"tokens": "unigram"}
    if not RULES.keys() >= set(outputs.values()):
        raise ValueError(f"a rule must be one of {list(RULES)}")
    counter = TokenCounter(Path(model_path).read_bytes(), list(outputs.values()))

    def count_batch(texts: pa.Array) -> pa.Array:
        return to_list_array(counter.count(iter_texts(texts)))

    counts = F.arrow_udf(count_batch, "array<long>")(
        F.col(text_column).cast("string").cast("binary")
    )
    return documents.withColumns({name: counts[i] for i, name in enumerate(outputs)})


class TokenCounter:
    """Token counter for one model and a list of segmentation rules. The automaton is built lazily on first use."""

    def __init__(self, model: bytes, rules: Sequence[str]):
        self._model, self._rules = model, rules

    def count(self, texts: Iterable[bytes]) -> np.ndarray:
        """Return token counts with one row per text and one column per rule."""
        normalised = (
            self._processor.normalize(text.decode(errors="replace")) for text in texts
        )
        return self._vocabulary.count(normalised, self._rules)

    @cached_property
    def _processor(self) -> sentencepiece.SentencePieceProcessor:
        return sentencepiece.SentencePieceProcessor(model_proto=self._model)

    @cached_property
    def _vocabulary(self) -> Vocabulary:
        model = self._processor
        ids = list(range(len(self._processor)))
        special = map(
            any,
            zip(
                model.is_unknown(ids),
                model.is_control(ids),
                model.is_unused(ids),
                model.is_byte(ids),
            ),
        )
        entries = zip(model.id_to_piece(ids), model.get_score(ids), special)
        return Vocabulary(
            {piece: score for piece, score, skip in entries if not skip},
            any(model.is_byte(ids)),
        )


class Vocabulary:
    """SentencePiece pieces and their scores.

    With ``byte_fallback``, an unknown character counts as one token per byte. Otherwise, consecutive unknown
    characters count as a single token.
    """

    def __init__(self, scores: dict[str, float], byte_fallback: bool):
        self._scores = scores
        self._byte_fallback = byte_fallback
        self._unknown_score = min(scores.values()) - _UNKNOWN_PENALTY
        self._alphabet = {piece for piece in scores if len(piece) == 1}
        self._spans_words = any(map(_WORD_END.search, scores)) or not (
            byte_fallback or _SPACE in scores
        )
        self.stay_apart = lru_cache(_CACHED_PAIRS)(self._survive_merging)
        self._automaton = ahocorasick.Automaton()
        for piece, score in scores.items():
            self._automaton.add_word(piece, (len(piece), score, piece))
        self._automaton.make_automaton()

    def count(self, texts: Iterable[str], rules: Sequence[str]) -> np.ndarray:
        """Return the token count of each normalised text under each rule."""
        word_ids: dict[str, int] = defaultdict(count().__next__)
        encoded = [
            np.fromiter(
                map(word_ids.__getitem__, chain.from_iterable(self._split(t))), np.int32
            )
            for t in texts
        ]
        words = sorted(word_ids)
        lattices = [RULES[rule](self) for rule in rules]
        token_counts = []
        for previous, word in zip(["", *words], words):
            prefix_length = min(len(previous), len(word))
            if not word.startswith(previous):
                prefix_length = next(
                    i for i in range(prefix_length) if word[i] != previous[i]
                )
            matches = self._matches(word)
            del matches[: bisect_left(matches, (prefix_length,))]
            for lattice in lattices:
                token_counts.append(lattice.resume(word, prefix_length, matches))
        counts_by_id = np.zeros((len(words), len(rules)), np.int64)
        counts_by_id[[word_ids[word] for word in words]] = np.reshape(
            token_counts, counts_by_id.shape
        )
        return np.array(
            [counts_by_id[ids].sum(axis=0) for ids in encoded], np.int64
        ).reshape(-1, len(rules))

    def unknown_tokens(self, character: str, follows_unknown: bool) -> int:
        return (
            len(character.encode()) if self._byte_fallback else int(not follows_unknown)
        )

    def _split(self, text: str) -> Iterator[list[str]]:
        """Yield batches of words to tokenise independently, or the whole text if a token can span words."""
        if self._spans_words:
            yield [text]
            return
        start = 0
        while word_end := _WORD_END.search(text, start + PIECE_BYTES):
            yield _WORD.findall(text, start, word_end.end())
            start = word_end.end()
        yield _WORD.findall(text, start)

    def _matches(self, word: str) -> list[Match]:
        """Return the piece matches in ``word``, ordered by end index and then longest first."""
        matches = list(self._automaton.iter(word))
        if not self._alphabet.issuperset(word):
            unknown = (1, self._unknown_score, "")
            matches += [
                (i, unknown)
                for i, character in enumerate(word)
                if character not in self._alphabet
            ]
            matches.sort(key=lambda match: match[0])
        return matches

    def _survive_merging(self, left: str, right: str) -> bool:
        """Return whether BPE encodes ``left + right`` as exactly these pieces (highest score first, then leftmost)."""
        get_score = self._scores.get
        parts = list(left + right)
        merge_scores = [
            get_score(first + second, -math.inf)
            for first, second in zip(parts, parts[1:])
        ]
        while merge_scores and (best_score := max(merge_scores)) > -math.inf:
            i = merge_scores.index(best_score)
            parts[i] += parts.pop(i + 1)
            del merge_scores[i]
            if i:
                merge_scores[i - 1] = get_score(parts[i - 1] + parts[i], -math.inf)
            if i < len(merge_scores):
                merge_scores[i] = get_score(parts[i] + parts[i + 1], -math.inf)
        return parts == ([left, right] if left else [right])


class _ViterbiLattice:
    """Track the best path for each word prefix: its score, token count and whether it ends in an unknown token.

    As in the unigram encoders, a path replaces another only if it scores strictly higher, and pieces ending
    at the same position are tried longest first. Ties therefore go to the longer final piece.
    """

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._best = [(0.0, 0, False)]

    def resume(self, word: str, prefix_length: int, matches: Iterable[Match]) -> int:
        states = self._best
        del states[prefix_length + 1 :]
        for end, (length, score, piece) in matches:
            previous_score, num_tokens, follows_unknown = states[end + 1 - length]
            if end + 1 < len(states):
                if previous_score + score <= states[-1][0]:
                    continue
                states.pop()
            num_tokens += (
                1
                if piece
                else self._vocabulary.unknown_tokens(word[end], follows_unknown)
            )
            states.append((previous_score + score, num_tokens, not piece))
        return states[-1][1]


class _BpeLattice:
    """Track the final piece and token count of the BPE encoding of each word prefix.

    That encoding is the unique path on which no two adjacent pieces would merge differently.
    """

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._ends = [("", 0)]

    def resume(self, word: str, prefix_length: int, matches: Iterable[Match]) -> int:
        states = self._ends
        is_valid_pair = self._vocabulary.stay_apart
        del states[prefix_length + 1 :]
        for end, (length, _, piece) in matches:
            if end + 1 == len(states):
                left, num_tokens = states[-length]
                if not piece:
                    states.append(
                        (
                            "",
                            num_tokens
                            + self._vocabulary.unknown_tokens(
                                word[end], end > 0 and not left
                            ),
                        )
                    )
                elif is_valid_pair(left, piece):
                    states.append((piece, num_tokens + 1))
        return states[-1][1]


RULES = {"unigram": _ViterbiLattice, "merges": _BpeLattice}
