"""Tests for token counts against the output of reference encoders."""

from __future__ import annotations

import os
import random
from pathlib import Path

import pytest
import sentencepiece
from tokenizers.models import Unigram

from termgrove.llm import queries
from termgrove.llm.token_counts import TokenCounter, Vocabulary, count_tokens
from tests.llm.support import generate_text, table, with_clashing_columns
from tests.support import bag

EDGE_CASE_TEXTS = [
    "",
    " ",
    "   a  b" + " " * 37,
    "tab\tand\nline",
    "naïve 𝔘𝔫 🙂🙂 東京",
    "<s> <0x41>",
    "a▁b",
    "x" * 3000,
]


@pytest.fixture(scope="module")
def model_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE)


@pytest.fixture(scope="module")
def encoders(model_path) -> dict:
    """Return the SentencePiece encoder and a unigram encoder built from the same pieces and scores."""
    model = sentencepiece.SentencePieceProcessor(model_file=model_path)
    non_control_ids = [i for i in range(len(model)) if not model.is_control(i)]
    min_score = min(map(model.get_score, non_control_ids))
    scored_pieces = [
        (model.id_to_piece(i), min_score if model.is_byte(i) else model.get_score(i))
        for i in non_control_ids
    ]
    unigram = Unigram(scored_pieces, model.unk_id(), byte_fallback=True)
    return {
        "merges": model.encode,
        "unigram": lambda text: unigram.tokenize(model.normalize(text)),
    }


@pytest.mark.parametrize("rule", ["unigram", "merges"])
def test_counts_match_reference_encoder(model_path, encoders, rule):
    rng = random.Random(6)
    counter = TokenCounter(Path(model_path).read_bytes(), [rule])
    random_texts = [
        "".join(rng.choices("  etaoin.=-é東🙂\n", k=40)) for _ in range(500)
    ]
    texts = [*EDGE_CASE_TEXTS, *random_texts, generate_text(1, 50_000)]
    assert counter.count(map(str.encode, texts)).tolist() == [
        [len(encoders[rule](text))] for text in texts
    ]


def test_ties_and_unknown_characters_match_unigram_encoder():
    rng = random.Random(7)
    for alphabet in ["abc", "ab▁"] * 40:
        pieces = [
            "".join(rng.choices(alphabet, k=rng.randint(1, 4))) for _ in range(14)
        ]
        scores = {piece: -float(len(piece) + rng.randint(0, 1)) for piece in pieces}
        vocabulary, encoder = Vocabulary(scores, byte_fallback=False), Unigram(
            [("<unk>", 0.0), *scores.items()], 0
        )
        texts = ["".join(rng.choices(alphabet * 4 + "z▁", k=12)) for _ in range(30)]
        assert vocabulary.count(texts, ["unigram"]).tolist() == [
            [len(encoder.tokenize(text))] for text in texts
        ]


def test_handles_edge_case_rows(spark, model_path, encoders):
    rows = [
        (1, None),
        (None, "one"),
        (2, "two words"),
        (2, "two words"),
        *enumerate(EDGE_CASE_TEXTS),
    ]
    documents = with_clashing_columns(table(spark, rows))
    result = count_tokens(documents, model_path)
    assert result.columns == documents.columns
    assert bag(result.select("doc_id", "tokens")) == bag(
        (doc_id, len(encoders["unigram"](text or ""))) for doc_id, text in rows
    )
    # The input is intentionally invalid UTF-8.
    invalid_utf8_result = count_tokens(
        spark.sql("SELECT string(x'61ff') AS text"), model_path
    ).select("tokens")
    assert invalid_utf8_result.first().tokens == len(encoders["unigram"]("a\ufffd"))
    assert count_tokens(table(spark, []), model_path).collect() == []


def test_stored_documents_match_reference_token_counts(spark, data_dirs, encoders):
    documents = queries.read_table(spark, data_dirs["small"], "documents").collect()
    expected = [
        (
            row.doc_id,
            len(encoders["unigram"](row.text)),
            len(encoders["merges"](row.text)),
        )
        for row in documents
    ]
    assert bag(queries.token_counts(spark, data_dirs["small"])) == bag(expected)
