"""Classify document quality with a calibrated two-layer network over pooled random-indexing word vectors."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termgrove.llm.network import Network, fit_network
from termgrove.llm.random_indexing import WordVectors, fit_word_vectors
from termgrove.llm.tasks import to_matrix, apply_text_udf
from termgrove.llm.training import labelled_sample


@dataclass(frozen=True)
class QualityClassifier:
    """A fitted quality model, a few megabytes in size. Inference reads each text once and needs no shuffle."""

    words: WordVectors
    network: Network

    def probability(self, text: bytes) -> float:
        """Return the probability that the full text is high quality, or 0 if it has no tokens."""
        features = self.words.pool(text)
        return 0.0 if features is None else float(self.network.probabilities(features))

    def score(self, documents: DataFrame, text_column: str = "text") -> DataFrame:
        """Add the predicted probability as a ``score`` column, replacing any existing column of that name.

        Scores depend only on the text, so identical texts score the same. Duplicate rows are preserved and empty
        input gives an empty result. Null and blank texts score 0. Long texts are pooled in chunks, not truncated.
        """
        return documents.withColumn(
            "score", apply_text_udf(self.probability, pa.float64(), text_column)
        )

    def keep(
        self, documents: DataFrame, threshold: float, text_column: str = "text"
    ) -> DataFrame:
        """Filter to rows that score at least ``threshold``, leaving the schema unchanged."""
        return documents.filter(
            apply_text_udf(self.probability, pa.float64(), text_column) >= threshold
        )


def fit_quality_classifier(
    documents: DataFrame,
    labels: DataFrame,
    *,
    max_training_rows: int = 20_000,
    word_slots: int = 1 << 14,
    dimensions: int = 64,
    hidden_units: int = 32,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
) -> QualityClassifier:
    """Fit word vectors on all ``documents``, then train the network on those labelled 1 or 0 in ``labels``.

    Only the features of at most ``max_training_rows`` labelled documents are collected to train the network.
    Null ids, null or conflicting labels and texts with no tokens are excluded, and duplicate ids count once.
    Other columns are ignored. If either table is empty or only one class is present, every text with a token
    scores the smoothed positive rate, which is 0.5 when there are no labels.
    """
    word_vectors = fit_word_vectors(
        documents, text_column, word_slots, dimensions, seed
    )
    sample_df = labelled_sample(
        documents, labels, max_training_rows, id_column, text_column, label_column
    )
    features_df = sample_df.select(
        "id",
        "label",
        apply_text_udf(word_vectors.pool, pa.list_(pa.float64()), "text").alias(
            "features"
        ),
    )
    table = (
        features_df.groupBy("id", "label")
        .agg(F.min("features").cast("array<float>").alias("features"))
        .toArrow()
    )
    table = table.drop_null().sort_by("id")
    features = (
        to_matrix(table["features"])
        if table.num_rows
        else np.zeros((0, word_vectors.feature_count))
    )
    return QualityClassifier(
        word_vectors,
        fit_network(
            features.astype(float), table["label"].to_numpy(), hidden_units, seed
        ),
    )
