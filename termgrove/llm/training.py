"""Sample and split labelled documents for classifier training."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FOLDS = 5


def is_held_out(id_column: str, folds: int = FOLDS, fold: int = 0) -> Column:
    """Return whether an id is in the ``fold`` held out for evaluation (one fifth of the ids by default)."""
    return F.crc32(F.col(id_column).cast("string").cast("binary")) % folds == fold


def labelled_sample(
    documents: DataFrame,
    labels: DataFrame,
    max_rows: int,
    id_column: str,
    text_column: str,
    label_column: str,
) -> DataFrame:
    """Return ``id``, ``text`` and ``label`` for at most ``max_rows`` labelled ids, sampled by id hash.

    Null ids, labels other than 0 and 1, ids with conflicting labels and labels without a document are skipped.
    Only the sampled labels are broadcast, so no text is shuffled. All rows that share a sampled id are returned.
    """
    label_df = labels.select(
        F.col(id_column).alias("id"),
        F.col(label_column).try_cast("double").alias("label"),
    )
    label_df = (
        label_df.filter("label IN (0, 1)")
        .groupBy("id")
        .agg(F.avg("label").alias("label"))
        .filter("label IN (0, 1)")
    )
    text_df = documents.select(
        F.col(id_column).alias("id"), F.col(text_column).alias("text")
    )
    sample = (
        label_df.join(text_df.select("id").distinct(), "id", "left_semi")
        .orderBy(F.xxhash64("id"))
        .limit(max_rows)
    )
    return text_df.join(F.broadcast(sample), "id").withColumn(
        "label", F.col("label").cast("int")
    )
