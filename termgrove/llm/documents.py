"""Helpers for keying documents and passing them through joins without column name collisions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def word_count(text: Column | str) -> Column:
    """Count the words delimited by ASCII whitespace. Return 0 for null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def document_key(id_column: str, *content_columns: str) -> Column:
    """Build a non-null join key. Its content hash distinguishes rows with null or duplicate ids."""
    return F.struct(
        F.col(id_column).alias("id"), F.xxhash64(*content_columns).alias("digest")
    ).alias("key")


def pack_rows(documents: DataFrame, key: Column) -> DataFrame:
    """Select ``key`` and nest all input columns in a ``row`` struct to avoid collisions with intermediate columns."""
    return documents.select(key, F.struct("*").alias("row"))


def deduplicate_by_key(packed_rows: DataFrame) -> DataFrame:
    """Keep one packed row per key. Each task deduplicates locally before the shuffle."""
    key_window = Window.partitionBy("key").orderBy(
        F.xxhash64(F.col("row").cast("string"))
    )
    return (
        packed_rows.withColumn("place", F.row_number().over(key_window))
        .filter("place = 1")
        .drop("place")
    )
