"""Text normalization, collation and tokenization."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def match_key(text: Column | str, case_sensitive: bool = False) -> Column:
    """Normalize a label or id for comparison and sorting: trim trailing spaces and, by default, lowercase it."""
    return F.rtrim(text) if case_sensitive else F.lower(F.rtrim(text))


def collated_key(text: Column | str, collation: str | None) -> Column:
    """Trim trailing spaces and apply a Spark collation, falling back to ``match_key`` if none is given.

    ``UTF8_BINARY`` compares exactly, and ``UNICODE_CI_AI`` ignores case and accents and sorts in dictionary order.
    """
    return match_key(text) if collation is None else F.collate(F.rtrim(text), collation)


def words(text: Column | str) -> Column:
    """Tokenize ``text`` into lowercase runs of letters and digits, in order. Null text returns an empty array."""
    return F.regexp_extract_all(
        F.lower(F.coalesce(text, F.lit(""))), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0
    )
