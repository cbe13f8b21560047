"""Remove boilerplate lines that are shared across many sites.

Boilerplate such as cookie notices and licences is detected by distinct site count rather than total frequency.
A line that a single site repeats on all its pages is treated as that site's own content and is retained.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termgrove.llm.documents import document_key, pack_rows, word_count
from termgrove.operators.sieve import split_possible_matches
from termgrove.sources.scratch import Checkpoint, save, clear_partitioning

_TRIM_CHARS = " \t\r\x0b\x0c"
# Sketch estimates within this many standard errors of the threshold are verified with an exact count.
_STANDARD_ERRORS = 6


def remove_boilerplate(
    documents: DataFrame,
    *,
    min_sites: int = 5,
    keep_first: bool = False,
    min_words_left: int = 0,
    sketch_bits: int = 12,
    id_column: str = "doc_id",
    text_column: str = "text",
    site_column: str = "source",
    count_column: str | None = "lines_removed",
) -> DataFrame:
    """Remove lines that occur on ``min_sites`` or more distinct sites, preserving all rows and columns.

    Lines are split on ``\\n``, trimmed and compared by a 64-bit hash. With ``keep_first``, each shared line is
    retained in the lowest-id document that contains it (nulls last, ties broken by a hash of the text), so
    that an article copied by many sites is not lost entirely. If ``count_column`` is set, it receives the
    number of lines removed from each row, overwriting any existing column of that name.
    A text left with under a fifth of its words and fewer than ``min_words_left`` is treated as a stub and emptied.

    Null texts stay null, blank lines are never boilerplate, and a text that loses all its lines becomes empty.
    Null sites are not counted, but their documents are still cleaned. Texts and lines may be of any length,
    and ids may be null or non-unique. Duplicate rows are preserved, and empty input returns an empty result.
    """
    key = document_key(id_column, text_column)
    site = F.when(F.isnotnull(site_column), F.xxhash64(site_column)).alias("site")
    lines = documents.select(key, site, F.split(text_column, "\n").alias("lines"))
    lines = lines.select("key", "site", F.explode_outer("lines").alias("text"))
    lines = save(
        lines.select("key", "site", _line_hash(F.col("text")).alias("line")).dropna(
            subset="line"
        )
    ).rows

    if keep_first:
        first_document = F.expr("min(struct(isnull(key.id), key)).key AS owner")
        lines_to_remove = lines.join(
            find_frequent_lines(lines, min_sites, sketch_bits, first_document).lookup,
            "line",
        ).filter("key <> owner")
    else:
        lines_to_remove = lines.join(
            find_frequent_lines(lines, min_sites, sketch_bits).lookup, "line"
        )
    removals = save(
        lines_to_remove.groupBy("key").agg(F.collect_set("line").alias("cuts"))
    )

    text = F.col("row")[text_column]
    remaining_lines = F.filter(
        F.split(text, "\n"),
        lambda line: ~F.array_contains("cuts", _line_hash(line)).eqNullSafe(True),
    )
    unaffected, candidates = split_possible_matches(pack_rows(documents, key), removals)
    rows = candidates.join(removals.lookup, "key", "left").select(
        "row", F.when(F.isnotnull("cuts"), remaining_lines).alias("kept")
    )
    if min_words_left:
        words_left = word_count(F.array_join("kept", "\n"))
        is_stub = (
            F.isnotnull("kept")
            & (words_left < min_words_left)
            & (5 * words_left < word_count(text))
        )
        rows = rows.withColumn(
            "kept", F.when(is_stub, F.array()).otherwise(F.col("kept"))
        )
    rows = rows.unionByName(unaffected.select("row"), allowMissingColumns=True)
    removed_count = F.when(F.isnull("kept"), 0).otherwise(
        F.size(F.split(text, "\n")) - F.size("kept")
    )
    row = F.col("row").withField(
        text_column, F.coalesce(F.array_join("kept", "\n"), text)
    )
    if count_column:
        row = row.withField(count_column, removed_count)
    return rows.select(row.alias("row")).select("row.*")


def find_frequent_lines(
    lines: DataFrame, min_sites: int, sketch_bits: int = 12, *aggregates: Column
) -> Checkpoint:
    """Return the ``line`` values with at least ``min_sites`` distinct ``site`` values, and their ``aggregates``.

    Counts are estimated with one HyperLogLog sketch of ``2 ** sketch_bits`` registers per line, so a line
    on millions of sites needs only one sketch per task. Lines near the threshold are counted exactly.
    """
    if min_sites < 2:
        raise ValueError("min_sites must be at least 2")
    margin = math.ceil(min_sites * _STANDARD_ERRORS * 1.04 / math.sqrt(2**sketch_bits))
    approx_sites = F.hll_sketch_estimate(F.hll_sketch_agg("site", sketch_bits)).alias(
        "sites"
    )
    candidates = save(
        lines.groupBy("line")
        .agg(approx_sites, *aggregates)
        .filter(F.col("sites") >= min_sites - margin)
    )
    exceeds_margin = F.col("sites") > min_sites + margin
    borderline = clear_partitioning(
        lines.join(
            candidates.view(candidates.rows.filter(~exceeds_margin)).lookup,
            "line",
            "left_semi",
        )
    )
    below_threshold = (
        borderline.groupBy("line")
        .agg(F.count_distinct("site").alias("sites"))
        .filter(F.col("sites") < min_sites)
    )
    return save(
        candidates.rows.join(below_threshold, "line", "left_anti").drop("sites")
    )


def _line_hash(line: Column) -> Column:
    """Hash the trimmed line, or return null if it is blank."""
    content = F.btrim(line, F.lit(_TRIM_CHARS))
    return F.when(content != "", F.xxhash64(content))
