"""Allow and block rules for URLs, applied without joining or shuffling the pages."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termgrove.llm.bloom import build_cascade
from termgrove.sources.scratch import save

VERDICTS = ("allow", "block")

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    *,
    default: str = "allow",
    max_filter_bytes: int = 64 << 20,
    url_column: str = "url",
) -> DataFrame:
    """Add each URL's ``host``, ``path``, matching ``rule`` and ``verdict``, preserving all rows and columns.

    ``rules`` has the columns ``host``, ``path`` and ``verdict``. A rule matches its host and all subdomains
    if its path is a prefix of the URL's path. The longest matching rule wins, with ties broken by the longer
    host. A rule listed with both verdicts blocks. If no rule matches, the verdict is ``default``.

    Lookups use three Bloom filter cascades, which are exact because they are built over the input pages' keys.
    The first finds the host suffixes that have rules, the second checks only those suffixes with each path prefix,
    and the third checks whether the best match blocks. Each uses a few bytes per rule, up to ``max_filter_bytes``.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, with A-Z lowercased, and the path from
    there to a ``?`` or ``#``. Both are empty if the URL is null or has no ``://``. A rule with a null or empty path
    matches every path. Rules with no host, a path that does not start with ``/``, or an unknown verdict are
    ignored. The four output columns overwrite any of the same name. Either input may be empty or have duplicates.
    """
    if default not in VERDICTS:
        raise ValueError(f"default must be one of {VERDICTS}")
    rules = rules.select(
        _lower_ascii(F.col("host")).alias("host"),
        F.expr("coalesce(path, '') AS path"),
        "verdict",
    )
    is_valid = (
        F.col("host").rlike("^[^/]+$")
        & F.expr("left(path, 1) IN ('', '/')")
        & F.col("verdict").isin(*VERDICTS)
    )
    size_metrics = {
        "labels": F.collect_set(F.size(F.split("host", r"\."))),
        "lengths": F.collect_set(F.length("path")),
    }
    rules = save(
        rules.filter(is_valid).withColumn("key", F.concat("host", "path")),
        **size_metrics,
    )
    host_depths, path_lengths = (
        sorted(rules.metrics[name]) or [1] for name in size_metrics
    )

    url = F.coalesce(F.col(url_column), F.lit(""))
    parsed = pages.select(
        F.struct("*").alias("row"),
        _lower_ascii(F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 1)).alias("host"),
        F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 2).alias("path"),
    )
    suffixes = F.transform(
        F.lit(host_depths),
        lambda n: F.call_function("substring_index", "host", F.lit("."), -n),
    )
    suffix_count = pages.count() * len(host_depths)
    host_filter = build_cascade(
        rules.rows.select("host"),
        parsed.select(F.explode(suffixes)),
        suffix_count,
        max_filter_bytes,
    )

    def build_lookup_keys(host: Column) -> Column:
        prefix_lengths = F.filter(
            F.lit(path_lengths), lambda length: length <= F.length("path")
        )
        return F.transform(
            prefix_lengths, lambda length: F.concat(host, F.left("path", length))
        )

    keys = F.flatten(
        F.transform(F.filter(suffixes, host_filter.contains), build_lookup_keys)
    )
    rule_keys = rules.rows.select("key")
    block_keys = rules.rows.filter("verdict = 'block'").select("key")
    rule_filter = build_cascade(
        rule_keys,
        parsed.select(F.explode(keys)),
        suffix_count * len(path_lengths),
        max_filter_bytes,
    )
    block_filter = build_cascade(block_keys, rule_keys, rules.count, max_filter_bytes)

    # Keys are ordered by host length, so taking the later key on a tie selects the longer host.
    longest_match = F.aggregate(
        F.filter(keys, rule_filter.contains),
        F.lit(None).cast("string"),
        lambda best, key: F.when(F.length(best) > F.length(key), best).otherwise(key),
    )
    verdict = (
        F.when(F.isnull("rule"), default)
        .when(block_filter.contains(F.col("rule")), "block")
        .otherwise("allow")
    )
    row = F.col("row").withField("host", F.col("host")).withField("path", F.col("path"))
    row = row.withField("rule", F.col("rule")).withField("verdict", verdict)
    return (
        parsed.withColumn("rule", longest_match)
        .select(row.alias("row"))
        .select("row.*")
    )


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
