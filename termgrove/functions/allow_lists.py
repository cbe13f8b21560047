"""Comma-separated allow lists that restrict an import to certain domains and classes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from termgrove.functions.text import match_key

# These are wildcards only when they are the entire list. Inside a longer list they match literally.
WILDCARDS = ("%", "*", "")


def is_wildcard(allow_list: Column | str) -> Column:
    """Check whether the list allows every value. A null list counts as a wildcard."""
    return F.rtrim(F.coalesce(allow_list, F.lit(""))).isin(*WILDCARDS)


def parse_allow_list(allow_list: Column | str, case_sensitive: bool = False) -> Column:
    """Normalize the list to a comma-separated string of trimmed match keys, or null for a wildcard."""
    keys = F.regexp_replace(
        match_key(F.ltrim(allow_list), case_sensitive), " *, *", ","
    )
    return F.when(~is_wildcard(allow_list), keys)


def is_allowed(allowed_keys: Column, key: Column) -> Column:
    """Check a match key against the output of ``parse_allow_list``. Only a wildcard allows a null key."""
    return allowed_keys.isNull() | F.coalesce(
        F.find_in_set(key, allowed_keys) > 0, F.lit(False)
    )
