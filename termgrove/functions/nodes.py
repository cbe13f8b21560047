"""Filter conditions and key expressions for tree nodes."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_top_level() -> Column:
    """Check whether a node has neither a parent id nor an external parent id. Users start browsing at these nodes."""
    return F.isnull("parent_id") & F.isnull("external_parent_id")


def is_pending() -> Column:
    """Check whether a node references its parent by external id but has not been linked to it yet."""
    return F.isnull("parent_id") & F.isnotnull("external_parent_id")


def node_key() -> Column:
    """Build ``<request>:<parent concept>:<child concept>``, which identifies a new node without its random id."""
    return F.concat_ws(":", "request_id", "parent_concept_id", "child_concept_id")


def run_timestamp(run_time: datetime) -> Column:
    """Return the run time as a literal, so that every stage and table of a job sees the same value."""
    return F.lit(run_time.isoformat()).cast("timestamp_ntz")
