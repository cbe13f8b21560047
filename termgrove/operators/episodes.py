"""Merge a patient's repeated diagnoses into episodes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termgrove.errors import TermgroveError
from termgrove.operators.patients import FACT_ID

_HISTORY_KEY = ["person_id", "concept_id"]


def merge_into_episodes(facts: DataFrame, gap_days: int) -> DataFrame:
    """Sessionize facts into episodes per patient and concept.

    Each row has a 1-based ``episode`` number, its ``first_day`` and ``last_day``, and a count of its ``facts``.
    An episode ends when the gap to the next fact exceeds ``gap_days``. No such gap fits inside a bucket of
    ``gap_days + 1`` days, so facts are pre-aggregated into buckets of that size. The number of rows a task must
    sort for a patient is then bounded by the date range, regardless of how many facts that patient has.
    """
    if gap_days < 0:
        raise TermgroveError("gap_days must not be negative")
    dated_facts = facts.selectExpr(
        FACT_ID,
        "person_id",
        "condition_concept_id AS concept_id",
        "to_date(condition_start_datetime) AS day",
    )
    bucket = F.floor(F.unix_date("day") / (gap_days + 1))
    buckets = (
        dated_facts.dropna()
        .distinct()
        .groupBy(*_HISTORY_KEY, bucket)
        .agg(
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            F.count("*").alias("facts"),
        )
    )
    window = Window.partitionBy(*_HISTORY_KEY).orderBy("first_day")
    with_gaps = buckets.withColumn(
        "pause", F.datediff("first_day", F.lag("last_day").over(window))
    )
    numbered = with_gaps.withColumn(
        "episode", F.count_if(F.col("pause") > gap_days).over(window) + 1
    )
    return numbered.groupBy(*_HISTORY_KEY, "episode").agg(
        F.min("first_day").alias("first_day"),
        F.max("last_day").alias("last_day"),
        F.sum("facts").alias("facts"),
    )
