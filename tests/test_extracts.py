"""Tests for the contents and de-identification of the research extract."""

from __future__ import annotations

import uuid
from datetime import datetime

from termgrove.plans.extracts import EXTRACT, PATIENT_KEYS, build_research_extract
from termgrove.sources.workspace import Workspace
from tests.support import bag, concept, link, query, write_tables


def test_extract_matches_expected_rows_and_stores_keys_separately(
    spark, tmp_path, store_dir
):
    # Concepts 4 and 5 form a cycle below 2 and 3. Person 1 rolls up to concept 1 via several paths but counts once.
    edges = [
        (1, 2),
        (1, 3),
        (2, 4),
        (3, 4),
        (4, 5),
        (5, 4),
        (3, 6),
        (2, 6),
        (7, 8),
        (7, 9),
    ]
    late = datetime(2020, 1, 1, 23, 59)
    early = datetime(2020, 1, 2, 0, 1)
    facts = [
        (1, 4, late),
        (2, 5, None),
        (1, 6, early),
        (1, 8, None),
        (1, 9, None),
        (None, 9, late),
        (2, 404, early),
    ]
    columns = (
        "condition_occurrence_id",
        "person_id",
        "condition_concept_id",
        "condition_start_datetime",
    )
    data_dir = write_tables(
        tmp_path,
        concept=map(concept, range(1, 10)),
        concept_relationship=[link(*edge) for edge in edges],
        condition_occurrence=[
            dict(zip(columns, (fact_id, *fact))) for fact_id, fact in enumerate(facts)
        ]
        * 2,
    )
    key_dir = str(tmp_path / "keys")
    df, rerun_df = (
        build_research_extract(
            spark, data_dir, store_dir, min_patients=2, key_dir=key_dir
        )
        for _ in "12"
    )
    assert bag(df.drop("patient_id")) == bag(
        [
            (0, 4, 0, 0),
            (1, 5, 0, None),
            (2, 2, 1, 1),
            (3, *[None] * 3),
            (4, *[None] * 3),
            (6, None, None, 0),
        ]
    )
    assert not bag(df.select("patient_id")) & bag(rerun_df.select("patient_id"))
    assert list(Workspace(spark, data_dir, store_dir).version.tables) == [EXTRACT]
    assert Workspace(spark, data_dir, key_dir).table(PATIENT_KEYS).count() == 2
