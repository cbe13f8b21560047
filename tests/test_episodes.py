"""Tests for diagnosis episodes against manually computed results. All patient data is synthetic."""

from __future__ import annotations

from datetime import date, datetime, timedelta

import pytest

from termgrove.errors import TermgroveError
from termgrove.plans.facts import EPISODES, diagnosis_episodes
from termgrove.sources.workspace import Workspace
from tests.support import bag, write_tables

START = datetime(1969, 12, 1, 23)


def make_fact(
    fact_id: int,
    person_id: int | None,
    concept_id: int | None,
    offset_days: float | None,
) -> dict:
    return {
        "condition_occurrence_id": fact_id,
        "person_id": person_id,
        "condition_concept_id": concept_id,
        "condition_start_datetime": (
            None if offset_days is None else START + timedelta(offset_days)
        ),
    }


def day(offset_days: int) -> date:
    return START.date() + timedelta(offset_days)


@pytest.mark.parametrize(
    ("gap_days", "episodes"),
    [
        (30, [(0, 60, 4), (91, 91, 1)]),
        (31, [(0, 91, 5)]),
        (0, [(0, 0, 2), (30, 30, 1), (60, 60, 1), (91, 91, 1)]),
    ],
)
def test_episode_ends_when_gap_is_exceeded(
    spark, tmp_path, store_dir, gap_days, episodes
):
    history = [
        make_fact(fact_id, 1, 7, offset_days)
        for fact_id, offset_days in enumerate([91, 0, 30, -0.5, 60])
    ]
    incomplete_facts = [
        make_fact(10, None, 7, 75),
        make_fact(11, 1, None, 75),
        make_fact(12, 1, 7, None),
    ]
    facts = [
        *history,
        history[0],
        *incomplete_facts,
        make_fact(13, 1, 8, 75),
        make_fact(14, 2, 7, 75),
    ]
    data_dir = write_tables(tmp_path, condition_occurrence=facts)
    expected = [
        (1, 7, number, day(start), day(end), count)
        for number, (start, end, count) in enumerate(episodes, 1)
    ]
    expected += [(1, 8, 1, day(75), day(75), 1), (2, 7, 1, day(75), day(75), 1)]
    assert bag(
        diagnosis_episodes(spark, data_dir, store_dir, gap_days=gap_days)
    ) == bag(expected)
    assert bag(Workspace(spark, data_dir, store_dir).table(EPISODES)) == bag(expected)


def test_rejects_negative_gap(spark, empty_dir):
    with pytest.raises(TermgroveError, match="gap_days"):
        diagnosis_episodes(spark, empty_dir, gap_days=-1)
