"""Tests for the command-line interface."""

from __future__ import annotations

from datetime import date

import pytest

from termgrove import cli
from tests.support import guid


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda **_: spark)


def test_every_job_is_listed_with_a_summary():
    assert all(job.__doc__ for job in cli.discover_jobs().values())
    help_text = cli.build_parser().format_help()
    assert all(
        name in help_text
        for name in ("import_branch", "delete_below", "stream_cohort_entry")
    )


def test_parser_converts_types_and_omits_unset_options():
    args = cli.build_parser().parse_args(
        ["update_concept_ancestor", "--data-dir", "d", "--new-day", "2025-06-30"]
    )
    assert args.new_day == date(2025, 6, 30) and "old_day" not in args


def test_writes_result_to_output_path(spark, odd_dir, tmp_path):
    assert (
        cli.main(
            [
                "link_top_n",
                "--data-dir",
                odd_dir,
                "--n",
                "2",
                "--output",
                str(tmp_path / "result"),
            ]
        )
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "result")).count() == 2


def test_rejected_request_prints_error_and_exits_nonzero(odd_dir, capsys):
    assert (
        cli.main(["delete_below", "--data-dir", odd_dir, "--node-id", guid("self")])
        == 1
    )
    assert "cycle" in capsys.readouterr().err
