"""Tests for running a corpus query by name from the command line."""

from __future__ import annotations

from termgrove.llm import queries
from termgrove.llm.__main__ import main
from tests.support import bag


def test_writes_result_to_output_path(spark, data_dirs, tmp_path):
    main(
        [
            "url_verdicts",
            "--data-dir",
            data_dirs["small"],
            "--output",
            str(tmp_path / "result"),
        ]
    )
    assert bag(spark.read.parquet(str(tmp_path / "result"))) == bag(
        queries.url_verdicts(spark, data_dirs["small"])
    )
