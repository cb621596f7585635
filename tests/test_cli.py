"""Tests for the command-line interface."""

from pathlib import Path

import pytest

from clickgrove import cli
from tests.support import collect_tuples


def test_runs_job_with_options_and_writes_output(
    spark, small_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(cli, "build_session", lambda _master: spark)
    output_path = str(tmp_path / "result")
    cli.main(
        [
            "trip_categories",
            small_dir,
            "--zips",
            "[10002]",
            "--year",
            "2024",
            "--output",
            output_path,
        ]
    )
    assert set(
        collect_tuples(
            spark.read.parquet(output_path).select("pickup_zip", "pickup_year")
        )
    ) == {(10002, 2024)}


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in cli.jobs())


def test_docs_list_every_job():
    docs_text = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text()
    assert [name for name in cli.jobs() if f"| `{name}` |" not in docs_text] == []
