"""Tests for the command-line interface."""

import pytest

from tallyard import cli
from tests.support import column


def test_job_accepts_options_and_writes_result(spark, example, tmp_path, capsys):
    cli.main(
        [
            "projects_covering_supplier",
            example,
            "--supplier",
            "S2",
            "--out-dir",
            str(tmp_path),
        ]
    )
    assert column(spark.read.parquet(capsys.readouterr().out.strip())) == ["J1", "J2"]


def test_prints_rows_when_out_dir_is_omitted(spark, example, capsys):
    cli.main(["top_suppliers_per_project", example, "--places", "1"])
    assert capsys.readouterr().out.count("| J") == 5


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in cli.discover_jobs())
