"""Tests for running jobs from the command line."""

from pathlib import Path

import pytest

from starwright.cli import main
from starwright.jobs import find_jobs
from starwright.model.warehouse import Warehouse


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert set(find_jobs()) <= set(capsys.readouterr().out.split())


def test_job_parameters_are_exposed_as_cli_options(spark, small_dir, tmp_path, capsys):
    main(
        [
            "dim_date",
            small_dir,
            "--warehouse-dir",
            str(tmp_path),
            "--last-day",
            "2002-01-03",
        ]
    )
    assert "Thursday" in capsys.readouterr().out
    assert Warehouse(spark, str(tmp_path)).read("dim_date").count() == 3


def test_readme_lists_every_job_except_previews():
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    job_names = set(find_jobs()) - set(find_jobs("previews"))
    assert [name for name in job_names if f"`{name}`" not in readme] == []
