"""Tests for the command-line interface."""

import re
from pathlib import Path

import pytest

from revspine.cli import main
from revspine.jobs import JOBS
from tests.support import assert_matches_reference_sql


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert set(JOBS) <= set(capsys.readouterr().out.split())


def test_docs_list_every_job():
    documented_jobs = re.findall(
        r"^\| `(\w+)`",
        (Path(__file__).parents[1] / "docs" / "jobs.md").read_text(),
        re.MULTILINE,
    )
    assert documented_jobs == list(JOBS)


def test_saves_result_as_parquet_and_csv(spark, small_dir, tmp_path, capsys):
    output_args = ["--to-parquet", f"{tmp_path}/table", "--to-csv", f"{tmp_path}/csv"]
    assert (
        main(
            [
                "mrr_bridge",
                "--source-dir",
                small_dir,
                "--as-of",
                "2025-06-15",
                *output_args,
            ]
        )
        == 0
    )
    parquet_path, csv_path = capsys.readouterr().out.split()
    assert_matches_reference_sql(
        spark.read.parquet(parquet_path), "mrr_bridge", small_dir
    )
    assert (
        spark.read.csv(csv_path, header=True).count()
        == spark.read.parquet(parquet_path).count()
    )


def test_date_dependent_job_requires_as_of(small_dir, capsys):
    with pytest.raises(SystemExit):
        main(["month_spine", "--source-dir", small_dir])
    assert "--as-of" in capsys.readouterr().err


def test_failed_checks_exit_nonzero_only_in_strict_mode(spark, odd_dir):
    assert main(["dim_account", "--source-dir", odd_dir]) == 0
    assert main(["dim_account", "--source-dir", odd_dir, "--strict"]) == 1
