"""Tests for the command-line interface."""

import pytest

from carrel.llm.__main__ import main
from tests.llm.corpora import read_stored_rows


def test_job_writes_output(spark, sample_dir, location):
    main(["benchmark_leaks", sample_dir, location], spark)
    assert spark.read.parquet(location).count() == len(
        read_stored_rows(sample_dir, "documents")
    )


def test_help_lists_jobs(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert "near_dedup" in capsys.readouterr().out
