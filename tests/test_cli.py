"""Tests for the command-line interface."""

from datetime import date

import pytest

from cellmart import cli
from tests.support import rows_of


@pytest.fixture(autouse=True)
def use_test_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda _: spark)


def test_help_lists_all_jobs():
    help_text = cli.build_parser().format_help()
    assert all(name in help_text for name in cli.find_jobs())


def test_prints_result_or_writes_parquet(spark, tables, tmp_path, capsys):
    args = ["payer_segments", "--data-dir", tables(billing_events=[{}])]
    assert cli.main(args) == 0
    assert "Chronic late" in capsys.readouterr().out
    output_path = str(tmp_path / "result")
    assert cli.main([*args, "--as-of", "2024-03-31", "--output", output_path]) == 0
    assert rows_of(spark.read.parquet(output_path), "payer_segment") == [("Reliable",)]
