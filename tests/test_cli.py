"""Test that the CLI runs each job type."""

import shutil
from pathlib import Path

import pytest

from tallyweave import cli
from tallyweave.plans.catalog import get_sql_definition
from tests.support.compare import assert_matches_sql


@pytest.fixture
def run(spark, monkeypatch, capsys):
    """Provide a function that runs a CLI command on the test SparkSession and returns its stdout lines."""
    monkeypatch.setattr(cli, "build_session", lambda name: spark)

    def run_command(*args: object) -> list[str]:
        cli.main([str(arg) for arg in args])
        return capsys.readouterr().out.splitlines()

    return run_command


def parse_output_path(table: str, stdout_lines: list[str]) -> str:
    return dict(line.split("\t") for line in stdout_lines)[table]


def test_report_then_show(run, tmp_path):
    (tmp_path / "in.txt").write_text("b a b")
    run("report", "word_count", tmp_path / "in.txt", tmp_path / "out", 2)
    stdout_lines = run("report", "word_count", tmp_path / "in.txt", tmp_path / "out")
    assert parse_output_path("report", stdout_lines) == str(tmp_path / "out")
    assert run("show", tmp_path / "out")[1:] == ["a\t1", "b\t2"]
    (previous_dir,) = run("show", tmp_path / "out", "--superseded")
    assert sorted(
        "".join(
            path.read_text() for path in Path(previous_dir).glob("part-*")
        ).splitlines()
    ) == ["a\t1", "b\t2"]


def test_load(spark, run, small_tables, tmp_path):
    stdout_lines = run(
        "load", "word_counts", f"{small_tables}/text_lines.parquet", tmp_path
    )
    output_df = spark.read.parquet(parse_output_path("word_counts", stdout_lines))
    assert_matches_sql(
        output_df, get_sql_definition("word_counts_daily_upsert"), small_tables
    )


def test_stream(spark, run, small_tables, tmp_path):
    (tmp_path / "in").mkdir()
    shutil.copy(f"{small_tables}/text_lines.parquet", tmp_path / "in")
    stdout_lines = run("stream", "word_count", tmp_path / "in", tmp_path / "out")
    output_df = spark.read.parquet(parse_output_path("word_counts", stdout_lines))
    assert_matches_sql(output_df, get_sql_definition("stream_word_count"), small_tables)


@pytest.mark.parametrize("name", ["top_hosts_by_bytes", "rejected_log_lines"])
def test_query(spark, run, small_tables, tmp_path, name):
    output_df = spark.read.parquet(
        parse_output_path("result", run("query", name, small_tables, tmp_path))
    )
    assert_matches_sql(output_df, get_sql_definition(name), small_tables)


def test_rejects_unknown_job(run, tmp_path):
    with pytest.raises(SystemExit):
        run("report", "unheard_of", tmp_path, tmp_path)
