"""Tests for the command-line interface."""

from pathlib import Path

import pytest

from crowdlens import cli
from crowdlens.streaming.payers import ORDER_SCHEMA


def parse(command):
    return cli.build_parser().parse_args(command.split())


def test_help_lists_every_job():
    help_text = cli.build_parser().format_help()
    assert all(job.__name__.replace("_", "-") in help_text for job in cli.JOBS)


def test_job_names_are_unique():
    assert len({job.__name__ for job in cli.JOBS}) == len(cli.JOBS)


def test_options_match_job_parameters():
    options = parse(
        "find-lookalikes --data d --output o --run-day 1 --first-day 2 --last-day 3 --seeds a b"
    )
    assert options.seeds == ["a", "b"]
    options = parse("ingest-edge-files --data d --output o --input-path p --strict")
    assert (options.strict, options.delimiter) == (True, ",")
    assert (
        parse(
            "publish-risk-neighbours --data d --output o --run-day 20211116 --max-hops 2"
        ).max_hops
        == 2
    )


def test_run_day_is_required(capsys):
    with pytest.raises(SystemExit):
        parse("score-churn --data d --output o")
    assert "--run-day" in capsys.readouterr().err


def test_job_publishes_table_and_writes_result(spark, data_root, tmp_path):
    path_args = f"--data {data_root / 'sf0.001'} --output {tmp_path} --result {tmp_path / 'result'}"
    cli.run(spark, parse(f"publish-vertex-index {path_args} --run-day 20211116"))
    published_df = spark.read.parquet(
        str(tmp_path / "tables" / "identity_vertex_index" / "dt=2021-11-16")
    )
    assert (
        published_df.count() == spark.read.parquet(str(tmp_path / "result")).count() > 0
    )


def test_streaming_job_accepts_input_path_and_batch_size(spark, table, tmp_path):
    table([(1, "7", None, "20211101")], ORDER_SCHEMA).write.parquet(
        str(tmp_path / "inbox")
    )
    path_args = f"--data {tmp_path} --output {tmp_path} --result {tmp_path / 'result'}"
    cli.run(
        spark,
        parse(
            f"maintain-daily-payers {path_args} --input-path {tmp_path / 'inbox'} --files-per-batch 5"
        ),
    )
    assert spark.read.parquet(str(tmp_path / "result")).collect() == [
        ("20211101", "7", 1, 0)
    ]


def test_every_job_is_documented():
    job_docs = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text(
        encoding="utf-8"
    )
    assert [
        job.__name__
        for job in cli.JOBS
        if f"`{job.__name__.replace('_', '-')}`" not in job_docs
    ] == []
