"""Tests for the command-line interface."""

import json

import pytest

from mailtrail import cli
from mailtrail.commands import COMMANDS
from mailtrail.functions.signing import SECRET_ENV_VAR
from mailtrail.sources.store import TableStore
from mailtrail.sql_specs import load_spec
from tests.compare import assert_tables_equal, run_sql


@pytest.fixture
def run(spark, awkward_data, output, capsys, monkeypatch):
    monkeypatch.setattr(cli, "job_session", lambda name: spark)

    def run_command(command):
        cli.main(
            [*command.format(data=awkward_data, out=output).split(), "--output", output]
        )
        stdout = capsys.readouterr().out
        return json.loads(stdout) if stdout else None

    return run_command


def test_every_command_prints_help(capsys):
    parser = cli.build_parser()
    for group, commands in COMMANDS.items():
        for command in commands:
            with pytest.raises(SystemExit, match="0"):
                parser.parse_args([group, command, "--help"])
            assert f"mailtrail {group} {command}" in capsys.readouterr().out


def test_job_output_is_valid_input_for_next_job(run):
    intake = run("run intake --deliveries {data}/webhook_deliveries.parquet")
    ingest = run(
        "run ingest --messages {out}/event_messages --statuses {data}/email_statuses.parquet "
        "--as-of 2024-02-01"
    )
    reconcile = "run reconcile --events {out}/email_events --as-of 2024-02-01T01:00+01:00 --queue "
    first = run(reconcile + "{data}/email_queue.parquet")
    second = run(reconcile + "{out}/email_queue")
    assert intake["accepted"] == ingest["processed"] + ingest["invalid"]
    assert first["more_to_process"] and not second["more_to_process"]
    assert second["run_time"] == "2024-02-01T00:00:00.000Z"


def test_report_is_written_as_plain_parquet(spark, awkward_data, run):
    summary = run("report status-history --events {data}/email_events.parquet")
    expected = run_sql(awkward_data, load_spec("status_intervals"))
    assert summary["rows"] == expected.num_rows
    assert_tables_equal(spark.read.parquet(summary["path"]), expected)


def test_stream_processes_all_input_and_terminates(spark, awkward_data, output, run):
    run("stream hourly-counts --events {data}/email_events.parquet --files-per-batch 1")
    counts_df = TableStore(spark, output).versioned("hourly_event_counts").read()
    assert_tables_equal(counts_df, run_sql(awkward_data, load_spec("hourly_counts")))


def test_missing_signing_secret_fails_fast(run, monkeypatch, capsys):
    monkeypatch.delenv(SECRET_ENV_VAR)
    with pytest.raises(SystemExit):
        run("run intake --deliveries nowhere")
    assert SECRET_ENV_VAR in capsys.readouterr().err


def test_swapped_inputs_fail_schema_validation(run):
    with pytest.raises(SystemExit, match="is not email_queue; it lacks id"):
        run(
            "run reconcile --as-of 2024-02-01 --queue {data}/email_events.parquet "
            "--events {data}/email_queue.parquet"
        )
