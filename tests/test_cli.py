"""End-to-end CLI tests, from the poller log to the dashboard reports."""

from __future__ import annotations

import pytest

from tests.support import (
    T0_S,
    query_duckdb,
    assert_same_rows,
    at,
    make_envelope,
    make_payload,
    collect_sorted_rows,
    make_visit,
    write_tables,
)
from trackside import cli
from trackside.plans import sql
from trackside.plans.catalog import JOBS
from trackside.streaming.catalog import MESSAGE_JOBS, VISIT_JOBS


@pytest.fixture
def run(spark, tmp_path):
    """Provide a CLI runner that returns the saved output as a DataFrame when ``save`` is set."""

    def run_command(*args: str, save: str | None = None):
        save_args = ["--save", str(tmp_path / save)] if save else []
        cli.main([*args, *save_args], spark)
        return spark.read.parquet(str(tmp_path / save)) if save else None

    return run_command


def test_every_job_has_subcommand_with_help_text(capsys):
    parser = cli.build_parser()
    for args in [
        *([name] for name in JOBS),
        *(["follow", n] for n in MESSAGE_JOBS | VISIT_JOBS),
    ]:
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([*args, "--help"])
        assert capsys.readouterr().out.count("\n\n") >= 2


def test_produce_consume_and_show(run, spark, tmp_path, small_dir, output_dir):
    path_args = ("--topic", str(tmp_path / "topic"), "--output-dir", output_dir)
    template = tmp_path / "template.json"
    template.write_text(make_payload(make_visit(delay=1, expected_arrival=0)))
    run("produce", small_dir, *path_args)
    with pytest.raises(FileNotFoundError, match="no table"):
        run("show", "hours", "--output-dir", output_dir)
    view_args = ("--legacy-views", "old_waits", "old_passages")
    run(
        "consume",
        *path_args,
        *view_args,
        "--template",
        str(template),
        "--daily",
        "--until-caught-up",
    )
    stations_df = run("show", "stations", "--output-dir", output_dir, save="stations")
    expected = query_duckdb(small_dir, sql.query("responses_to_station_report"))
    assert_same_rows(stations_df.drop("station_rank"), expected)
    legacy_query = "SELECT StopPointName, start, avg(attente), count(*) FROM old_waits GROUP BY ALL"
    assert_same_rows(spark.sql(legacy_query).toDF(*expected.column_names), expected)
    assert collect_sorted_rows(
        spark.table("old_passages"), "converted_expected_arrival"
    ) == collect_sorted_rows(spark.table("passages"), "arrival_s")
    for report in ("hours", "positions", "segments"):
        run("show", report, "--output-dir", output_dir, "--now", "2020-03-22T16:30")
    run("expired", "--output-dir", output_dir)


def test_consumers_accept_template_and_publish_passages_as_csv(
    run, spark, tmp_path, output_dir
):
    envelope = make_envelope(
        make_payload(make_visit(delay=5, expected_arrival=0, stop_name="Gare, Nord"))
    )
    data_dir = write_tables(tmp_path / "data", envelopes=[envelope])
    template = tmp_path / "sample.json"
    template.write_text(make_payload(make_visit(delay=1)))
    options = (
        "--topic",
        data_dir,
        "--output-dir",
        output_dir,
        "--template",
        str(template),
    )
    run("follow", "passage_snapshots", *options, "--as-text", "--until-caught-up")
    published_df = spark.table("passages_text")
    assert collect_sorted_rows(published_df) == [
        ("j1", "Gare, Nord", "END", T0_S + 1005, None)
    ]
    assert all(path.endswith(".csv") for path in published_df.inputFiles())
    for job in MESSAGE_JOBS.keys() - {"message_archive"}:
        assert cli.build_parser().parse_args(["follow", job, *options]).template


def test_follow_runs_a_streaming_job(run, spark, tmp_path, output_dir):
    data_dir = write_tables(tmp_path / "data", stop_visits=[make_visit(delay=400)])
    path_args = (
        "--visits",
        f"{data_dir}/{{stop_visits.parquet}}",
        "--output-dir",
        output_dir,
    )
    run("follow", "delay_alerts", *path_args, "--until-caught-up")
    assert collect_sorted_rows(
        spark.table("delay_alerts"), "journey_ref", "opened_at"
    ) == [("j1", at(0))]


def test_job_parameters_are_exposed_as_cli_options(run, tmp_path):
    data_dir = write_tables(tmp_path / "data", stop_visits=[make_visit(delay=0)])
    board_df = run(
        "departure_board", data_dir, "--now", "2020-03-22T17:05+01:00", save="then"
    )
    assert collect_sorted_rows(board_df, "stop_ref", "journey_ref") == [("s1", "j1")]
    assert run("departure_board", data_dir, save="now").count() == 0
