"""Command-line interface: five live-feed commands, plus one for each job on stored tables."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from trackside.functions.times import as_utc
from trackside.plans.catalog import JOBS
from trackside.rail import dashboards, polling
from trackside.rail.legacy import create_legacy_view
from trackside.rail.passages import PASSAGES
from trackside.rail.positions import positions_at
from trackside.rail.waits import BY_DAY, BY_HOUR, WAITS, read_hours
from trackside.scratch import releasing_copies
from trackside.session import build_session
from trackside.sources.inputs import SCHEMAS, Inputs, stream_files
from trackside.sources.templates import read_template
from trackside.sources.topics import FolderTopic, KafkaTopic, RecordFolder, Topic
from trackside.sources.workspace import Workspace
from trackside.streaming.catalog import MESSAGE_JOBS, VISIT_JOBS
from trackside.streaming.consumer import Consumer, find_processed_digests
from trackside.streaming.freshness import FreshnessLog
from trackside.streaming.passages import PASSAGE_INTERVAL_S
from trackside.streaming.waits import WAIT_INTERVAL_S

_DATETIME_OPTION = {"type": datetime.fromisoformat, "metavar": "TIME"}

# argparse settings for each optional job parameter.
_JOB_OPTIONS = {
    "output_dir": {"help": "folder for the job's tables (default: a new one)"},
    "now": {
        **_DATETIME_OPTION,
        "default": None,
        "help": "moment of the report (default: the current time)",
    },
    "hours": {**_DATETIME_OPTION, "nargs": "+", "help": "starts of the hours to show"},
    "ordering_hour": {
        **_DATETIME_OPTION,
        "help": "start of the hour that orders the stations",
    },
    "arrived_since": {
        **_DATETIME_OPTION,
        "help": "merge the visits that arrived from then on",
    },
    "cuts": {
        **_DATETIME_OPTION,
        "nargs": "+",
        "help": "arrival times at which a new batch begins",
    },
    "n_batches": {
        "type": int,
        "help": "batches to cut the table into (default: by its size)",
    },
    "stop_at": {
        **_DATETIME_OPTION,
        "help": "arrival time at which the job is stopped and restarted",
    },
    "training_end": {
        **_DATETIME_OPTION,
        "help": "train on what came before, score what came after",
    },
    "saved_model": {
        "help": "score with the model in this folder instead of training one"
    },
    "days": {
        "type": date.fromisoformat,
        "nargs": "+",
        "help": "UTC dates (default: all)",
    },
    "allowances_s": {"type": int, "nargs": "+", "help": "watermark delays to try"},
    "step_s": {"type": int, "help": "seconds between two reports"},
    "template": {"help": "name of the template in schema_templates"},
    "as_text": {
        "action": "store_true",
        "help": "publish as quoted comma-delimited text",
    },
    "n_salts": {
        "type": int,
        "help": "tasks over which one call's predictions are spread",
    },
    "lateness_s": {
        "type": int,
        "help": "drop rows that are later than this, and release state",
    },
    "memory_s": {"type": int, "help": "forget journeys not heard of for this long"},
    "horizon_s": {
        "type": int,
        "help": "how long a prediction waits for its confirmation",
    },
    "longest_gap_s": {"type": int, "help": "a longer silence ends a session"},
    "n": {"type": int, "help": "number of stations per hour"},
}


def _topic(args: argparse.Namespace) -> Topic:
    if args.kafka:
        return KafkaTopic(args.kafka, args.topic)
    return RecordFolder(args.topic) if args.records else FolderTopic(args.topic)


def _schema(spark: SparkSession, args: argparse.Namespace) -> dict[str, StructType]:
    return {"schema": read_template(spark, args.template)} if "template" in args else {}


def _produce(spark: SparkSession, args: argparse.Namespace) -> None:
    inputs = Inputs(spark, args.data_dir)
    rejected_table = Workspace(spark, args.output_dir).table(polling.REJECTED_RESPONSES)
    idle_cutoff = datetime.now(UTC) - timedelta(seconds=args.settle_s)
    responses_df = polling.filter_finished_polls(
        inputs.read("stop_responses"), idle_cutoff
    )
    polling.produce(
        responses_df, inputs.read("monitored_stops"), _topic(args), rejected_table
    )


def _consume(spark: SparkSession, args: argparse.Namespace) -> None:
    topic = _topic(args)
    workspace = Workspace(spark, args.output_dir)
    consumer = Consumer(
        topic.stream(spark),
        workspace,
        **_schema(spark, args),
        as_text=args.as_text,
        wait_path=args.wait_path,
        passage_path=args.passage_path,
        wait_interval_s=args.wait_interval_s,
        passage_interval_s=args.passage_interval_s,
        wait_partition=args.wait_partition,
    )
    for output, view_name in zip(
        (consumer.waits, consumer.passages), args.legacy_views
    ):
        create_legacy_view(spark, output.table, view_name)
    freshness_probe = (
        FreshnessLog(topic, consumer, workspace).probe if args.log_freshness else None
    )
    consumer.run(args.until_caught_up, freshness_probe)


def _follow(spark: SparkSession, args: argparse.Namespace) -> None:
    workspace = Workspace(spark, args.output_dir)
    if args.job in MESSAGE_JOBS:
        build_job = MESSAGE_JOBS[args.job]
        stream_df = _topic(args).stream(spark)
    else:
        build_job = VISIT_JOBS[args.job]
        stream_df = stream_files(spark, args.visits, SCHEMAS["stop_visits"])
    job = build_job(
        stream_df,
        workspace,
        **_get_provided_options(build_job, args),
        **_schema(spark, args),
    )
    job.every(args.interval_s or job.interval_s).run(args.until_caught_up)


def _show(spark: SparkSession, args: argparse.Namespace) -> None:
    workspace = Workspace(spark, args.output_dir)
    now = as_utc(args.now or datetime.now(UTC))
    if args.sheet in ("positions", "segments"):
        positions_df = positions_at(
            workspace.stored(PASSAGES, args.passage_path).read(), now
        )
        report_df = (
            positions_df
            if args.sheet == "positions"
            else dashboards.segment_progress(positions_df)
        )
    else:
        hour = now.replace(minute=0, second=0)
        waits_df = read_hours(
            workspace.stored(WAITS, args.wait_path), args.hours and [*args.hours, hour]
        )
        if args.sheet == "hours":
            report_df = dashboards.build_hourly_report(waits_df, args.hours).orderBy(
                "window_start"
            )
        else:
            report_df = dashboards.build_station_report(waits_df, hour, args.hours)
            report_df = report_df.orderBy("station_rank", "window_start")
    _save_or_show(report_df, args)


def _list_expired(spark: SparkSession, args: argparse.Namespace) -> None:
    workspace = Workspace(spark, args.output_dir)
    for path in workspace.expired_versions():
        print(path)
    for (path,) in find_processed_digests(workspace).toLocalIterator():
        print(path)


def _run_job(
    job: Callable[..., DataFrame], spark: SparkSession, args: argparse.Namespace
) -> None:
    _save_or_show(job(spark, args.data_dir, **_get_provided_options(job, args)), args)


def _get_option_names(function: Callable) -> list[str]:
    return [
        name for name in inspect.signature(function).parameters if name in _JOB_OPTIONS
    ]


def _get_provided_options(
    function: Callable, args: argparse.Namespace
) -> dict[str, object]:
    return {
        name: getattr(args, name)
        for name in _get_option_names(function)
        if name in args
    }


def _save_or_show(df: DataFrame, args: argparse.Namespace) -> None:
    if args.save:
        df.write.parquet(args.save)
    else:
        df.show(truncate=40)


def _add_command(subparsers, name: str, function: Callable) -> argparse.ArgumentParser:
    """Add a subcommand that uses a job's docstring as help text and its parameters as options."""
    description = inspect.getdoc(function)
    parser = subparsers.add_parser(
        name, help=description.partition("\n")[0], description=description
    )
    for option in _get_option_names(function):
        settings = {"default": argparse.SUPPRESS, **_JOB_OPTIONS[option]}
        parser.add_argument(f"--{option.replace('_', '-')}", **settings)
    return parser


def _add_topic_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--topic", required=True, help="a folder, or with --kafka a topic's name"
    )
    parser.add_argument("--kafka", metavar="SERVERS", help="Kafka bootstrap servers")
    parser.add_argument(
        "--records", action="store_true", help="the folder holds Kafka records"
    )


def _add_template_option(parser: argparse.ArgumentParser) -> None:
    help_text = "JSON sample to infer the message schema from"
    parser.add_argument("--template", default=argparse.SUPPRESS, help=help_text)


def _add_stream_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--output-dir", required=True, help="folder for tables and checkpoints"
    )
    parser.add_argument(
        "--until-caught-up", action="store_true", help="stop when nothing waits"
    )


def _add_table_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--passage-path", help="folder of the passage table, if elsewhere"
    )
    parser.add_argument("--wait-path", help="folder of the wait table, if elsewhere")


def _add_save_option(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--save", help="write the result to this new folder as Parquet")


def _add_produce_command(subparsers) -> None:
    parser = subparsers.add_parser(
        "produce", help="Publish the poller's responses as messages."
    )
    _add_topic_options(parser)
    parser.add_argument("data_dir", help="folder of the response log and the stop list")
    parser.add_argument(
        "--output-dir", required=True, help="folder for the rejected responses"
    )
    help_text = (
        "hold a feed's latest poll back until it has logged nothing for this long"
    )
    parser.add_argument("--settle-s", type=float, default=120, help=help_text)
    parser.set_defaults(command=_produce)


def _add_consume_command(subparsers) -> None:
    parser = subparsers.add_parser(
        "consume", help="Keep the wait and passage tables from a topic."
    )
    _add_topic_options(parser)
    _add_stream_options(parser)
    _add_template_option(parser)
    _add_table_options(parser)
    parser.add_argument(
        "--daily",
        dest="wait_partition",
        action="store_const",
        const=BY_DAY,
        default=BY_HOUR,
        help="divide a new wait table by day and not by hour",
    )
    parser.add_argument(
        "--as-text", action="store_true", help="also publish both as text"
    )
    parser.add_argument("--wait-interval-s", type=float, default=WAIT_INTERVAL_S)
    parser.add_argument("--passage-interval-s", type=float, default=PASSAGE_INTERVAL_S)
    parser.add_argument(
        "--log-freshness", action="store_true", help="log backlog and table ages"
    )
    parser.add_argument(
        "--legacy-views",
        nargs=2,
        default=(),
        metavar=("WAITS", "PASSAGES"),
        help="also offer both tables under these names, with the old tables' column names",
    )
    parser.set_defaults(command=_consume)


def _add_show_command(subparsers) -> None:
    parser = subparsers.add_parser(
        "show", help="Compute a dashboard sheet from the consumer's tables."
    )
    parser.add_argument("sheet", choices=["stations", "hours", "positions", "segments"])
    parser.add_argument("--output-dir", required=True, help="the consumer's folder")
    _add_table_options(parser)
    parser.add_argument("--now", **_JOB_OPTIONS["now"])
    parser.add_argument("--hours", **_JOB_OPTIONS["hours"])
    _add_save_option(parser)
    parser.set_defaults(command=_show)


def _add_follow_command(subparsers) -> None:
    parser = subparsers.add_parser(
        "follow", help="Run one of the other streaming jobs live."
    )
    job_subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, build_job in (MESSAGE_JOBS | VISIT_JOBS).items():
        job_parser = _add_command(job_subparsers, name, build_job)
        if name in MESSAGE_JOBS:
            _add_topic_options(job_parser)
        else:
            job_parser.add_argument(
                "--visits", required=True, help="folder that visit files reach"
            )
        if "schema" in inspect.signature(build_job).parameters:
            _add_template_option(job_parser)
        _add_stream_options(job_parser)
        job_parser.add_argument(
            "--interval-s", type=float, help="seconds between two batches"
        )
    parser.set_defaults(command=_follow)


def _add_expired_command(subparsers) -> None:
    parser = subparsers.add_parser(
        "expired", help="List the stored paths that may be deleted."
    )
    parser.add_argument(
        "--output-dir", required=True, help="folder of tables and checkpoints"
    )
    parser.set_defaults(command=_list_expired)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = argparse.ArgumentParser(
        "trackside", epilog="Times are ISO 8601, by default in UTC."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    _add_produce_command(subparsers)
    _add_consume_command(subparsers)
    _add_show_command(subparsers)
    _add_follow_command(subparsers)
    _add_expired_command(subparsers)
    for name, job in JOBS.items():
        job_parser = _add_command(subparsers, name, job)
        job_parser.add_argument("data_dir", help="folder of the input tables")
        _add_save_option(job_parser)
        job_parser.set_defaults(command=partial(_run_job, job))
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Parse the arguments and run the selected command."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("trackside").setLevel(logging.INFO)
    with releasing_copies():
        args.command(spark or build_session(), args)
