"""The command line: list the jobs, run one, or follow a live feed with the monitor."""

import argparse
import inspect
import logging
import signal
import threading
import tomllib
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame

from earshot import plans, streaming
from earshot.config import MonitorConfig
from earshot.session import build_session
from earshot.sinks.stores import StoredTables
from earshot.sources import schemas
from earshot.sources.feed import parse_posts_and_heartbeats
from earshot.sources.tables import FORMATS, Tables, stream_files
from earshot.streaming.heartbeats import add_wall_clock_heartbeats
from earshot.streaming.job import StreamJob
from earshot.streaming.monitor import MentionMonitor

logger = logging.getLogger(__name__)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: getattr(package, name)
    for package in (streaming, plans)
    for name in package.__all__
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse `argv` (the process arguments by default) and run the selected command."""
    logging.basicConfig(format="%(asctime)s %(levelname)s: %(message)s")
    logging.getLogger("earshot").setLevel(logging.INFO)
    arguments = _parser().parse_args(argv)
    arguments.command(arguments)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="earshot", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    subparsers.add_parser("jobs", help="list the jobs").set_defaults(command=_list_jobs)

    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument(
        "--data", required=True, help="folder of the input tables"
    )
    common_parser.add_argument(
        "--config", help="TOML file with the brand terms and other settings"
    )

    run_parser = subparsers.add_parser(
        "run", parents=[common_parser], help="run one job over stored tables"
    )
    run_parser.add_argument("job", choices=JOBS, metavar="JOB")
    run_parser.add_argument(
        "--save", help="new folder for the result; without it, rows are printed"
    )
    run_parser.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a parameter of the job in TOML form, such as top=5 or days=[2024-03-08]",
    )
    run_parser.set_defaults(command=_run_job)

    monitor_parser = subparsers.add_parser(
        "monitor", parents=[common_parser], help="follow a live feed"
    )
    monitor_parser.add_argument(
        "--inbox", required=True, help="folder in which files of posts land"
    )
    monitor_parser.add_argument(
        "--format", choices=FORMATS, default="parquet", help="of those files"
    )
    monitor_parser.add_argument(
        "--raw", action="store_true", help="they hold raw feed lines, not posts"
    )
    monitor_parser.add_argument(
        "--stores", help="folder of the stored catalogue and rules to follow"
    )
    monitor_parser.add_argument(
        "--output", required=True, help="folder for tables, log and state"
    )
    monitor_parser.add_argument(
        "--run", default="main", help="a new name resets means and watch list"
    )
    monitor_parser.add_argument(
        "--once", action="store_true", help="stop when the inbox is worked off"
    )
    monitor_parser.add_argument(
        "--wall-clock",
        type=int,
        metavar="SECONDS",
        help="close a bucket this long after its end, even if no later post has arrived",
    )
    monitor_parser.set_defaults(command=_run_monitor)
    return parser


def _list_jobs(arguments: argparse.Namespace) -> None:
    for name, job in JOBS.items():
        print(f"{name}: {inspect.getdoc(job).splitlines()[0]}")


def _run_job(arguments: argparse.Namespace) -> None:
    job = JOBS[arguments.job]
    options = tomllib.loads("\n".join(arguments.set))
    accepted_params = list(inspect.signature(job).parameters)[2:]
    if arguments.config and "config_file" in accepted_params:
        options["config_file"] = arguments.config
    elif arguments.config:
        options["config"] = MonitorConfig.load(arguments.config)
    if unknown_params := sorted(options.keys() - accepted_params):
        raise SystemExit(
            f"{arguments.job} does not take {unknown_params}; it takes {accepted_params}"
        )

    result = job(build_session(), arguments.data, **options)
    if arguments.save:
        result.write.parquet(arguments.save)
    else:
        result.show(truncate=60)


def _run_monitor(arguments: argparse.Namespace) -> None:
    config = MonitorConfig.load(arguments.config)
    spark = build_session()
    tables = source_tables = Tables(spark, arguments.data)
    if arguments.stores:
        tables = StoredTables(spark, arguments.data, arguments.stores)
        tables.start_from(source_tables)
        config = replace(config, follow_edit_logs=True)
    monitor = MentionMonitor(tables, config, arguments.output, arguments.run)
    schema = schemas.FEED_LINES if arguments.raw else schemas.POSTS
    input_stream = stream_files(spark, arguments.inbox, schema, arguments.format)
    posts = parse_posts_and_heartbeats(input_stream) if arguments.raw else input_stream
    if arguments.wall_clock is not None:
        posts = add_wall_clock_heartbeats(posts, arguments.wall_clock)
    if arguments.once:
        monitor.catch_up(posts)
    else:
        _run_until_signalled(monitor, posts, config.bucket_seconds)


def _run_until_signalled(
    job: StreamJob, posts: DataFrame, interval_seconds: int
) -> None:
    stop_requested = threading.Event()
    for signum in (signal.SIGINT, signal.SIGTERM):
        signal.signal(signum, lambda *_: stop_requested.set())
    running_job = job.start(posts, interval_seconds)
    logger.info("following the feed; outputs are in %s", job.folder)
    while not stop_requested.is_set():
        running_job.wait(seconds=1)
    logger.info("finishing what was received")
    running_job.stop()
