"""Command-line interface with one subcommand per job."""

from __future__ import annotations

import argparse
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from forgepulse.catalog import QUERIES, configure_query
from forgepulse.dashboard.panels import DEFAULT_TOP_N
from forgepulse.dashboard.report import TOP_N_CHOICES, DashboardReport
from forgepulse.jobs.current import IncrementalRollups
from forgepulse.jobs.daily_rollup import run_daily_rollup
from forgepulse.jobs.fetch import download_month
from forgepulse.jobs.late_files import FullRefresh, read_new_events
from forgepulse.jobs.publish import RollupUnavailable
from forgepulse.periods import DEFAULT_MONTH, Period
from forgepulse.plans.rollups import REPO_DAILY, USER_DAILY
from forgepulse.quality.lines import quarantine
from forgepulse.session import session_scope
from forgepulse.sources.dataset import write_dataset
from forgepulse.sources.formats import ALL_FORMATS, PARQUET
from forgepulse.sources.raw_folder import RawFolder, exclude_corrupt_files
from forgepulse.streaming.events import IngestEvents, DeduplicateEvents
from forgepulse.streaming.rollups import (
    FinalizeDailyTotals,
    LiveDashboard,
    LiveRollup,
    LiveStarRanking,
)
from forgepulse.streaming.sessions import UserSessions
from forgepulse.streaming.windows import HourlyTrend, StarBursts

# This stream updates the dashboard's rollups. The other streams write to their own tables.
DASHBOARD_STREAM = "rollups"
STREAMS = {
    "ingest": IngestEvents,
    "dedup": DeduplicateEvents,
    "repo-daily": partial(LiveRollup, rollup=REPO_DAILY),
    "user-daily": partial(LiveRollup, rollup=USER_DAILY),
    "top-repos": LiveStarRanking,
    "day-close": FinalizeDailyTotals,
    "hourly-trend": HourlyTrend,
    "star-bursts": StarBursts,
    "sessions": UserSessions,
}

_PATH_ERROR_CLASSES = ("PATH_NOT_FOUND", "PATH_ALREADY_EXISTS")


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = _parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        with session_scope() as spark:
            args.run(spark, args)
    except RollupUnavailable as error:
        print(error, file=sys.stderr)
        return 1
    except AnalysisException as error:
        if error.getCondition() not in _PATH_ERROR_CLASSES:
            raise
        print(error, file=sys.stderr)
        return 1
    return 0


def _run_fetch(spark: SparkSession, args: argparse.Namespace) -> None:
    """Download the hourly files of a month that the raw folder lacks."""
    download_month(
        spark, args.base_url, args.raw_dir, args.month, args.connections, args.runs
    )


def _run_rollup(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild both daily rollups from the raw folder, as CSV, Parquet and Delta."""
    roots = {
        f.name: vars(args)[f"{f.name}_dir"] or f.folder(args.output_dir)
        for f in ALL_FORMATS
    }
    run_daily_rollup(args.raw_dir, roots, spark, broken_list=args.broken_list)


def _run_dashboard(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print the totals, rankings and trend of the current rollups, or save them as Parquet."""
    root = {PARQUET.name: args.parquet_dir} if args.parquet_dir else args.output_dir
    report = DashboardReport(spark, root, args.start, args.end, args.top)
    if args.save:
        report.cells().write.parquet(args.save)
    else:
        print(report.render())


def _run_refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Land the raw folder's new files, then rebuild both rollups from all that has landed."""
    folder = RawFolder(spark, args.raw_dir)
    if folder.has_input():
        job = FullRefresh(spark, args.output_dir)
        job.refresh(read_new_events(folder, job.deliveries, args.broken_list))


def _run_merge(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge the raw folder's new files into both rollups, stored by date."""
    folder = RawFolder(spark, args.raw_dir)
    if folder.has_input():
        job = IncrementalRollups(spark, args.output_dir)
        job.merge(read_new_events(folder, job.deliveries, args.broken_list))


def _run_quarantine(spark: SparkSession, args: argparse.Namespace) -> None:
    """Store the raw folder's lines that yield no event, and count them by reason."""
    folder = RawFolder(spark, args.raw_dir)
    if folder.has_input():
        valid_files, _ = exclude_corrupt_files(folder, args.broken_list)
        quarantine(valid_files.lines(), f"{args.output_dir}/quarantine").groupBy(
            "reason"
        ).count().show()


def _run_stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a streaming job over the raw folder, resuming where it last stopped."""
    folder = RawFolder(spark, args.raw_dir)
    if folder.has_input() or args.every:
        jobs = STREAMS | {
            DASHBOARD_STREAM: partial(LiveDashboard, output_root=args.output_dir)
        }
        job = jobs[args.job](spark, f"{args.output_dir}/streams/{args.job}")
        hidden_files_dir = f"{job.folder}/hidden_files"
        raw_events = folder.event_stream(hidden_files_dir, args.files_per_batch)
        job.run(
            raw_events, args.every, chore=partial(folder.copy_hidden, hidden_files_dir)
        )


def _run_load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Parse the raw folder once into a new dataset folder, for the queries to read."""
    folder = RawFolder(spark, args.raw_dir)
    if folder.has_input():
        valid_files, _ = exclude_corrupt_files(folder, args.broken_list)
        write_dataset(valid_files, args.data_dir, args.with_lines)


def _run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a query on a dataset folder; print its first rows, or save all as Parquet."""
    result = configure_query(args.name, args.set)(spark, args.data_dir)
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(truncate=False)


def _parse_args(argv: Sequence[str] | None) -> argparse.Namespace:
    """Parse and validate the arguments before a Spark session is started."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    try:
        if args.run is _run_fetch:
            Period.month(args.month)
        if args.run is _run_query:
            configure_query(args.name, args.set)
    except ValueError as error:
        parser.error(str(error))
    return args


def _build_parser() -> argparse.ArgumentParser:
    raw_opts, read_opts, output_opts, data_opts, save_opts = (
        argparse.ArgumentParser(add_help=False) for _ in range(5)
    )
    raw_opts.add_argument(
        "--raw-dir", default="data/raw", help="folder of hourly .json.gz files"
    )
    read_opts.add_argument(
        "--broken-list",
        metavar="PATH",
        help="leave out broken gzip files, and name them here",
    )
    output_opts.add_argument(
        "--output-dir", default="data/output", help="root of the stored tables"
    )
    data_opts.add_argument(
        "--data-dir", default="data/tables", help="dataset folder of Parquet tables"
    )
    save_opts.add_argument(
        "--save", metavar="PATH", help="new folder to write the result to"
    )

    parser = argparse.ArgumentParser(
        prog=__package__, description=sys.modules[__package__].__doc__
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, run: Callable, *parents: argparse.ArgumentParser
    ) -> Callable:
        subparser = subparsers.add_parser(
            name, parents=parents, help=run.__doc__, description=run.__doc__
        )
        subparser.set_defaults(run=run)
        return subparser.add_argument

    add_arg = add_command("fetch", _run_fetch, raw_opts)
    add_arg(
        "--base-url",
        required=True,
        help="address under which the hourly files are served",
    )
    add_arg("--month", default=DEFAULT_MONTH, help="yyyy-MM (default: %(default)s)")
    add_arg(
        "--connections",
        type=int,
        default=8,
        help="downloads at a time (default: %(default)s)",
    )
    add_arg(
        "--runs",
        type=int,
        default=1,
        help="how often to try a file (default: %(default)s)",
    )

    add_arg = add_command("rollup", _run_rollup, raw_opts, read_opts, output_opts)
    for name in (fmt.name for fmt in ALL_FORMATS):
        add_arg(
            f"--{name}-dir",
            help=f"folder of the {name} copies (default: OUTPUT_DIR/{name})",
        )

    add_arg = add_command("dashboard", _run_dashboard, output_opts, save_opts)
    add_arg(
        "--parquet-dir",
        help="folder of the Parquet copies, if they have one of their own",
    )
    add_arg("--start", type=date.fromisoformat, help="first day; needs --end")
    add_arg("--end", type=date.fromisoformat, help="last day; needs --start")
    add_arg(
        "--top",
        type=int,
        choices=TOP_N_CHOICES,
        default=DEFAULT_TOP_N,
        help="ranking length",
    )

    add_command("refresh", _run_refresh, raw_opts, read_opts, output_opts)
    add_command("merge", _run_merge, raw_opts, read_opts, output_opts)
    add_command("quarantine", _run_quarantine, raw_opts, read_opts, output_opts)

    add_arg = add_command("stream", _run_stream, raw_opts, output_opts)
    add_arg("job", choices=[DASHBOARD_STREAM, *STREAMS])
    add_arg(
        "--every", help="keep running, and look for files this often, e.g. '5 minutes'"
    )
    add_arg(
        "--files-per-batch",
        type=int,
        help="most files in one batch (default: all new ones)",
    )

    add_arg = add_command("load", _run_load, raw_opts, read_opts, data_opts)
    add_arg(
        "--with-lines",
        action="store_true",
        help="keep the text too, for the line audits",
    )

    add_arg = add_command("query", _run_query, data_opts, save_opts)
    add_arg("name", choices=sorted(QUERIES), metavar="NAME", help="one of: %(choices)s")
    add_arg(
        "--set",
        action="append",
        default=[],
        metavar="ARGUMENT=VALUE",
        help="an optional argument of the query, e.g. n=5 or period=2024-01-01..2024-01-07",
    )
    return parser
