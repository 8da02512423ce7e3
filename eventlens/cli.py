"""Command-line interface: ``python -m eventlens <command> --help``."""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from eventlens.folders import Workspace
from eventlens.operators.windows import Sliding
from eventlens.plans import (
    estimates,
    fleet,
    history,
    ingest,
    models,
    network,
    reconciliation,
    refresh,
    revenue,
    timeliness,
    words,
)
from eventlens.session import build_session
from eventlens.sources.feeds import LAYOUTS, InvalidRecordError
from eventlens.sources.tables import read_table, write_table
from eventlens.sources.text_files import read_numbered_lines
from eventlens.streaming import files as live_files
from eventlens.streaming import fleet as live_fleet
from eventlens.streaming import pairing as live_pairing
from eventlens.streaming import replay, settlement, shipments
from eventlens.streaming import words as live_words
from eventlens.streaming.runner import Run

# Maps each command to its streaming job and the landing directories it reads.
STREAMING_JOBS = {
    "count-words": (live_words.count_words, ["lines"]),
    "count-words-by-wall-clock": (live_words.count_words_by_wall_clock, ["files"]),
    "rank-words": (live_words.rank_words, ["lines"]),
    "rank-words-by-wall-clock": (live_words.rank_words_by_wall_clock, ["files"]),
    "estimate-distinct-words": (live_words.estimate_distinct_words, ["lines"]),
    "track-word-totals": (live_words.track_word_totals, ["lines"]),
    "ingest-text-files": (live_words.ingest_text_files, ["files"]),
    "load-feeds": (live_files.load_feeds, ["fares", "rides"]),
    "rank-drivers": (live_files.rank_drivers, ["fares", "rides"]),
    "publish-leaderboards": (shipments.publish_leaderboards, ["fares", "rides"]),
    "pair-and-settle": (settlement.pair_and_settle, ["fares", "rides"]),
    "pair-feeds": (live_pairing.pair_feeds, ["fares", "rides"]),
    "join-feeds": (live_pairing.join_feeds, ["fares", "rides"]),
    "rank-drivers-live": (live_pairing.rank_drivers_live, ["fares", "rides"]),
    "drop-repeated-fares": (live_fleet.drop_repeated_fares, ["fares"]),
    "group-shifts": (live_fleet.group_shifts, ["fares"]),
    "track-revenue": (live_fleet.track_revenue, ["fares"]),
    "alert-on-open-rides": (live_fleet.alert_on_open_rides, ["rides"]),
    "track-taxis": (live_fleet.track_taxis, ["rides"]),
}

_QUERY_MODULES = (
    estimates,
    fleet,
    history,
    ingest,
    models,
    network,
    reconciliation,
    refresh,
    replay,
    revenue,
    timeliness,
    words,
)


def get_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public jobs that require only ``spark`` and ``data_dir``, keyed by name."""
    return {
        name: job
        for module in _QUERY_MODULES
        for name, job in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and _get_required_parameters(job) == ["spark", "data_dir"]
    }


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = _parser().parse_args(argv)
    try:
        args.action(SparkSession.getActiveSession() or build_session(args.master), args)
    except InvalidRecordError as error:
        print(error, file=sys.stderr)
        return 1
    return 0


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="eventlens", description="Taxi and text feed analytics."
    )
    parser.add_argument("--master", help="the Spark master, if not set by spark-submit")
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, help_source: Callable, action: Callable, *input_options: str
    ):
        subparser = subparsers.add_parser(
            name,
            help=_get_docstring_summary(help_source),
            description=inspect.getdoc(help_source),
        )
        subparser.set_defaults(action=action)
        for option in (*input_options, "output"):
            subparser.add_argument(f"--{option}", required=True, metavar="FOLDER")
        return subparser

    query_parser = add_command("query", _run_query, _run_query, "data")
    query_parser.formatter_class = argparse.RawDescriptionHelpFormatter
    query_parser.epilog = "\n".join(
        f"{name}: {_get_docstring_summary(job)}"
        for name, job in sorted(get_queries().items())
    )
    query_parser.add_argument("name", choices=get_queries(), metavar="name")

    load_parser = add_command("load-feed", ingest.load_feed, _load_feed, "files")
    load_parser.add_argument("feed", choices=[layout.feed for layout in LAYOUTS])
    add_command("load-strictly", ingest.load_strictly, _load_strictly, "fares", "rides")
    add_command("merge-fares", refresh.merge_fare_lines, _merge_fares, "files")
    add_command(
        "load-fare-history", history.load_fare_history, _load_fare_history, "data"
    )
    add_command("settle-pairs", settlement.settle_pairs, _settle_pairs)
    refresh_parser = add_command(
        "refresh-revenue", refresh.refresh_revenue, _refresh_revenue, "data"
    )
    refresh_parser.add_argument(
        "--through", required=True, type=date.fromisoformat, metavar="YYYY-MM-DD"
    )

    for name, (job, landing_options) in STREAMING_JOBS.items():
        stream_parser = add_command(
            name, job, _run_streaming_job, *landing_options, "checkpoint"
        )
        stream_parser.set_defaults(job=job, landings=landing_options)
        _add_run_options(stream_parser)
        _add_job_options(stream_parser, job)
    return parser


def _add_run_options(parser: argparse.ArgumentParser) -> None:
    mode_group = parser.add_mutually_exclusive_group()
    mode_group.add_argument(
        "--final", action="store_true", help="the input has ended: emit the rest"
    )
    mode_group.add_argument(
        "--every", type=_parse_seconds, metavar="SECONDS", help="keep running"
    )
    limit_group = parser.add_mutually_exclusive_group()
    limit_group.add_argument(
        "--max-files", type=int, metavar="N", help="per feed and micro-batch"
    )
    limit_group.add_argument(
        "--max-bytes", type=int, metavar="N", help="per feed and micro-batch"
    )
    parser.add_argument(
        "--disorder",
        type=_parse_seconds,
        default=timedelta(0),
        metavar="SECONDS",
        help="how far out of arrival order rows may land",
    )


def _add_job_options(parser: argparse.ArgumentParser, job: Callable) -> None:
    """Add CLI options for job-specific parameters, using the defaults from the job's signature."""
    duration_kwargs = {"type": _parse_seconds, "metavar": "SECONDS"}
    options = {
        "strict": (
            "--strict",
            "fail at the first invalid line",
            {"action": "store_true"},
        ),
        "n": ("--top", "places per ranking", {"type": int}),
        "holdout": (
            "--holdout",
            "leave out one ride id in so many; 0 keeps all",
            {"type": int},
        ),
        "window": (
            "--window",
            "in seconds",
            {"type": _parse_window, "metavar": "SIZE/SLIDE"},
        ),
        "timeout": (
            "--timeout",
            "how long a record waits for its partner",
            duration_kwargs,
        ),
        "lateness": (
            "--lateness",
            "how long after its end a window stays open",
            duration_kwargs,
        ),
        "lanes": ("--lanes", "tasks that share a burst of one ride id", {"type": int}),
    }
    job_parameters = [
        parameter
        for parameter in inspect.signature(job).parameters.values()
        if parameter.name in options
    ]
    for parameter in job_parameters:
        flag, help_text, kwargs = options[parameter.name]
        parser.add_argument(
            flag,
            dest=parameter.name,
            default=parameter.default,
            help=help_text,
            **kwargs,
        )
    parser.set_defaults(job_options=[parameter.name for parameter in job_parameters])


def _run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a job over recorded tables and store its result as the table <output>/result."""
    job = get_queries()[args.name]
    options = (
        {"output": args.output} if "output" in inspect.signature(job).parameters else {}
    )
    write_table(job(spark, args.data, **options), args.output, "result").show(
        truncate=60
    )


def _load_feed(spark: SparkSession, args: argparse.Namespace) -> None:
    layout = next(layout for layout in LAYOUTS if layout.feed == args.feed)
    ingest.load_feed(spark, args.files, layout, args.output)


def _load_strictly(spark: SparkSession, args: argparse.Namespace) -> None:
    ingest.load_strictly(spark, args.fares, args.rides, args.output)


def _merge_fares(spark: SparkSession, args: argparse.Namespace) -> None:
    with Workspace(spark, "lines") as workspace:
        refresh.merge_fare_lines(
            read_numbered_lines(spark, args.files, workspace), args.output
        )


def _load_fare_history(spark: SparkSession, args: argparse.Namespace) -> None:
    history.load_fare_history(read_table(spark, args.data, "taxi_fares"), args.output)


def _settle_pairs(spark: SparkSession, args: argparse.Namespace) -> None:
    settlement.settle_pairs(spark, args.output)


def _refresh_revenue(spark: SparkSession, args: argparse.Namespace) -> None:
    refresh.refresh_revenue(
        read_table(spark, args.data, "taxi_fares"), args.output, args.through
    )


def _run_streaming_job(spark: SparkSession, args: argparse.Namespace) -> None:
    run_config = Run(**{field.name: getattr(args, field.name) for field in fields(Run)})
    options = {name: getattr(args, name) for name in args.job_options}
    args.job(
        spark,
        *(getattr(args, landing_option) for landing_option in args.landings),
        run_config,
        **options,
    )


def _parse_seconds(text: str) -> timedelta:
    return timedelta(seconds=float(text))


def _parse_window(text: str) -> Sliding:
    size, _, slide = text.partition("/")
    return Sliding(_parse_seconds(size), _parse_seconds(slide or size))


def _get_docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]


def _get_required_parameters(function: Callable) -> list[str]:
    parameters = inspect.signature(function).parameters.values()
    return [
        parameter.name
        for parameter in parameters
        if parameter.default is inspect.Parameter.empty
    ]
