"""Command-line interface for running streaming jobs and queries over stored tables."""

from __future__ import annotations

import argparse
import dataclasses
import importlib
import inspect
import json
import logging
import pkgutil
import re
from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from footfall import plans
from footfall.session import build_session
from footfall.sinks.scratch import materialize_parquet
from footfall.sources.feeds import EARLIEST, LATEST, Feed, FileFeed, TopicFeed
from footfall.sources.offsets import Subscription
from footfall.streaming import (
    ads,
    billing,
    consumers,
    ingestion,
    logins,
    matching,
    rankings,
    totals,
    traffic,
)
from footfall.streaming.job import JobError, StreamJob

JOBS: dict[str, type[StreamJob]] = {
    "ingest-behavior": ingestion.IngestBehaviorJob,
    "ingest-behavior-topic": ingestion.IngestBehaviorTopicJob,
    "ingest-access-log": ingestion.IngestAccessLogJob,
    "ingest-ad-clicks": ingestion.IngestAdClicksJob,
    "ingest-logins": ingestion.IngestLoginsJob,
    "consumer-groups": consumers.ConsumerGroupsJob,
    "hot-items": rankings.HotItemsJob,
    "hot-items-from-lines": rankings.HotItemsFromLinesJob,
    "landed-hot-items": rankings.LandedHotItemsJob,
    "hot-pages": rankings.HotPagesJob,
    "live-page-reports": rankings.LivePageReportsJob,
    "page-view-counts": traffic.PageViewCountsJob,
    "unique-visitors": traffic.UniqueVisitorsJob,
    "bitmap-visitors": traffic.BitmapVisitorsJob,
    "sliding-visitors": traffic.SlidingVisitorsJob,
    "approx-visitors": traffic.ApproxVisitorsJob,
    "ad-statistics": ads.AdStatisticsJob,
    "ad-blacklist": ads.AdBlacklistJob,
    "ad-billing": billing.AdBillingJob,
    "login-fail": logins.LoginFailJob,
    "login-sequence": logins.LoginSequenceJob,
    "login-lockouts": logins.LoginLockoutJob,
    "abandoned-carts": matching.AbandonedCartsJob,
    "clicks-after-view": matching.ClicksAfterViewJob,
    "running-sum": totals.RunningSumJob,
    "key-totals": totals.KeyTotalsJob,
}

_DURATION_UNITS = {
    "ms": "milliseconds",
    "s": "seconds",
    "m": "minutes",
    "h": "hours",
    "d": "days",
}


def parse_duration(text: str) -> timedelta:
    """Parse a duration such as ``500ms``, ``5s``, ``10m``, ``1h`` or ``2d``."""
    match = re.fullmatch(rf"(\d+(?:\.\d+)?)({'|'.join(_DURATION_UNITS)})", text)
    if match is None:
        raise argparse.ArgumentTypeError(
            f"{text!r} is not a duration such as 500ms, 5s or 1h"
        )
    return timedelta(**{_DURATION_UNITS[match[2]]: float(match[1])})


def format_duration(duration: timedelta) -> str:
    """Format a duration for :func:`parse_duration`, in the largest unit that divides it evenly."""
    counts = {
        unit: duration / timedelta(**{name: 1})
        for unit, name in _DURATION_UNITS.items()
    }
    unit = next((unit for unit in reversed(counts) if counts[unit].is_integer()), "ms")
    return f"{counts[unit]:g}{unit}"


def parse_offsets(text: str) -> str | dict[int, int]:
    """Parse ``latest``, ``earliest``, or per-partition starting offsets such as ``0:150,1:98``."""
    if text in (EARLIEST, LATEST):
        return text
    if not re.fullmatch(r"\d+:\d+(,\d+:\d+)*", text):
        raise argparse.ArgumentTypeError(
            f"{text!r} is not latest, earliest or like 0:150,1:98"
        )
    return dict(map(int, pair.split(":")) for pair in text.split(","))


# The argparse options for a job setting, keyed by the type annotation of its field.
_SETTING_OPTIONS = {
    "int": {"type": int},
    "str": {"type": str},
    "bool": {"action": "store_true"},
    "timedelta": {"type": parse_duration, "metavar": "DURATION"},
    "str | None": {"type": str, "metavar": "PATH"},
    "Mapping[str, Mapping[int, int]] | None": {"type": json.loads, "metavar": "JSON"},
    "Feed": {"type": FileFeed, "metavar": "PATH", "required": True},
}
_SETTING_HELP = {
    "console_rows": "print this many rows of whatever each batch writes",
    "strict": "fail on a malformed line instead of setting it aside",
    "zone": "the time zone of access log times and of reports",
    "window": "the length of a window",
    "slide": "the time from one window to the next",
    "disorder": "how long to wait for rows that are out of order",
    "lateness": "how much longer late rows may revise a published window",
    "top": "the number of places in a ranking",
    "size_log2": "the bits in a bitmap, as a power of two",
    "cap": "the clicks that one user may make on one ad in a day",
    "within": "the time within which two events match",
    "successes": "the successes that the longer form of the sequence holds",
    "failures": "the failures in a row that raise a lockout",
    "committed": "the Parquet table of the offsets that the groups have committed so far",
    "starting_offsets": 'offsets that prevail over those, as in {"group": {"0": 1500}}',
    "behavior_feed": "the Parquet file or folder in which the views arrive",
}


def find_queries() -> dict[str, Callable[..., DataFrame]]:
    """Discover the public functions in :mod:`footfall.plans` that take ``spark, data_dir``."""
    queries = {}
    for module_info in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}."):
        module = importlib.import_module(module_info.name)
        for name, query in inspect.getmembers(module, inspect.isfunction):
            is_public = query.__module__ == module_info.name and not name.startswith(
                "_"
            )
            if is_public and list(inspect.signature(query).parameters)[:2] == [
                "spark",
                "data_dir",
            ]:
                queries[name] = query
    return queries


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with a subcommand for each job and query. Job settings become options."""
    parser = argparse.ArgumentParser(prog="footfall", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    job_parser = subparsers.add_parser("job", help="run a streaming job")
    job_subparsers = job_parser.add_subparsers(required=True, metavar="JOB")
    for name, job_cls in JOBS.items():
        _add_job_options(
            job_subparsers.add_parser(name, **_get_help_kwargs(job_cls)), job_cls
        )
    query_parser = subparsers.add_parser(
        "query", help="run a query over a folder of stored tables"
    )
    query_subparsers = query_parser.add_subparsers(required=True, metavar="QUERY")
    for name, query in find_queries().items():
        subparser = query_subparsers.add_parser(name, **_get_help_kwargs(query))
        subparser.add_argument("--data", required=True, help="the folder of the tables")
        subparser.add_argument(
            "--output", help="a new folder for the result and what else it stores"
        )
        subparser.set_defaults(run=_run_query, query=query)
    return parser


def _get_help_kwargs(obj: object) -> dict[str, str]:
    docstring = inspect.getdoc(obj)
    return {"help": docstring.splitlines()[0], "description": docstring}


def _get_setting_fields(job_cls: type[StreamJob]) -> list[dataclasses.Field]:
    return [field for field in dataclasses.fields(job_cls) if field.kw_only]


def _add_job_options(parser: argparse.ArgumentParser, job_cls: type[StreamJob]) -> None:
    source_group = parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--input", help="a Parquet file, or a folder in which they arrive"
    )
    source_group.add_argument(
        "--text", help="the same for plain log files, if the job reads lines"
    )
    source_group.add_argument(
        "--kafka",
        nargs=3,
        metavar=("BROKERS", "TOPIC", "GROUP"),
        help="if the job reads messages",
    )
    parser.add_argument(
        "--subscribe",
        nargs=2,
        metavar=("GROUP", "FOLDER"),
        help="read messages from the group's offsets in this commit log, and commit new ones to it",
    )
    parser.add_argument(
        "--start",
        type=parse_offsets,
        default=LATEST,
        metavar="OFFSETS",
        help="where a group without offsets begins: latest (the default), earliest, or 0:150,1:98",
    )
    parser.add_argument(
        "--output", required=True, help="the folder of the job's tables"
    )
    parser.add_argument(
        "--checkpoint", required=True, help="the folder from which it resumes"
    )
    parser.add_argument(
        "--batch-limit", type=int, help="the most files, or messages, per batch"
    )
    parser.add_argument(
        "--until",
        choices=("caught-up", "finished", "stopped"),
        default="caught-up",
        help="stop after what has arrived (the default); do so and close all windows; or run on",
    )
    parser.add_argument(
        "--every",
        type=parse_duration,
        default="1s",
        help="the pace of batches when running on",
    )
    for field in _get_setting_fields(job_cls):
        default = None if field.default is dataclasses.MISSING else field.default
        display_default = (
            format_duration(default) if isinstance(default, timedelta) else default
        )
        parser.add_argument(
            f"--{field.name.replace('_', '-')}",
            default=default,
            help=_SETTING_HELP[field.name]
            + (f" (default: {display_default})" if default else ""),
            **_SETTING_OPTIONS[field.type],
        )
    parser.set_defaults(run=_run_job, job=job_cls)


def _build_source(arguments: argparse.Namespace) -> Feed:
    if arguments.kafka:
        source = TopicFeed(*arguments.kafka, arguments.start, arguments.batch_limit)
    else:
        path = arguments.text or arguments.input
        source = FileFeed(
            path, text=bool(arguments.text), batch_limit=arguments.batch_limit
        )
    if arguments.subscribe:
        return Subscription(source, *arguments.subscribe, arguments.start)
    return source


def _run_job(spark: SparkSession, arguments: argparse.Namespace) -> None:
    settings = {
        field.name: getattr(arguments, field.name)
        for field in _get_setting_fields(arguments.job)
    }
    job = arguments.job(
        spark,
        _build_source(arguments),
        arguments.output,
        arguments.checkpoint,
        **settings,
    )
    if arguments.until == "stopped":
        job.start(arguments.every).awaitTermination()
    elif arguments.until == "finished":
        job.finish()
    else:
        job.catch_up()


def _run_query(spark: SparkSession, arguments: argparse.Namespace) -> None:
    accepts_output = "output" in inspect.signature(arguments.query).parameters
    query_kwargs = {"output": arguments.output} if accepts_output else {}
    result = arguments.query(spark, arguments.data, **query_kwargs)
    if arguments.output:
        result = materialize_parquet(result, f"{arguments.output}/result")
    result.show(truncate=False)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Parse the arguments and run the command, creating a Spark session if none is given."""
    arguments = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("footfall").setLevel(logging.INFO)
    try:
        arguments.run(spark or build_session("footfall"), arguments)
    except JobError as error:
        raise SystemExit(f"footfall: {error}") from None
