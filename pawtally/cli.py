"""Command-line interface: ``python -m pawtally JOB --input DIR [--output DIR]``."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from typing import Any

from pyspark.sql import DataFrame

from pawtally import jobs
from pawtally.periods import Period
from pawtally.presets import Area, species_for_topic
from pawtally.session import build_session
from pawtally.sources.database import Database
from pawtally.sources.versioned import overwrite_table
from pawtally.streaming.runner import Pace

Job = Callable[..., DataFrame]


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    job = getattr(jobs, args.job)
    try:
        job_kwargs = _build_job_kwargs(job, args)
    except ValueError as error:
        parser.error(str(error))

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("pawtally").setLevel(logging.INFO)
    result = job(build_session(args.master), args.input, **job_kwargs)
    if args.output and "out_dir" not in job_kwargs:
        result = overwrite_table(result, f"{args.output}/{args.job}")
    result.show(args.show, truncate=60)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="pawtally",
        description="Load pet-listing and GIF feeds and report on them.",
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name in jobs.__all__:
        job = getattr(jobs, name)
        doc = inspect.getdoc(job)
        _add_arguments(
            subparsers.add_parser(name, help=doc.split("\n")[0], description=doc), job
        )
    return parser


def _add_arguments(subparser: argparse.ArgumentParser, job: Job) -> None:
    """Add the common arguments, plus job-specific ones based on the job's signature."""
    add = subparser.add_argument
    add(
        "--input",
        required=True,
        metavar="DIR",
        help="folder that holds the input tables",
    )
    add(
        "--output",
        metavar="DIR",
        help="folder to write to; reuse it to resume a load or stream",
    )
    add("--master", help="Spark master, such as local[8]")
    add(
        "--show",
        type=int,
        default=20,
        metavar="N",
        help="rows to print (default: %(default)s)",
    )

    parameters = inspect.signature(job).parameters
    if "period" in parameters:
        add("--start", metavar="DAY", help="first day of the period")
        add("--end", metavar="DAY", help="first day after the period")
    if "strict" in parameters:
        add(
            "--strict",
            action="store_true",
            help="fail if a key is staged in several versions",
        )
    if "pace" in parameters:
        add(
            "--files-per-batch",
            type=int,
            metavar="N",
            help="default: all waiting files",
        )
        add("--poll-every", metavar="INTERVAL", help="keep running, e.g. '1 hour'")
    if "search" in parameters:
        add(
            "--gif-topics",
            nargs="+",
            metavar="TOPIC",
            help="search terms (default: cat dog)",
        )
        add("--rating", help="content rating of the searches")
        add("--lang", help="language of the searches")
    if "request" in parameters:
        add(
            "--listing-topics",
            nargs="+",
            metavar="TOPIC",
            help="animal types (default: cat dog)",
        )
        add(
            "--published",
            nargs=2,
            metavar=("FROM", "BEFORE"),
            help="days of the listings to load",
        )
        add(
            "--near",
            nargs=3,
            type=float,
            metavar=("LAT", "LON", "MILES"),
            help="area to load",
        )
        add(
            "--max-pages",
            type=int,
            metavar="N",
            help="pages to load of each pull (default: all)",
        )
    if "responses_dir" in parameters:
        add(
            "--responses",
            metavar="DIR",
            help="default: gif_responses in the input folder",
        )
    if "terms" in parameters:
        add(
            "--terms",
            nargs="+",
            metavar="TERM",
            help="default: the stored GIFs' slug words",
        )
    if "database" in parameters:
        add(
            "--jdbc-url",
            metavar="URL",
            help="default: an embedded database (local runs only)",
        )


def _build_job_kwargs(job: Job, args: argparse.Namespace) -> dict[str, Any]:
    """Build the job's keyword arguments. Invalid dates fail here, before Spark starts."""
    parameters = inspect.signature(job).parameters
    job_kwargs: dict[str, Any] = {}
    if "out_dir" in parameters:
        job_kwargs["out_dir"] = args.output
    if "period" in parameters and (args.start or args.end):
        if not (args.start and args.end):
            raise ValueError("give both --start and --end, or neither")
        job_kwargs["period"] = Period.parse(args.start, args.end)
    if "strict" in parameters:
        job_kwargs["strict"] = args.strict
    if "pace" in parameters:
        job_kwargs["pace"] = Pace(args.files_per_batch, args.poll_every)
    if "search" in parameters:
        job_kwargs["search"] = _apply_overrides(
            parameters["search"].default,
            species_by_topic={
                topic: species_for_topic(topic) for topic in args.gif_topics or ()
            },
            rating=args.rating,
            lang=args.lang,
        )
    if "request" in parameters:
        job_kwargs["request"] = _apply_overrides(
            parameters["request"].default,
            topics=tuple(args.listing_topics or ()),
            published=args.published and Period.parse(*args.published),
            area=args.near and Area(*args.near),
            max_pages=args.max_pages,
        )
    if "responses_dir" in parameters:
        job_kwargs["responses_dir"] = args.responses
    if "terms" in parameters:
        job_kwargs["terms"] = args.terms
    if "database" in parameters and args.jdbc_url:
        job_kwargs["database"] = Database(args.jdbc_url)
    return job_kwargs


def _apply_overrides(defaults: Any, **overrides: Any) -> Any:
    """Return a copy of a job's default settings with CLI overrides, ignoring falsy values."""
    return replace(
        defaults, **{name: value for name, value in overrides.items() if value}
    )
