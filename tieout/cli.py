"""Run a job and show or save its result."""

import argparse
import inspect
import logging
from collections.abc import Mapping, Sequence
from datetime import date, datetime
from typing import Any, get_args, get_origin

from tieout.jobs.registry import JOBS, Job
from tieout.session import build_session

PARSERS = {
    str: str,
    int: int,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
}

# Parameters that identify what to query. They never fall back to a job's example default.
SUBJECT_PARAMETERS = ("portfolio", "account", "field", "date_text", "period", "moment")

# Spark's CSV writer trims whitespace by default, which would alter padded keys.
WRITE_OPTIONS = {
    "csv": {
        "header": True,
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    }
}


def main(argv: Sequence[str] | None = None, jobs: Mapping[str, Job] = JOBS) -> None:
    """Run the job specified on the command line."""
    args = build_parser(jobs).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tieout").setLevel(logging.INFO)
    job = jobs[args.job]
    options = {
        option.name: getattr(args, option.name) for option in _get_job_options(job)
    }
    result = job(build_session(args.master), args.data, **options)
    if args.save:
        result.write.save(args.save, args.format, **WRITE_OPTIONS.get(args.format, {}))
    else:
        result.show(args.show, truncate=False)


def build_parser(jobs: Mapping[str, Job] = JOBS) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and one option per job parameter."""
    parser = argparse.ArgumentParser(prog="tieout", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.add_argument(
            "data", help="folder of <table>.parquet, or JSON file of sources"
        )
        subparser.add_argument(
            "--master", help="Spark master, unless spark-submit sets it"
        )
        subparser.add_argument(
            "--save", metavar="PATH", help="write all rows to a new folder"
        )
        subparser.add_argument(
            "--format", default="parquet", help="file format for --save"
        )
        subparser.add_argument(
            "--show", type=int, default=20, metavar="ROWS", help="rows to print"
        )
        for option in _get_job_options(job):
            subparser.add_argument(
                f"--{option.name.replace('_', '-')}", **_get_argparse_kwargs(option)
            )
    return parser


def _get_job_options(job: Job) -> list[inspect.Parameter]:
    _session, _data, *options = inspect.signature(job).parameters.values()
    return options


def _get_argparse_kwargs(option: inspect.Parameter) -> dict[str, Any]:
    if option.name == "require_run":
        help_text = "answer a period without a run with a failure row (default), or with no rows"
        return {
            "action": argparse.BooleanOptionalAction,
            "default": True,
            "help": help_text,
        }
    value_type = next(iter(get_args(option.annotation)), option.annotation)
    parse = PARSERS[value_type]
    if option.name == "today":
        return {"type": parse, "help": "default: the clock"}
    if option.name in SUBJECT_PARAMETERS and option.default is not None:
        return {"type": parse, "required": True}
    if get_origin(option.annotation) is Sequence:
        return {"type": parse, "nargs": "*", "default": (), "help": "default: none"}
    return {"type": parse, "default": option.default, "help": "default: %(default)s"}
