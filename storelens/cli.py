"""Run any job from the command line. A job's options are the parameters of its function."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import date, datetime
from typing import Literal, get_args, get_origin

from storelens.jobs import GROUPS, JOBS, Job, summary
from storelens.session import build_session

_CONVERTERS = {
    str: str,
    int: int,
    float: float,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
}


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    """Add a CLI option for a job parameter, skipping types that cannot be parsed from a string."""
    flag = "--" + parameter.name.replace("_", "-")
    annotation = parameter.annotation
    # Scheduled runs must never default to a sample directory or a hard-coded date.
    required = parameter.name.endswith("_dir") or isinstance(parameter.default, date)
    kwargs = (
        {"required": True}
        if required
        else {"default": parameter.default, "help": "default: %(default)s"}
    )
    if get_origin(annotation) is Literal:
        parser.add_argument(flag, choices=get_args(annotation), **kwargs)
    elif annotation is bool:
        parser.add_argument(flag, action=argparse.BooleanOptionalAction, **kwargs)
    elif converter := _CONVERTERS.get(next(iter(get_args(annotation)), annotation)):
        parser.add_argument(flag, type=converter, **kwargs)


def _add_job(parser: argparse.ArgumentParser, job: Job) -> None:
    for parameter in inspect.signature(job).parameters.values():
        _add_option(parser, parameter)
    parser.add_argument(
        "--save-to",
        help="save the returned rows as Parquet in this new folder, instead of a preview",
    )


def _format_job_list() -> str:
    width = max(map(len, JOBS))
    return "\n\n".join(
        "\n".join(
            [
                f"{title} jobs:",
                *(f"  {name:{width}}  {summary(job)}" for name, job in jobs.items()),
            ]
        )
        for title, jobs in GROUPS.items()
    )


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    formatter = argparse.RawDescriptionHelpFormatter
    parser = argparse.ArgumentParser(
        "storelens",
        description=__doc__,
        epilog=_format_job_list(),
        formatter_class=formatter,
    )
    subparsers = parser.add_subparsers(
        dest="job", metavar="JOB", required=True, help="one of the jobs listed below"
    )
    for name, job in JOBS.items():
        _add_job(
            subparsers.add_parser(
                name, description=inspect.getdoc(job), formatter_class=formatter
            ),
            job,
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job and save or preview the resulting DataFrame."""
    options = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("storelens").setLevel(logging.INFO)
    job = JOBS[options.pop("job")]
    output_path = options.pop("save_to")
    result_df = job(build_session(), **options)
    if output_path:
        result_df.write.parquet(output_path)
    else:
        result_df.show()
