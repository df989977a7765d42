"""Test the command-line interface."""

import re
from datetime import date
from pathlib import Path

import pytest

from storelens import cli
from storelens.jobs import JOBS, summary


def test_help_describes_every_job():
    help_text = cli.build_parser().format_help()
    assert all(
        name in help_text and summary(job) in help_text for name, job in JOBS.items()
    )


def test_docs_list_every_job():
    docs_text = Path(__file__).parents[1].joinpath("docs/jobs.md").read_text()
    assert dict(re.findall(r"\| `(\w+)` \| (.*) \|", docs_text)) == {
        name: summary(job) for name, job in JOBS.items()
    }


def test_options_match_job_parameters():
    options = cli.build_parser().parse_args(
        ["page_friction", "--input-dir", "in", "--first-date", "2026-07-01"]
    )
    assert (options.input_dir, options.first_date, options.last_date) == (
        "in",
        date(2026, 7, 1),
        None,
    )


def test_boolean_flag_can_be_disabled():
    args = ["quota_eligibility", "--input-dir", "in", "--output-dir", "out"]
    assert cli.build_parser().parse_args(args).allow_retry
    assert not cli.build_parser().parse_args([*args, "--no-allow-retry"]).allow_retry
