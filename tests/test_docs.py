"""Check that the documentation covers every job, measure and attribute."""

import re
from pathlib import Path

from cardmart.jobs import JOBS
from cardmart.reports.filter_context import ALL_ATTRIBUTES
from cardmart.reports.measures import ALL_MEASURES

DOCS = Path(__file__).parents[1] / "docs"


def test_every_job_is_listed_once():
    documented_jobs = re.findall(
        r"^\| `(\w+)`", (DOCS / "jobs.md").read_text(), re.MULTILINE
    )
    assert sorted(documented_jobs) == sorted(JOBS)


def test_every_measure_and_attribute_is_documented():
    documented_names = re.findall(r"`(\w+)`", (DOCS / "model.md").read_text())
    assert {*ALL_MEASURES, *ALL_ATTRIBUTES} <= set(documented_names)
