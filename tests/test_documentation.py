"""Check that the job documentation stays in sync with the code."""

import inspect
from pathlib import Path

from starcube.plans.listing import JOBS


def test_job_docs_match_docstrings():
    text = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text(encoding="utf-8")
    for name, job in JOBS.items():
        assert f"| `{name}` | {inspect.getdoc(job).splitlines()[0]} |" in text
