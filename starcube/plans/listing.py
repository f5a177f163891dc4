"""Registry of built-in jobs, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from starcube.plans import (
    analyses,
    crosstabs,
    cube,
    databases,
    estimates,
    feeds,
    loads,
    master,
    predictions,
    streams,
)

JOB_MODULES = (
    feeds,
    master,
    loads,
    databases,
    cube,
    crosstabs,
    analyses,
    estimates,
    predictions,
    streams,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: member
    for module in JOB_MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and name[0] != "_"
}
