"""Registry of jobs by name, used by the CLI and tests."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from tieout.jobs import (
    breaks,
    holdings,
    ledger,
    publishing,
    quality,
    reports,
    requests,
    steps,
    storage,
    streams,
)

Job = Callable[..., DataFrame]

GROUPS = (
    reports,
    breaks,
    requests,
    ledger,
    holdings,
    quality,
    storage,
    streams,
    publishing,
    steps,
)


def discover_jobs(module: ModuleType) -> dict[str, Job]:
    """Return the public functions defined in a job module, keyed by name."""
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


JOBS = {name: job for module in GROUPS for name, job in discover_jobs(module).items()}
