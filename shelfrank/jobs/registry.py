"""Job discovery and lookup by name for the CLI."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

GROUPS = (
    "lifecycle",
    "graph",
    "reports",
    "catalogue",
    "similarity",
    "evaluation",
    "structure",
    "learning",
)


def get_all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the jobs that read a data folder, in ``GROUPS`` order."""
    return _discover_public_functions(*GROUPS)


def get_all_commands() -> dict[str, Callable[..., DataFrame]]:
    """Return the commands that read a model folder, followed by all jobs."""
    return _discover_public_functions("served", *GROUPS)


def _discover_public_functions(*groups: str) -> dict[str, Callable[..., DataFrame]]:
    modules = [import_module(f"{__package__}.{group}") for group in groups]
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and name[0] != "_"
    }
