"""Registry that maps job names to functions for the CLI."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from skerry.jobs import (
    adjacency,
    changes,
    comparisons,
    components,
    edge_files,
    estimates,
    matching,
    partitioning,
    profiles,
    propagation,
    streams,
    structure,
)

_MODULES = (
    components,
    edge_files,
    comparisons,
    adjacency,
    propagation,
    matching,
    profiles,
    partitioning,
    changes,
    streams,
    structure,
    estimates,
)

# Every public function defined in a job module is registered as a job.
JOBS: dict[str, Callable[..., DataFrame]] = {
    name: member
    for module in _MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and not name.startswith("_")
}
