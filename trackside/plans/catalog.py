"""Registry of runnable jobs by name, built from the public functions of the job modules."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from trackside.plans import (
    dashboards,
    feed_health,
    ingest,
    learning,
    network,
    service,
    streams,
    tables,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: member
    for module in (
        ingest,
        streams,
        dashboards,
        tables,
        feed_health,
        service,
        network,
        learning,
    )
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and name[0] != "_"
}
