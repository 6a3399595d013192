"""Registry that maps job names to job functions."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from chartrhyme.plans import (
    bars,
    discovery,
    forecasting,
    loading,
    market,
    matching,
    reports,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: job
    for module in (
        loading,
        bars,
        matching,
        reports,
        market,
        discovery,
        forecasting,
    )
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}
