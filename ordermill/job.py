"""The decorator that marks a function of (spark, source) as a runnable job."""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame

from ordermill.functions.money import cast_decimals_to_double

Job = Callable[..., DataFrame]

JOBS: dict[str, Job] = {}


def job(function: Job) -> Job:
    """List `function` on the command line and report its exact amounts as doubles.

    Money stays decimal in every calculation and stored table. Only the rows that a job hands
    back are converted, because charts and notebooks expect plain numbers.
    """

    @wraps(function)
    def run(*args, **kwargs) -> DataFrame:
        return cast_decimals_to_double(function(*args, **kwargs))

    JOBS[function.__name__] = run
    return run
