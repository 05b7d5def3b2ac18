"""Run parametrised test cases concurrently, since small Spark jobs are mostly idle."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor

import pytest


def run_cases_concurrently(
    request: pytest.FixtureRequest, run_case: Callable
) -> dict[str, Future]:
    """Call `run_case` with the `name` of each selected test that uses the calling fixture.

    Return the completed futures, keyed by name.
    """
    names = {
        test.callspec.params["name"]
        for test in request.session.items
        if request.fixturename in test.fixturenames
    }
    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(run_case, name) for name in sorted(names)}
