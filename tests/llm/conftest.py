from __future__ import annotations

import pytest

from tests.llm.made_up import table


@pytest.fixture(scope="session")
def documents(spark):
    """Return a factory for `(doc_id, text)` DataFrames.

    Each includes extra columns named after intermediate columns, to expose name collisions.
    """
    return lambda rows: table(spark, rows, "doc_id long, text string")
