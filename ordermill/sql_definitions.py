"""Reference queries in DuckDB SQL that define the expected output of the jobs.

Each package stores its queries in its `sql` folder. They favor brevity over scalability, and the
tests compare the Spark jobs' results against them.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}
_INCLUDE = re.compile(r"\$\{(\w+)\}")


def has_definition(name: str) -> bool:
    return name in _SQL_FILES


def definition(name: str) -> str:
    """Load `<name>.sql` and expand its includes."""
    return expand_includes(_SQL_FILES[name].read_text(encoding="utf-8"))


def expand_includes(statement: str) -> str:
    """Replace each `${name}` placeholder with the named definition as a subquery."""
    return _INCLUDE.sub(lambda match: f"(\n{definition(match[1])})", statement)
