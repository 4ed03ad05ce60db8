"""Reference SQL statements kept beside the queries they state.

Each ``.sql`` file in a package's ``sql/`` folder says in plain SQL (DuckDB dialect) what
one query returns, over the input tables registered as views under their own names. Tests
run the statement in DuckDB and compare it with the Spark result. A statement may embed
another by writing ``{{name}}``; the other statement is then inlined as a CTE body.
"""

from __future__ import annotations

import re
from importlib import resources

_PACKAGES = ("songlake.plans", "songlake.analytics")


def _raw(name: str) -> str | None:
    for package in _PACKAGES:
        path = resources.files(package) / "sql" / f"{name}.sql"
        if path.is_file():
            return path.read_text()
    return None


def reference_sql(name: str) -> str | None:
    """The reference statement for query ``name`` with embedded statements inlined, or None."""
    text = _raw(name)
    if text is None:
        return None

    def inline(match: re.Match) -> str:
        inner = reference_sql(match.group(1))
        if inner is None:
            raise KeyError(match.group(1))
        body = "\n".join(line for line in inner.splitlines() if not line.startswith("--"))
        return f"({body})"

    return re.sub(r"\{\{(\w+)\}\}", inline, text)


def reference_names() -> list[str]:
    """Names of all queries that have a reference statement."""
    names = []
    for package in _PACKAGES:
        folder = resources.files(package) / "sql"
        if folder.is_dir():
            names += [p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql")]
    return sorted(names)
