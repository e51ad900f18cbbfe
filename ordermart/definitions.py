"""Reference SQL for the queries' expected results, in DuckDB's dialect.

Each ``NAME.sql`` is stored next to the code it describes, and the tests compare their results.
A statement can declare dependencies on other statements in a ``-- uses:`` line.
"""

from __future__ import annotations

import re
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


class SqlDefinitions:
    """Registry of SQL statements loaded from this package and any ``extra_dirs``."""

    def __init__(self, *extra_dirs: Path):
        search_dirs = Path(__file__).parent, *extra_dirs
        files = (file for directory in search_dirs for file in directory.rglob("*.sql"))
        self._statements = {file.stem: file.read_text("utf-8") for file in files}

    def __contains__(self, name: str) -> bool:
        return name in self._statements

    def sql(self, name: str) -> str:
        """Return a self-contained query for ``name``, with its dependencies included as CTEs."""
        ctes = ",\n".join(
            f"{n} AS (\n{self._statements[n]})" for n in self._needed_for(name)
        )
        return f"WITH {ctes}\nSELECT * FROM {name}"

    def _needed_for(self, name: str) -> list[str]:
        direct_deps = [
            n
            for line in _USES_PATTERN.findall(self._statements[name])
            for n in line.split(", ")
        ]
        return [
            *dict.fromkeys(n for dep in direct_deps for n in self._needed_for(dep)),
            name,
        ]
