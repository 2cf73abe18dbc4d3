"""Simple DuckDB SQL reference implementations of the exact queries.

The statements are not designed to scale and share no code with the Spark jobs, so the tests use
them as an independent check. Each file contains one SELECT over the source tables. A ``-- uses:``
line declares its dependencies on other files.
"""

import re
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


class SqlDefinitions:
    """SQL statements loaded from this package and any additional ``folders``, keyed by name."""

    def __init__(self, *folders: Path):
        self._texts = {
            path.stem: path.read_text(encoding="utf-8")
            for folder in (Path(__file__).parent, *folders)
            for path in folder.glob("*.sql")
        }

    def __contains__(self, name: str) -> bool:
        return name in self._texts

    def _needed_by(self, name: str) -> list[str]:
        """Return ``name`` and its transitive dependencies in topological order, ``name`` last."""
        direct_deps = [
            dep
            for line in _USES_PATTERN.findall(self._texts[name])
            for dep in line.split(", ")
        ]
        all_deps = [
            upstream for dep in direct_deps for upstream in self._needed_by(dep)
        ]
        return [*dict.fromkeys(all_deps), name]

    def statement(self, name: str) -> str:
        """Build a self-contained SELECT for ``name``, with its dependencies as CTEs."""
        cte_names = self._needed_by(name)
        ctes = (
            f"{cte_name} AS MATERIALIZED (\n{self._texts[cte_name]})"
            for cte_name in cte_names
        )
        return f"WITH {', '.join(ctes)}\nSELECT * FROM {name}"
