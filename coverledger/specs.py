"""Reference SQL specifying each job's expected output with default options.

Each job's ``.sql`` file sits next to its code. The queries target DuckDB, read from views named
after the input tables, and favour readability over performance. The tests compare every job with
its reference query. Shared CTE definitions are in ``plans/definitions``.
"""

import re
from pathlib import Path

_PACKAGE = Path(__file__).parent
_DEFINITIONS = _PACKAGE / "plans" / "definitions"


def load_specifications() -> dict[str, str]:
    """Return a self-contained reference query for each job that has one, keyed by job name."""
    paths = sorted(
        path for path in _PACKAGE.rglob("*.sql") if path.parent != _DEFINITIONS
    )
    return {
        path.stem: prepend_definitions(path.read_text(encoding="utf-8"))
        for path in paths
    }


def prepend_definitions(query: str) -> str:
    """Prepend the shared definitions that a query references as CTEs."""
    ctes = [
        f"{path.stem} AS (\n{prepend_definitions(path.read_text(encoding='utf-8'))}\n)"
        for path in sorted(_DEFINITIONS.glob("*.sql"))
        if re.search(rf"\b(?:FROM|JOIN)\s+{path.stem}\b", query)
    ]
    return f"WITH {', '.join(ctes)}\nSELECT * FROM (\n{query}\n)" if ctes else query
