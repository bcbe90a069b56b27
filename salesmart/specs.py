"""Reference SQL for the queries, written for DuckDB to validate their results independently.

Each package has a `specs` folder with one file per result. `${name}` includes another file as a subquery, and
`${name(a, b)}` also substitutes its `$1` and `$2` placeholders. The specs are used only by tests, not by jobs.
"""

import re
from functools import cache
from pathlib import Path

_INCLUDE_PATTERN = re.compile(r"\$\{(\w+)(?:\(([^{}]*)\))?\}")


def has_spec(name: str) -> bool:
    """Return whether a SQL spec exists for the named result."""
    return name in _find_spec_files()


def render_spec_sql(name: str, *arguments: str) -> str:
    """Render the named spec as a self-contained SQL statement over the raw tables."""
    sql = re.sub(
        r"\$(\d)",
        lambda match: arguments[int(match[1]) - 1],
        _find_spec_files()[name].read_text(),
    )
    return _INCLUDE_PATTERN.sub(
        lambda match: f"(\n{render_spec_sql(match[1], *(match[2] or '').split(', '))})",
        sql,
    )


@cache
def _find_spec_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/specs/*.sql")}
