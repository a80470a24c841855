"""Load the ``.sql`` files that define each query's result in DuckDB SQL."""

from functools import cache
from pathlib import Path
from string import Template


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def has_sql(name: str) -> bool:
    """Return whether the named SQL statement ships with the library."""
    return name in _find_sql_files()


def load_sql(name: str) -> str:
    """Load the named statement, inlining each ``${other}`` reference as a subquery."""
    template = Template(_find_sql_files()[name].read_text(encoding="utf-8"))
    subqueries = {ref: f"(\n{load_sql(ref)})" for ref in template.get_identifiers()}
    return template.safe_substitute(subqueries)
