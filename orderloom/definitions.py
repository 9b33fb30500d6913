"""Reference DuckDB queries that define each job's expected output, for documentation and tests.

A job's query lives in ``sql/<job>.sql`` next to its code. Queries favour clarity over performance and
read from views named after the tables. ``$name`` includes another job's query or the shared fragment
``sql/_<name>.sql``. Metrics that require exact rounding use integer division.
"""

from functools import cache
from pathlib import Path
from string import Template


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("sql/*.sql")}


def list_sql_jobs() -> list[str]:
    """List the jobs that have a reference query. Jobs that fit models or return estimates have none."""
    return sorted(name for name in _find_sql_files() if not name.startswith("_"))


def load_sql_definition(name: str) -> str:
    """Load a job's reference query, expanding its includes recursively."""
    path = _find_sql_files().get(name) or _find_sql_files()[f"_{name}"]
    template = Template(path.read_text(encoding="utf-8"))
    return template.substitute(
        {
            include: load_sql_definition(include)
            for include in template.get_identifiers()
        }
    )
