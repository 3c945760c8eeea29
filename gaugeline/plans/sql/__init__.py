"""Reference DuckDB SQL queries that tests compare each job's output against.

These queries favor clear correctness over speed. A file's ``-- uses:`` line lists the files it
depends on, and a ``-- reads:`` line aliases an input table for those dependencies.
"""

import re
from importlib.resources import files

_USES = re.compile(r"^-- uses: (.+)$", re.MULTILINE)
_READS = re.compile(r"^-- reads: (\w+) as (\w+)$", re.MULTILINE)


def _read_sql(name: str) -> str:
    return (files(__name__) / f"{name}.sql").read_text(encoding="utf-8")


def _resolve_dependencies(name: str) -> list[str]:
    """Return the transitive dependencies of ``name`` in topological order, then ``name`` itself."""
    direct_deps = [
        dep for line in _USES.findall(_read_sql(name)) for dep in line.split(", ")
    ]
    return [
        *dict.fromkeys(
            cte for dep in direct_deps for cte in _resolve_dependencies(dep)
        ),
        name,
    ]


def sql_names() -> list[str]:
    """Return the sorted names of the available reference queries."""
    file_names = (entry.name for entry in files(__name__).iterdir())
    return sorted(
        name.removesuffix(".sql") for name in file_names if name.endswith(".sql")
    )


def sql_for(name: str) -> str:
    """Build a self-contained query that computes the named result from the input tables."""
    ctes = [
        f"{alias} AS (FROM {table})" for table, alias in _READS.findall(_read_sql(name))
    ]
    ctes += [f"{cte} AS (\n{_read_sql(cte)})" for cte in _resolve_dependencies(name)]
    return f"WITH {', '.join(ctes)}\nSELECT * FROM {name}"
