"""Reference implementations of the plans in plain DuckDB SQL.

The files in ``sql/`` express each rule as directly as possible, without optimizing for scale, so
they serve as readable definitions and as an independent check on the Spark code. They read the raw
tables as views. A file whose first line is ``-- uses: a, b`` can also read those files' results.
"""

import re
from graphlib import TopologicalSorter
from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"
_USES_PATTERN = re.compile(r"-- uses: (.+)")


def list_definitions() -> list[str]:
    """Return the sorted names of all SQL definitions."""
    return sorted(entry.name.removesuffix(".sql") for entry in _SQL_DIR.iterdir())


def build_definition_sql(name: str) -> str:
    """Build a self-contained query for ``name``, with its transitive dependencies as CTEs."""
    queries, dependencies, pending = {}, {}, [name]
    while pending:
        current = pending.pop()
        queries[current] = (_SQL_DIR / f"{current}.sql").read_text(encoding="utf-8")
        uses_match = _USES_PATTERN.match(queries[current])
        dependencies[current] = uses_match[1].split(", ") if uses_match else []
        pending += (dep for dep in dependencies[current] if dep not in queries)
    ctes = (
        f"{cte_name} AS (\n{queries[cte_name]})"
        for cte_name in TopologicalSorter(dependencies).static_order()
    )
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
