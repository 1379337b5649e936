"""Assembles the ``.sql`` files next to the queries into statements that DuckDB can run.

Each file is a reference implementation of a query, written for clarity rather than scale. The
tests compare the Spark jobs against these statements. A file may select from another by name.
"""

import re
from functools import cache
from pathlib import Path


@cache
def sql_files() -> dict[str, Path]:
    """Return the paths of all SQL files in the package, keyed by name."""
    return {path.stem: path for path in sorted(Path(__file__).parent.rglob("*.sql"))}


def plain_sql(name: str) -> str:
    """Build a self-contained SQL statement over the input tables for the query ``name``."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in _load_sql_steps(name).items()
    )
    return f"WITH RECURSIVE {ctes}\nSELECT * FROM {name}"


def _load_sql_steps(name: str) -> dict[str, str]:
    """Load a SQL file and the files it selects from, in dependency order."""
    sql = sql_files()[name].read_text(encoding="utf-8")
    ctes = {}
    for source in re.findall(r"(?:FROM|JOIN)\s+(\w+)", sql):
        if source != name and source in sql_files():
            ctes |= _load_sql_steps(source)
    return ctes | {name: sql}
