"""Reference DuckDB SQL that defines the expected results of the Spark queries.

Each spec lives in the `sql` directory next to the code it verifies, and favors clarity over
scalability. A `-- uses: a, b` line makes other specs available as CTEs. The specs assume the
sample data's as-of time and signing key, and a connection whose time zone is UTC.
"""

import re
from pathlib import Path

_SPEC_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def load_spec(name: str) -> str:
    """Return the named spec as a self-contained query, with its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})"
        for cte_name, sql in _resolve_dependencies(name).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _resolve_dependencies(name: str) -> dict[str, str]:
    sql = _SPEC_FILES[name].read_text(encoding="utf-8")
    ctes = {}
    for line in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
        for dependency in line.split(", "):
            ctes |= _resolve_dependencies(dependency)
    return ctes | {name: sql}
