"""Reference SQL definitions of each job's expected output.

Most jobs have a ``.sql`` file of the same name next to their code. It defines the result in
DuckDB SQL, written for clarity rather than scale, and the tests compare the job's output against
it. A ``-- builds on: a, b`` line makes other definitions available as CTEs.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}
_DEPENDENCY_PATTERN = re.compile(r"^-- builds on: (.+)$", re.MULTILINE)


def list_definition_names() -> set[str]:
    """Return the names of all SQL definitions."""
    return set(_SQL_FILES)


def build_sql_definition(name: str) -> str:
    """Build a self-contained query for ``name`` over views named after the input tables."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        body = _SQL_FILES[cte_name].read_text(encoding="utf-8")
        for line in _DEPENDENCY_PATTERN.findall(body):
            for dependency in line.split(", "):
                add_cte(dependency)
        ctes.setdefault(cte_name, body)

    add_cte(name)
    cte_sql = ",\n".join(f"{cte_name} AS (\n{body})" for cte_name, body in ctes.items())
    return f"WITH {cte_sql}\nSELECT * FROM {name}"
