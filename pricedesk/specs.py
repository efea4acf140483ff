"""Reference SQL specs for job results, written in the DuckDB dialect.

A ``.sql`` file next to a job's code defines its expected output as simply as possible, ignoring
scalability. A spec can reference source tables and other specs by name.
The directive ``-- using NAME = OTHER`` substitutes spec ``OTHER`` for ``NAME`` throughout.

Specs round quotients with ``round((a / b)::DECIMAL(38, 10), 2)``: DuckDB uses floating-point
division, and the cast removes the resulting error so that exact half cents round correctly.
"""

import re
from functools import cache
from pathlib import Path


@cache
def _find_spec_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def has_spec(name: str) -> bool:
    """Return whether a SQL spec exists for ``name``."""
    return name in _find_spec_files()


def build_spec_sql(name: str, *extra_files: Path) -> str:
    """Build a single query over the source tables, with the spec's dependencies as CTEs.

    ``extra_files`` are specs from outside the package, which may depend on the built-in ones.
    """
    files = _find_spec_files() | {path.stem: path for path in extra_files}
    overrides = dict(
        re.findall(r"^-- using (\w+) = (\w+)$", files[name].read_text(), re.MULTILINE)
    )
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = files[overrides.get(cte_name, cte_name)].read_text()
        for dependency in re.findall(r"\b(?:FROM|JOIN) (\w+)", sql):
            if dependency in files and dependency not in ctes:
                add_cte(dependency)
        ctes[cte_name] = sql

    add_cte(name)
    cte_definitions = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {cte_definitions}\nSELECT * FROM {name}"
