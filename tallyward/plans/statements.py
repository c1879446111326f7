"""Reference implementations of the analyses in DuckDB SQL.

The statements favor readability over performance and share no code with the Spark jobs, so tests
can cross-check the two. A statement may reference the input tables by name, as well as any other
statement it declares as a dependency in a ``-- uses:`` line.
"""

import re
from collections.abc import Sequence
from pathlib import Path

_PLANS_DIR = Path(__file__).parent


def find_statement_files(extra_roots: Sequence[Path] = ()) -> dict[str, Path]:
    """Map statement names to files in the ``sql`` directories of the packages under each root."""
    return {
        file.stem: file
        for root in (_PLANS_DIR, *extra_roots)
        for file in root.glob("*/sql/*.sql")
    }


def render_statement(name: str, extra_roots: Sequence[Path] = ()) -> str:
    """Render a statement as a query over the input tables, with dependencies included as CTEs."""
    files = find_statement_files(extra_roots)
    sql_by_name: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = files[cte_name].read_text(encoding="utf-8")
        for dependencies in re.findall(r"^-- uses: (.*)$", sql, re.MULTILINE):
            for dependency in dependencies.split(", "):
                add_cte(dependency)
        sql_by_name.setdefault(cte_name, sql)

    add_cte(name)
    ctes = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql})" for cte_name, sql in sql_by_name.items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
