"""Reference implementations of the queries, in plain DuckDB SQL over the exported tables.

These statements favour clear correctness over performance, and share no code with the Spark jobs.
A file may select from any other by name; ``shared`` holds the helpers that are not queries themselves.

Each file in ``steps`` models a job: it redefines the tables to reflect the job's output, and selects
``${then}``. For example, ``${staged.loaded.courier_ledger}`` is the ledger after a staging and a detail run.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path


def build_statement(name: str) -> str:
    """Expand the named file, or dot-separated chain of files, into one statement that depends only on the tables."""
    first, _, rest = name.partition(".")
    ctes = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{_read_sql_files()[cte_name]})"
        for cte_name in dict.fromkeys(_resolve_dependencies(first))
    )
    template = f"WITH {ctes}\nSELECT * FROM {first}"
    return re.sub(
        r"\$\{([\w.]+)\}",
        lambda match: build_statement(rest if match[1] == "then" else match[1]),
        template,
    )


def list_sql_queries() -> list[str]:
    """Return the names of the queries that have a reference SQL file."""
    return sorted(path.stem for path in Path(__file__).parent.glob("*.sql"))


def _resolve_dependencies(name: str) -> list[str]:
    sources = [
        source
        for source in re.findall(r"\b(?:FROM|JOIN) (\w+)", _read_sql_files()[name])
        if source in _read_sql_files()
    ]
    return [
        dependency for source in sources for dependency in _resolve_dependencies(source)
    ] + [name]


@cache
def _read_sql_files() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.rglob("*.sql")
    }
