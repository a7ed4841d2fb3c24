"""Reference SQL definitions of job results.

Most jobs have a `<name>.sql` file alongside them that defines the expected output in DuckDB SQL,
without optimizing for scale. The tests validate each job against it. A `-- uses: a, b` header lists
the definitions it depends on. A `-- reads: c as table` header substitutes another result for a raw table.
"""

import re
from functools import cache
from graphlib import TopologicalSorter
from pathlib import Path


@cache
def _load_sql_files() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.rglob("*.sql")
    }


def _parse_header_list(name: str, header: str) -> list[str]:
    match = re.search(rf"^-- {header}: (.+)$", _load_sql_files()[name], re.MULTILINE)
    return match[1].split(", ") if match else []


def _build_dependency_graph(name: str) -> dict[str, list[str]]:
    graph = {name: _parse_header_list(name, "uses")}
    for dependency in graph[name]:
        graph |= _build_dependency_graph(dependency)
    return graph


def has_sql_definition(name: str) -> bool:
    """Return whether `name` has a SQL definition. Estimates and models don't, as they have no single correct result."""
    return name in _load_sql_files()


def build_sql_definition(name: str) -> str:
    """Build a self-contained query for `name` over the raw tables, with its dependencies inlined as CTEs."""
    ctes = [
        f"{cte_name} AS (\n{_load_sql_files()[cte_name]})"
        for cte_name in TopologicalSorter(_build_dependency_graph(name)).static_order()
    ]
    statement = ",\n".join(ctes)
    for replacement, table in (
        entry.split(" as ") for entry in _parse_header_list(name, "reads")
    ):
        statement = (
            f"new_{table} AS (\n{build_sql_definition(replacement)}),\n"
            + re.sub(rf"\b{table}\b", f"new_{table}", statement)
        )
    return f"WITH {statement}\nSELECT * FROM {name}"
