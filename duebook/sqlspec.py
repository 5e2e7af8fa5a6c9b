"""Reference SQL queries that specify each job's expected output.

Alongside the Spark code, each package has a ``sql`` folder with one DuckDB ``SELECT`` per result.
The queries favor clarity over scalability, using plain window functions, pairwise joins and
recursion. The tests compare every job's output with its reference query.

A query can reference another by file name, as if it were a view. A directive such as
``-- reading loan_file_records as raw_loans`` substitutes a query for a source table.
"""

import re
from functools import cache
from graphlib import TopologicalSorter
from pathlib import Path


@cache
def _texts() -> dict[str, str]:
    files = Path(__file__).parent.glob("*/sql/*.sql")
    return {file.stem: file.read_text(encoding="utf-8").strip() for file in files}


def names() -> set[str]:
    return set(_texts())


def build_query(name: str) -> str:
    """Build a query for ``name`` that reads only source tables, inlining dependencies as CTEs."""
    overrides = re.findall(r"^-- reading (\w+) as (\w+)$", _texts()[name], re.MULTILINE)
    queries = {
        **_texts(),
        **{table: f"SELECT * FROM {view}" for view, table in overrides},
    }
    dependencies, to_visit = {}, [name]
    while to_visit:
        view = to_visit.pop()
        dependencies[view] = sorted(
            queries.keys() & re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", queries[view])
        )
        to_visit += [dep for dep in dependencies[view] if dep not in dependencies]
    ctes = (
        f"{view} AS (\n{queries[view]}\n)"
        for view in TopologicalSorter(dependencies).static_order()
    )
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
