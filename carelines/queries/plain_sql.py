"""Unoptimized reference implementations of the queries in plain DuckDB SQL.

The tests use these statements as an independent oracle for the Spark code. Each file in `sql/` contains one
SELECT, which can reference the input tables and the other files by name.
"""

import re
from graphlib import TopologicalSorter
from pathlib import Path

_TABLE_NAME_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


def load_select_queries(*extra_folders: Path) -> dict[str, str]:
    """Load all SELECT queries, keyed by file stem and sorted so that dependencies come first."""
    files = (
        file
        for folder in (Path(__file__).parent / "sql", *extra_folders)
        for file in sorted(folder.glob("*.sql"))
    )
    queries = {file.stem: file.read_text(encoding="utf-8") for file in files}
    sorted_names = TopologicalSorter(
        {name: _find_dependencies(sql, queries) for name, sql in queries.items()}
    ).static_order()
    return {name: queries[name] for name in sorted_names}


def build_standalone_statements(*extra_folders: Path) -> dict[str, str]:
    """Inline each query's transitive dependencies as CTEs so that it requires only the input tables."""
    queries = load_select_queries(*extra_folders)
    required_ctes: dict[str, set[str]] = {}
    statements = {}
    for name, sql in queries.items():
        required_ctes[name] = {name}.union(
            *(
                required_ctes[dependency]
                for dependency in _find_dependencies(sql, queries)
            )
        )
        ctes = ",\n".join(
            f"{cte_name} AS MATERIALIZED (\n{queries[cte_name]})"
            for cte_name in queries
            if cte_name in required_ctes[name]
        )
        statements[name] = f"WITH {ctes}\nSELECT * FROM {name}"
    return statements


def _find_dependencies(sql: str, queries: dict[str, str]) -> list[str]:
    return sorted(set(_TABLE_NAME_PATTERN.findall(sql)) & queries.keys())
