"""Load the DuckDB SQL files that define the expected results of the named queries."""

from __future__ import annotations

from graphlib import TopologicalSorter
from pathlib import Path

_USES_DIRECTIVE = "-- uses:"


def load_sql_queries(*extra_folders: Path) -> dict[str, str]:
    """Return a standalone query for each ``.sql`` file here or in ``extra_folders``, keyed by name.

    A first line of ``-- uses: a b`` declares dependencies on other files, which are inlined as CTEs.
    """
    folders = [Path(__file__).parent, *extra_folders]
    paths = [path for folder in folders for path in folder.rglob("*.sql")]
    sql_by_name = {
        path.stem: path.read_text(encoding="utf-8").strip() for path in paths
    }
    return {
        name: _inline_dependencies(name, sql_by_name) for name in sorted(sql_by_name)
    }


def _inline_dependencies(name: str, sql_by_name: dict[str, str]) -> str:
    dependencies, stack = {}, [name]
    while stack:
        cte_name = stack.pop()
        first_line = sql_by_name[cte_name].splitlines()[0]
        dependencies[cte_name] = (
            first_line.removeprefix(_USES_DIRECTIVE).split()
            if first_line.startswith(_USES_DIRECTIVE)
            else []
        )
        stack += dependencies[cte_name]
    ctes = (
        f"{cte_name} AS (\n{sql_by_name[cte_name]}\n)"
        for cte_name in TopologicalSorter(dependencies).static_order()
    )
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
