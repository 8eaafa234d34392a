"""DuckDB reference queries that the tests use to verify plan results.

Queries can reference the tables of a recorded dataset by name, as well as any of the shared
views in `views/`.
"""

import re
from pathlib import Path

_SQL_DIR = Path(__file__).parent
_VIEW_PATHS = {path.stem: path for path in sorted((_SQL_DIR / "views").glob("*.sql"))}


def load_expected_sql(name: str, sql_dir: Path = _SQL_DIR) -> str:
    """Load the query in `name`.sql, prepending the views it depends on as CTEs."""
    query = (sql_dir / f"{name}.sql").read_text("utf-8")
    views = _resolve_view_dependencies(query)
    if not views:
        return query
    ctes = ",\n".join(
        f"{view_name} AS (\n{view_sql})" for view_name, view_sql in views.items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{query})"


def _resolve_view_dependencies(query: str) -> dict[str, str]:
    """Return the SQL of each view `query` depends on, keyed by name in topological order."""
    views: dict[str, str] = {}
    for name in re.findall(r"\b(?:FROM|JOIN) (\w+)", query):
        if name in _VIEW_PATHS:
            view_sql = _VIEW_PATHS[name].read_text("utf-8")
            views |= {**_resolve_view_dependencies(view_sql), name: view_sql}
    return views
