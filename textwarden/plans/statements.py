"""Reference SQL that defines the expected result of each query.

It targets DuckDB, reads the input tables as views and is not optimised for performance.
"""

from importlib.resources import files


def with_shared_views(query: str) -> str:
    """Wrap ``query`` in a single statement with the views from ``shared_views.sql`` in scope."""
    views_sql = (
        files("textwarden.plans")
        .joinpath("shared_views.sql")
        .read_text(encoding="utf-8")
    )
    return f"{views_sql}\nSELECT * FROM (\n{query}\n)"


def statement(path: str) -> str:
    """Load a ``.sql`` file by its package-relative path and prepend the shared views."""
    return with_shared_views(
        files("textwarden").joinpath(path).read_text(encoding="utf-8")
    )
