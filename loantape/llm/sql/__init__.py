"""DuckDB SQL reference implementations of selected corpus queries, used by the tests."""

from importlib.resources import files


def load_statement(name: str) -> str:
    """Load the named query, a SELECT statement over the `documents` table."""
    return files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
