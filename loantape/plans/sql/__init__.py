"""What the queries return, stated a second time in DuckDB SQL so that tests can compare the two.

Each file holds one SELECT over the input tables. It may read another file's result by that file's
name, or embed it as `{{name}}` in order to run it on a table that it has redefined.
"""

import re
from pathlib import Path

_SQL_DIR = Path(__file__).parent


def has_statement(name: str) -> bool:
    """Whether the named result is stated in SQL."""
    return (_SQL_DIR / f"{name}.sql").exists()


def load_statement(name: str) -> str:
    """The whole statement that computes the named result."""
    return complete(f"SELECT * FROM {name}")


def complete(select: str) -> str:
    """Put all the results that a SELECT reads in front of it, as common table expressions."""
    parts: dict[str, str] = {}

    def gather(text: str) -> str:
        for name in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", text):
            if name not in parts and has_statement(name):
                parts[name] = gather(
                    (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
                )
        return re.sub(
            r"\{\{(\w+)}}", lambda match: f"({load_statement(match[1])})", text
        )

    parts["result"] = gather(select)
    tables = ",\n".join(
        f"{name} AS MATERIALIZED (\n{text}\n)" for name, text in parts.items()
    )
    return f"WITH {tables}\nSELECT * FROM result"
