"""DuckDB statements that state some reports independently of Spark.

Each ``sql/<name>.sql`` computes the report of the same name over the tables
registered as views under their own names; the tests compare the two.
"""

from __future__ import annotations

from importlib import resources


def independent_sql() -> dict[str, str]:
    folder = resources.files("keytally.plans").joinpath("sql")
    return {entry.name[:-4]: entry.read_text() for entry in folder.iterdir()
            if entry.name.endswith(".sql")}
