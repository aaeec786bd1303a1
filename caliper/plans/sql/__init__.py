"""Reference SQL (DuckDB dialect) stating what several jobs return, used to test them.

Each file is named after the job it states. The SQL reads the tables as views named after the
tables and follows the same definitions as the Spark code, written independently in plain SQL.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))
