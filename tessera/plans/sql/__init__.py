"""Reference SQL (DuckDB dialect) stating what a job returns, over views named after the tables."""

from __future__ import annotations

from importlib import resources


def reference_sql_names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))


def reference_sql(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()
