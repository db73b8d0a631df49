"""Reference SQL (DuckDB dialect) stating the exact result of some jobs.

Each file is named after the job it states and reads the input tables as
views named after the tables.
"""

from __future__ import annotations

from importlib import resources


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))


def load(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()
