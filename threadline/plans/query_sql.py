"""DuckDB SQL that states what a job returns, one file per job in ``sql/``.

Each file runs over views named after the input tables.  The tests run a
job and its SQL on the same tables and compare the rows.
"""

from __future__ import annotations

from importlib import resources


def query_sql(name: str) -> str:
    """The SQL of job ``name``."""
    return resources.files("threadline.plans").joinpath("sql", f"{name}.sql").read_text()


def available() -> list[str]:
    """Names of the jobs that have SQL."""
    folder = resources.files("threadline.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
