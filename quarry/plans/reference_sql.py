"""Reference SQL kept beside the jobs as an independent statement of their results.

Each ``<query>.sql`` file in this package is DuckDB SQL over the input tables
registered as views under their own names; the tests run it next to the
Spark job and compare the two.
"""

from __future__ import annotations

from importlib import resources


def available() -> list[str]:
    """Names of the queries that have reference SQL."""
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))


def sql_text(name: str) -> str:
    """The reference SQL of query ``name``."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()
