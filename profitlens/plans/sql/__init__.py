"""Reference SQL that states what the warehouse jobs return.

Each ``<job>.sql`` file is one SELECT over the CTEs of ``star_tables.sql``
(staging, the three dimensions, the fact and the denormalised detail), written
for DuckDB over tables registered under their feed names. The test suite
runs these statements on the same Parquet files and compares them with the
Spark jobs row by row.
"""

from __future__ import annotations

from importlib import resources


def _read(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def available() -> list[str]:
    """Names of the jobs that have reference SQL."""
    names = []
    for entry in resources.files(__package__).iterdir():
        if entry.name.endswith(".sql") and entry.name != "star_tables.sql":
            names.append(entry.name[: -len(".sql")])
    return sorted(names)


def reference_sql(name: str) -> str:
    """The complete reference statement of a job: the star CTEs, then its SELECT."""
    body = _read(name).strip()
    if body.startswith("-- standalone"):
        return body
    return _read("star_tables").rstrip() + "\n" + body
