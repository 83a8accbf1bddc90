"""Reference SQL (DuckDB dialect) stating what some jobs return.

Each ``<job>.sql`` file computes the same table as the job of that name from
the landed tables registered as views; the test suite compares the two.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(job: str) -> str:
    return resources.files(__package__).joinpath(f"{job}.sql").read_text()


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir()
                  if p.name.endswith(".sql"))
