"""Reference SQL for the queries whose result plain SQL can state.

Each file is written naively (correlated subqueries, products) so that it is
independent of the Spark plan; tests run it in DuckDB over the same tables,
registered as views under their table names, and compare.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def reference_names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))
