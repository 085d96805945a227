"""Jobs over landed tables, and the reference SQL that states some of their results.

Each ``<job>.sql`` file beside the jobs is an independent statement of what the
job of that name returns, written for DuckDB over the landed tables registered
as views under their own names.  Tests run both and compare the rows.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The reference SQL of job ``name``."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))
