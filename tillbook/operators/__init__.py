"""DataFrame operators: each takes typed tables and returns a lazy DataFrame.

Some operators have a reference statement in standard SQL beside their code
(``<name>.sql`` in this folder).  It states the same result over the raw
tables and is used by the test suite, through DuckDB, to check the Spark plan.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The reference SQL statement stored as ``<name>.sql`` beside the operators."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def reference_sql_names() -> list[str]:
    """Names of all stored reference statements."""
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir()
                  if p.name.endswith(".sql"))
