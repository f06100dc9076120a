"""Reports and jobs over the source tables.

``sql/<name>.sql`` states, for a job with a fixed answer, the same result as
one DuckDB query over the source tables registered as views under their own
names (default parameters). The tests compare each job with its statement.
"""

from __future__ import annotations

from importlib import resources


def expected_sql_names() -> list[str]:
    """Names of the jobs that have an expected-result SQL statement."""
    folder = resources.files("fieldops.plans") / "sql"
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))


def expected_sql(name: str) -> str:
    """The expected-result SQL statement of job ``name``."""
    return (resources.files("fieldops.plans") / "sql" / f"{name}.sql").read_text()
