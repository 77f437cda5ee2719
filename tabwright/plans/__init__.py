"""Jobs over the input tables.  Each public job takes ``(spark, data_dir)``
and returns a DataFrame; :func:`reference_sql` returns the plain-SQL
statement of a job's result where one can be written (used by the tests)."""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The SQL text stored as ``sql/<name>.sql`` beside the jobs."""
    return resources.files("tabwright.plans").joinpath("sql", f"{name}.sql").read_text(encoding="utf-8")
