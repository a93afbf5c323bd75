"""DuckDB SQL statements of the reports, one file per report.

Each file states in plain SQL what its report returns, over views named like
the stored tables.  They serve as independent checks of the DataFrame
implementations.
"""

from __future__ import annotations

from importlib import resources


def sql_text(name: str) -> str:
    """The SQL statement stored as ``{name}.sql`` beside this module."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def sql_names() -> list[str]:
    """Names of all stored statements."""
    return sorted(
        p.name[: -len(".sql")]
        for p in resources.files(__package__).iterdir()
        if p.name.endswith(".sql")
    )
