"""Access to the reference SQL kept beside each plan as ``.sql`` files.

Each file states, in DuckDB's SQL over the raw tables, what one query returns.
Tests run both and compare.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(package: str, name: str) -> str:
    return resources.files(package).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def available(package: str) -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(package).iterdir() if p.name.endswith(".sql"))
