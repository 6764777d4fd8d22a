"""Reference SQL (DuckDB dialect) stating what some queries return, used to test them.

Each file is named for the query it states, and reads the landed tables as
views named ``order_docs``, ``package_events`` and ``order_json``.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def available() -> list[str]:
    return sorted(
        p.name[: -len(".sql")] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql")
    )
