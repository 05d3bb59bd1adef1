"""DuckDB SQL that states what a query returns, used to test the Spark jobs.

Each ``sql/<query>.sql`` file reads tables registered as views under their own
names (``purchases``, ``purchase_items``, ``stores`` ...) and uses the same
parameters as the job's defaults. Some also read ``printed_items``, the item
blocks of the receipts, which whoever runs them has to provide.
"""

from __future__ import annotations

from importlib import resources


def names() -> list[str]:
    folder = resources.files("tillroll.plans") / "sql"
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))


def reference_sql(name: str) -> str:
    return (resources.files("tillroll.plans") / "sql" / f"{name}.sql").read_text(encoding="utf-8")


def all_sql() -> dict[str, str]:
    """The SQL that needs nothing but the stored tables."""
    found = {name: reference_sql(name) for name in names()}
    return {name: sql for name, sql in found.items() if "printed_items" not in sql}
