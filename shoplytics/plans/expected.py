"""Reference SQL that states what each report returns, for checking.

Each ``expected_sql/NAME.sql`` computes report NAME by brute force in DuckDB
SQL over views named after the exports (``shop_orders``, ``order_items``,
``products``, ``order_lines``, ``product_lines``): pairs are joined row by
row and distinct orders counted directly, with none of the shortcuts the
Spark plans take. Tests run both and compare.
"""

from __future__ import annotations

from importlib import resources


def expected_sql_names() -> list[str]:
    folder = resources.files("shoplytics.plans").joinpath("expected_sql")
    return sorted(p.name[: -len(".sql")] for p in folder.iterdir() if p.name.endswith(".sql"))


def expected_sql(name: str) -> str:
    return resources.files("shoplytics.plans").joinpath("expected_sql", f"{name}.sql").read_text()
