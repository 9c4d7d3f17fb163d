"""Reference SQL (DuckDB dialect) stating what some queries return.

Each ``<query>.sql`` file computes the named query's result from the raw feed
tables registered as views under their table names.  They exist to test the
Spark jobs against an independent, row-at-a-time formulation.
"""

from __future__ import annotations

from pathlib import Path

_DIR = Path(__file__).parent


def available() -> list[str]:
    return sorted(p.stem for p in _DIR.glob("*.sql"))


def load(name: str) -> str:
    return (_DIR / f"{name}.sql").read_text()
