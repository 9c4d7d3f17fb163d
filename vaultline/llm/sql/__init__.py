"""Reference SQL of corpus reports, one file per report."""

from __future__ import annotations

from importlib.resources import files


def load(name: str) -> str:
    return files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
