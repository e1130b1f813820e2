"""Reference SQL kept beside the jobs, used to cross-check them.

Each ``<name>.sql`` file in this package states in plain SQL (DuckDB
dialect, over the raw tables registered as views under their own names)
what the job of the same name returns. ``cleaned_tables.sql`` holds the
shared definitions (cleaned tables, card holders, billing run) that the
other files build on; :func:`load` puts the two together.
"""

from __future__ import annotations

from importlib import resources

SHARED = "cleaned_tables"


def available() -> list[str]:
    """Names of jobs that have reference SQL."""
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir()
                  if p.name.endswith(".sql") and p.name[:-4] != SHARED)


def _text(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def compose(body: str) -> str:
    """A complete query: the shared definitions, then ``body`` built on them."""
    body = body.strip().rstrip(";")
    return f"{_text(SHARED).strip()}\nSELECT * FROM (\n{body}\n)"


def load(name: str) -> str:
    """The complete reference query of one job."""
    return compose(_text(name))
