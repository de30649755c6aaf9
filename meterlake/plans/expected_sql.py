"""Plain-SQL statements of what jobs return, used to test them.

Each statement sits in a ``.sql`` file beside the job's module, named for the
query it states, and runs in DuckDB over the lake's tables registered as
views under their own names. The files document the expected result of a job
independently of how Spark computes it.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent / "sql"


def names() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))


def load(name: str) -> str:
    """A statement; ``{scan_csv_typed}`` in it stands for the statement of the typed CSV lines."""
    text = (_HERE / f"{name}.sql").read_text()
    return text.replace("{scan_csv_typed}", load("scan_csv_typed")) if "{scan_csv_typed}" in text else text


def all_statements() -> dict[str, str]:
    return {name: load(name) for name in names()}
