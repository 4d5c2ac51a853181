"""SQL statements of the reports, kept beside the code of each report.

``plans/sql`` holds those of the batch reports and jobs, ``streaming/sql``
those of the stream reports.  Each states, over the tables as views of their
names (DuckDB dialect), the rows its report returns; the test-suite runs
both and compares them.
"""

from __future__ import annotations

from pathlib import Path

FOLDERS = (Path(__file__).parent / "plans" / "sql", Path(__file__).parent / "streaming" / "sql")


def sql_statement(name: str) -> str:
    """The SQL statement of report ``name``."""
    for folder in FOLDERS:
        path = folder / f"{name}.sql"
        if path.exists():
            return path.read_text()
    raise KeyError(name)


def sql_statement_names() -> list[str]:
    return sorted({p.stem for folder in FOLDERS for p in folder.glob("*.sql")})
