"""DuckDB statements of job results, used to test the Spark jobs.

Each ``<job>.sql`` file beside the job's module states, in plain SQL over the
input tables registered as views, what the job returns.  They are a second,
independent formulation for tests, not part of any job.
"""

from __future__ import annotations

from pathlib import Path

_FOLDERS = (Path(__file__).parent / "plans", Path(__file__).parent / "streaming")


def statement(name: str) -> str | None:
    """The DuckDB statement of job ``name``, or None when the job has none."""
    for folder in _FOLDERS:
        p = folder / f"{name}.sql"
        if p.exists():
            return p.read_text()
    return None


def names() -> list[str]:
    """Names of all jobs with a DuckDB statement."""
    return sorted(p.stem for folder in _FOLDERS for p in folder.glob("*.sql"))
