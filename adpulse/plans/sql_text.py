"""DuckDB statements that state what a report returns, one ``.sql`` file per report.

They are the independent check of the Spark plans: the same tables, read as
views under their own names, must give the same rows.  Parameters are written
``${name}`` and filled from a job's keyword defaults (dates as 'yyyy-MM-dd',
sequences as a comma-separated list of quoted strings).
"""

from __future__ import annotations

import datetime as _dt
import inspect
from collections.abc import Callable
from pathlib import Path
from string import Template

SQL_DIR = Path(__file__).parent / "sql"


def sql_names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def _literal(value) -> str:
    if isinstance(value, (_dt.date, _dt.datetime)):
        return value.isoformat()[:10]
    if isinstance(value, (list, tuple)):
        return ", ".join("'" + str(v).replace("'", "''") + "'" for v in value)
    return str(value)


def render_sql(name: str, **params) -> str:
    text = (SQL_DIR / f"{name}.sql").read_text()
    return Template(text).safe_substitute({k: _literal(v) for k, v in params.items()})


def job_defaults(job: Callable) -> dict:
    return {
        p.name: p.default
        for p in inspect.signature(job).parameters.values()
        if p.default is not inspect.Parameter.empty and p.default is not None
    }


def render_for_job(name: str, job: Callable, **overrides) -> str:
    """The statement for a report with the job's default parameters (and any overrides)."""
    params = job_defaults(job)
    params.update(overrides)
    return render_sql(name, **params)
