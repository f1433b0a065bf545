"""DuckDB SQL that states the result of some jobs, over views named after the raw tables.

Used by the tests to check the Spark jobs against an independent engine. A file may
embed another job's result as a subquery by writing ``{{job_name}}``; the loader
expands it, so every returned statement runs on its own. Files whose name starts with
an underscore are shared fragments (such as the chi-square tail) and are not jobs.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_DIR = Path(__file__).parent / "sql"
_INCLUDE = re.compile(r"\{\{(\w+)\}\}")


def _expand(name: str, raw: dict[str, str], seen: tuple[str, ...] = ()) -> str:
    if name in seen:
        raise ValueError(f"circular SQL include: {' -> '.join(seen + (name,))}")
    return _INCLUDE.sub(lambda m: "(\n" + _expand(m.group(1), raw, seen + (name,)) + "\n)", raw[name])


def all_sql() -> dict[str, str]:
    """Job name to SQL text, for every ``sql/<job>.sql`` file, includes expanded."""
    raw = {p.stem: p.read_text() for p in sorted(_SQL_DIR.glob("*.sql"))}
    return {name: _expand(name, raw) for name in raw if not name.startswith("_")}
