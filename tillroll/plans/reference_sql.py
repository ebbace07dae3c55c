"""Reference SQL for the queries, as DuckDB statements over the raw tables.

Each ``<query>.sql`` file beside this module states, independently of the
Spark code, what one query returns. A statement may name the silver tables
(``silver_store_sales`` and so on) and ``customer_latest`` as if they existed; :func:`reference_sql`
defines each one it uses from its own file, as a common table expression over
the raw tables.
"""

from __future__ import annotations

import re
from importlib import resources

# Names a statement may use as if they were tables: silver tables and the latest customer rows.
_NAME = re.compile(r"\b(?:silver_[a-z_]+|customer_latest)\b")


def _read(name: str) -> str:
    return (resources.files(__package__) / f"{name}.sql").read_text().strip()


def available() -> list[str]:
    """Names of all queries with a reference SQL file."""
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))


def _silver_names(sql: str, known: set[str]) -> list[str]:
    found = []
    for m in _NAME.finditer(sql):
        if m.group(0) in known and m.group(0) not in found:
            found.append(m.group(0))
    return found


def reference_sql(name: str) -> str:
    """The complete DuckDB statement for query ``name``."""
    sql = _read(name)
    known = set(available()) - {name}
    used = _silver_names(sql, known)
    if not used:
        return sql
    ctes = ",\n".join(f"{n} AS (\n{_read(n)}\n)" for n in used)
    return f"WITH {ctes}\nSELECT * FROM (\n{sql}\n) AS result"
