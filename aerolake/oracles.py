"""Independent SQL (DuckDB dialect) per query name, for cross-checking the Spark jobs.

The statements live beside the code they check (``operators/sql_checks.py`` and
``plans/sql_checks.py``) and read the landed tables as views named after them.
"""

from __future__ import annotations

from aerolake.operators import sql_checks as load_sql
from aerolake.plans import sql_checks as plan_sql


def all_sql() -> dict[str, str]:
    out = dict(load_sql.SQL_BY_QUERY)
    out.update(plan_sql.SQL_BY_QUERY)
    return out
