"""Reference SQL (DuckDB dialect) stating what the queries return, for cross-checks."""

from __future__ import annotations

from demandcast.plans.load_sql import LOAD_SQL
from demandcast.plans.more_sql import MORE_SQL
from demandcast.plans.reporting_sql import REPORTING_SQL


def all_sql() -> dict[str, str]:
    """Every query's reference SQL, keyed by query name."""
    out: dict[str, str] = {}
    out.update(LOAD_SQL)
    out.update(REPORTING_SQL)
    out.update(MORE_SQL)
    return out
