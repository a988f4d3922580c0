"""Reference SQL definitions for the queries that can be expressed in plain SQL.

They are written for DuckDB, favor clarity over scalability, and serve as documentation and as tests.
"""

import re
from pathlib import Path

PACKAGE_DIR = Path(__file__).resolve().parent.parent
SHARED_SQL_PATH = PACKAGE_DIR / "plans" / "sql" / "shared.sql"


def load_sql_definitions() -> dict[str, str]:
    """Return a mapping from query name to a complete SQL statement over the standard tables."""
    files = sorted(
        path for path in PACKAGE_DIR.glob("*/sql/*.sql") if path != SHARED_SQL_PATH
    )
    return {path.stem: _prepend_shared_ctes(path.read_text()) for path in files}


def _prepend_shared_ctes(statement: str) -> str:
    """Prepend the shared CTEs, merging them with the statement's own ``WITH`` clause if it has one."""
    return SHARED_SQL_PATH.read_text() + re.sub(r"\AWITH ", ", ", statement)
