"""Reference SQL for the snapshot queries. It specifies the expected results and is not optimized for scale.

Each query is defined in `sql/<query>.sql` next to its module, and each streaming table in
`streaming/sql/<table>.sql`. The SQL is written for DuckDB and reads the snapshot tables and the views in
`plans/sql/star_views.sql`. The tests validate the Spark jobs against these definitions.
"""

import inspect
from collections.abc import Callable
from pathlib import Path

from playmart.schemas import Table

STAR_VIEWS_PATH = Path(__file__).parent / "plans" / "sql" / "star_views.sql"
STREAMING_SQL_DIR = Path(__file__).parent / "streaming" / "sql"


def with_star_views(sql: str) -> str:
    """Prepend the shared star schema view definitions to a SELECT statement."""
    return f"{STAR_VIEWS_PATH.read_text(encoding='utf-8')}SELECT * FROM (\n{sql}\n) AS result"


def definition(query: Callable) -> str | None:
    """Return the query's reference SQL, or None if it has no exact result (generated IDs, estimates, models)."""
    path = Path(inspect.getfile(query)).parent / "sql" / f"{query.__name__}.sql"
    return with_star_views(path.read_text(encoding="utf-8")) if path.exists() else None


def get_streaming_table_sql(table: Table) -> str:
    """Return the reference SQL for a streaming table once the full log is processed, without the partition column."""
    return with_star_views(
        (STREAMING_SQL_DIR / f"{table.name}.sql").read_text(encoding="utf-8")
    )
