"""Load history: the rows written and rejected per load and table, as counted during the write."""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import dense_rank

from playmart.operators.ranking import max_per_key
from playmart.schemas import Table
from playmart.sources.warehouse import Warehouse

JOURNAL_TOPIC = "loads"
LOADED = "loaded"
FAILED = "failed"
SKIPPED = "skipped"
UNDONE = "undone"

LOAD_KEY_SCHEMA = {"generation": "int", "load_id": "string", "table_name": "string"}
OUTCOME_SCHEMA = {
    "status": "string",
    "rows_written": "bigint",
    "rows_refused": "bigint",
    "error": "string",
    "recorded_at": "timestamp",
}


def record_load(
    warehouse: Warehouse,
    load_id: str,
    table: Table,
    rows_written: int,
    rows_rejected: int,
) -> None:
    _record_status(
        warehouse, load_id, table, LOADED, rows_written, rows_refused=rows_rejected
    )


def record_failure(
    warehouse: Warehouse,
    load_id: str,
    table: Table,
    error: Exception,
    skipped: Sequence[Table],
) -> None:
    """Record the failed and skipped tables. Only the exception type is stored, since the message may contain PII."""
    _record_status(warehouse, load_id, table, FAILED, error=type(error).__name__)
    for skipped_table in skipped:
        _record_status(warehouse, load_id, skipped_table, SKIPPED)


def record_undo(warehouse: Warehouse, load_id: str, table: Table) -> None:
    _record_status(warehouse, load_id, table, UNDONE)


def _record_status(
    warehouse: Warehouse,
    load_id: str,
    table: Table,
    status: str,
    rows_written: int = 0,
    **extra_fields: object
) -> None:
    load_key = {
        "generation": warehouse.generation,
        "load_id": load_id,
        "table_name": table.name,
    }
    now = datetime.now(UTC).isoformat(timespec="milliseconds")
    warehouse.journal(JOURNAL_TOPIC).add(
        **load_key,
        status=status,
        rows_written=rows_written,
        recorded_at=now,
        **extra_fields,
    )


def get_load_history(warehouse: Warehouse) -> DataFrame:
    """Return the latest outcome per load and table, so a resumed or retried write counts once. Reads only the journal.

    `load_no` numbers the loads in start order within each `generation` (the period between two resets).
    `rows_total` is the running total of rows written, excluding loads that were rolled back. It equals the table's
    row count unless jobs other than loads have modified the table.
    """
    entries_df = warehouse.journal(JOURNAL_TOPIC).read(LOAD_KEY_SCHEMA | OUTCOME_SCHEMA)
    latest_df = max_per_key(
        entries_df,
        list(LOAD_KEY_SCHEMA),
        ["entry_no", *OUTCOME_SCHEMA],
        began=F.min("entry_no"),
    )
    loads_df = latest_df.withColumn(
        "began", F.min("began").over(Window.partitionBy("generation", "load_id"))
    )
    return loads_df.select(
        "generation",
        dense_rank()
        .over(Window.partitionBy("generation").orderBy("began"))
        .alias("load_no"),
        "load_id",
        "table_name",
        *OUTCOME_SCHEMA,
        F.sum("rows_written")
        .over(Window.partitionBy("generation", "table_name").orderBy("began"))
        .alias("rows_total"),
    )
