"""The two main jobs: reset the warehouse, and load raw files through staging into the star schema."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import col, count, lit

from playmart.operators.frames import union_all
from playmart.plans import history, staging, star
from playmart.schemas import (
    LOAD_ID,
    QUARANTINE,
    STAGING_EVENTS,
    STAGING_SONGS,
    STAGING_TABLES,
    WAREHOUSE_TABLES,
    Table,
)
from playmart.sources.files import FileSource
from playmart.sources.warehouse import Warehouse, new_load_id


@dataclass(frozen=True)
class RawFiles:
    """A load's inputs: the event logs, their path manifest and the song catalog, as path prefixes or file tables."""

    logs: FileSource
    manifest: str
    songs: FileSource


def reset_warehouse(warehouse: Warehouse) -> None:
    """Drop the seven warehouse tables with their data and recreate them empty. Other tables and files are untouched.

    Streams restart from the beginning, since their output has been deleted.
    """
    warehouse.drop(*WAREHOUSE_TABLES)
    warehouse.start_generation()
    warehouse.create(*WAREHOUSE_TABLES)


def run_etl(
    warehouse: Warehouse,
    raw_files: RawFiles,
    load_id: str | None = None,
    *,
    strict: bool = False,
    tables: Sequence[Table] = WAREHOUSE_TABLES,
    after_commit: Callable[[Table], None] = lambda table: None,
) -> str:
    """Append the raw files to staging, then append the rows derived from all staged data to the star schema.

    No table is truncated first. Each table is committed separately and marked as finished, so rerunning with the same
    `load_id` resumes an interrupted load: finished tables are skipped, and a partially written one is rewritten.
    Each table's outcome, including failure, is recorded in the load history. Returns the load id.
    """
    load_id = load_id or new_load_id()
    warehouse.create(*tables)
    pending_tables = [
        table for table in tables if not warehouse.is_finished(table, load_id)
    ]
    for next_index, table in enumerate(pending_tables, 1):
        try:
            rows_written, rows_rejected = _load_table(
                warehouse, table, raw_files, load_id, strict
            )
        except Exception as error:
            history.record_failure(
                warehouse, load_id, table, error, skipped=pending_tables[next_index:]
            )
            raise
        history.record_load(warehouse, load_id, table, rows_written, rows_rejected)
        warehouse.mark_finished(table, load_id)
        after_commit(table)
    return load_id


def _load_table(
    warehouse: Warehouse, table: Table, raw_files: RawFiles, load_id: str, strict: bool
) -> tuple[int, int]:
    """Load one table and return the written and rejected row counts observed during the writes."""
    counters = staging.LoadCounters(
        Observation(), Observation() if table in STAGING_TABLES and not strict else None
    )
    if table == STAGING_EVENTS:
        staging.load_events(
            warehouse,
            raw_files.logs,
            raw_files.manifest,
            load_id,
            strict=strict,
            counters=counters,
        )
    elif table == STAGING_SONGS:
        staging.load_songs(
            warehouse, raw_files.songs, load_id, strict=strict, counters=counters
        )
    else:
        star.append_table(
            warehouse,
            table,
            *map(warehouse.read, STAGING_TABLES),
            load_id,
            counters.written,
        )
    rows_written, rows_rejected = (
        counter.get["rows"] if counter else 0 for counter in counters
    )
    return rows_written, rows_rejected


def get_row_counts(
    warehouse: Warehouse, tables: Sequence[Table] = WAREHOUSE_TABLES
) -> DataFrame:
    """Return the `row_count` of each table."""
    return union_all(
        warehouse.read(table).agg(
            lit(table.name).alias("table_name"), count("*").alias("row_count")
        )
        for table in tables
    )


def get_load_summary(
    warehouse: Warehouse, load_id: str, tables: Sequence[Table] = WAREHOUSE_TABLES
) -> DataFrame:
    """Return each table's `row_count` and the number of its records `rejected` by the given load."""
    counts_df = get_row_counts(warehouse, tables)
    if not warehouse.exists(QUARANTINE):
        return counts_df.withColumn("rejected", lit(0).cast("bigint"))
    quarantine_load_ids = [
        staging.get_quarantine_load_id(load_id, table) for table in STAGING_TABLES
    ]
    quarantined_df = warehouse.read(QUARANTINE, bookkeeping=True).filter(
        col(LOAD_ID).isin(quarantine_load_ids)
    )
    rejected_counts_df = quarantined_df.groupBy("table_name").agg(
        count("*").alias("rejected")
    )
    return counts_df.join(rejected_counts_df, "table_name", "left").fillna(
        0, "rejected"
    )
