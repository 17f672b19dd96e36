"""Move old events and facts from the live tables to an archive partitioned by month, and restore them.

The archive is a separate warehouse, for example on cheaper storage. Rows are written to the destination first. The
rewrite of the live table is the single step that commits a move, and it records a commit marker. Opening the archive
after an interrupted move uses these markers to find and drop the redundant copy.
"""

from collections.abc import Iterator
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, to_date, trunc, unix_date, when

from playmart.functions.times import (
    DAY_MS,
    FIRST_MS,
    LAST_MS,
    midnight_millis,
    utc_date,
)
from playmart.maintenance.deletion import delete_where
from playmart.plans import star
from playmart.schemas import LOAD_ID, SONGPLAYS, STAGING_EVENTS, STARTED_ON, Table
from playmart.sources.warehouse import (
    Partition,
    Warehouse,
    in_partitions,
    new_load_id,
    collect_partitions,
)

JOURNAL_TOPIC = "archives"
ARCHIVED_TABLES = (STAGING_EVENTS, SONGPLAYS)
# Preserves an archived row's load id from the live table. In the archive, each move gets its own load id.
ORIGIN_LOAD_COLUMN = "origin_load"


class ArchivedRowsError(ValueError):
    """Raised on removing rows from staging and the star schema while other rows the star depends on are archived."""

    def __init__(self) -> None:
        super().__init__(
            "Restore the archived months first: without them, what follows from staging cannot be told"
        )


def archived(table: Table) -> Table:
    """Return the archive definition of a live table, partitioned by `month` (the first day of the month)."""
    data_columns = {
        name: data_type
        for name, data_type in table.stored_columns.items()
        if name not in (LOAD_ID, STARTED_ON)
    }
    return Table(
        table.name,
        {**data_columns, ORIGIN_LOAD_COLUMN: "string", "month": "date"},
        day="month",
    )


def get_row_month(table: Table) -> Column:
    """Return the first day of a row's month in UTC, or null if its timestamp is null or outside years 1 to 9999."""
    day = utc_date("ts") if table == STAGING_EVENTS else to_date("start_time")
    return when(
        unix_date(day).between(FIRST_MS // DAY_MS, LAST_MS // DAY_MS),
        trunc(day, "month"),
    )


def archive_rows(
    warehouse: Warehouse, location: str, table: Table, cutoff: date
) -> str:
    """Move live rows dated before `cutoff` to the archive at `location` and return their load id in the archive.

    Rows without a timestamp stay in the live table. Late-arriving rows are appended to their month. The ids of archived
    facts are never reused.
    """
    archive = open_archive(warehouse, location)
    move_id = new_load_id()
    archive_table = archived(warehouse.definition(_require_archivable(table)))
    is_before_cutoff = _is_before(table, cutoff)
    archive.create(archive_table)
    archive.add_columns(archive_table, archive_table.columns)
    _record_archive_state(warehouse, archive, table=table.name, move=move_id)
    old_rows = warehouse.read(table, bookkeeping=True).filter(is_before_cutoff)
    archive.append(
        archive_table,
        old_rows.withColumnRenamed(LOAD_ID, ORIGIN_LOAD_COLUMN).withColumn(
            "month", get_row_month(table)
        ),
        move_id,
    )
    if table == SONGPLAYS:
        star.reserve_songplay_ids(warehouse, old_rows)
    delete_where(warehouse, table, is_before_cutoff, finishing=[move_id])
    _record_archive_state(warehouse, archive)
    return move_id


def restore_month(
    warehouse: Warehouse, location: str, table: Table, month: date
) -> None:
    """Restore archived rows to their original loads in the live table. `month` can be any day of the month."""
    archive = open_archive(warehouse, location)
    archive_table = archived(_require_archivable(table))
    archive_partitions = (
        archive.partitions(archive_table) if archive.exists(archive_table) else []
    )
    if not (
        month_partitions := [
            partition
            for partition in archive_partitions
            if partition["month"] == month.replace(day=1).isoformat()
        ]
    ):
        return
    warehouse.create(table)
    archived_rows = archive.read(archive_table, bookkeeping=True).filter(
        in_partitions(archive_table, month_partitions)
    )
    restored_rows = archived_rows.drop(LOAD_ID, "month").withColumnRenamed(
        ORIGIN_LOAD_COLUMN, LOAD_ID
    )
    target_partitions = collect_partitions(table, restored_rows)
    existing_rows = warehouse.read(table, bookkeeping=True).filter(
        in_partitions(table, target_partitions)
    )
    combined_rows = existing_rows.unionByName(restored_rows, allowMissingColumns=True)
    warehouse.rewrite(
        table,
        target_partitions,
        combined_rows,
        finishing=list(map(_get_restore_load_id, month_partitions)),
    )
    archive.drop_partitions(archive_table, month_partitions)


def open_archive(warehouse: Warehouse, location: str) -> Warehouse:
    """Open the archive, dropping its copy of any rows that an interrupted move left in both warehouses."""
    archive = Warehouse(warehouse.spark, location)
    if archive.location == warehouse.location:
        raise ValueError("An archive needs a location of its own")
    state = _get_archive_states(warehouse).get(archive.location, {})
    for table in ARCHIVED_TABLES:
        if archive.exists(archive_table := archived(table)) and warehouse.exists(table):
            committed_loads = set(warehouse.finished_loads(table))
            archive.drop_partitions(
                archive_table,
                [
                    partition
                    for partition in archive.partitions(archive_table)
                    if _get_restore_load_id(partition) in committed_loads
                ],
            )
            if (state.get("generation"), state.get("table")) == (
                warehouse.generation,
                table.name,
            ):
                archive.remove_loads(archive_table, {state["move"]} - committed_loads)
    return archive


def iter_archived_tables(warehouse: Warehouse) -> Iterator[tuple[Warehouse, Table]]:
    """Yield `(archive, table)` for every table in every archive that the warehouse has ever used."""
    for location in _get_archive_states(warehouse):
        archive = open_archive(warehouse, location)
        yield from (
            (archive, table)
            for table in map(archived, ARCHIVED_TABLES)
            if archive.exists(table)
        )


def has_archived_rows(warehouse: Warehouse) -> bool:
    """Return whether any archive used since the last reset contains rows."""
    return any(
        _get_archive_states(warehouse)[archive.location]["generation"]
        == warehouse.generation
        and archive.loads(table)
        for archive, table in iter_archived_tables(warehouse)
    )


def _require_archivable(table: Table) -> Table:
    if table not in ARCHIVED_TABLES:
        raise ValueError(f"Only requests and facts are archived, not {table.name}")
    return table


def _is_before(table: Table, cutoff: date) -> Column:
    """Match rows before `cutoff` with a plain range predicate, so Parquet statistics can skip newer files."""
    if table == STAGING_EVENTS:
        return col("ts").between(FIRST_MS, midnight_millis(cutoff) - 1)
    return expr(
        f"{STARTED_ON} >= date'0001-01-01' AND {STARTED_ON} < date'{cutoff.isoformat()}'"
    )


def _get_restore_load_id(partition: Partition) -> str:
    return f"restored.{partition['month']}.{partition[LOAD_ID]}"


def _get_archive_states(warehouse: Warehouse) -> dict[str, dict]:
    """Map each archive location to the `generation` it was last used in and any pending `move` and its `table`."""
    return warehouse.journal(JOURNAL_TOPIC).last().get("uses", {})


def _record_archive_state(
    warehouse: Warehouse, archive: Warehouse, **pending_move: str
) -> None:
    state = {"generation": warehouse.generation, **pending_move}
    warehouse.journal(JOURNAL_TOPIC).add(
        uses=_get_archive_states(warehouse) | {archive.location: state}
    )
