"""Roll back loads and replay quarantined records."""

import dataclasses
import re
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, lit, regexp_replace

from playmart.maintenance import archive
from playmart.maintenance.deletion import delete_where
from playmart.plans import history, incremental, upkeep
from playmart.plans.staging import exclude_purged_rows, get_quarantine_load_id
from playmart.schemas import (
    LOAD_ID,
    QUARANTINE,
    STAGING_TABLES,
    STAR_TABLES,
    WAREHOUSE_TABLES,
    Table,
)
from playmart.session import stored
from playmart.sources.manifest import FieldPath
from playmart.sources.records import (
    RAW_RECORD_COLUMNS,
    select_valid_rows,
    validate_records,
    select_quarantine_rows,
)
from playmart.sources.warehouse import (
    Warehouse,
    in_partitions,
    new_load_id,
    collect_partitions,
)

# A replay stages the records recovered from each source load as a separate load named `replay.<id>.of.<load>`.
REPLAY_PREFIX = "replay."
REPLAY_SOURCE_SEPARATOR = ".of."


def undo_load(warehouse: Warehouse, load_id: str) -> None:
    """Delete a load's rows from the staging, star schema and quarantine tables, including replayed or archived rows.

    A regular load is a partition of each table, so no other rows are affected, even those that a later load derived
    from the deleted ones. A load ingested by a scheduled run has no rows of its own in the star schema. In that case,
    the star schema is updated to match the remaining staging data, and the next run treats the load's files as new.
    Undoing such a load raises `ArchivedRowsError` if any rows are archived.

    Rerunning completes an interrupted undo, and an unknown id is a no-op. The id cannot be reused, so reload the same
    files under a new one.
    """
    if load_id.startswith(REPLAY_PREFIX):
        raise ValueError(
            "A replay only moves the records of other loads; undo those instead"
        )
    has_files = warehouse.exists(
        incremental.LOADED_FILES
    ) and load_id in warehouse.loads(incremental.LOADED_FILES)
    is_scheduled = has_files or upkeep.is_load_applied(warehouse, load_id)
    if is_scheduled and archive.has_archived_rows(warehouse):
        raise archive.ArchivedRowsError
    if not is_scheduled:
        for table in filter(warehouse.exists, STAR_TABLES):
            warehouse.remove_loads(table, {load_id})
        for archive_warehouse, table in archive.iter_archived_tables(warehouse):
            delete_where(
                archive_warehouse,
                table,
                col(archive.ORIGIN_LOAD_COLUMN).rlike(_build_load_id_pattern(load_id)),
            )
    for table in filter(warehouse.exists, STAGING_TABLES):
        staged_loads = {
            load
            for load in warehouse.loads(table)
            if re.match(_build_load_id_pattern(load_id), load)
        }
        if staged_loads and is_scheduled:
            upkeep.record_pending_deletes(
                warehouse, table, warehouse.read_loads(table, staged_loads)
            )
        warehouse.remove_loads(table, staged_loads)
    if warehouse.exists(QUARANTINE):
        warehouse.remove_loads(
            QUARANTINE,
            {get_quarantine_load_id(load_id, table) for table in STAGING_TABLES},
        )
    if has_files:
        incremental.mark_files_unstaged(warehouse, load_id)
    if is_scheduled:
        upkeep.update_star(warehouse)
    for table in WAREHOUSE_TABLES:
        if load_id in warehouse.finished_loads(table):
            history.record_undo(warehouse, load_id, table)


def _build_load_id_pattern(load_id: str) -> str:
    """Build a regex that matches the load id and the ids of any replays of that load."""
    return rf"^({re.escape(REPLAY_PREFIX)}[^.]+{re.escape(REPLAY_SOURCE_SEPARATOR)})?{re.escape(load_id)}$"


def with_column_widths(table: Table, **widths: int | None) -> Table:
    """Return a copy of the table with new width limits, in UTF-8 bytes, for string columns. None removes a limit."""
    if invalid_cols := [name for name in widths if table.columns.get(name) != "string"]:
        raise ValueError(f"{table.name} has no text column {', '.join(invalid_cols)}")
    return dataclasses.replace(table, widths={**table.widths, **widths})


def replay_quarantine(
    warehouse: Warehouse, table: Table, paths: Sequence[FieldPath]
) -> str:
    """Revalidate a staging table's quarantined records against its current widths and `paths`. Return the replay id.

    Only records rejected since the last reset are revalidated. Valid records are staged, and the rest stay quarantined
    under their original load. Rewriting the quarantine commits the replay, so the next replay can tell whether to roll
    back an interrupted one. Do not run any other load between an interrupted replay and the next replay.
    """
    warehouse.create(table, QUARANTINE)
    _roll_back_incomplete_replays(warehouse, table)
    replay_id = REPLAY_PREFIX + new_load_id()
    quarantine_df = warehouse.read(QUARANTINE, bookkeeping=True)
    is_replayable = (col("table_name") == table.name) & col("generation").eqNullSafe(
        warehouse.generation
    )
    with stored(
        validate_records(
            quarantine_df.filter(is_replayable).select(
                *RAW_RECORD_COLUMNS, "generation", LOAD_ID
            ),
            table,
            paths,
        )
    ) as validated_df:
        source_load_id = regexp_replace(
            LOAD_ID, f"{get_quarantine_load_id('', table)}$", ""
        )
        recovered_df = select_valid_rows(
            validated_df,
            table,
            concat(lit(replay_id + REPLAY_SOURCE_SEPARATOR), source_load_id).alias(
                LOAD_ID
            ),
        )
        warehouse.append_loads(table, exclude_purged_rows(warehouse, recovered_df))
        affected_partitions = collect_partitions(QUARANTINE, validated_df)
        skipped_df = quarantine_df.filter(
            in_partitions(QUARANTINE, affected_partitions) & ~is_replayable
        )
        remaining_df = select_quarantine_rows(
            validated_df, table, "generation", LOAD_ID
        ).unionByName(skipped_df)
        warehouse.rewrite(QUARANTINE, affected_partitions, remaining_df, [replay_id])
    return replay_id


def get_replayable_records(warehouse: Warehouse) -> DataFrame:
    """Return the quarantined records that a replay would revalidate."""
    return warehouse.read(QUARANTINE).filter(col("generation") == warehouse.generation)


def _roll_back_incomplete_replays(warehouse: Warehouse, table: Table) -> None:
    committed_loads = set(warehouse.finished_loads(QUARANTINE))
    replay_loads = (
        load for load in warehouse.loads(table) if load.startswith(REPLAY_PREFIX)
    )
    warehouse.remove_loads(
        table,
        {
            load
            for load in replay_loads
            if load.partition(REPLAY_SOURCE_SEPARATOR)[0] not in committed_loads
        },
    )
