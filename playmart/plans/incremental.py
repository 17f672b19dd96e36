"""Scheduled incremental jobs, whose cost scales with the new data rather than the size of the warehouse."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, struct, when

from playmart.maintenance import archive, dimensions
from playmart.maintenance.deletion import delete_keys, filter_by_keys
from playmart.operators.frames import union_all
from playmart.operators.ranking import max_per_key
from playmart.plans import history, star, upkeep
from playmart.plans.etl import RawFiles, run_etl
from playmart.schemas import (
    LOAD_ID,
    QUARANTINE,
    SONGPLAYS,
    SOURCE_FILE,
    STAGING_EVENTS,
    STAGING_SONGS,
    STAGING_TABLES,
    USERS,
    WAREHOUSE_TABLES,
    Table,
)
from playmart.session import materialize
from playmart.sources import snapshot
from playmart.sources.files import LISTING_SCHEMA, list_files, with_digests
from playmart.sources.warehouse import Warehouse, new_load_id

# File change types detected by a run. A `touched` file was rewritten with identical content.
NEW = "new"
CHANGED = "changed"
REMOVED = "removed"
TOUCHED = "touched"
# Write-ahead log of the files that each run processes. A file's latest entry records which version of it is staged,
# and under which load. Only a reload computes the `digest`.
LOADED_FILES = Table(
    "loaded_files",
    {
        "table_name": "string",
        **LISTING_SCHEMA,
        "digest": "string",
        "change": "string",
        "staged_by": "string",
        "generation": "int",
        "run_no": "int",
    },
)
FILE_KEY = ["table_name", "path"]
MERGED_PREFIX = "merged."


def load_new_files(warehouse: Warehouse, files: RawFiles) -> str | None:
    """Load files that no previous run has loaded, leaving the seven tables in the same state as a full load.

    Loaded files are never reread, and their rows are kept if they change or are removed. Files from a run that was
    interrupted during staging are staged again. Returns the run's load id, or None if there were no new files.
    """
    comparison = _compare_file_listings(warehouse, files, missing_ok=True)
    unstaged_files = comparison.filter(
        col("before").isNull() | ~col("before.is_staged")
    )
    return _run_incremental_load(
        warehouse, files, unstaged_files.withColumn("digest", lit(None).cast("string"))
    )


def reload_files(
    warehouse: Warehouse, files: RawFiles, verify: bool = False
) -> str | None:
    """Like `load_new_files`, but also replace the records of modified files and delete those of removed files.

    A file whose size or modification time differs from its entry is hashed, and restaged only if its digest differs
    too. With `verify`, every file is hashed, which detects rewrites that preserve both. A missing prefix raises an
    error instead of being treated as the removal of all its files. Changing a loaded file while rows are archived
    also raises an error.
    """
    comparison = _compare_file_listings(warehouse, files, missing_ok=False)
    metadata_matches = expr(
        "before.is_staged AND size = before.size AND modified = before.modified"
    )
    candidates = materialize(
        comparison
        if verify
        else comparison.filter(~coalesce(metadata_matches, lit(False)))
    )
    existing_files = with_digests(candidates.filter("size IS NOT NULL"))
    removed_files = candidates.filter("size IS NULL")
    changed_files = existing_files.filter(
        ~coalesce(metadata_matches & expr("digest = before.digest"), lit(False))
    )
    return _run_incremental_load(
        warehouse,
        files,
        changed_files.unionByName(removed_files, allowMissingColumns=True),
    )


def get_loaded_files(warehouse: Warehouse) -> DataFrame:
    """Return the latest entry of each file that may have staged rows. `is_staged` is false for interrupted runs."""
    entries = warehouse.read(LOADED_FILES, bookkeeping=True).filter(
        col("generation") == warehouse.generation
    )
    value_columns = [
        "run_no",
        "size",
        "modified",
        "digest",
        "change",
        "staged_by",
        "is_staged",
    ]
    is_staged = ~col(LOAD_ID).isin(sorted(_get_incomplete_runs(warehouse))) | (
        col("change") == TOUCHED
    )
    latest = max_per_key(
        entries.withColumn("is_staged", is_staged), FILE_KEY, value_columns
    )
    return latest.filter((col("change") != REMOVED) | ~col("is_staged"))


def mark_files_unstaged(warehouse: Warehouse, load_id: str) -> None:
    """Mark a run's files as no longer staged, so that the next run treats any that still exist as new."""
    files = materialize(get_loaded_files(warehouse).filter(col("staged_by") == load_id))
    if not files.isEmpty():
        warehouse.mark_finished(
            LOADED_FILES,
            _register_files(warehouse, files.withColumn("change", lit(REMOVED))),
        )


def _get_incomplete_runs(warehouse: Warehouse) -> set[str]:
    return warehouse.loads(LOADED_FILES).difference(
        warehouse.finished_loads(LOADED_FILES)
    )


def _compare_file_listings(
    warehouse: Warehouse, files: RawFiles, missing_ok: bool
) -> DataFrame:
    """Full outer join the current file listing to the loaded files, with each file's previous entry as `before`."""
    warehouse.create(*WAREHOUSE_TABLES, QUARANTINE, LOADED_FILES)
    current_files = union_all(
        list_files(warehouse.spark, prefix, missing_ok).withColumn(
            "table_name", lit(table.name)
        )
        for table, prefix in zip(STAGING_TABLES, (files.logs, files.songs), strict=True)
    )
    before = struct("size", "modified", "digest", "staged_by", "is_staged").alias(
        "before"
    )
    return current_files.join(
        get_loaded_files(warehouse).select(*FILE_KEY, before), FILE_KEY, "full"
    )


def _register_files(warehouse: Warehouse, files: DataFrame) -> str:
    """Record the files as the entries of a new run, and return its load id."""
    load_id = new_load_id()
    run_columns = {
        "staged_by": when(col("change") == TOUCHED, col("staged_by")).otherwise(
            load_id
        ),
        "generation": lit(warehouse.generation),
        "run_no": lit(len(warehouse.loads(LOADED_FILES)) + 1),
    }
    warehouse.append(LOADED_FILES, files.withColumns(run_columns), load_id)
    return load_id


def _run_incremental_load(
    warehouse: Warehouse, files: RawFiles, changed_files: DataFrame
) -> str | None:
    change_type = (
        when(col("before").isNull(), NEW)
        .when(col("size").isNull(), REMOVED)
        .when(expr("before.is_staged AND digest = before.digest"), TOUCHED)
        .otherwise(CHANGED)
    )
    invalidated_files = changed_files.filter(
        col("before.is_staged") & (change_type != TOUCHED)
    )
    if archive.has_archived_rows(warehouse) and not invalidated_files.isEmpty():
        raise archive.ArchivedRowsError
    load_id = _register_files(
        warehouse,
        changed_files.withColumns(
            {"change": change_type, "staged_by": col("before.staged_by")}
        ),
    )
    entries = warehouse.read_loads(LOADED_FILES, {load_id})
    detected_changes = set(
        map(tuple, entries.select("table_name", "change").distinct().collect())
    )

    def get_files_by_change(table: Table, *changes: str) -> DataFrame | None:
        matching_files = entries.filter(
            (col("table_name") == table.name) & col("change").isin(*changes)
        )
        return (
            matching_files
            if any((table.name, change) in detected_changes for change in changes)
            else None
        )

    for table in STAGING_TABLES:
        if (stale_files := get_files_by_change(table, CHANGED, REMOVED)) is not None:
            _delete_file_records(warehouse, table, stale_files)
    logs, songs = files_to_stage = [
        get_files_by_change(table, NEW, CHANGED) for table in STAGING_TABLES
    ]
    tables = [
        table
        for table, table_files in zip(STAGING_TABLES, files_to_stage, strict=True)
        if table_files is not None
    ]
    run_etl(warehouse, RawFiles(logs, files.manifest, songs), load_id, tables=tables)
    if detected_changes:
        warehouse.mark_finished(LOADED_FILES, load_id)
    upkeep.update_star(warehouse)
    return load_id if detected_changes else None


def _delete_file_records(warehouse: Warehouse, table: Table, files: DataFrame) -> None:
    """Delete the staged and quarantined records of these files.

    Records from an interrupted run never reached the star schema, so they need no pending deletes.
    """
    source_file = col(SOURCE_FILE)
    paths = files.select("path")
    unapplied_loads = upkeep.get_unmarked_loads(
        warehouse, table, upkeep.APPLIED_PREFIX
    ) & _get_incomplete_runs(warehouse)
    rows_to_delete = filter_by_keys(
        warehouse.read_loads(table, warehouse.loads(table) - unapplied_loads),
        source_file,
        paths,
    )
    if not rows_to_delete.isEmpty():
        upkeep.record_pending_deletes(warehouse, table, rows_to_delete)
    delete_keys(warehouse, table, source_file, paths)
    for load_id in unapplied_loads - warehouse.loads(table):
        history.record_undo(warehouse, load_id, table)
    delete_keys(
        warehouse, QUARANTINE, when(col("table_name") == table.name, col("path")), paths
    )


def merge_new_loads(warehouse: Warehouse) -> None:
    """Merge the staged loads that have not been merged yet into the fact table, `users` and `current_songs`.

    Every step is idempotent, so the loads are marked as merged only at the end. Each user's row comes from their
    latest play in the merged loads, unless a previous merge processed a later one.
    """
    warehouse.create(SONGPLAYS, USERS)
    event_loads, song_loads = (
        upkeep.get_unmarked_loads(warehouse, table, MERGED_PREFIX)
        for table in STAGING_TABLES
    )
    upkeep.merge_facts(warehouse, event_loads, song_loads, new_load_id())
    dimensions.upsert_users(warehouse, _get_new_and_later_plays(warehouse, event_loads))
    dimensions.upsert_songs(
        warehouse,
        snapshot.as_song_catalog(warehouse.read_loads(STAGING_SONGS, song_loads)),
    )
    for table, load_ids in zip(STAGING_TABLES, (event_loads, song_loads), strict=True):
        for load_id in load_ids:
            warehouse.mark_finished(table, MERGED_PREFIX + load_id)


def _get_new_and_later_plays(warehouse: Warehouse, load_ids: set[str]) -> DataFrame:
    """Return the plays in these loads, plus other staged plays that may be more recent.

    Parquet statistics let the timestamp filter skip older files.
    """
    new_plays = star.filter_plays(warehouse.read_loads(STAGING_EVENTS, load_ids))
    last_play_times = star.get_last_request_times(
        new_plays.filter("userid IS NOT NULL")
    ).fillna({"ts": -(2**63)})
    min_ts = last_play_times.agg(F.min("ts")).first()[0]
    other_events = warehouse.read(STAGING_EVENTS, bookkeeping=True).filter(
        ~col(LOAD_ID).isin(sorted(load_ids))
    )
    return new_plays.unionByName(
        star.filter_plays(other_events).filter(col("ts") >= min_ts)
    )
