"""Load raw JSON records into the typed staging tables."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when

from playmart.functions.text import parent_dir
from playmart.maintenance.erasure import extract_user_id, exclude_purged_users
from playmart.operators.joins import lookup_join
from playmart.schemas import (
    QUARANTINE,
    SOURCE_FILE,
    STAGING_EVENTS,
    STAGING_SONGS,
    Table,
)
from playmart.session import materialize, stored
from playmart.sources.files import FileSource, read_lines, read_whole_files
from playmart.sources.manifest import (
    LOG_KEYS,
    FieldPath,
    paths_from_keys,
    paths_from_column_names,
    read_manifest,
)
from playmart.sources.records import (
    BLANK,
    select_valid_rows,
    validate_records,
    is_invalid_record,
    select_quarantine_rows,
)
from playmart.sources.snapshot import Snapshot
from playmart.sources.warehouse import Warehouse, new_load_id


class BadRecordError(ValueError):
    """Raised when a strict load encounters an invalid record. Nothing is written."""


class LoadCounters(NamedTuple):
    """Observations for a load's staging write and quarantine write."""

    written: Observation | None = None
    refused: Observation | None = None


NO_COUNTERS = LoadCounters()


def get_raw_inputs(
    snapshot: Snapshot,
) -> list[tuple[Table, DataFrame, list[FieldPath]]]:
    """Return each staging table with its raw records from the snapshot and the field paths for its columns."""
    return [
        (STAGING_EVENTS, snapshot.log_records, paths_from_keys(LOG_KEYS)),
        (STAGING_SONGS, snapshot.song_records, paths_from_column_names(STAGING_SONGS)),
    ]


def _validate_records(
    records: DataFrame, table: Table, paths: Sequence[FieldPath]
) -> DataFrame:
    """Validate the records, keeping the raw text only for invalid ones to save storage."""
    return validate_records(records, table, paths).withColumn(
        "record", when(is_invalid_record(), col("record"))
    )


def get_quarantine_load_id(load_id: str, table: Table) -> str:
    """Return the quarantine load id for the records rejected by a staging table load."""
    return f"{load_id}-{table.name}"


def exclude_purged_rows(warehouse: Warehouse, df: DataFrame) -> DataFrame:
    """Filter out the staging rows of purged users, who may still appear in the raw files."""
    return (
        exclude_purged_users(warehouse, df, "userid") if "userid" in df.columns else df
    )


def quarantine_bad_records(
    warehouse: Warehouse,
    table: Table,
    validated_df: DataFrame,
    load_id: str,
    generation: int | None = None,
    counter: Observation | None = None,
) -> None:
    """Quarantine the records in `validated_df` that are invalid for `table`, with their source file and raw text."""
    warehouse.create(QUARANTINE)
    invalid_df = select_quarantine_rows(
        validated_df, table, lit(generation).cast("int").alias("generation")
    )
    quarantine_df = exclude_purged_users(
        warehouse, invalid_df, extract_user_id(QUARANTINE)
    )
    warehouse.append(
        QUARANTINE,
        quarantine_df.hint("rebalance"),
        get_quarantine_load_id(load_id, table),
        counter,
    )


def load_records(
    warehouse: Warehouse,
    table: Table,
    records: DataFrame,
    paths: Sequence[FieldPath],
    load_id: str | None = None,
    *,
    strict: bool = False,
    counters: LoadCounters = NO_COUNTERS,
) -> None:
    """Append the valid `records` to a staging table without deduplicating. Each record is validated once.

    Invalid records are quarantined or, with `strict`, fail the load and leave the table unchanged. The validated
    records are persisted to the shared directory, so losing an executor does not trigger a rescan of the raw files.
    """
    load_id = load_id or new_load_id()
    with stored(_validate_records(records, table, paths)) as validated_df:
        if not strict:
            quarantine_bad_records(
                warehouse,
                table,
                validated_df,
                load_id,
                warehouse.generation,
                counters.refused,
            )
        elif bad_record := select_quarantine_rows(validated_df, table).first():
            location = (
                f"{bad_record.path}, column {bad_record.column_name}"
                if bad_record.column_name
                else bad_record.path
            )
            raise BadRecordError(
                f"{table.name}: {bad_record.reason} record in {location}"
            )
        elif warehouse.exists(QUARANTINE):
            warehouse.remove_loads(QUARANTINE, {get_quarantine_load_id(load_id, table)})
        warehouse.append(
            table,
            exclude_purged_rows(warehouse, select_valid_rows(validated_df, table)),
            load_id,
            counters.written,
        )


def load_events(
    warehouse: Warehouse,
    logs: FileSource,
    manifest: str,
    load_id: str | None = None,
    *,
    strict: bool = False,
    counters: LoadCounters = NO_COUNTERS,
) -> None:
    """Load the JSON Lines files under `logs`. The manifest is validated before any of them is read."""
    table = warehouse.definition(STAGING_EVENTS)
    paths = read_manifest(warehouse.spark, manifest, table)
    load_records(
        warehouse,
        table,
        read_lines(warehouse.spark, logs),
        paths,
        load_id,
        strict=strict,
        counters=counters,
    )


def load_songs(
    warehouse: Warehouse,
    songs: FileSource,
    load_id: str | None = None,
    *,
    strict: bool = False,
    counters: LoadCounters = NO_COUNTERS,
) -> None:
    """Load the catalog files under `songs`, one record per file, matching JSON keys to column names."""
    records = read_whole_files(warehouse.spark, songs)
    load_records(
        warehouse,
        STAGING_SONGS,
        records,
        paths_from_column_names(STAGING_SONGS),
        load_id,
        strict=strict,
        counters=counters,
    )


def load_folders(
    warehouse: Warehouse,
    table: Table,
    records: DataFrame,
    paths: Sequence[FieldPath],
    load_id: str | None = None,
) -> DataFrame:
    """Treat each folder as a separate strict load: one invalid record rejects the entire folder.

    All folders are validated in one pass and the valid ones are appended in one write. Returns one result per folder,
    with an example `bad_file` for each folder that failed.
    """
    is_valid_folder = col("bad_records") == 0
    with stored(_validate_records(records, table, paths)) as validated_df:
        file_stats = validated_df.groupBy("path").agg(
            count_if(col("outcome") != BLANK).alias("records"),
            count_if(is_invalid_record()).alias("bad_records"),
        )
        folder_stats = materialize(
            file_stats.groupBy(parent_dir("path").alias("folder")).agg(
                count("*").alias("files"),
                F.sum("records").alias("records"),
                F.sum("bad_records").alias("bad_records"),
                F.min(when(col("bad_records") > 0, col("path"))).alias("bad_file"),
            )
        )
        valid_df = exclude_purged_rows(
            warehouse, select_valid_rows(validated_df, table)
        ).withColumn("folder", parent_dir(SOURCE_FILE))
        warehouse.append(
            table,
            lookup_join(
                valid_df, folder_stats.filter(~is_valid_folder), ["folder"], "left_anti"
            ),
            load_id,
        )
    return folder_stats.select(
        lit(table.name).alias("table_name"),
        "folder",
        "files",
        "records",
        "bad_records",
        when(is_valid_folder, "loaded").otherwise("failed").alias("status"),
        when(is_valid_folder, col("records")).otherwise(0).alias("rows_added"),
        "bad_file",
    )
