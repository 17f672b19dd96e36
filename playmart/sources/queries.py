"""Queries that preview ingestion and warehouse writes against a snapshot directory."""

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from playmart.operators.frames import union_all
from playmart.operators.numbering import get_next_surrogate_key, with_surrogate_key
from playmart.schemas import (
    FACT_COLUMNS,
    LOAD_ID,
    SONGPLAYS,
    STAGING_EVENTS,
    STAGING_SONGS,
    USERS,
    Table,
)
from playmart.sources.manifest import (
    LOG_KEYS,
    paths_from_keys,
    paths_from_column_names,
    parse_manifest,
)
from playmart.sources.records import (
    TOO_WIDE,
    select_valid_rows,
    validate_records,
    is_valid_record,
)
from playmart.sources.snapshot import Snapshot
from playmart.sources.warehouse import Warehouse

# Log fields that are missing from the staging schema, and the manifest paths that extract them.
CLIENT_DETAILS = Table(
    "client_details",
    {"userid": "bigint", "ts": "bigint", "app_build": "int", "device_kind": "string"},
)
CLIENT_DETAIL_PATHS = ["$['userId']", "$['ts']", "$['appBuild']", "$['device']['kind']"]


def client_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the app build and device from each valid log line, using a custom manifest with a nested field."""
    paths = parse_manifest(
        json.dumps({"jsonpaths": CLIENT_DETAIL_PATHS}), CLIENT_DETAILS
    )
    return select_valid_rows(
        validate_records(Snapshot(spark, data_dir).log_records, CLIENT_DETAILS, paths),
        CLIENT_DETAILS,
    )


def parsed_song_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staging row that each valid catalog file would produce, with its source file path."""
    validated_df = validate_records(
        Snapshot(spark, data_dir).song_records,
        STAGING_SONGS,
        paths_from_column_names(STAGING_SONGS),
    )
    return select_valid_rows(validated_df, STAGING_SONGS)


def parsed_log_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the numeric columns of each valid log line as a load would cast them, with its path and line number."""
    validated_df = validate_records(
        Snapshot(spark, data_dir).log_records, STAGING_EVENTS, paths_from_keys(LOG_KEYS)
    )
    numeric_columns = [
        name
        for name, data_type in STAGING_EVENTS.columns.items()
        if data_type != "string"
    ]
    return validated_df.filter(is_valid_record()).select(
        "path", "line_no", *numeric_columns
    )


def width_refusals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per staging column, the raw records that a load would reject for exceeding the column width."""
    snapshot = Snapshot(spark, data_dir)
    inputs = [
        (STAGING_EVENTS, snapshot.log_records, paths_from_keys(LOG_KEYS)),
        (STAGING_SONGS, snapshot.song_records, paths_from_column_names(STAGING_SONGS)),
    ]
    return union_all(
        validate_records(records_df, table, paths)
        .filter(col("outcome") == TOO_WIDE)
        .groupBy(lit(table.name).alias("table_name"), "column_name")
        .agg(count("*").alias("records"))
        for table, records_df, paths in inputs
    )


def restored_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the exported user dimension into a warehouse and read it by table name through Spark SQL."""
    warehouse = Warehouse.scratch(spark, USERS)
    warehouse.append(USERS, Snapshot(spark, data_dir).stored_users)
    return (
        spark.table(warehouse.sql_name(USERS))
        .alias("listener")
        .select("listener.*")
        .drop(LOAD_ID)
    )


def restored_songplays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the exported facts into a warehouse in one load, preserving IDs and duplicates, and read them back."""
    warehouse = Warehouse.scratch(spark, SONGPLAYS)
    warehouse.append(SONGPLAYS, Snapshot(spark, data_dir).stored_songplays)
    return warehouse.read(SONGPLAYS)


def rekeyed_songplays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the exported facts and assign new surrogate keys that do not collide with the existing ones."""
    songplays_df = Snapshot(spark, data_dir).stored_songplays
    warehouse = Warehouse.scratch(spark, SONGPLAYS)
    next_key = get_next_surrogate_key(songplays_df, SONGPLAYS.key)
    warehouse.append(
        SONGPLAYS,
        with_surrogate_key(
            songplays_df.select(*FACT_COLUMNS).distinct(), SONGPLAYS.key, next_key
        ),
    )
    return warehouse.read(SONGPLAYS)
