"""Star schema and report queries over a snapshot directory. Tables are written to a scratch warehouse and read back."""

from pyspark.sql import DataFrame, SparkSession

from playmart.maintenance.loads import with_column_widths
from playmart.plans import etl, inserts, staging, star
from playmart.schemas import (
    ARTISTS,
    SONGPLAYS,
    SONGS,
    STAGING_EVENTS,
    STAGING_SONGS,
    STAR_TABLES,
    TIME,
    USERS,
    Table,
)
from playmart.sources.snapshot import Snapshot
from playmart.sources.warehouse import Warehouse


def _build_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    snapshot = Snapshot(spark, data_dir)
    warehouse = Warehouse.scratch(spark, table)
    star.append_table(warehouse, table, snapshot.app_log, snapshot.song_catalog)
    return warehouse.read(table)


def fact_songplays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the songplays fact table by joining play events to the catalog on artist name and title."""
    return _build_table(spark, data_dir, SONGPLAYS)


def dim_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the user dimension from the plays whose timestamp matches any user's last request."""
    return _build_table(spark, data_dir, USERS)


def dim_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the song dimension."""
    return _build_table(spark, data_dir, SONGS)


def dim_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the artist dimension."""
    return _build_table(spark, data_dir, ARTISTS)


def dim_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the time dimension: one row per second in which a play started, with its calendar parts."""
    return _build_table(spark, data_dir, TIME)


def build_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Populate the fact table and its four dimensions, and return their row counts."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = Warehouse.scratch(spark, *STAR_TABLES)
    star.append_star(warehouse, snapshot.app_log, snapshot.song_catalog)
    return etl.get_row_counts(warehouse, STAR_TABLES)


def load_all_or_nothing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the raw records per folder, rejecting any folder that contains an invalid record."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = Warehouse.scratch(spark, STAGING_EVENTS, STAGING_SONGS)
    log_results, song_results = (
        staging.load_folders(warehouse, *raw_input)
        for raw_input in staging.get_raw_inputs(snapshot)
    )
    return log_results.unionByName(song_results).drop("bad_file")


def strict_star_inserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the raw records without width limits, then insert into the star tables with their limits enforced."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = Warehouse.scratch(spark, STAGING_EVENTS, STAGING_SONGS)
    for table, records, paths in staging.get_raw_inputs(snapshot):
        unbounded_table = with_column_widths(
            table, **{name: None for name in table.columns if table.width(name)}
        )
        staging.load_records(warehouse, unbounded_table, records, paths)
    return inserts.insert_star(
        warehouse, warehouse.read(STAGING_EVENTS), warehouse.read(STAGING_SONGS)
    )
