"""Data quality audits that run against a snapshot directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from playmart.operators.frames import union_all
from playmart.plans import star
from playmart.quality import builds, discovery, staged
from playmart.schemas import (
    ARTISTS,
    SONGPLAYS,
    SONGS,
    STAGING_EVENTS,
    STAGING_SONGS,
    STAR_TABLES,
    TIME,
    USERS,
)
from playmart.sources.manifest import LOG_KEYS, paths_from_keys, paths_from_column_names
from playmart.sources.snapshot import Snapshot
from playmart.sources.warehouse import Warehouse


def staging_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the null count, cardinality and string length of every staging column."""
    snapshot = Snapshot(spark, data_dir)
    events_profile = staged.profile_columns(snapshot.app_log, STAGING_EVENTS, "app_log")
    return events_profile.unionByName(
        staged.profile_columns(snapshot.song_catalog, STAGING_SONGS, "song_catalog")
    )


def play_to_fact_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile daily play counts with fact row counts."""
    snapshot = Snapshot(spark, data_dir)
    return staged.reconcile_plays(snapshot.app_log, snapshot.song_catalog)


def unmatched_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the played tracks that are missing from the catalog."""
    snapshot = Snapshot(spark, data_dir)
    return staged.unmatched_plays(snapshot.app_log, snapshot.song_catalog)


def late_delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the late-arriving and redelivered rows in each log delivery."""
    return staged.measure_delivery_lateness(Snapshot(spark, data_dir).app_log)


def lost_request_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the requests missing from the log, by session start date."""
    return staged.count_missing_requests(Snapshot(spark, data_dir).app_log)


def discover_table_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the minimal column sets that uniquely identify the rows of each star table."""
    snapshot, reports = Snapshot(spark, data_dir), []
    for table in STAR_TABLES:
        df = (
            star.build_snapshot_facts(snapshot)
            if table == SONGPLAYS
            else star.derive_table(table, snapshot.app_log, snapshot.song_catalog)
        )
        reports.append(
            discovery.find_minimal_keys(df).select(
                lit(table.name).alias("table_name"), "*"
            )
        )
    return union_all(reports)


def diff_star_builds(
    spark: SparkSession, data_dir: str, since: date = date(2025, 1, 1)
) -> DataFrame:
    """Return the star schema keys added, removed or changed by deliveries on or after `since`."""
    snapshot, (old, new) = Snapshot(spark, data_dir), (
        Warehouse.scratch(spark, *STAR_TABLES) for _ in range(2)
    )
    events = snapshot.app_log
    catalog = snapshot.song_catalog
    star.append_star(
        old,
        events.filter(col("log_date") < since),
        catalog.filter(col("delivered_on") < since),
    )
    star.append_star(new, events, catalog)
    return builds.diff_warehouses(spark, old.location, new.location)
