"""Entry points that run the analytics reports on a snapshot directory."""

from pyspark.sql import DataFrame, SparkSession

from playmart.analytics import (
    charts,
    flows,
    listeners,
    periods,
    service,
    similarity,
    sketches,
)
from playmart.plans.star import build_snapshot_facts
from playmart.sources.snapshot import Snapshot
from playmart.sources.warehouse import Warehouse


def weekly_song_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each week's top 40 songs, with their previous position and weeks on the chart."""
    return charts.weekly_top_songs(build_snapshot_facts(Snapshot(spark, data_dir)))


def top_artists_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most played artists per location, with their lift over their overall play share."""
    return charts.local_favorites(build_snapshot_facts(Snapshot(spark, data_dir)))


def artist_monthly_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each artist's monthly share of plays, both raw and with listeners weighted equally."""
    return charts.monthly_artist_shares(build_snapshot_facts(Snapshot(spark, data_dir)))


def catalog_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return catalog coverage and play concentration per release decade."""
    snapshot = Snapshot(spark, data_dir)
    return charts.catalog_coverage(
        build_snapshot_facts(snapshot), snapshot.song_catalog
    )


def listening_by_weekday_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return plays and listeners per subscription level, weekday and hour."""
    return periods.plays_by_weekday_hour(
        build_snapshot_facts(Snapshot(spark, data_dir))
    )


def plays_calendar_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return play, listener and song counts by day, month, year and overall."""
    return periods.calendar_rollup(build_snapshot_facts(Snapshot(spark, data_dir)))


def active_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily, weekly, monthly and first-time listener counts for every day."""
    return listeners.active_listeners(Snapshot(spark, data_dir).app_log)


def listener_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a summary of each listener's plays."""
    return listeners.listener_profiles(build_snapshot_facts(Snapshot(spark, data_dir)))


def retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly retention for each weekly sign-up cohort."""
    return listeners.retention_cohorts(Snapshot(spark, data_dir).app_log)


def upgrade_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return listener counts for the conversion funnel: free play, advert, offer, paid subscription."""
    return listeners.upgrade_funnel(Snapshot(spark, data_dir).app_log)


def daily_subscription_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return end-of-day listener counts per subscription level, with gains and losses."""
    return listeners.daily_subscription_mix(Snapshot(spark, data_dir).app_log)


def peak_concurrent_streams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak number of concurrent streams in each hour."""
    return service.peak_concurrency(Snapshot(spark, data_dir).app_log)


def overlapping_streams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the accounts that stream in multiple sessions concurrently."""
    return service.overlapping_streams(Snapshot(spark, data_dir).app_log)


def client_error_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return request counts and error rates per client product and platform."""
    return service.client_error_rates(Snapshot(spark, data_dir).app_log)


def similar_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each artist's ten most similar artists by audience overlap."""
    snapshot = Snapshot(spark, data_dir)
    return similarity.similar_artists(snapshot.app_log, snapshot.song_catalog)


def approx_similar_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of listeners with similar track sets."""
    return similarity.similar_listeners(Snapshot(spark, data_dir).app_log)


def approx_artist_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each artist's distinct listeners per month and overall from stored daily sketches."""
    warehouse = Warehouse.scratch(spark)
    sketches.write_daily_artist_sketches(warehouse, Snapshot(spark, data_dir).app_log)
    return sketches.estimate_artist_reach(warehouse)


def approx_session_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate session length quantiles per week for paid and free sessions."""
    return sketches.session_length_quantiles(Snapshot(spark, data_dir).app_log)


def approx_heavy_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the heavy hitters: tracks that account for at least 0.2% of all plays."""
    return sketches.find_heavy_hitter_songs(Snapshot(spark, data_dir).app_log)


def artist_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each artist's PageRank in the graph of within-session transitions."""
    return flows.artist_pagerank(Snapshot(spark, data_dir).app_log)


def artist_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return communities of artists that are played together."""
    return flows.detect_artist_communities(Snapshot(spark, data_dir).app_log)
