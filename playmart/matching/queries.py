"""Entry points that run the matching jobs on a snapshot directory."""

from pyspark.sql import DataFrame, SparkSession

from playmart.matching import identities, places, recordings, tracks
from playmart.sources.snapshot import Snapshot


def match_plays_by_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each played track to one song, choosing the closest duration when several songs match."""
    data = Snapshot(spark, data_dir)
    return tracks.match_by_duration(data.app_log, data.song_catalog)


def match_names_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unmatched tracks that match after normalizing case, whitespace and Unicode form."""
    data = Snapshot(spark, data_dir)
    return tracks.match_normalized(data.app_log, data.song_catalog)


def match_titles_fuzzy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match each misspelled title to its most likely song."""
    data = Snapshot(spark, data_dir)
    return tracks.match_misspelled(data.app_log, data.song_catalog)


def catalog_duplicate_recordings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the song ids that refer to the same recording as another id, each with the id to keep."""
    return recordings.find_duplicate_recordings(Snapshot(spark, data_dir).song_catalog)


def artist_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster artist ids by shared names."""
    return identities.cluster_artists(Snapshot(spark, data_dir).song_catalog)


def attribute_anonymous_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each request made before login or after logout to a listener."""
    return identities.attribute_anonymous_requests(Snapshot(spark, data_dir).app_log)


def nearby_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each artist's five nearest artists within 50 km."""
    return places.find_nearby_artists(Snapshot(spark, data_dir).song_catalog)
