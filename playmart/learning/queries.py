"""Run the models on a snapshot directory. The default cutoffs hold out the later weeks of the log for evaluation."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from playmart.learning import forecast, propensity, recommendations, segments
from playmart.sources.snapshot import Snapshot


def listener_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster listeners into up to five segments by the time of day of their plays."""
    return segments.listener_segments(Snapshot(spark, data_dir).app_log)


def recommend_artists(
    spark: SparkSession, data_dir: str, cutoff: date = date(2025, 1, 1)
) -> DataFrame:
    """Recommend ten new artists per listener, based on plays before the cutoff."""
    return recommendations.recommend_artists(Snapshot(spark, data_dir).app_log, cutoff)


def predict_lapsing_listeners(
    spark: SparkSession, data_dir: str, cutoff: date = date(2024, 12, 23)
) -> DataFrame:
    """Predict each recently active listener's probability of being inactive for the four weeks from the cutoff."""
    return propensity.predict_lapses(Snapshot(spark, data_dir).app_log, cutoff)


def predict_upgrades(
    spark: SparkSession, data_dir: str, cutoff: date = date(2024, 12, 23)
) -> DataFrame:
    """Predict each free-tier listener's probability of upgrading in the four weeks from the cutoff."""
    return propensity.predict_upgrades(Snapshot(spark, data_dir).app_log, cutoff)


def forecast_hourly_plays(
    spark: SparkSession, data_dir: str, cutoff: date = date(2025, 1, 6)
) -> DataFrame:
    """Forecast hourly play counts for the week starting at the cutoff."""
    return forecast.forecast_week(Snapshot(spark, data_dir).app_log, cutoff)
