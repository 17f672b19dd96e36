"""Propensity models for listener churn and upgrades in the four weeks after a cutoff.

Each model is trained with the cutoff shifted four weeks earlier, so all labels are known by the actual cutoff.
"""

from collections.abc import Callable
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    exp,
    lit,
    log1p,
    struct,
    when,
)

from playmart.functions.events import (
    ADVERT_PAGE,
    CLOSE_ACCOUNT_PAGE,
    FREE_LEVEL,
    PAID_LEVEL,
    UPGRADE_DONE_PAGE,
    UPGRADE_OFFER_PAGE,
    is_play,
    is_page,
    all_not_null,
)
from playmart.functions.times import DAY_MS, floor_div, midnight_millis
from playmart.learning.scoring import linear_score
from playmart.session import materialize

HORIZON_DAYS = 28
HORIZON_MS = HORIZON_DAYS * DAY_MS
REGULARIZATION = 0.01


def _filter_to_horizon(events: DataFrame, start_ms: int) -> DataFrame:
    """Return the events with a non-null user ID in the four weeks from `start_ms`."""
    return events.filter(
        all_not_null("userid")
        & (col("ts") >= start_ms)
        & (col("ts") < start_ms + HORIZON_MS)
    )


def build_activity_features(events: DataFrame, cutoff_ms: int) -> DataFrame:
    """Return one row of activity features per listener with an event in the four weeks before the cutoff."""
    recent_events = (
        _filter_to_horizon(events, cutoff_ms - HORIZON_MS)
        .select("userid", "ts", "page", "level")
        .distinct()
    )
    days_ago = floor_div(cutoff_ms - 1 - col("ts"), DAY_MS)
    daily_activity = recent_events.groupBy(
        col("userid").alias("user_id"), days_ago.alias("days_ago")
    ).agg(
        F.max(when(all_not_null("level"), struct("ts", "level"))).alias("latest"),
        count_if(is_play()).alias("plays"),
        count_if(is_page(ADVERT_PAGE)).alias("adverts"),
        count_if(is_page(UPGRADE_OFFER_PAGE)).alias("offers"),
        count_if(is_page(CLOSE_ACCOUNT_PAGE)).alias("closings"),
        count_if(col("level") == PAID_LEVEL).alias("paid_requests"),
    )
    return daily_activity.groupBy("user_id").agg(
        F.max("latest")["level"].alias("level"),
        count("*").alias("active_days"),
        F.min("days_ago").alias("idle_days"),
        F.max("days_ago").alias("span_days"),
        *(
            F.sum(name).alias(name)
            for name in ("plays", "adverts", "offers", "closings", "paid_requests")
        ),
    )


def _with_label(
    listeners: DataFrame, target_events: DataFrame, cutoff_ms: int
) -> DataFrame:
    """Add the `seen` label: whether the listener has a target event in the four weeks from the cutoff."""
    positive_labels = (
        _filter_to_horizon(target_events, cutoff_ms)
        .select(col("userid").alias("user_id"), lit(True).alias("seen"))
        .distinct()
    )
    return listeners.join(positive_labels, "user_id", "left").fillna(False, "seen")


def _fit_and_predict(
    build_cohort: Callable[[int], DataFrame],
    target_events: DataFrame,
    features: list[Column],
    cutoff: date,
) -> DataFrame:
    """Fit a model and return the cohort at the cutoff with its `seen` label and predicted probability, `chance`."""
    scoring_cutoff_ms = midnight_millis(cutoff)
    feature_array = array(*(feature.cast("double") for feature in features))

    def build_examples(cutoff_ms: int) -> DataFrame:
        return _with_label(
            build_cohort(cutoff_ms), target_events, cutoff_ms
        ).withColumn("inputs", feature_array)

    training_df = materialize(
        build_examples(scoring_cutoff_ms - HORIZON_MS).select(
            "inputs", col("seen").cast("double").alias("label")
        )
    )
    row_count, positive_count = training_df.agg(
        count("*"), count_if(col("label") == 1)
    ).first()
    if positive_count in (0, row_count):
        # A classifier needs both classes, so fall back to the Laplace-smoothed base rate.
        return build_examples(scoring_cutoff_ms).withColumn(
            "chance", lit((positive_count + 1) / (row_count + 2))
        )
    model = LogisticRegression(regParam=REGULARIZATION).fit(
        training_df.withColumn("features", array_to_vector("inputs"))
    )
    return build_examples(scoring_cutoff_ms).withColumn(
        "chance", 1 / (1 + exp(-linear_score(model, "inputs")))
    )


def predict_lapses(events: DataFrame, cutoff: date) -> DataFrame:
    """Return each recently active listener's probability of no events in the next four weeks, and the actual label."""
    expected_missed_days = (
        col("idle_days") * col("active_days") / (col("span_days") + 1)
    )
    features = [
        *map(log1p, ["active_days", "idle_days", "plays", expected_missed_days]),
        col("level").eqNullSafe(PAID_LEVEL),
        col("closings") > 0,
    ]
    predictions = _fit_and_predict(
        lambda cutoff_ms: build_activity_features(events, cutoff_ms),
        events,
        features,
        cutoff,
    )
    return predictions.select(
        "user_id",
        "active_days",
        (~col("seen")).alias("lapsed"),
        (1 - col("chance")).alias("probability"),
    )


def predict_upgrades(events: DataFrame, cutoff: date) -> DataFrame:
    """Return each active free-tier listener's probability of upgrading in the next four weeks, and the actual label."""
    count_columns = [
        "active_days",
        "idle_days",
        "plays",
        "adverts",
        "offers",
        "paid_requests",
    ]
    features = [*map(log1p, count_columns), col("closings") > 0]

    def build_free_tier_cohort(cutoff_ms: int) -> DataFrame:
        return build_activity_features(events, cutoff_ms).filter(
            col("level") == FREE_LEVEL
        )

    predictions = _fit_and_predict(
        build_free_tier_cohort,
        events.filter(is_page(UPGRADE_DONE_PAGE)),
        features,
        cutoff,
    )
    return predictions.select(
        "user_id", col("seen").alias("upgraded"), col("chance").alias("probability")
    )
