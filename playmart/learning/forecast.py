"""Forecast hourly play counts for the next week."""

import math
from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    cos,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    sin,
)

from playmart.functions.events import is_play
from playmart.functions.times import (
    HOUR_MS,
    is_valid_epoch_millis,
    epoch_hour,
    hour_timestamp,
    midnight_millis,
    weekday,
)
from playmart.learning.scoring import linear_score
from playmart.session import materialize

HOURS_PER_WEEK = 168
DAILY_HARMONICS = 4
WEEKEND_HARMONICS = 2
REGULARIZATION = 0.01
HALF_LIFE_HOURS = 3 * HOURS_PER_WEEK


def _seasonality_features() -> Column:
    """Build features from `hour`: daily Fourier terms, weekend interaction terms and day-of-week indicators."""
    day_of_week = weekday(hour_timestamp("hour"))
    angle = pmod("hour", lit(24)) * (2 * math.pi / 24)
    fourier_terms = [
        trig_fn(angle * harmonic)
        for harmonic in range(1, DAILY_HARMONICS + 1)
        for trig_fn in (sin, cos)
    ]
    weekend_terms = [
        term * day_of_week.isin(0, 6).cast("double")
        for term in fourier_terms[: 2 * WEEKEND_HARMONICS]
    ]
    day_indicators = [(day_of_week == index).cast("double") for index in range(1, 7)]
    return array(*fourier_terms, *weekend_terms, *day_indicators)


def forecast_week(events: DataFrame, start: date) -> DataFrame:
    """Return the `forecast`, `actual` and `week_before` play counts for each of the 168 hours from `start`.

    The model is a ridge regression on seasonality features, trained on the hours before `start` with exponentially
    decaying weights. Unlike Poisson regression it has a closed-form solution, so a spike in one hour cannot make it
    diverge. An hour without plays is zero-filled only if a play was logged in the preceding week. Longer gaps are
    treated as missing data, so an outlier timestamp in 1970 does not add decades of empty hours.
    """
    start_hour = midnight_millis(start) // HOUR_MS
    hourly_counts = materialize(
        events.filter(
            is_play()
            & is_valid_epoch_millis()
            & (col("ts") < (start_hour + HOURS_PER_WEEK) * HOUR_MS)
        )
        .select("userid", "sessionid", "ts")
        .distinct()
        .groupBy(epoch_hour("ts").alias("hour"))
        .agg(count("*").alias("actual"))
    )
    lagged_counts = hourly_counts.select(
        (col("hour") + HOURS_PER_WEEK).alias("hour"), col("actual").alias("week_before")
    )
    forecast_hours = events.sparkSession.range(
        start_hour, start_hour + HOURS_PER_WEEK, numPartitions=1
    ).toDF("hour")
    scoring_df = (
        forecast_hours.join(hourly_counts, "hour", "left")
        .join(lagged_counts, "hour", "left")
        .fillna(0)
        .withColumn("rhythm", _seasonality_features())
    )

    history = hourly_counts.filter(col("hour") < start_hour)
    latest_hour = history.agg(F.max("hour")).first()[0]
    if latest_hour is None:
        predictions = scoring_df.withColumn("forecast", lit(0.0))
    else:
        fill_hours = sequence(
            "hour", least(col("hour") + HOURS_PER_WEEK, lit(start_hour - 1))
        )
        filled_history = (
            history.select(explode(fill_hours).alias("hour"))
            .distinct()
            .join(history, "hour", "left")
            .fillna(0)
        )
        weighted_history = materialize(
            filled_history.withColumn(
                "weight", F.pow(0.5, (latest_hour - col("hour")) / HALF_LIFE_HOURS)
            )
        )
        # Scale the label by the weighted mean so that the same regularization works at any traffic volume.
        mean_plays = weighted_history.agg(
            F.sum(col("weight") * col("actual")) / F.sum("weight")
        ).first()[0]
        training_df = weighted_history.withColumns(
            {
                "features": array_to_vector(_seasonality_features()),
                "label": col("actual") / mean_plays,
            }
        )
        model = GeneralizedLinearRegression(
            weightCol="weight", regParam=REGULARIZATION
        ).fit(training_df)
        predictions = scoring_df.withColumn(
            "forecast", greatest(linear_score(model, "rhythm") * mean_plays, lit(0.0))
        )
    return predictions.select(
        hour_timestamp("hour").alias("hour_start"), "actual", "week_before", "forecast"
    )
