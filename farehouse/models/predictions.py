"""Trip duration and tip models, used to validate suspect values or impute missing ones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, expr, lit, when

from farehouse.models import plausible
from farehouse.models.additive import (
    AdditiveModel,
    Factor,
    Regression,
    fit_additive,
    global_factor,
    compute_sufficient_stats,
)
from farehouse.reports.routes import filter_known_routes
from farehouse.schema import PICKUP, ROUTE

_ONE_SECOND_IN_MINUTES = 1 / 60
_CAPPED_FARE_SQL = "least(fare_amount, 100)"

# Fitted on a log scale, so the hour and both zones have multiplicative effects on duration.
DURATION_REGRESSION = Regression(
    "duration",
    "ln(minutes)",
    (
        global_factor({"ln(trip_distance)": 0.01, "log1p(trip_distance)": 0.01}),
        Factor("hour", f"hour({PICKUP}) + IF(weekday({PICKUP}) > 4, 24, 0)", {"1": 1}),
        Factor("start", "pu_location_id", {"1": 5}),
        Factor("end", "do_location_id", {"1": 5}),
    ),
    condition="pu_location_id IS NOT NULL AND do_location_id IS NOT NULL",
)

# Each payment type has its own intercept and fare slope. The rare fares above 100 get a separate
# slope, since a few data entry errors would otherwise dominate the fit.
_TIP_REGRESSION = Regression(
    "tip",
    "tip_amount",
    (
        global_factor({_CAPPED_FARE_SQL: 1}),
        Factor(
            "payment",
            "payment_type",
            {
                "1": 5,
                _CAPPED_FARE_SQL: 2_000,
                "greatest(fare_amount - 100, 0)": 200_000,
            },
        ),
        Factor("hour", f"hour({PICKUP})", {"1": 200}),
        Factor("start", "pu_location_id", {"1": 200}),
    ),
    condition=f"{plausible.FARE_FILTER} AND {plausible.TIP_FILTER}",
)


def fit_duration(trips: DataFrame) -> AdditiveModel:
    """Fit a model of log trip minutes on distance, pickup time and zones."""
    return fit_additive(
        compute_sufficient_stats(
            plausible.filter_plausible_trips(trips), DURATION_REGRESSION
        ),
        DURATION_REGRESSION,
    )


def with_predicted_minutes(trips: DataFrame, model: AdditiveModel) -> DataFrame:
    """Add `predicted_minutes`, which is null unless the trip's distance is plausible."""
    output_col = "predicted_minutes"
    predicted_df = model.predict(trips, output_col)
    minutes = when(expr(plausible.DISTANCE_FILTER), exp(output_col))
    return _with_clamped_column(
        predicted_df, output_col, minutes, _ONE_SECOND_IN_MINUTES, plausible.MAX_MINUTES
    )


def predict_durations(trips: DataFrame) -> DataFrame:
    """Return the latest batch's actual and predicted minutes, training only on earlier batches."""
    train_df, latest_df = _split_at_latest_batch(trips)
    valid_df = plausible.filter_plausible_trips(filter_known_routes(latest_df))
    eval_df = valid_df.select(PICKUP, *ROUTE, "trip_distance", "minutes")
    return with_predicted_minutes(eval_df, fit_duration(train_df))


def fit_tip(trips: DataFrame) -> AdditiveModel:
    """Fit a model of the tip on fare, payment type, pickup hour and pickup zone."""
    return fit_additive(
        compute_sufficient_stats(trips, _TIP_REGRESSION), _TIP_REGRESSION
    )


def with_predicted_tip(trips: DataFrame, model: AdditiveModel) -> DataFrame:
    """Add the expected tip as `predicted_tip`, which is null unless the fare is plausible."""
    output_col = "predicted_tip"
    tip = when(expr(plausible.FARE_FILTER), col(output_col))
    return _with_clamped_column(
        model.predict(trips, output_col), output_col, tip, 0, plausible.MAX_TIP
    )


def predict_tips(trips: DataFrame) -> DataFrame:
    """Return the latest batch's actual and predicted tips, training only on earlier batches."""
    train_df, latest_df = _split_at_latest_batch(trips)
    eval_df = latest_df.filter(plausible.FARE_FILTER).select(
        PICKUP, "pu_location_id", "payment_type", "fare_amount", "tip_amount"
    )
    return with_predicted_tip(eval_df, fit_tip(train_df))


def _split_at_latest_batch(trips: DataFrame) -> tuple[DataFrame, DataFrame]:
    batch_date = col("partition_date")
    latest_date = lit(trips.agg(F.max(batch_date)).first()[0]).cast("date")
    return trips.filter(batch_date < latest_date), trips.filter(
        batch_date == latest_date
    )


def _with_clamped_column(
    df: DataFrame, name: str, value: Column, low: float, high: float
) -> DataFrame:
    """Add `value` clamped to [low, high], projecting it first so it is evaluated only once."""
    column = col(name)
    clamped = when(column < low, low).when(column > high, high).otherwise(column)
    return df.withColumn(name, value).withColumn(name, clamped)
