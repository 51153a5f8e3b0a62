"""Forecast each recipe's audience next week by exponentially smoothing its share of all views."""

import datetime
import itertools
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ladlework.plans.activity.events import (
    event_day,
    filter_recipe_events,
    filter_timestamped_session_events,
)
from ladlework.plans.models.training import Metrics, report_metrics
from ladlework.sources.scratch import materialize
from ladlework.sources.tables import Tables

FORECAST_WEEK = datetime.date(2024, 3, 25)

# Hyperparameter grid: the weekly decay factor and an offset subtracted from the smoothed mean.
# The offset is needed because the median minimizes absolute error and small counts are skewed.
_DECAYS = (1.0, 0.9, 0.8, 0.6, 0.4)
_OFFSETS = (0.0, 0.15, 0.3, 0.45)


def forecast_audiences(
    activity: DataFrame, recipes: DataFrame, week_start: datetime.date = FORECAST_WEEK
) -> DataFrame:
    """Return forecast and actual sessions per recipe for the seven days from `week_start`.

    Uses the hyperparameters with the lowest backtest error on the previous week.
    """
    weeks_ago = F.ceil(F.datediff(F.lit(week_start), event_day()) / 7)
    audiences = materialize(
        filter_recipe_events(filter_timestamped_session_events(activity))
        .groupBy("recipe_id", weeks_ago.alias("weeks_ago"))
        .agg(F.count_distinct("session_id").alias("sessions"))
        .join(recipes.select("recipe_id"), "recipe_id", "right")
    )
    history = audiences.filter(F.col("weeks_ago") > 0)
    weekly_totals = dict(history.groupBy("weeks_ago").agg(F.sum("sessions")).collect())
    decay, offset = _tune_hyperparameters(history, weekly_totals)
    return audiences.groupBy("recipe_id").agg(
        _weekly_sessions(weeks_ago=1).alias("last_week_sessions"),
        _weekly_sessions(weeks_ago=0).alias("actual_sessions"),
        _forecast(weekly_totals, decay, offset, weeks_ago=0).alias("forecast_sessions"),
    )


def evaluate_forecasts(forecasts: DataFrame) -> Metrics:
    """Compute the mean absolute error of the forecast and of a baseline that repeats last week."""
    actual = F.col("actual_sessions")
    errors = forecasts.agg(
        F.avg(F.abs(F.col("forecast_sessions") - actual)).alias("error"),
        F.avg(F.abs(F.col("last_week_sessions") - actual)).alias("baseline_error"),
    )
    return errors.first().asDict()


def recipe_view_forecast(
    spark: SparkSession, data_dir: str, metrics_dir: str | None = None
) -> DataFrame:
    """Forecast each recipe's audience next week for kit and inventory planning."""
    tables = Tables(spark, data_dir)
    forecasts = forecast_audiences(tables.website_activity, tables.recipe)
    report_metrics(
        spark, "recipe_view_forecast", evaluate_forecasts(forecasts), metrics_dir
    )
    return forecasts


def _tune_hyperparameters(
    history: DataFrame, weekly_totals: Mapping[int, int]
) -> tuple[float, float]:
    """Grid search decay and offset in a single pass, validating on the latest observed week."""
    param_grid = list(itertools.product(_DECAYS, _OFFSETS))
    absolute_errors = [
        F.abs(
            _forecast(weekly_totals, decay, offset, weeks_ago=1)
            - _weekly_sessions(weeks_ago=1)
        )
        for decay, offset in param_grid
    ]
    best_result = (
        history.groupBy("recipe_id")
        .agg(F.array(*absolute_errors).alias("misses"))
        .select(F.posexplode("misses").alias("setting", "miss"))
        .groupBy("setting")
        .agg(F.round(F.avg("miss"), 9).alias("error"))
        .orderBy("error", "setting")
        .first()
    )
    return param_grid[best_result.setting if best_result else 0]


def _weekly_sessions(weeks_ago: int) -> Column:
    return F.sum(
        F.when(F.col("weeks_ago") == weeks_ago, F.col("sessions")).otherwise(0)
    )


def _forecast(
    weekly_totals: Mapping[int, int], decay: float, offset: float, weeks_ago: int
) -> Column:
    """Scale a recipe's smoothed share before the target week by the latest prior weekly total."""
    prior_totals = {
        lag: total for lag, total in sorted(weekly_totals.items()) if lag > weeks_ago
    }
    min_lag = min(prior_totals, default=weeks_ago + 1)
    smoothed_total = sum(
        total * decay ** (lag - min_lag) for lag, total in prior_totals.items()
    )
    scale = prior_totals[min_lag] / smoothed_total if prior_totals else 0.0
    lag = F.col("weeks_ago") - min_lag
    smoothed_sessions = F.sum(F.when(lag >= 0, F.col("sessions") * F.pow(decay, lag)))
    return F.greatest(smoothed_sessions * scale - offset, F.lit(0.0))
