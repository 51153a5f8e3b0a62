"""User retention model based on visit recency and frequency."""

import datetime

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ladlework.plans.activity.events import event_day, filter_timestamped_user_events
from ladlework.plans.models.training import (
    TRAINING_CUTOFF,
    area_under_roc,
    report_metrics,
    with_probability,
)
from ladlework.sources.scratch import materialize
from ladlework.sources.tables import Tables


def build_user_features_as_of(
    user_days: DataFrame, as_of_date: datetime.date, horizon_days: int
) -> DataFrame:
    """Build point-in-time `features` for users active before `as_of_date`.

    The `returned` label marks users who were active in the `horizon_days` starting on that date.
    """
    days_ago = F.datediff(F.lit(as_of_date), "event_day")
    users = user_days.groupBy("user_id").agg(
        F.count_if(days_ago > 0).alias("active_days"),
        F.min(F.when(days_ago > 0, days_ago)).cast("bigint").alias("idle_days"),
        F.bool_or((-days_ago).between(0, horizon_days - 1)).alias("returned"),
        F.count_if(days_ago.between(1, 14)).alias("days_in_14"),
        F.count_if(days_ago.between(1, 28)).alias("days_in_28"),
    )
    features = F.array(F.log("idle_days"), F.log1p("days_in_14"), F.log1p("days_in_28"))
    return users.filter(F.col("active_days") > 0).withColumn(
        "features", array_to_vector(features)
    )


def predict_returns(
    activity: DataFrame, cutoff: datetime.date = TRAINING_CUTOFF, horizon_days: int = 14
) -> DataFrame:
    """Predict the probability that each existing user returns within `horizon_days` of the cutoff.

    The model is trained on a snapshot taken one horizon earlier, so all training labels are
    known by the cutoff.
    """
    user_days = materialize(
        filter_timestamped_user_events(activity)
        .select("user_id", event_day())
        .distinct()
    )
    training_date = cutoff - datetime.timedelta(days=horizon_days)
    scored = with_probability(
        build_user_features_as_of(user_days, cutoff, horizon_days),
        training=build_user_features_as_of(user_days, training_date, horizon_days),
        label="returned",
        into="return_probability",
    )
    return scored.select(
        "user_id", "active_days", "idle_days", "returned", "return_probability"
    )


def user_return_prediction(
    spark: SparkSession, data_dir: str, metrics_dir: str | None = None
) -> DataFrame:
    """Predict which users will return within two weeks, to target those likely to churn."""
    predictions = predict_returns(Tables(spark, data_dir).website_activity)
    metrics = {
        "area_under_roc": area_under_roc(predictions, "returned", "return_probability")
    }
    report_metrics(spark, "user_return_prediction", metrics, metrics_dir)
    return predictions
