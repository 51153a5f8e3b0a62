"""Order propensity model based on the first event of each session."""

import datetime

from pyspark.ml.feature import FeatureHasher
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ladlework.operators.ranking import ascending_nulls_last, first_per_group
from ladlework.plans.activity.events import (
    ORDER_KIT,
    filter_by_event_names,
    filter_timestamped_session_events,
    with_payload_fields,
)
from ladlework.plans.models.training import (
    TRAINING_CUTOFF,
    area_under_roc,
    is_before,
    report_metrics,
    with_probability,
)
from ladlework.sources.scratch import materialize
from ladlework.sources.tables import Tables

_PAYLOAD_FEATURES = ["event_name", "device", "source"]
_NUM_HASHED_FEATURES = 4096


def build_labelled_sessions(activity: DataFrame, cutoff: datetime.date) -> DataFrame:
    """Return each session's first event with its `ordered` and `ordered_by_cutoff` labels."""
    events = filter_timestamped_session_events(activity)
    order_by = ascending_nulls_last(
        "event_timestamp", "event_id", "user_id", "event_details"
    )
    first_events = with_payload_fields(
        first_per_group(events, ["session_id"], order_by), *_PAYLOAD_FEATURES
    )
    event_ts = F.col("event_timestamp")
    last_orders = (
        filter_by_event_names(events, [ORDER_KIT])
        .groupBy("session_id")
        .agg(
            F.max(event_ts).alias("ever"),
            F.max(F.when(is_before(cutoff), event_ts)).alias("by_cutoff"),
        )
    )
    return first_events.join(last_orders, "session_id", "left").select(
        "session_id",
        "event_timestamp",
        *_PAYLOAD_FEATURES,
        F.col("user_id").isNotNull().alias("signed_in"),
        F.coalesce(F.col("ever") > event_ts, F.lit(False)).alias("ordered"),
        F.coalesce(F.col("by_cutoff") > event_ts, F.lit(False)).alias(
            "ordered_by_cutoff"
        ),
    )


def predict_orders(
    activity: DataFrame, cutoff: datetime.date = TRAINING_CUTOFF
) -> DataFrame:
    """Train on data before the cutoff and predict `order_probability` for sessions from then on."""
    hasher = FeatureHasher(
        inputCols=[*_PAYLOAD_FEATURES, "signed_in"],
        outputCol="features",
        numFeatures=_NUM_HASHED_FEATURES,
    )
    sessions = hasher.transform(materialize(build_labelled_sessions(activity, cutoff)))
    scored = with_probability(
        sessions.filter(~is_before(cutoff)),
        training=sessions.filter(is_before(cutoff)),
        label="ordered_by_cutoff",
        into="order_probability",
    )
    return scored.select("session_id", "ordered", "order_probability")


def session_order_propensity(
    spark: SparkSession, data_dir: str, metrics_dir: str | None = None
) -> DataFrame:
    """Predict from a session's first event whether it will lead to an order."""
    predictions = predict_orders(Tables(spark, data_dir).website_activity)
    metrics = {
        "area_under_roc": area_under_roc(predictions, "ordered", "order_probability")
    }
    report_metrics(spark, "session_order_propensity", metrics, metrics_dir)
    return predictions
