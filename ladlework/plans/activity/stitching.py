"""Identity stitching: attribute signed-out events to a user from the same session."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ladlework.operators.joins import lookup_join
from ladlework.operators.sequence import with_previous
from ladlework.plans.activity.events import filter_timestamped_session_events
from ladlework.sources.scratch import materialize
from ladlework.sources.tables import Tables


def stitch_guest_events(activity: DataFrame) -> DataFrame:
    """Return each session event with its `resolved_user_id` and resolution method (`basis`).

    An event is `signed_in` if any of its source rows has a user ID; the minimum ID is used.
    Otherwise the ID is forward-filled from the previous signed-in event (`carried`) or, failing
    that, `backfilled` from the session's first one. Unresolved events are `anonymous`.
    """
    order_cols = ["event_timestamp", "event_id"]
    events = materialize(
        filter_timestamped_session_events(activity)
        .groupBy("event_id", "session_id", "event_timestamp")
        .agg(F.min("user_id").alias("signed_in"))
    )
    first_users = (
        events.dropna(subset="signed_in")
        .groupBy("session_id")
        .agg(F.min_by("signed_in", F.struct(*order_cols)).alias("backfilled"))
    )
    with_first_user = lookup_join(events, first_users, ["session_id"], "left")
    filled = with_previous(
        with_first_user, ["session_id"], order_cols, F.col("signed_in"), "carried"
    )
    user_id_cols = ["signed_in", "carried", "backfilled"]
    basis_exprs = [
        F.when(F.col(col_name).isNotNull(), col_name) for col_name in user_id_cols
    ]
    return filled.select(
        "event_id",
        "session_id",
        "event_timestamp",
        F.coalesce(*user_id_cols).alias("resolved_user_id"),
        F.coalesce(*basis_exprs, F.lit("anonymous")).alias("basis"),
    )


def guest_event_stitching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute signed-out events to the session's customer to complete their activity history."""
    return stitch_guest_events(Tables(spark, data_dir).website_activity)
