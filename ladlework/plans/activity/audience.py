"""Active user, retention and traffic metrics. All counts are exact."""

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ladlework.functions.numbers import safe_divide
from ladlework.functions.times import week_start
from ladlework.operators.ranking import first_per_group
from ladlework.operators.sequence import trailing_distinct_counts
from ladlework.plans.activity.events import (
    event_day,
    filter_timestamped_user_events,
    with_payload_fields,
)
from ladlework.session import get_shuffle_partition_count
from ladlework.sources.scratch import materialize
from ladlework.sources.tables import Tables

_ACTIVE_WINDOWS = {"users_1d": 1, "users_7d": 7, "users_28d": 28}
_CUBE_DIMENSIONS = ["week_start", "device", "event_name"]
_BY_DEVICE = ["device", "event_name"]
_BY_EVENT = ["event_name", "week_start"]
# Every grouping set, expressed as a prefix of one of only three sort orders.
_SUBTOTALS = [
    *[(_CUBE_DIMENSIONS, length) for length in (0, 1, 2, 3)],
    *[(order, length) for order in (_BY_DEVICE, _BY_EVENT) for length in (1, 2)],
]
_CUBE_COUNTS = {
    "event_count": "event_id",
    "session_count": "session_id",
    "user_count": "user_id",
}
_CUBE_ROWS_PER_TASK = 250_000
# Runs of consecutive rows are hash-partitioned, so each task needs many short runs to avoid skew.
_RUNS_PER_TASK = 16


def active_user_counts(activity: DataFrame) -> DataFrame:
    """Count new users and trailing-window active users for each day with a signed-in user."""
    day = F.unix_date(event_day()).alias("day")
    user_days = (
        filter_timestamped_user_events(activity).select("user_id", day).distinct()
    )
    active_counts = trailing_distinct_counts(
        user_days, [], "user_id", "day", _ACTIVE_WINDOWS
    )
    first_active_days = first_per_group(user_days, ["user_id"], ["day"])
    return (
        active_counts.unionByName(first_active_days, allowMissingColumns=True)
        .groupBy(F.date_from_unix_date("day").alias("event_day"))
        .agg(
            F.count("user_id").alias("new_users"),
            *[F.max(name).alias(name) for name in _ACTIVE_WINDOWS],
        )
        .filter(F.col("users_1d") > 0)
    )


def cohort_retention(activity: DataFrame) -> DataFrame:
    """Group users into cohorts by first active week and compute each cohort's weekly retention."""
    user_weeks = (
        filter_timestamped_user_events(activity)
        .select("user_id", week_start("event_timestamp").alias("week"))
        .distinct()
        .withColumn("cohort_week", F.min("week").over(Window.partitionBy("user_id")))
    )
    weeks_since = (F.datediff("week", "cohort_week") / 7).cast("bigint")
    # Every member is active in the cohort's first week, so that week has the largest count.
    cohort_size = F.max("active_users").over(Window.partitionBy("cohort_week"))
    return (
        user_weeks.groupBy("cohort_week", weeks_since.alias("weeks_since"))
        .agg(F.count("*").alias("active_users"))
        .withColumn("cohort_users", cohort_size)
        .withColumn("retention", safe_divide("active_users", "cohort_users"))
    )


def distinct_count_cube(activity: DataFrame) -> DataFrame:
    """Count distinct events, sessions and users over a cube of week, device and event name.

    A plain cube with three distinct counts would expand each row 24 times before a shuffle.
    Instead, each id's cells are sorted and its first cell in each subtotal is flagged. The flags
    are additive, so grouping sets are expanded only after aggregating to one row per cell.
    """
    flags, subtotals = {}, []
    for order, length in _SUBTOTALS:
        grouping_set, flag_name = order[:length], f"mark_{len(flags)}"
        dimensions = [
            name if name in grouping_set else F.lit(None).alias(name)
            for name in _CUBE_DIMENSIONS
        ]
        flags[flag_name] = _is_first_cell_of_id(grouping_set, order)
        subtotals.append(F.struct(*dimensions, F.count_if(flag_name).alias("ids")))
    return (
        _ids_by_cell(activity)
        .withColumns(flags)
        .groupBy("measure", *_CUBE_DIMENSIONS)
        .agg(F.array(*subtotals).alias("subtotals"))
        .select("measure", F.inline("subtotals"))
        .groupBy(*_CUBE_DIMENSIONS)
        .agg(
            *[
                F.sum(
                    F.when(F.col("measure") == measure, F.col("ids")).otherwise(0)
                ).alias(name)
                for measure, name in enumerate(_CUBE_COUNTS)
            ]
        )
    )


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the users active on each day and in the trailing 7 and 28 days."""
    return active_user_counts(Tables(spark, data_dir).website_activity)


def weekly_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each week's new users who return in later weeks."""
    return cohort_retention(Tables(spark, data_dir).website_activity)


def traffic_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events, sessions and users by week, device and event name, with every subtotal."""
    return distinct_count_cube(Tables(spark, data_dir).website_activity)


def _ids_by_cell(activity: DataFrame) -> DataFrame:
    """Return each cube cell's ids with their `measure` index, partitioned by `measure` and `id`.

    The partition count scales with the row count, so partition size does not grow with the log.
    Rows are deduplicated within runs of consecutive rows, which is enough to limit skew from hot
    ids. Any remaining duplicates are never flagged as the first of their cell.
    """
    timestamped = activity.filter(F.col("event_timestamp").isNotNull())
    parsed = materialize(
        with_payload_fields(timestamped, "event_name", "device").select(
            week_start("event_timestamp").alias("week_start"),
            F.coalesce("device", F.lit("unknown")).alias("device"),
            F.coalesce("event_name", F.lit("unknown")).alias("event_name"),
            *_CUBE_COUNTS.values(),
        )
    )
    row_count = parsed.count()
    num_partitions = max(
        get_shuffle_partition_count(activity.sparkSession),
        math.ceil(row_count / _CUBE_ROWS_PER_TASK),
    )
    run_length = row_count // (num_partitions * _RUNS_PER_TASK) + 1
    id_structs = [
        F.struct(
            F.lit(measure).alias("measure"), F.col(id_column).cast("string").alias("id")
        )
        for measure, id_column in enumerate(_CUBE_COUNTS.values())
    ]
    return (
        parsed.withColumn("run", F.floor(F.monotonically_increasing_id() / run_length))
        .repartition(num_partitions, "run")
        .select("run", *_CUBE_DIMENSIONS, F.inline(F.array(*id_structs)))
        .filter(F.col("id").isNotNull())
        .distinct()
        .drop("run")
        .repartition(num_partitions, "measure", "id")
    )


def _is_first_cell_of_id(subset: list[str], order: list[str]) -> Column:
    """Return whether this is the id's first cell with these values of the `subset` dimensions."""
    id_window = Window.partitionBy("measure", "id").orderBy(*order)
    is_first = F.row_number().over(id_window) == 1
    for dimension in subset:
        is_first |= F.lag(dimension).over(id_window) != F.col(dimension)
    return is_first
