"""Check that shuffles stay balanced when a hot key accounts for a third of a table's rows.

The jobs run in a separate Spark session, with broadcast joins disabled and size thresholds scaled
down to the sample data. Per-task shuffle read counts come from that session's event log.
"""

import json
import multiprocessing
from collections import defaultdict
from concurrent.futures import ProcessPoolExecutor
from pathlib import Path

import pytest

from ladlework.cli import JOBS
from ladlework.operators import joins
from ladlework.sources.tables import SCHEMAS, Tables
from tests.support.compare import connect
from tests.support.session import start_test_session

BALANCED_JOBS = [
    "geocode_addresses",
    "recipe_recommendations",
    "preference_affinity",
    "preference_view_match",
    "state_top_recipes",
    "customer_profile",
    "missing_ingredient_recall",
    "linked_accounts",
    "daily_session_report",
    "site_kpi_summary",
    "searches_before_first_view",
    "search_to_order_funnel",
    "search_term_attribution",
    "event_transitions",
    "event_feed_quality",
    "recipe_coviews",
    "robot_sessions",
    "traffic_cube",
    "urgent_order_report",
    "top_orders_all_cohorts",
    "top_parts_by_spend",
    "order_line_reconciliation",
]
ORDERED_JOBS = [
    "event_transitions",
    "guest_event_stitching",
    "robot_sessions",
    "search_term_attribution",
]
PLAIN_WINDOW = "plain window over sessions"
NUM_TASKS = 16
MAX_TASK_SHARE = 0.25
MIN_SHUFFLE_SIZE = 1500

# The email address is synthetic test data.
HOT_VALUES = {
    "customer_data": {"email": "'shared@example.com'"},
    "customer_address": {
        "customer_id": "7",
        "customer_city": "'Gary'",
        "customer_state": "'IN'",
    },
    "customer_survey": {"customer_id": "7"},
    "website_activity": {"session_id": "'kiosk'", "user_id": "7"},
    "orders": {"o_custkey": "0", "o_orderpriority": "'1-URGENT'"},
    "lineitem": {"l_orderkey": "0"},
    "customer": {"c_mktsegment": "'AUTOMOBILE'"},
}
HOT_DAY = "DATE '2024-03-01'"
HOT_PAYLOAD = (
    "SELECT json_object('event', 'order_kit', 'recipe_id', min(recipe_id)) FROM recipe"
)


def write_skewed_tables(sample_dir: str, output_dir: Path, stuck_clock: bool) -> None:
    """Write the sample tables with hot key values in every third row.

    Another third of the events reference a single recipe. All events are moved to one day, making
    the date a hot key too. With `stuck_clock`, all events in the hot session share one timestamp.
    """
    with connect(sample_dir) as conn:
        for table in SCHEMAS:
            conn.sql(f"CREATE OR REPLACE TABLE hot AS FROM {table}")
            for column, value in HOT_VALUES.get(table, {}).items():
                conn.sql(f"UPDATE hot SET {column} = {value} WHERE rowid % 3 = 0")
            if table == "website_activity":
                conn.sql(
                    f"UPDATE hot SET event_details = ({HOT_PAYLOAD}) WHERE rowid % 3 = 1"
                )
                conn.sql(
                    f"UPDATE hot SET event_timestamp = {HOT_DAY} + event_timestamp::TIME"
                )
                predicate = f"{stuck_clock} AND session_id = 'kiosk'"
                conn.sql(
                    f"UPDATE hot SET event_timestamp = {HOT_DAY} WHERE {predicate}"
                )
            conn.sql(f"COPY hot TO '{output_dir}/{table}.parquet'")


def run_jobs(data_dir: str, stuck_dir: str, log_dir: str) -> None:
    joins.MAX_BROADCAST_BYTES, joins.LOOKUPS_PER_TASK = 0, 100
    spark = start_test_session(
        {
            "spark.eventLog.enabled": "true",
            "spark.eventLog.dir": log_dir,
            "spark.eventLog.compress": "false",
            "spark.eventLog.rolling.enabled": "false",
            "spark.sql.shuffle.partitions": str(NUM_TASKS),
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    for name in BALANCED_JOBS:
        spark.sparkContext.setLocalProperty("job", name)
        JOBS[name](spark, data_dir).write.format("noop").mode("append").save()
    for name in ORDERED_JOBS:
        spark.sparkContext.setLocalProperty("job", f"stuck {name}")
        JOBS[name](spark, stuck_dir).write.format("noop").mode("append").save()
    spark.sparkContext.setLocalProperty("job", PLAIN_WINDOW)
    activity_df = Tables(spark, data_dir).website_activity
    activity_df.selectExpr("count(*) OVER (PARTITION BY session_id)").collect()
    spark.stop()


@pytest.fixture(scope="module")
def largest_shares(sample_dir, tmp_path_factory):
    """Return, for each job, the largest fraction of a stage's shuffle records read by one task.

    Stages that read fewer than `MIN_SHUFFLE_SIZE` shuffle records are ignored.
    """
    data_dir, stuck_dir, log_dir = map(
        tmp_path_factory.mktemp, ["hot", "stuck", "events"]
    )
    write_skewed_tables(sample_dir, data_dir, stuck_clock=False)
    write_skewed_tables(sample_dir, stuck_dir, stuck_clock=True)
    with ProcessPoolExecutor(1, multiprocessing.get_context("spawn")) as pool:
        pool.submit(run_jobs, str(data_dir), str(stuck_dir), str(log_dir)).result()

    job_by_stage = {}
    task_counts_by_stage = defaultdict(list)
    (log_path,) = log_dir.glob("local-*")
    for entry in map(json.loads, log_path.read_text().splitlines()):
        if entry["Event"] == "SparkListenerStageSubmitted":
            job_by_stage[entry["Stage Info"]["Stage ID"]] = entry["Properties"]["job"]
        elif entry["Event"] == "SparkListenerTaskEnd":
            shuffle_metrics = entry["Task Metrics"]["Shuffle Read Metrics"]
            task_counts_by_stage[entry["Stage ID"]].append(
                shuffle_metrics["Total Records Read"]
            )
    shares_by_job = defaultdict(list)
    for stage_id, row_counts in task_counts_by_stage.items():
        if sum(row_counts) >= MIN_SHUFFLE_SIZE:
            shares_by_job[job_by_stage[stage_id]].append(
                max(row_counts) / sum(row_counts)
            )
    return {job: max(stage_shares) for job, stage_shares in shares_by_job.items()}


@pytest.mark.parametrize("name", BALANCED_JOBS)
def test_job_avoids_shuffle_skew(largest_shares, name):
    assert largest_shares[name] <= MAX_TASK_SHARE


@pytest.mark.parametrize("name", ORDERED_JOBS)
def test_job_avoids_shuffle_skew_with_identical_timestamps(largest_shares, name):
    assert largest_shares[f"stuck {name}"] <= MAX_TASK_SHARE


def test_hot_keys_cause_skew_in_plain_window(largest_shares):
    assert largest_shares[PLAIN_WINDOW] > MAX_TASK_SHARE
