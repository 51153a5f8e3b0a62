"""Streaming tables converge to the same result regardless of row order, batching and restarts."""

import functools
import json
import random
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from ladlework import streaming
from ladlework.session import session_setting
from ladlework.sources.store import Store, StoredTable
from ladlework.sources.tables import Tables
from ladlework.streaming import sql
from ladlework.streaming.runner import run_available_now, start_stream
from ladlework.streaming.traffic import DAILY_SESSIONS, merge_daily_sessions
from tests.support.compare import assert_matches_sql, assert_same_rows
from tests.support.plans import only_scalable_steps, recorded_rows
from tests.support.tables import (
    append_rows,
    generate_edge_case_tables,
    make_city,
    event,
    write_tables,
)

STREAMING_JOB_SOURCES = {
    "stream_clean_events": "website_activity",
    "stream_daily_sessions": "website_activity",
    "stream_top_recipes": "website_activity",
    "stream_user_visits": "website_activity",
    "stream_search_outcomes": "website_activity",
    "stream_supplier_assignment": "customer_address",
    "stream_preference_slots": "customer_survey",
}
BATCHED_JOBS = ["daily_report_incremental", "urgent_order_summary_merge"]


def get_job_and_sql(name):
    return getattr(streaming, name), getattr(sql, name.upper())


def interrupt_after_second_commit(job, *args):
    """Fail the job right after its second commit, before a stream can checkpoint it."""
    original_apply = Store.apply

    def apply_then_fail(store, *batch_args):
        applied = original_apply(store, *batch_args)
        if len(store.finished_batches) == 2:
            raise RuntimeError("power cut")
        return applied

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="power cut"
    ):
        patch.setattr(Store, "apply", apply_then_fail)
        job(*args)


@pytest.mark.parametrize("name", STREAMING_JOB_SOURCES)
def test_stream_handles_out_of_order_batches_and_restart(spark, tmp_path, name):
    job, expected_sql = get_job_and_sql(name)
    tables = generate_edge_case_tables()
    source = STREAMING_JOB_SOURCES[name]
    rows = tables.pop(source)
    random.Random(0).shuffle(rows)
    data_dir = write_tables(tmp_path / "in", **tables, **{source: rows[0::3]})
    args = (spark, data_dir, str(tmp_path / "out"))

    with only_scalable_steps(spark):
        assert_matches_sql(job(*args), data_dir, expected_sql)
        append_rows(data_dir, source, rows[1::3])
        interrupt_after_second_commit(job, *args)
        append_rows(data_dir, source, rows[2::3])
        assert_matches_sql(job(*args), data_dir, expected_sql)


@pytest.mark.parametrize("name", BATCHED_JOBS)
def test_batches_apply_exactly_once_after_restart(spark, awkward_dir, tmp_path, name):
    job, expected_sql = get_job_and_sql(name)
    interrupt_after_second_commit(job, spark, awkward_dir, str(tmp_path))
    with only_scalable_steps(spark):
        for _ in range(2):
            assert_matches_sql(
                job(spark, awkward_dir, str(tmp_path)), awkward_dir, expected_sql
            )


def test_order_summary_merges_new_year_and_late_orders(spark, tmp_path):
    def make_order(key, year):
        return key, 1, float(key), datetime(year, 1, 1), "1-URGENT"

    data_dir = write_tables(
        tmp_path / "in", customer=[(1, "AUTOMOBILE")], orders=[make_order(1, 1995)]
    )
    args = (spark, data_dir, str(tmp_path / "out"))
    streaming.urgent_order_summary_merge(*args)
    append_rows(data_dir, "orders", [make_order(2, 1996)])
    summary = streaming.urgent_order_summary_merge(*args)
    assert_same_rows(summary, [(1, 2, date(1996, 1, 1), 2, 1, None, 3.0)])

    append_rows(data_dir, "orders", [make_order(3, 1995)])
    for _ in range(2):
        summary = streaming.urgent_order_summary_merge(*args)
        assert_same_rows(summary, [(1, 3, date(1996, 1, 1), 3, 2, 1, 6.0)])


def test_merges_new_events_into_partially_loaded_week(spark, tmp_path):
    monday = [event(1, "a", "2024-01-01", "search")]
    monday += [event(2, "a", "2024-01-01", "x", recipe_id="p")]
    tuesday = [
        event(key, f"s{key}", "2024-01-02", "x", recipe_id="q") for key in range(3, 53)
    ]
    late_events = [
        event(key, "a", "2024-01-01", "x", recipe_id="q") for key in (60, 61)
    ]
    data_dir = write_tables(tmp_path / "in")
    for batch in (monday, monday + tuesday + late_events):
        append_rows(data_dir, "website_activity", batch)
        report = streaming.daily_report_incremental(
            spark, data_dir, str(tmp_path / "report")
        )
        assert_matches_sql(report, data_dir, sql.DAILY_REPORT_INCREMENTAL)
        reach = streaming.approx_site_reach(spark, data_dir, str(tmp_path / "reach"))
    expected = [("day", 1), ("day", 50), ("month", 51), ("week", 51)]
    assert_same_rows(reach.select("grain", "approx_sessions"), expected)


def test_single_file_period_is_merged_by_multiple_tasks(spark, tmp_path):
    input_df = spark.range(300_000, numPartitions=1).selectExpr(
        "sha2(string(id), 256) AS text"
    )
    input_df.write.parquet(str(tmp_path / "in"))
    rows_by_task = {}

    def count_rows(_, df):
        rows_by_task.update(df.groupBy(F.spark_partition_id()).count().collect())
        return {}

    source = spark.readStream.schema(input_df.schema).parquet(str(tmp_path / "in"))
    spark.conf.set("spark.sql.files.minPartitionNum", "8")
    try:
        run_available_now(source, count_rows, str(tmp_path / "out"), F.lit("week"))
    finally:
        spark.conf.unset("spark.sql.files.minPartitionNum")
    assert sum(rows_by_task.values()) == 300_000
    assert max(rows_by_task.values()) < 150_000


def test_periods_are_listed_in_order_without_reading_their_rows(spark, tmp_path):
    names = ["10:30", "a b", "a/b=50%", "c+d"]
    spark.range(1).select(F.explode(F.lit(names)).alias("name")).write.parquet(
        str(tmp_path / "in")
    )
    source = spark.readStream.schema("name string").parquet(str(tmp_path / "in"))
    batch_ids = []
    with recorded_rows(spark) as row_counts, pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            Store, "apply", lambda _, batch_id, *args: batch_ids.append(batch_id)
        )
        run_available_now(source, None, str(tmp_path / "out"), F.col("name"))
    assert batch_ids == [f"0_{name}" for name in names]
    assert row_counts["read"] == len(names)


NUMBERS_TABLE = StoredTable("numbers", "id bigint", bucket_column="id")


def test_write_is_committed_only_if_batch_returns_it(spark, tmp_path):
    def write_without_commit(store, df):
        assert_same_rows(store.write(NUMBERS_TABLE, df).rows, [(0,)])
        return {}

    store = Store(spark, str(tmp_path))
    store.apply("a", spark.range(1), write_without_commit)
    store.apply(
        "b",
        spark.range(1, 3),
        lambda store, df: {NUMBERS_TABLE: store.write(NUMBERS_TABLE, df)},
    )
    assert_same_rows(Store(spark, str(tmp_path)).read(NUMBERS_TABLE), [(1,), (2,)])


def test_bucket_pruning_scans_large_batch_only_if_first_rows_hit_few_buckets(
    spark, tmp_path
):
    store = Store(spark, str(tmp_path))
    store.apply("a", spark.range(5000), lambda _, df: {NUMBERS_TABLE: df})
    unique_keys_df = spark.range(100_000, numPartitions=1)
    with recorded_rows(spark) as row_counts:
        stored_df = store.read(NUMBERS_TABLE, like=unique_keys_df)
    assert row_counts["read"] < 10_000 and stored_df.count() == 5000

    skewed_df = unique_keys_df.select(
        F.when(F.col("id") < 99_999, 1).otherwise(2).alias("id")
    )
    found_keys = {key for (key,) in store.read(NUMBERS_TABLE, like=skewed_df).collect()}
    assert {1, 2} <= found_keys and len(found_keys) < 100


def test_daily_report_limits_scans_per_week(spark, tmp_path):
    def make_event(key):
        timestamp = f"2024-01-{1 + key // 20_000 * 7:02} {key % 24:02}:00"
        return event(
            key, f"s{key % 500}", timestamp, "search", recipe_id=f"r{key % 500}"
        )

    data_dir = write_tables(
        tmp_path, website_activity=[*map(make_event, range(40_000))]
    )
    with recorded_rows(spark) as row_counts:
        report = streaming.daily_report_incremental(spark, data_dir)
    assert row_counts["read"] < 6 * 40_000
    assert_matches_sql(report, data_dir, sql.DAILY_REPORT_INCREMENTAL)


def test_daily_report_handles_null_timestamps_duplicates_and_uncounted_events(
    spark, tmp_path
):
    def with_null_timestamp(row):
        return *row[:3], None, *row[4:]

    first_batch = [
        event(1, "a", "2024-01-01 10:00", "search"),
        event(2, "a", "2024-01-01 10:01", "x", recipe_id="q"),
        event(3, None, "2024-01-01 10:02", "x", recipe_id="p"),
        with_null_timestamp(event(4, "a", "2024-01-01", "x", recipe_id="q")),
        with_null_timestamp(event(5, "b", "2024-01-01", "page_view")),
    ]
    page_views = [
        event(6, session, "2024-01-01 12:00", "page_view")
        for session in ("a", "b", None)
    ]
    duplicate_id_event = event(2, "b", "2024-01-01 10:01", "x", recipe_id="q")
    null_ts_events = [
        first_batch[3],
        with_null_timestamp(event(7, "a", "2024-01-01", "x", recipe_id="")),
    ]
    data_dir = write_tables(tmp_path / "in")
    for batch in (
        first_batch,
        page_views,
        [*first_batch, duplicate_id_event],
        null_ts_events,
    ):
        append_rows(data_dir, "website_activity", batch)
        report = streaming.daily_report_incremental(
            spark, data_dir, str(tmp_path / "out")
        )
        assert_matches_sql(report, data_dir, sql.DAILY_REPORT_INCREMENTAL)


def test_views_are_not_shuffled_once_per_window(spark, tmp_path):
    views = [view(key) for key in range(10_000)]
    data_dir = write_tables(tmp_path, website_activity=views)
    with recorded_rows(spark) as row_counts:
        top_recipes = streaming.stream_top_recipes(spark, data_dir)
    assert row_counts["shuffled"] < 5 * len(views)
    assert_matches_sql(top_recipes, data_dir, sql.STREAM_TOP_RECIPES)


def test_views_are_deduplicated_before_counting(spark, tmp_path):
    data_dir = write_tables(tmp_path, website_activity=[view(1)] * 10_000)
    with recorded_rows(spark) as row_counts:
        top_recipes = streaming.stream_top_recipes(spark, data_dir)
    # Storing the views takes one shuffle.
    assert row_counts["shuffled"] < 10_100
    assert_same_rows(top_recipes.select("recipe_id", "view_count"), [("r1", 1)] * 6)


@pytest.mark.parametrize("lookup_bytes", [0, 2**20])
def test_top_recipes_stay_exact_with_late_arriving_views(
    spark, tmp_path, monkeypatch, lookup_bytes
):
    def make_view(key, hour, recipe_id):
        timestamp = datetime(2024, 1, 1) + timedelta(hours=hour)
        return event(key, None, timestamp.isoformat(), "x", recipe_id=recipe_id)

    monkeypatch.setattr("ladlework.operators.joins.MAX_BROADCAST_BYTES", lookup_bytes)
    hourly_views = [
        make_view(hour, hour, recipe_id)
        for hour in range(14, 34)
        for recipe_id in "abcd"
    ]
    null_ts_view = (50, None, None, None, '{"recipe_id": "d"}', datetime(2024, 1, 2))
    too_late_view = (*make_view(51, 20, "d")[:5], datetime(2024, 1, 3))
    batches = [
        [*hourly_views, null_ts_view, too_late_view, make_view(52, 24, None)],
        [
            make_view(60, 24, "d"),
            make_view(20, 23, "c"),
            make_view(24, 24, "b"),
            make_view(61, 24, ""),
        ],
        [make_view(62, 14, "c"), make_view(63, 33, "c"), make_view(60, 24, "d")],
    ]
    data_dir = write_tables(tmp_path / "in")
    for batch in batches:
        append_rows(data_dir, "website_activity", batch)
        top_recipes = streaming.stream_top_recipes(
            spark, data_dir, str(tmp_path / "out")
        )
        assert_matches_sql(top_recipes, data_dir, sql.STREAM_TOP_RECIPES)


def view(key):
    return event(
        key, f"s{key}", f"2024-01-01 {key % 24:02}:00", "x", recipe_id=f"r{key % 5000}"
    )


@pytest.mark.parametrize(
    "name, source, row",
    [
        ("daily_report_incremental", "website_activity", view),
        ("stream_top_recipes", "website_activity", view),
        ("stream_preference_slots", "customer_survey", lambda key: (key, 1, True)),
        (
            "stream_supplier_assignment",
            "customer_address",
            lambda key: (key, "GARY", "IN"),
        ),
    ],
)
def test_single_row_batch_reads_and_shuffles_few_stored_rows(
    spark, tmp_path, name, source, row
):
    num_rows = 40_000
    tables = {
        "us_cities": [make_city("GARY", "IN", 1, 1)],
        source: [*map(row, range(num_rows))],
    }
    data_dir = write_tables(tmp_path / "in", **tables)
    run_job = functools.partial(
        getattr(streaming, name), spark, data_dir, str(tmp_path / "out")
    )
    run_job()
    append_rows(data_dir, source, [row(num_rows)])
    with recorded_rows(spark) as row_counts:
        run_job()
    assert (
        0 < row_counts["read"] < num_rows / 4 and row_counts["shuffled"] < num_rows / 40
    )


@pytest.mark.parametrize("name", [*STREAMING_JOB_SOURCES, *BATCHED_JOBS])
def test_handles_empty_input(spark, empty_dir, name):
    job, expected_sql = get_job_and_sql(name)
    assert_matches_sql(job(spark, empty_dir), empty_dir, expected_sql)


def test_single_file_table_can_be_streamed(spark, sample_dir):
    result = streaming.stream_daily_sessions(spark, sample_dir)
    assert_matches_sql(result, sample_dir, sql.STREAM_DAILY_SESSIONS)


def test_running_stream_picks_up_new_files(spark, tmp_path):
    first_event, second_event = (
        event(1, session, "2024-01-01", "search") for session in "ab"
    )
    data_dir = write_tables(tmp_path / "in", website_activity=[first_event])
    source = Tables(spark, data_dir).stream("website_activity")
    output_dir = str(tmp_path / "out")
    query = start_stream(source, merge_daily_sessions, output_dir, every="1 second")
    try:
        query.processAllAvailable()
        append_rows(data_dir, "website_activity", [second_event])
        query.processAllAvailable()
    finally:
        query.stop()
    assert_same_rows(
        Store(spark, output_dir).read(DAILY_SESSIONS), [(date(2024, 1, 1), 2, 0.0)]
    )


def test_late_event_merges_two_visits(spark, tmp_path):
    timestamps = ["2024-01-01 23:30", "2024-01-02 00:30"]
    first_ts, last_ts = map(datetime.fromisoformat, timestamps)
    rows = [event(1, "a", ts, "page_view", user=7) for ts in timestamps]
    args = (
        spark,
        write_tables(tmp_path / "in", website_activity=rows),
        str(tmp_path / "out"),
    )
    separate_visits = [(7, first_ts, first_ts, 1), (7, last_ts, last_ts, 1)]
    assert_same_rows(streaming.stream_user_visits(*args), separate_visits)

    late_event = event(2, "b", "2024-01-02 00:00", "search", user=7)
    append_rows(tmp_path / "in", "website_activity", [late_event])
    assert_same_rows(streaming.stream_user_visits(*args), [(7, first_ts, last_ts, 3)])


def test_raw_files_load_exactly_once_with_rejection_reasons(spark, tmp_path):
    # All rows, including the truncated line, are synthetic test data.
    timestamp = datetime(2024, 3, 10, 2, 30, 0, 123_456)
    valid_row = {
        "event_id": 1,
        "session_id": "",
        "user_id": None,
        "event_timestamp": timestamp,
        "event_details": '{\r\n"event": "crème  "}',
        "loaded_at": timestamp.replace(microsecond=0),
    }
    rows_by_status = {
        "loaded": valid_row,
        "no_timestamp": {**valid_row, "event_timestamp": None, "session_id": None},
        "no_session": {**valid_row, "session_id": None, "event_details": None},
        "bad_payload": {**valid_row, "event_details": "{} x"},
        "no_delivery_stamp": {**valid_row, "loaded_at": None},
    }
    lines = [
        json.dumps(row, default=datetime.isoformat) for row in rows_by_status.values()
    ]
    landing_dir = tmp_path / "drops"
    landing_dir.mkdir()
    (landing_dir / "first.json").write_text("\n".join([*lines, '{"event_id']))
    args = (spark, str(landing_dir), str(tmp_path / "out"))

    expected = [(*row.values(), status) for status, row in rows_by_status.items()]
    expected.append((*[None] * 6, "unreadable_line"))
    assert_same_rows(streaming.load_activity_files(*args), expected)
    assert_same_rows(streaming.load_activity_files(*args), expected)
    assert list(tmp_path.glob("out/activity/*/event_day=2024-03-10/*.parquet"))

    (landing_dir / "second.json").write_text(lines[0])
    assert_same_rows(streaming.load_activity_files(*args), [expected[0], *expected])


def write_raw_files(landing_dir, files, days, session="s"):
    """Write synthetic raw JSON files, each with one event per day, and return their rows."""
    landing_dir.mkdir()
    columns = [
        "event_id",
        "session_id",
        "user_id",
        "event_timestamp",
        "event_details",
        "loaded_at",
    ]
    timestamps = [datetime(2024, 1, 1) + timedelta(days=day) for day in range(days)]
    rows_by_file = [
        [(index, session, None, ts, "{}", ts) for ts in timestamps]
        for index in range(files)
    ]
    for index, file_rows in enumerate(rows_by_file):
        lines = [
            json.dumps(dict(zip(columns, row)), default=datetime.isoformat)
            for row in file_rows
        ]
        (landing_dir / f"{index}.json").write_text("\n".join(lines))
    return [row for file_rows in rows_by_file for row in file_rows]


@pytest.mark.parametrize(("session", "status"), [("s", "loaded"), (None, "no_session")])
def test_raw_lines_are_read_once_and_not_shuffled(spark, tmp_path, session, status):
    input_rows = write_raw_files(tmp_path / "drops", files=2, days=70, session=session)
    with recorded_rows(spark) as row_counts:
        loaded_df = streaming.load_activity_files(spark, str(tmp_path / "drops"))
    assert (row_counts["read"], row_counts["shuffled"]) == (len(input_rows), 0)
    assert_same_rows(loaded_df, [(*row, status) for row in input_rows])


def test_small_files_are_compacted_into_one_file_per_day(spark, tmp_path):
    input_rows = write_raw_files(tmp_path / "drops", files=20, days=3)
    with session_setting(spark, "spark.sql.files.minPartitionNum", 40):
        loaded_df = streaming.load_activity_files(spark, str(tmp_path / "drops"))
    assert len(loaded_df.inputFiles()) == 3
    assert_same_rows(loaded_df, [(*row, "loaded") for row in input_rows])
