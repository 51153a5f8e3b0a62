"""Test input validation, scratch tables and the store's transactional guarantees."""

from datetime import date
from pathlib import Path
from unittest import mock
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from ladlework.plans.menu import tag_index
from ladlework.sources.files import Folder
from ladlework.sources.scratch import materialize, new_scratch_path, scratch_scope
from ladlework.sources.store import (
    Store,
    StoredTable,
    collect_distinct_days,
    with_deletions,
)
from ladlework.sources.tables import SCHEMAS, InputError, Tables
from tests.support.compare import assert_same_rows

SCHEMA = "day date, name string, value int"
KEYED_TABLE = StoredTable("keyed", SCHEMA, key=("day", "name"), day_column="day")
APPEND_ONLY_TABLE = StoredTable("log", SCHEMA)
MONDAY = date(2024, 1, 1)
TUESDAY = date(2024, 1, 2)


def to_both_tables(_, rows):
    return {KEYED_TABLE: rows, APPEND_ONLY_TABLE: rows}


@pytest.fixture
def batch(spark):
    return lambda *rows: spark.createDataFrame(list(rows), SCHEMA).coalesce(1)


def test_check_accepts_sample_tables(spark, sample_dir):
    Tables(spark, sample_dir).check(SCHEMAS)


def test_check_reports_all_validation_errors(spark, tmp_path):
    string_ids_df = spark.range(1).select(F.lit("1").alias("tag_id"))
    string_ids_df.write.parquet(f"{tmp_path}/recipe_tags.parquet")
    with pytest.raises(InputError) as exc_info:
        Tables(spark, str(tmp_path)).check(["recipe_tags", "recipe"])
    assert str(exc_info.value).split("; ") == [
        "recipe_tags.tag_id should be bigint but is string",
        "recipe_tags.tag_property should be string but is missing",
        "recipe cannot be read (PATH_NOT_FOUND)",
    ]


def test_batch_and_streaming_reads_reject_missing_column(spark, tmp_path):
    spark.range(1).toDF("tag_id").write.parquet(f"{tmp_path}/recipe_tags.parquet")
    for read in (Tables.read, Tables.stream):
        with pytest.raises(
            InputError, match="tag_property should be string but is missing"
        ):
            read(Tables(spark, str(tmp_path)), "recipe_tags")


def test_jobs_read_catalog_tables_and_json_encoded_arrays(spark):
    # The truncated JSON array is a synthetic test case.
    rows = [
        ("a", "Soup", None, '["vegan", " \\"hot\\""]'),
        ("b", "Stew", "[]", '["cut"'),
    ]
    schema = "recipe_id string, recipe_name string, ingredients string, tag_list string"
    spark.createDataFrame(rows, schema).createOrReplaceGlobalTempView("recipe")
    expected = [("a", "Soup", "vegan"), ("a", "Soup", "hot")]
    assert_same_rows(tag_index(spark, "catalog:global_temp"), expected)


def cluster_session(checkpoint_dir, warehouse_dir="file:/home/me/spark-warehouse"):
    session = mock.Mock()
    session.conf = {
        "spark.checkpoint.dir": checkpoint_dir,
        "spark.sql.warehouse.dir": warehouse_dir,
    }
    session.sparkContext.getCheckpointDir.return_value = None
    session.sparkContext.master = "yarn"
    return session


def test_scratch_path_uses_shared_checkpoint_dir():
    assert new_scratch_path(cluster_session("hdfs:///shared/"), "step").startswith(
        "hdfs:///shared/l"
    )


def test_scratch_path_rejects_local_fallback_on_cluster():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(cluster_session(None), "step")


def test_scratch_path_falls_back_to_shared_warehouse_dir():
    assert new_scratch_path(cluster_session(None, "hdfs:///dw"), "step").startswith(
        "hdfs:///dw/l"
    )


def test_scratch_scope_deletes_only_tables_created_in_scope(spark):
    existing_df = materialize(spark.range(3))
    with scratch_scope(spark):
        scoped_files = [
            Path(urlparse(file).path) for file in materialize(existing_df).inputFiles()
        ]
        assert scoped_files and all(file.exists() for file in scoped_files)
    assert not any(file.exists() for file in scoped_files)
    assert existing_df.count() == 3


def test_collect_distinct_days_clamps_margin_to_valid_dates(batch):
    days = collect_distinct_days(
        batch((date.max, "a", 1), (None, "a", 1)), "day", margin=1
    )
    assert days == {date(9999, 12, 30), date.max, None}


def test_publish_table_does_not_overwrite(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.publish_table("numbers", spark.range(3))
    with pytest.raises(FileExistsError):
        folder.publish_table("numbers", spark.range(5))
    assert folder.read_table("numbers").count() == 3


def test_apply_upserts_keyed_rows_and_is_idempotent(spark, tmp_path, batch):
    first_batch = [
        (MONDAY, "a", 1),
        (MONDAY, None, 1),
        (None, "a", 1),
        (TUESDAY, "a", 1),
    ]
    second_batch = [(MONDAY, None, 2), (None, "a", 2)]
    store = Store(spark, str(tmp_path))
    assert store.apply("batch-1", batch(*first_batch), to_both_tables)
    assert store.apply("batch-2", batch(*second_batch), to_both_tables)

    reopened = Store(spark, str(tmp_path))
    assert not reopened.apply("batch-1", batch(*first_batch), to_both_tables)
    assert reopened.finished_batches == ["batch-1", "batch-2"]
    assert_same_rows(reopened.read(APPEND_ONLY_TABLE), first_batch + second_batch)
    assert_same_rows(
        reopened.read(KEYED_TABLE), [(MONDAY, "a", 1), (TUESDAY, "a", 1), *second_batch]
    )
    assert_same_rows(
        reopened.read(KEYED_TABLE, [TUESDAY, None]), [(TUESDAY, "a", 1), (None, "a", 2)]
    )


def test_apply_is_atomic_across_tables(spark, tmp_path, batch):
    def fail_on_keyed_table(_, rows):
        return {
            APPEND_ONLY_TABLE: rows,
            KEYED_TABLE: rows.withColumn("value", F.raise_error("disk on fire")),
        }

    batch_df = batch((MONDAY, "a", 1))
    with pytest.raises(Exception, match="disk on fire"):
        Store(spark, str(tmp_path)).apply("1", batch_df, fail_on_keyed_table)

    reopened = Store(spark, str(tmp_path))
    assert_same_rows(reopened.read(APPEND_ONLY_TABLE), [])
    reopened.apply("1", batch_df, to_both_tables)
    assert_same_rows(reopened.read(APPEND_ONLY_TABLE), [(MONDAY, "a", 1)])


def test_compaction_preserves_rows_and_deletions(spark, tmp_path, batch, monkeypatch):
    def upsert_with_deletion(_, rows):
        return {
            KEYED_TABLE: with_deletions(rows, batch((MONDAY, "a", None)).drop("value"))
        }

    monkeypatch.setattr("ladlework.sources.store._MAX_VERSIONS", 2)
    store = Store(spark, str(tmp_path))
    store.apply("1", batch((MONDAY, "a", 1), (TUESDAY, "a", 1)), to_both_tables)
    store.apply("2", batch((MONDAY, "b", 2)), upsert_with_deletion)
    assert_same_rows(store.read(KEYED_TABLE, [MONDAY]), [(MONDAY, "b", 2)])
    store.apply("3", batch((MONDAY, "c", 3)), to_both_tables)
    assert (
        len(
            {
                Path(file).parent
                for file in store.read(KEYED_TABLE, [MONDAY]).inputFiles()
            }
        )
        == 1
    )
    store.apply("4", batch((MONDAY, "b", 4)), to_both_tables)

    assert_same_rows(
        store.read(KEYED_TABLE), [(MONDAY, "b", 4), (MONDAY, "c", 3), (TUESDAY, "a", 1)]
    )
    assert store.read(APPEND_ONLY_TABLE).count() == 4
