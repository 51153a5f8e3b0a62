"""Incrementally updated Parquet tables with exactly-once batch commits.

A batch writes only its changed rows to new directories, then records those directories in one
small commit file. Readers use the latest commit file, so a batch is atomic across all tables, and
the output of an interrupted batch is never visible. Existing files are never overwritten or
deleted. A store supports only one writer at a time.
"""

import datetime
import functools
import json
import operator
import uuid
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ladlework.operators.ranking import first_per_group
from ladlework.session import session_setting, run_concurrently
from ladlework.sources.files import Folder
from ladlework.sources.scratch import scratch_scope

Day = datetime.date | None

_VALID_DATE_ORDINALS = range(
    datetime.date.min.toordinal(), datetime.date.max.toordinal() + 1
)
_COMMITS_DIR = "_commits"
_DELETED_COLUMN = "is_deleted"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_UNPARTITIONED = ""
# Compact a partition once it spans more versions than this.
_MAX_VERSIONS = 16
# Also compact it if one bulk load adds more than _MAX_VERSIONS files averaging below this size.
_SMALL_FILE_BYTES = 128 * 2**10
# Date partitions a task can write concurrently before it falls back to sorting its remaining rows.
_MAX_OPEN_FILES = 64

_BUCKET_COLUMN = "bucket"
_NUM_BUCKETS = 1024
_ROWS_PER_PAGE = 1000
# Parquet skips pages by individual value only for IN lists up to this length.
_MAX_VALUES_PER_FILTER = 10
# Filtering on more buckets than this would skip little data.
_MAX_BUCKETS_PER_FILTER = _NUM_BUCKETS // 4


@dataclass(frozen=True)
class StoredTable:
    """Definition of a table in a store.

    With a `key`, rows are upserted on that key; without one, they are appended. With a
    `day_column`, which must be part of any key, the table is partitioned by that date.

    With a `bucket_column`, which must also be part of any key, each file is sorted by a hash bucket
    of that column and written in small pages. A batch then reads only the pages for its buckets.
    """

    name: str
    schema: str
    key: tuple[str, ...] = ()
    day_column: str | None = None
    bucket_column: str | None = None

    def bucket(self) -> Column:
        """Return an expression for each row's hash bucket."""
        data_type = StructType.fromDDL(self.schema)[self.bucket_column].dataType
        return F.pmod(
            F.hash(F.col(self.bucket_column).cast(data_type)), F.lit(_NUM_BUCKETS)
        ).alias(_BUCKET_COLUMN)


@dataclass(frozen=True)
class BulkLoad:
    """Rows to append to `table`. Rows with a null partition date are routed to `undated`.

    The rows are computed once and written by the tasks that compute them, with no shuffle. They
    must have the columns of both tables in their declared types. Neither table may have a key or
    buckets, and only `table` has a day column.
    """

    rows: DataFrame
    table: StoredTable
    undated: StoredTable


@dataclass(frozen=True)
class WrittenChange:
    """An uncommitted change staged by `Store.write`, with its `rows` read back from storage."""

    rows: DataFrame
    versions: Mapping[str, list[str]]


Changes = Mapping[StoredTable, DataFrame | WrittenChange]
MergeFunction = Callable[["Store", DataFrame], Changes | BulkLoad]


def with_deletions(upserts: DataFrame, deleted_keys: DataFrame) -> DataFrame:
    """Combine `upserts` with tombstones for `deleted_keys`. Their keys must not overlap."""
    tombstones = deleted_keys.withColumn(_DELETED_COLUMN, F.lit(True))
    return upserts.unionByName(tombstones, allowMissingColumns=True)


def collect_distinct_days(
    df: DataFrame, column: str = "event_day", margin: int = 0
) -> set[Day]:
    """Collect the distinct dates in a column, plus all dates within `margin` days of them."""
    days = {row[column] for row in df.select(column).distinct().collect()}
    ordinals = {
        day.toordinal() + offset
        for day in days
        if day
        for offset in range(-margin, margin + 1)
    }
    return days | {
        datetime.date.fromordinal(ordinal)
        for ordinal in ordinals
        if ordinal in _VALID_DATE_ORDINALS
    }


class Store:
    """A job's tables under one directory, as of the last committed batch."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._folder = Folder(spark, path)
        commits = self._folder.names_in(_COMMITS_DIR)
        self.finished_batches = [
            name.partition("-")[2].removesuffix(".json") for name in commits
        ]
        # Maps table name -> partition -> versions that contain its rows.
        self._versions: dict[str, dict[str, list[str]]] = (
            json.loads(self._folder.read_text(f"{_COMMITS_DIR}/{commits[-1]}"))
            if commits
            else {}
        )

    def apply(
        self, batch_id: str, batch_df: DataFrame, merge_fn: MergeFunction
    ) -> bool:
        """Merge a batch and commit the changes. Return False if it was already committed."""
        if batch_id in self.finished_batches:
            return False
        with scratch_scope(self._spark):
            changes = merge_fn(self, batch_df)
            write_fn = (
                self._write_load
                if isinstance(changes, BulkLoad)
                else self._write_changes
            )
            versions = self._versions | write_fn(changes)
        commit_path = (
            f"{_COMMITS_DIR}/{len(self.finished_batches):010d}-{batch_id}.json"
        )
        self._folder.publish_text(commit_path, json.dumps(versions))
        self._versions = versions
        self.finished_batches.append(batch_id)
        return True

    def read(
        self,
        table: StoredTable,
        days: Iterable[Day] | None = None,
        like: DataFrame | None = None,
    ) -> DataFrame:
        """Read the table's current rows. If `days` is given, list and read only those partitions.

        If `like` is given, the result may be pruned to the buckets that occur in that DataFrame.
        """
        versions = self._versions.get(table.name, {})
        if days is not None:
            requested = {f"{table.day_column}={day or _NULL_PARTITION}" for day in days}
            versions = {
                partition: versions[partition]
                for partition in requested & versions.keys()
            }
        bucket_filter = (
            _build_bucket_filter(table, like)
            if versions and like is not None
            else F.lit(True)
        )
        return self._current_rows(table, versions, bucket_filter)

    def write(self, table: StoredTable, df: DataFrame) -> WrittenChange:
        """Write a change eagerly so that a merge function can derive other changes from it.

        It becomes part of the table only if the merge function returns it and the batch commits.
        """
        versions = self._write_version(table, df)
        return WrittenChange(self._current_rows(table, versions, F.lit(True)), versions)

    def days_from(
        self, table: StoredTable, start_date: datetime.date
    ) -> list[datetime.date]:
        """Return the table's partition dates on or after `start_date`."""
        values = [
            partition.partition("=")[2]
            for partition in self._versions.get(table.name, {})
        ]
        days = [
            datetime.date.fromisoformat(value)
            for value in values
            if value != _NULL_PARTITION
        ]
        return [day for day in days if day >= start_date]

    def _write_changes(self, changes: Changes) -> dict[str, dict[str, list[str]]]:
        """Write the changes and return the versions to commit for each affected table."""

        def write_table(table: StoredTable) -> tuple[str, dict[str, list[str]]]:
            if isinstance(change := changes[table], WrittenChange):
                return table.name, self._versions_with(table, change.versions)
            return table.name, self._versions_with(
                table, self._write_version(table, change)
            )

        return dict(run_concurrently(self._spark, write_table, changes))

    def _write_load(self, load: BulkLoad) -> dict[str, dict[str, list[str]]]:
        """Like `_write_changes`, but write once and move the null partition to `load.undated`."""
        table, version = load.table, self._new_version()
        version_dir = f"{table.name}/version={version}"
        writer = load.rows.write.option("compression", "zstd").partitionBy(
            table.day_column
        )
        max_writers_key = "spark.sql.maxConcurrentOutputFileWriters"
        with session_setting(load.rows.sparkSession, max_writers_key, _MAX_OPEN_FILES):
            writer.parquet(self._folder.path(version_dir))

        undated_versions = {}
        if self._folder.holds(
            null_partition_dir := f"{version_dir}/{table.day_column}={_NULL_PARTITION}"
        ):
            self._folder.rename(
                null_partition_dir, f"{load.undated.name}/version={version}"
            )
            undated_versions[_UNPARTITIONED] = [version]
        dated_versions = {
            name: [version]
            for name in self._folder.names_in(version_dir)
            if "=" in name
        }
        fragmented = [
            name
            for name in dated_versions
            if self._is_scattered(f"{version_dir}/{name}")
        ]
        return {
            table.name: self._versions_with(table, dated_versions, fragmented),
            load.undated.name: self._versions_with(load.undated, undated_versions),
        }

    def _is_scattered(self, partition_dir: str) -> bool:
        num_files, total_bytes = self._folder.usage(partition_dir)
        return num_files > _MAX_VERSIONS and total_bytes < num_files * _SMALL_FILE_BYTES

    def _versions_with(
        self,
        table: StoredTable,
        new_versions: Mapping[str, list[str]],
        fragmented: Iterable[str] = (),
    ) -> dict[str, list[str]]:
        """Return current plus new versions, compacting partitions with excess versions or files."""
        versions = dict(self._versions.get(table.name, {}))
        for partition, new_ids in new_versions.items():
            versions[partition] = versions.get(partition, []) + new_ids
        to_compact = {
            name: ids for name, ids in versions.items() if len(ids) > _MAX_VERSIONS
        }
        to_compact |= {name: versions[name] for name in fragmented}
        if to_compact:
            versions = {
                name: ids for name, ids in versions.items() if name not in to_compact
            }
            versions |= self._write_version(
                table, self._current_rows(table, to_compact, F.lit(True))
            )
        return versions

    def _new_version(self) -> str:
        return f"{len(self.finished_batches):010d}-{uuid.uuid4().hex}"

    def _write_version(self, table: StoredTable, df: DataFrame) -> dict[str, list[str]]:
        version = self._new_version()
        version_dir = f"{table.name}/version={version}"
        data_cols = [
            F.col(f.name).cast(f.dataType) for f in StructType.fromDDL(table.schema)
        ]
        tombstone_cols = [_DELETED_COLUMN] if _DELETED_COLUMN in df.columns else []
        partition_cols = [table.day_column] if table.day_column else []
        bucket_cols = [_BUCKET_COLUMN] if table.bucket_column else []
        df = df.select(
            *data_cols, *tombstone_cols, *[table.bucket() for _ in bucket_cols]
        )
        # Rebalancing writes a small partition as one file and splits a large one across tasks.
        df = df.hint("rebalance", *(partition_cols or bucket_cols))
        options = {}
        if bucket_cols:
            df = df.sortWithinPartitions(*partition_cols, _BUCKET_COLUMN)
            options["parquet.page.row.count.limit"] = _ROWS_PER_PAGE
        df.write.options(**options).partitionBy(*partition_cols).parquet(
            self._folder.path(version_dir)
        )
        if not partition_cols:
            return {_UNPARTITIONED: [version]}
        return {
            name: [version]
            for name in self._folder.names_in(version_dir)
            if "=" in name
        }

    def _current_rows(
        self,
        table: StoredTable,
        versions: Mapping[str, list[str]],
        bucket_filter: Column,
    ) -> DataFrame:
        if not versions:
            return self._spark.createDataFrame([], table.schema).limit(0)
        base_path = self._folder.path(table.name)
        paths = [
            f"{base_path}/version={v}/{partition}"
            for partition, ids in versions.items()
            for v in ids
        ]
        schema = f"{table.schema}, {_DELETED_COLUMN} boolean, {_BUCKET_COLUMN} int, version string"
        reader = self._spark.read.schema(schema).option("basePath", base_path)
        df = reader.parquet(*paths).filter(bucket_filter)
        if table.key and any(len(ids) > 1 for ids in versions.values()):
            df = first_per_group(df, table.key, [F.desc("version")])
        return df.filter(F.col(_DELETED_COLUMN).isNull()).select(
            *StructType.fromDDL(table.schema).names
        )


def _build_bucket_filter(table: StoredTable, df: DataFrame) -> Column:
    """Build a filter on the buckets in `df`, or a no-op filter if it would not be selective.

    The first rows of a large batch usually exceed the bucket limit, which avoids a full scan.
    """
    buckets_df = df.select(table.bucket())
    bucket_rows = buckets_df.take(_NUM_BUCKETS)
    if (
        len(bucket_rows) == _NUM_BUCKETS
        and len(set(bucket_rows)) <= _MAX_BUCKETS_PER_FILTER
    ):
        bucket_rows = buckets_df.distinct().collect()
    buckets = sorted({bucket for (bucket,) in bucket_rows})
    if len(buckets) > _MAX_BUCKETS_PER_FILTER:
        return F.lit(True)
    offsets = range(0, len(buckets), _MAX_VALUES_PER_FILTER)
    predicates = [
        F.col(_BUCKET_COLUMN).isin(buckets[i : i + _MAX_VALUES_PER_FILTER])
        for i in offsets
    ]
    return functools.reduce(operator.or_, predicates, F.lit(False))
