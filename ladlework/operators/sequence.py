"""Order-dependent calculations over groups too large for one task.

A window partitioned by session or user sends the whole group to one task. These operators split
each group into ordered chunks, process the chunks in parallel, and propagate one summary row from
each chunk to the later ones. Chunking never changes the result. A task only needs to hold one
chunk's rows or one group's summary rows.
"""

import itertools
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ladlework.functions import ColumnOrName
from ladlework.functions.numbers import number_at
from ladlework.functions.times import time_bucket
from ladlework.operators.joins import spread
from ladlework.session import get_shuffle_partition_count
from ladlework.sources.scratch import materialize

# `monotonically_increasing_id` stores the row number in this many bits, below the partition id.
_ROW_BITS = 33
# Chunks are hash partitioned, so they must be small enough for several to fit in one task.
_CHUNKS_PER_TASK = 4
# The same applies to unsplit groups. This also bounds the number of large groups per task.
_WHOLE_GROUPS_PER_TASK = 16


def time_chunk(timestamp: ColumnOrName) -> Column:
    """Return the 10-minute time bucket to use as a chunk id for time-ordered rows."""
    return time_bucket(timestamp, "10 minutes")


def with_range_chunks(df: DataFrame, order: Sequence[ColumnOrName]) -> DataFrame:
    """Add a `chunk` column by range partitioning on `order` into roughly equal-sized chunks.

    Range boundaries are sampled, so the result is materialized to keep them stable.
    """
    return materialize(
        df.repartitionByRange(*order).withColumn("chunk", F.spark_partition_id())
    )


def with_row_index(
    df: DataFrame, order: Sequence[ColumnOrName], into: str
) -> DataFrame:
    """Add a consecutive 0-based row index, sorted by `order`, as the column `into`.

    Each task indexes one range partition, and only the partition sizes are collected to the driver.
    Tied rows share a partition. `df` is read twice, the first time to sample the range boundaries.
    """
    indexed = materialize(
        df.orderBy(*order).withColumn(into, F.monotonically_increasing_id())
    )
    partition_id = F.shiftright(into, _ROW_BITS)
    partition_sizes = dict(indexed.groupBy(partition_id).count().collect())
    preceding_sizes = (
        partition_sizes.get(i, 0) for i in range(max(partition_sizes, default=0))
    )
    offsets = list(itertools.accumulate(preceding_sizes, initial=0))
    return indexed.withColumn(
        into, number_at(offsets, partition_id) + F.col(into) % 2**_ROW_BITS
    )


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    value: Column,
    into: str,
    distinct: bool = False,
) -> DataFrame:
    """Add the last non-null `value` from the group's preceding rows as the column `into`.

    This is equivalent to `lag` if `value` is never null, and otherwise to an as-of join against the
    rows that have a value. Rows with a null key are dropped. If `distinct` is set, rows are also
    deduplicated.

    Groups that fit easily in one task are shuffled once, without splitting. The few large groups
    are range partitioned on the full sort order, so even a group whose rows all have the same
    timestamp is distributed across tasks.
    """
    num_partitions = get_shuffle_partition_count(df.sparkSession)
    for key in keys:
        df = df.filter(F.col(key).isNotNull())
    df = materialize(df, dense=True)
    split_threshold = df.count() // (_WHOLE_GROUPS_PER_TASK * num_partitions) + 1
    group_sizes = df.groupBy(*keys).agg(F.count("*").alias("_rows"))
    hot_keys = F.broadcast(
        materialize(group_sizes.filter(F.col("_rows") > split_threshold).select(*keys))
    )

    group_window = Window.partitionBy(*keys).orderBy(*order, *df.columns)
    row = F.struct(*df.columns)
    is_duplicate = (
        F.lag(row).over(group_window).eqNullSafe(row) if distinct else F.lit(False)
    )
    previous = F.last(value, ignorenulls=True).over(
        _preceding_rows_window(group_window)
    )
    small_groups = (
        df.join(hot_keys, list(keys), "left_anti")
        .repartition(*keys)
        .select(*df.columns, previous.alias(into), is_duplicate.alias("_is_repeat"))
        .filter(~F.col("_is_repeat"))
        .drop("_is_repeat")
    )
    if hot_keys.isEmpty():
        return small_groups

    large_groups = df.join(hot_keys, list(keys), "left_semi").select(*df.columns)
    if distinct:
        large_groups = large_groups.distinct()
    partitioned = large_groups.repartitionByRange(
        _CHUNKS_PER_TASK * num_partitions, *keys, *order
    )
    chunked = materialize(
        partitioned.withColumn("_range", F.spark_partition_id()).coalesce(
            num_partitions
        )
    )
    large_groups = with_previous_by_chunk(
        chunked, keys, order, F.col("_range"), value, into
    )
    return small_groups.unionByName(large_groups.drop("_range"))


def with_previous_by_chunk(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    chunk: Column,
    value: Column,
    into: str,
) -> DataFrame:
    """Compute `with_previous` using a given `chunk` id, which must be non-decreasing in `order`."""
    # Ordering by every column and dropping null keys makes both uses of `windowed` below need the
    # same rows and columns, so Spark can reuse one shuffle.
    chunk_window = Window.partitionBy(*keys, "_chunk").orderBy(*order, *df.columns)
    for key in keys:
        df = df.filter(F.col(key).isNotNull())
    chunked = df.withColumn("_chunk", chunk).repartition(*keys, "_chunk")
    windowed = chunked.withColumn("_value", value).withColumns(
        {
            into: F.last("_value", ignorenulls=True).over(
                _preceding_rows_window(chunk_window)
            ),
            "_ends_chunk": F.lead("_chunk").over(chunk_window).isNull(),
        }
    )
    last_value = F.last(F.coalesce("_value", into), ignorenulls=True)
    fill_values = (
        windowed.filter("_ends_chunk")
        .select(
            *keys,
            "_chunk",
            last_value.over(_preceding_chunks_window(keys)).alias("_carried"),
        )
        .filter(F.col("_carried").isNotNull())
    )
    return windowed.join(fill_values, [*keys, "_chunk"], "left").select(
        *df.columns, F.coalesce(into, "_carried").alias(into)
    )


def with_running_totals(
    df: DataFrame,
    order: Sequence[ColumnOrName],
    chunk: Column,
    amounts: Mapping[str, Column],
) -> DataFrame:
    """Add a cumulative sum column, including the current row, for each entry in `amounts`.

    `order` must have no ties, and `chunk` must be non-decreasing in that order. Only one row per
    chunk passes through the single task that computes the chunk offsets.
    """
    chunked = df.withColumn("_chunk", chunk)
    chunk_totals = chunked.groupBy("_chunk").agg(
        *[F.sum(amount).alias(name) for name, amount in amounts.items()]
    )
    offsets = chunk_totals.select(
        "_chunk",
        *[
            F.sum(name).over(_preceding_chunks_window([])).alias(f"_before_{name}")
            for name in amounts
        ],
    )
    running_window = (
        Window.partitionBy("_chunk")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return chunked.join(offsets, "_chunk").select(
        *df.columns,
        *[
            (
                F.sum(amount).over(running_window) + F.zeroifnull(f"_before_{name}")
            ).alias(name)
            for name, amount in amounts.items()
        ],
    )


def value_at_position(df: DataFrame, column: str, position: int):
    """Return the value at the 1-based `position` after sorting a column of unique values."""
    indexed = with_row_index(df.select(column), [column], "_position")
    return indexed.filter(F.col("_position") == position - 1).first()[column]


def trailing_distinct_counts(
    occurrences: DataFrame,
    keys: Sequence[str],
    member_col: str,
    period_col: str,
    window_lengths: Mapping[str, int],
) -> DataFrame:
    """Compute exact distinct member counts over the trailing windows ending at each period.

    `occurrences` must contain distinct rows of keys, member and integer period. `window_lengths`
    maps output columns to window lengths in periods. An occurrence counts from its own period until
    the member reappears or it leaves the window, so no member is counted twice. Occurrences with
    equal spans are aggregated before being exploded into windows. This leaves even a hot key with
    only a few rows per period, so one task can explode them and the exploded rows are not shuffled.
    """
    max_length = max(window_lengths.values())
    next_period = F.lead(period_col).over(
        Window.partitionBy(*keys, member_col).orderBy(period_col)
    )
    spans = (
        occurrences.withColumn(
            "_span", F.least(next_period - F.col(period_col), F.lit(max_length))
        )
        .groupBy(*keys, period_col, "_span")
        .count()
    )
    if keys:
        spans = spread(spans, *keys)
    return (
        spans.withColumn("_age", F.explode(F.sequence(F.lit(0), F.col("_span") - 1)))
        .groupBy(*keys, (F.col(period_col) + F.col("_age")).alias(period_col))
        .agg(
            *[
                F.sum(
                    F.when(F.col("_age") < length, F.col("count")).otherwise(0)
                ).alias(name)
                for name, length in window_lengths.items()
            ]
        )
    )


def _preceding_rows_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _preceding_chunks_window(keys: Sequence[str]) -> WindowSpec:
    return _preceding_rows_window(Window.partitionBy(*keys).orderBy("_chunk"))
