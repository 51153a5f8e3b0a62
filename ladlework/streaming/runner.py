"""Helpers for merging a stream into a store, by micro-batch or by calendar period."""

from collections.abc import Callable
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ladlework.sources.scratch import materialize, new_scratch_path, scratch_scope
from ladlework.sources.store import MergeFunction, Store

# Rows mostly arrive in time order, so a period spans only a file or two. Small chunks let all cores
# read them in parallel.
_CHUNK_BYTES = 2 * 2**20


def start_stream(
    source: DataFrame,
    merge_fn: MergeFunction,
    output_dir: str,
    every: str | None = None,
    period: Column | None = None,
) -> StreamingQuery:
    """Start a query that merges a stream's micro-batches into the store at `output_dir`.

    The query stops after processing all available data, unless `every` sets a trigger interval such
    as `"1 minute"`. On restart with the same directory it resumes from its checkpoint: Spark
    replays the in-flight micro-batch, and the store skips any part that was already committed.

    If `period` is given, it must label every row, and each micro-batch is merged as one batch per
    period, in label order. Progress is tracked by file rather than by period, so a later
    micro-batch may add rows to any period.
    """
    store = Store(source.sparkSession, output_dir)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if period is None:
            store.apply(str(batch_id), batch_df, merge_fn)
        else:
            _for_each_period(
                batch_df,
                period,
                lambda name, df: store.apply(f"{batch_id}_{name}", df, merge_fn),
            )

    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        source.writeStream.foreachBatch(process_batch)
        .option("checkpointLocation", f"{output_dir}/_progress")
        .trigger(**trigger)
        .start()
    )


def run_available_now(
    source: DataFrame,
    merge_fn: MergeFunction,
    output_dir: str | None,
    period: Column | None = None,
) -> Store:
    """Merge all available data into a store, creating a scratch store if `output_dir` is unset."""
    output_dir = output_dir or new_scratch_path(source.sparkSession, "stream")
    start_stream(source, merge_fn, output_dir, period=period).awaitTermination()
    return Store(source.sparkSession, output_dir)


def calendar_period(timestamp_col: str, unit: str) -> Column:
    """Label rows by `week`, `month` or `year`. Labels sort chronologically, undated rows last."""
    return F.coalesce(
        F.trunc(F.to_date(timestamp_col), unit).cast("string"), F.lit("undated")
    )


def _for_each_period(
    df: DataFrame, period: Column, callback: Callable[[str, DataFrame], object]
) -> None:
    # Spark cannot push timestamp_ntz filters down to Parquet, so stage the micro-batch partitioned
    # by period in one pass. The staged files are deleted once it has been merged.
    with scratch_scope(df.sparkSession):
        staged = materialize(
            df.withColumn("period", period), "period", piece_bytes=_CHUNK_BYTES
        )
        for name in _list_period_names(staged):
            callback(name, staged.filter(F.col("period") == name).drop("period"))


def _list_period_names(staged: DataFrame) -> list[str]:
    """Return the sorted period names, parsed from partition paths to avoid scanning rows."""
    partition_dirs = {unquote(uri.split("/")[-2]) for uri in staged.inputFiles()}
    # Names are escaped twice: once in the partition directory name and again in the file URI.
    return sorted(
        unquote(dir_name.removeprefix("period=")) for dir_name in partition_dirs
    )
