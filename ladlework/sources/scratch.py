"""Intermediate tables, kept in the shared folder that `spark.checkpoint.dir` names."""

import contextlib
import functools
import re
import uuid
from collections.abc import Iterator
from contextvars import ContextVar

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_scoped_scratch_paths: ContextVar[list[str]] = ContextVar("written_in_scope")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch directory path accessible to all executors.

    An application's scratch directories share a dedicated parent directory, which is deleted when
    the application shuts down cleanly.
    """
    app_dir = _get_application_dir(spark.sparkContext, _get_shared_storage_root(spark))
    return f"{app_dir}/{prefix}-{uuid.uuid4().hex}"


def materialize(
    df: DataFrame,
    *partition_by: str,
    piece_bytes: int | None = None,
    dense: bool = False,
) -> DataFrame:
    """Eagerly write a DataFrame to Parquet on shared storage and read it back.

    This truncates the lineage, tolerates executor loss, and gives the optimizer the actual data
    size instead of an estimate, which would grow without bound across iterative joins.

    `piece_bytes` sets the Parquet row group size, the smallest unit of a file that a task can read.
    `dense` enables zstd compression, which helps with string keys whose cardinality is too high
    for Parquet's dictionary encoding.
    """
    spark = df.sparkSession
    scratch_dir = new_scratch_path(spark, "step")
    options = {"parquet.block.size": piece_bytes} if piece_bytes else {}
    if dense:
        options["compression"] = "zstd"
    df.write.mode("errorifexists").options(**options).partitionBy(
        *partition_by
    ).parquet(scratch_dir)
    _scoped_scratch_paths.get([]).append(scratch_dir)
    return spark.read.schema(df.schema).parquet(scratch_dir)


@contextlib.contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete only the directories that `materialize` created within this context.

    This prevents long-running streams from filling up shared storage. Results must be written
    elsewhere before the context exits.
    """
    scratch_dirs: list[str] = []
    token = _scoped_scratch_paths.set(scratch_dirs)
    try:
        yield
    finally:
        _scoped_scratch_paths.reset(token)
        for scratch_dir in scratch_dirs:
            fs, path = _locate(spark.sparkContext, scratch_dir)
            fs.delete(path, True)


def _get_shared_storage_root(spark: SparkSession) -> str:
    """Return the checkpoint directory, or else the warehouse if all executors can access it."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    warehouse_dir = spark.conf.get("spark.sql.warehouse.dir")
    is_local_mode = re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master)
    if is_local_mode or not warehouse_dir.startswith("file:"):
        return warehouse_dir.rstrip("/")
    raise RuntimeError(
        f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach."
    )


@functools.cache
def _get_application_dir(context: SparkContext, root: str) -> str:
    app_dir = f"{root}/ladlework-{context.applicationId}-{uuid.uuid4().hex[:12]}"
    fs, path = _locate(context, app_dir)
    fs.mkdirs(path)
    fs.deleteOnExit(path)
    return app_dir


def _locate(context: SparkContext, uri: str):
    path = context._jvm.org.apache.hadoop.fs.Path(uri)
    return path.getFileSystem(context._jsc.hadoopConfiguration()), path
