"""Run NumPy code on the executors over size-bounded blocks of text."""

import functools
import io
import zipfile
from collections.abc import Callable, Iterator
from importlib import resources

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from ladlework.functions import ColumnOrName, as_column
from ladlework.llm.blocks import BLOCK_CHARS, TextBlock, iter_text_blocks
from ladlework.sources.files import Folder
from ladlework.sources.scratch import new_scratch_path

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 * 2**20


def prepare_workers(spark: SparkSession) -> None:
    """Ship the library to the Python workers and cap the Arrow batch size unless already set."""
    _ship_library(spark)
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)


def sanitize_utf8(text: ColumnOrName) -> Column:
    """Replace invalid UTF-8 bytes with U+FFFD, since Python would fail to decode them."""
    return F.make_valid_utf8(as_column(text).cast("string"))


def make_text_udf(
    spark: SparkSession,
    block_fn: Callable[[TextBlock], pa.Array],
    return_type: str,
    block_chars: int = BLOCK_CHARS,
) -> Callable[[ColumnOrName], Column]:
    """Build an Arrow UDF from a function that returns one `return_type` value per text in a block.

    `block_fn` is broadcast along with any model it references, so the model's size must be bounded.
    A task's working memory scales with the block size or its longest text, whichever is greater.
    """
    prepare_workers(spark)
    broadcast_fn = spark.sparkContext.broadcast(block_fn)

    @F.arrow_udf(return_type)
    def process_batch(texts: pa.Array) -> pa.Array:
        blocks = iter_text_blocks(texts.to_pylist(), block_chars)
        return pa.concat_arrays([broadcast_fn.value(block) for block in blocks])

    return lambda text: process_batch(sanitize_utf8(text))


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build an Arrow list array from offsets and flat values."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build an Arrow struct array from equal-length columns."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


@functools.cache
def _ship_library(spark: SparkSession) -> None:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as zip_file:
        for name, source in _iter_source_files(
            resources.files("ladlework"), "ladlework"
        ):
            zip_file.writestr(name, source)
    folder = Folder(spark, new_scratch_path(spark, "library"))
    name = f"{folder.address.rpartition('/')[2]}.zip"
    folder.publish_bytes(name, buffer.getvalue())
    spark.sparkContext.addPyFile(folder.path(name))


def _iter_source_files(package, path: str) -> Iterator[tuple[str, bytes]]:
    for entry in package.iterdir():
        if entry.is_dir():
            yield from _iter_source_files(entry, f"{path}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{path}/{entry.name}", entry.read_bytes()
