"""File operations and atomic table writes on any storage accessible to the Spark session."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


class Folder:
    """A directory on local disk, HDFS or an object store, depending on its URI."""

    def __init__(self, spark: SparkSession, uri: str):
        self.address = uri.rstrip("/")
        self._spark = spark
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._hadoop_path(uri).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def path(self, name: str) -> str:
        """Return the full path of a file or subdirectory."""
        return f"{self.address}/{name}"

    def holds(self, name: str) -> bool:
        """Return whether the file or subdirectory exists."""
        return self._files.exists(self._locate(name))

    def file_stamp(self, name: str) -> tuple[int, int] | None:
        """Return a file's modification time and size, or None if the path is not a file."""
        if not self._files.isFile(file_path := self._locate(name)):
            return None
        status = self._files.getFileStatus(file_path)
        return status.getModificationTime(), status.getLen()

    def names_in(self, subdir: str) -> list[str]:
        """Return a subdirectory's sorted entry names, or an empty list if it does not exist."""
        if not self.holds(subdir):
            return []
        entries = self._files.listStatus(self._locate(subdir))
        return sorted(entry.getPath().getName() for entry in entries)

    def usage(self, subdir: str) -> tuple[int, int]:
        """Return a subdirectory's file count and total size in bytes."""
        summary = self._files.getContentSummary(self._locate(subdir))
        return summary.getFileCount(), summary.getLength()

    def read_text(self, name: str) -> str:
        """Read the contents of a small text file."""
        stream = self._files.open(self._locate(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Encode text as UTF-8 and write it with `publish_bytes`."""
        self.publish_bytes(name, text.encode())

    def publish_bytes(self, name: str, content: bytes) -> None:
        """Atomically write a small new file."""
        staging_name = self._draft_name()
        stream = self._files.create(self._locate(staging_name), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self.rename(staging_name, name)

    def publish_table(self, name: str, df: DataFrame) -> None:
        """Atomically write a new Parquet table.

        The table is staged under `_drafts` and renamed when complete. The rename is atomic on
        hierarchical file systems. An existing table is never overwritten.
        """
        staging_name = self._draft_name()
        df.write.parquet(self.path(staging_name))
        self.rename(staging_name, name)

    def append_table(self, name: str, df: DataFrame, *partition_by: str) -> None:
        """Append to a Parquet table, creating it if needed. A failure may leave a partial write."""
        writer = df.hint("rebalance", *partition_by).write.partitionBy(*partition_by)
        writer.parquet(self.path(name), mode="append")

    def read_table(self, name: str, schema: StructType | None = None) -> DataFrame:
        """Read a Parquet table. If `schema` is given, a missing table yields an empty DataFrame."""
        if schema is None:
            return self._spark.read.parquet(self.path(name))
        paths = [self.path(name)] if self.holds(name) else []
        return self._spark.read.schema(schema).parquet(*paths).select(*schema.names)

    def rename(self, old_name: str, new_name: str) -> None:
        """Rename a file or subdirectory. The destination must not already exist."""
        if self.holds(new_name):
            raise FileExistsError(self.path(new_name))
        target = self._locate(new_name)
        self._files.mkdirs(target.getParent())
        if not self._files.rename(self._locate(old_name), target):
            raise OSError(
                f"Could not rename {self.path(old_name)} to {self.path(new_name)}"
            )

    def _locate(self, name: str):
        return self._hadoop_path(self.path(name))

    @staticmethod
    def _draft_name() -> str:
        return f"_drafts/{uuid.uuid4().hex}"
