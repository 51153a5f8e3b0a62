"""Corpus table loading and train/holdout splitting."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ladlework.sources.tables import InputError

_TABLE_COLUMNS = {
    "documents": ("doc_id", "text"),
    "pages": ("page_id", "url", "html"),
    "labels": ("doc_id", "quality", "toxic"),
    "benchmark": ("item_id", "text"),
}
_NUM_FOLDS = 5


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<data_dir>/<name>.parquet` and validate that it has the required columns."""
    df = spark.read.parquet(f"{data_dir}/{name}.parquet")
    if missing := [
        column for column in _TABLE_COLUMNS[name] if column not in df.columns
    ]:
        raise InputError(f"{name} lacks {', '.join(missing)}")
    return df


def held_out() -> Column:
    """Flag rows held out from training: a hash-based 20% of `doc_id` values, plus null IDs."""
    checksum = F.crc32(F.col("doc_id").cast("string").cast("binary"))
    return F.coalesce(checksum % _NUM_FOLDS == 0, F.lit(True)).alias("held_out")


def training_labels(labels_df: DataFrame, label_col: str) -> DataFrame:
    """Return one binary `label` per `doc_id` in the training split.

    Null labels are ignored. Multiple labels are resolved by majority vote, with ties going to 1.
    """
    return (
        labels_df.filter(~held_out() & F.col(label_col).isNotNull())
        .groupBy("doc_id")
        .agg((F.avg(F.col(label_col).cast("int")) >= 0.5).cast("int").alias("label"))
    )
