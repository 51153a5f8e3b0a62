"""Add expensive columns without recomputing them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_computed_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column like `withColumn`, but evaluate it once per row regardless of downstream use.

    Predicate pushdown inlines a column's expression into every later filter on it. Spark cannot
    push such a filter past an explode, so the value is wrapped in a one-element array and exploded.
    """
    return df.withColumn(name, F.array(value)).withColumn(name, F.explode_outer(name))
