"""Select the top N rows per group and pivot them into columns by rank."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ladlework.functions import ColumnOrName, as_column


def ascending_nulls_last(*columns: str) -> list[Column]:
    """Return ascending sort expressions that place nulls last."""
    return [F.asc_nulls_last(column) for column in columns]


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    n: int,
    rank: str = "rank",
) -> DataFrame:
    """Return the first `n` rows of each group, with a 1-based row number in the `rank` column.

    Spark recognizes this pattern and limits each group to `n` rows per task before the shuffle
    (for `n` up to 1,000), so it is safe for groups of any size.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    top_rows = df.withColumn(rank, row_number).filter(F.col(rank) <= n)
    return top_rows.withColumn(rank, F.col(rank).cast("bigint"))


def first_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the first row of each group, with all its columns."""
    return top_n_per_group(df, keys, order, 1, rank="_rank").drop("_rank")


def value_at_rank(rank: int, value: ColumnOrName) -> Column:
    """Return an aggregate that selects `value` at the given rank from `top_n_per_group` output."""
    return F.max(F.when(F.col("rank") == rank, as_column(value)))


def pivot_by_rank(
    ranked: DataFrame,
    keys: Sequence[str],
    value_columns: Mapping[str, ColumnOrName],
    n: int,
) -> DataFrame:
    """Pivot `top_n_per_group` output to one row per group, with a set of columns for each rank.

    `value_columns` maps a column name pattern such as `"part_{}_key"` to its value. All values for
    a rank come from the same row, and missing ranks are null.
    """
    return ranked.groupBy(*keys).agg(
        *[
            value_at_rank(rank, value).alias(pattern.format(rank))
            for rank in range(1, n + 1)
            for pattern, value in value_columns.items()
        ]
    )
