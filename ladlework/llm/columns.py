"""Helpers for adding result columns to a DataFrame without column name collisions."""

import uuid
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_struct_fields(input_df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each struct field as a column, evaluating the struct once regardless of downstream use."""
    names = _exclude_columns(
        input_df.columns, input_df.select(struct_col).schema[0].dataType.names
    )
    passthrough_cols = [F.col(f"`{name.replace('`', '``')}`") for name in names]
    # Predicate pushdown copies an expression into each downstream filter; an explode blocks this.
    temp_name = f"result_{uuid.uuid4().hex}"
    return input_df.select(
        F.array(struct_col).alias(temp_name), *passthrough_cols
    ).select(*passthrough_cols, F.inline_outer(temp_name))


def pack_columns(input_df: DataFrame, **temp_cols: Column) -> DataFrame:
    """Nest all input columns in a `row` struct and add the temporary columns alongside it."""
    aliased_cols = [value.alias(name) for name, value in temp_cols.items()]
    return input_df.select(F.struct("*").alias("row"), *aliased_cols)


def unpack_columns(input_df: DataFrame, **result_cols: Column) -> DataFrame:
    """Reverse `pack_columns` and add the result columns, replacing any with the same names."""
    passthrough_names = _exclude_columns(
        input_df.schema["row"].dataType.names, result_cols
    )
    return input_df.select(
        *[F.col("row")[name].alias(name) for name in passthrough_names],
        *[value.alias(name) for name, value in result_cols.items()],
    )


def _exclude_columns(names: Iterable[str], excluded: Iterable[str]) -> list[str]:
    excluded_lower = {name.lower() for name in excluded}
    return [name for name in names if name.lower() not in excluded_lower]
