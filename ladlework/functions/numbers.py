"""Rounding helpers and deterministic sums that are independent of row order."""

import json
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from ladlework.functions import ColumnOrName, as_column


def round_to_bigint(value: ColumnOrName) -> Column:
    """Round half up to a bigint, returning null for NaN."""
    return F.round(value).try_cast("bigint")


def round_to_cents(amount: ColumnOrName) -> Column:
    """Cast a monetary amount to a decimal, rounding half up to cents."""
    return as_column(amount).cast("decimal(18,2)")


def exact_sum(value: ColumnOrName) -> Column:
    """Sum a double column using decimal arithmetic so the result is deterministic."""
    return F.sum(as_column(value).cast("decimal(28,10)")).cast("double")


def to_billionths(value: ColumnOrName) -> Column:
    """Scale a small value by 1e9 to a fixed-point integer for fast, order-independent sums."""
    return F.floor(as_column(value) * 1e9)


def from_billionths(scaled_value: ColumnOrName) -> Column:
    """Convert a fixed-point integer scaled by 1e9 back to a double."""
    return as_column(scaled_value) / 1e9


def decimal_product(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Multiply two counts as decimals to avoid 64-bit overflow."""
    return as_column(left).cast("decimal(18,0)") * as_column(right).cast(
        "decimal(18,0)"
    )


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide as doubles, returning null if the denominator is zero."""
    return F.try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def mean_as_text(values: ColumnOrName) -> Column:
    """Format the exact mean of integers with six decimals and no exponent, or null if empty."""
    total = F.sum(as_column(values).cast("decimal(38,0)"))
    return F.try_divide(total, F.count(values)).cast("decimal(38,6)").cast("string")


def number_at(values: Iterable[int], index: ColumnOrName) -> Column:
    """Look up an element of a constant integer array by zero-based index."""
    return F.get(
        F.from_json(F.lit(json.dumps(list(values))), "array<bigint>"), as_column(index)
    )
