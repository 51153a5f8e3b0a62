"""Join operators for skewed join keys.

Adaptive query execution splits a hot key only when both sides of a join come directly from a
shuffle, and it detects skew by input size, which is a poor predictor for many-to-many joins. These
operators cover the other cases. Each broadcasts a side only after checking its size, and salts the
join otherwise.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from ladlework.session import get_shuffle_partition_count
from ladlework.sources.scratch import materialize

MAX_BROADCAST_BYTES = 32 * 2**20
MAX_INLINE_ROWS = 200
LOOKUPS_PER_TASK = 50_000

_SHARES_PER_TASK = 16
_MAX_FILTER_WORDS = 2**22
_KEYS_PER_WORD, _MOST_KEYS_PER_WORD = 5, 32


def spread(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition by `keys` across all shuffle partitions, for small inputs about to fan out."""
    return rows.repartition(get_shuffle_partition_count(rows.sparkSession), *keys)


def skew_safe_join(
    rows: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join potentially skewed rows to a materialized lookup table with few rows per key.

    A small lookup is broadcast, which avoids shuffling `rows`.
    """
    if is_broadcastable(lookup):
        return rows.join(F.broadcast(lookup), list(on), how)
    return salted_join(rows, lookup, on, how, LOOKUPS_PER_TASK)


def lookup_join(
    rows: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run `skew_safe_join` against a derived lookup, which may be far smaller than its sources.

    Unless the sources are small, the lookup is materialized so the size check does not rescan them.
    """
    prepared_lookup = lookup if _has_small_sources(lookup) else materialize(lookup)
    return skew_safe_join(rows, prepared_lookup, on, how)


def selective_join(rows: DataFrame, lookup: DataFrame, on: Sequence[str]) -> DataFrame:
    """Inner join like `lookup_join`, optimized for when only a small fraction of rows match.

    If the lookup is too large to broadcast, a Bloom filter of its keys is broadcast instead. `rows`
    is then read once, and only matches and a few false positives are materialized and shuffled. The
    filter is skipped if the key count exceeds its maximum capacity.
    """
    prepared_lookup = lookup if _has_small_sources(lookup) else materialize(lookup)
    if is_broadcastable(prepared_lookup):
        return rows.join(F.broadcast(prepared_lookup), list(on))
    num_keys = prepared_lookup.count()
    if num_keys <= _MAX_FILTER_WORDS * _MOST_KEYS_PER_WORD:
        num_words = min(num_keys // _KEYS_PER_WORD + 1, _MAX_FILTER_WORDS)
        rows = materialize(_apply_bloom_filter(rows, prepared_lookup, on, num_words))
    return salted_join(rows, prepared_lookup, on, "inner", LOOKUPS_PER_TASK)


def expanding_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    rows_per_task: int,
    unpack: Callable[[DataFrame], DataFrame] = lambda rows: rows,
) -> DataFrame:
    """Run a high fan-out inner join, distributing the work across all tasks.

    `unpack` explodes a left row with several join keys into one row per key. If the right side is
    broadcastable, this happens after the shuffle, so each row is shuffled once rather than per key.
    """
    if is_broadcastable(right):
        return unpack(spread(left, *left.columns)).join(F.broadcast(right), list(on))
    return salted_join(unpack(left), right, on, "inner", rows_per_task)


def salted_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str, rows_per_task: int
) -> DataFrame:
    """Run an inner, left, semi or anti join, salting the hot keys in `left`.

    A hot key's left rows are split into salt buckets with a target size of at least
    `rows_per_task`, and its right rows are replicated to each bucket. Other keys join as usual.
    Bucket size scales with the row count so that each task gets only a few buckets, which also
    bounds the broadcast list of hot keys. The salt is the row hash plus the source partition id, so
    exact duplicates are distributed too and task retries are deterministic. `left` is read twice,
    the first time for its join keys only.
    """
    frequent_keys = materialize(
        left.groupBy(*on)
        .agg(F.count("*").alias("_rows"))
        .filter(F.col("_rows") > rows_per_task)
    )
    skewed_row_count = frequent_keys.agg(F.sum("_rows")).first()[0]
    if skewed_row_count is None:
        return spread(left, *on).join(right, list(on), how)
    bucket_size = max(
        rows_per_task,
        skewed_row_count
        / (_SHARES_PER_TASK * get_shuffle_partition_count(left.sparkSession)),
    )
    hot_keys = F.broadcast(
        frequent_keys.filter(F.col("_rows") > bucket_size).select(
            *on, F.ceil(F.col("_rows") / bucket_size).alias("_shares")
        )
    )
    num_buckets = F.coalesce("_shares", F.lit(1))

    def add_salt(rows: DataFrame, salt: Column) -> DataFrame:
        # Null keys never match in the final join, but they can still skew the shuffle.
        joined = rows.alias("rows").join(
            hot_keys.alias("others"), _null_safe_conditions(on), "left"
        )
        return joined.select("rows.*", salt.alias("_salt"))

    hashable_columns = [
        f"rows.{name}" for name, dtype in left.dtypes if "map<" not in dtype
    ]
    row_hash = F.hash(*hashable_columns).cast("bigint")
    salted_left = add_salt(left, F.pmod(row_hash + F.spark_partition_id(), num_buckets))
    replicated_right = add_salt(right, F.explode(F.sequence(F.lit(0), num_buckets - 1)))
    return (
        spread(salted_left, *on, "_salt")
        .join(replicated_right, [*on, "_salt"], how)
        .drop("_salt")
    )


def is_broadcastable(rows: DataFrame) -> bool:
    """Whether the rows take at most `MAX_BROADCAST_BYTES` in memory.

    File sizes can only rule that out, since a small file may hold any number of similar rows and
    an explode may multiply them. Rows that pass that first test are read and measured.
    """
    if not _has_small_sources(rows):
        return False
    row_bytes = sum(
        (_estimate_bytes(rows[f.name], f.dataType) for f in rows.schema), F.lit(16)
    )
    return (rows.agg(F.sum(row_bytes)).collect()[0][0] or 0) <= MAX_BROADCAST_BYTES


def as_small_array(lookup: DataFrame) -> Column | None:
    """Return the lookup as a literal array of structs, or None if it exceeds `MAX_INLINE_ROWS`."""
    json_rows = lookup.select(F.to_json(F.struct(*lookup.columns))).take(
        MAX_INLINE_ROWS + 1
    )
    if len(json_rows) > MAX_INLINE_ROWS:
        return None
    return F.from_json(
        F.lit(f"[{','.join(text for (text,) in json_rows)}]"), ArrayType(lookup.schema)
    )


def cross_join_lookup(rows: DataFrame, lookup: DataFrame) -> DataFrame:
    """Cross join `rows` with `lookup`, for results that require the full Cartesian product.

    A small lookup is inlined, avoiding a join and a shuffle. Otherwise, the rows are distributed
    across all tasks and the lookup is replicated to each.
    """
    lookup_array = as_small_array(lookup)
    if lookup_array is not None:
        return rows.select("*", F.inline(lookup_array))
    num_buckets = get_shuffle_partition_count(rows.sparkSession)
    salted_rows = rows.withColumn(
        "_share", F.pmod(F.hash(*rows.columns), F.lit(num_buckets))
    )
    replicated_lookup = lookup.withColumn(
        "_share", F.explode(F.sequence(F.lit(0), F.lit(num_buckets - 1)))
    )
    return (
        spread(salted_rows, "_share").join(replicated_lookup, "_share").drop("_share")
    )


def null_safe_semi_join(
    rows: DataFrame, others: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Return the rows with a match in `others`, using null-safe equality on the join keys."""
    return rows.alias("rows").join(
        others.alias("others"), _null_safe_conditions(on), "left_semi"
    )


def null_safe_anti_join(
    rows: DataFrame, others: DataFrame, on: Sequence[str], *conditions: Column
) -> DataFrame:
    """Return the rows with no match in `others`, using null-safe equality on the join keys.

    Additional join conditions must reference columns as `rows.<name>` and `others.<name>`. `others`
    is prefiltered with a semi join, so a small materialized `rows` avoids shuffling it in full.
    """
    matches = null_safe_semi_join(others, rows, on).alias("others")
    return rows.alias("rows").join(
        matches, [*_null_safe_conditions(on), *conditions], "left_anti"
    )


def _apply_bloom_filter(
    rows: DataFrame, keys: DataFrame, on: Sequence[str], words: int
) -> DataFrame:
    """Keep rows whose join key may be in `keys`. Each key sets three bits in one 64-bit word."""
    word_index = F.pmod(F.xxhash64(*on), F.lit(words)).alias("_word")
    first_bit, second_bit, third_bit = (
        F.call_function(
            "shiftleft", F.lit(1).cast("bigint"), F.shiftright(F.hash(*on), shift)
        )
        for shift in (0, 6, 12)
    )
    bitmask = first_bit.bitwiseOR(second_bit).bitwiseOR(third_bit)
    bloom_filter = keys.groupBy(word_index).agg(F.bit_or(bitmask).alias("_bits"))
    joined = rows.select("*", word_index).join(F.broadcast(bloom_filter), "_word")
    return joined.filter(F.col("_bits").bitwiseAND(bitmask) == bitmask).select(
        *rows.columns
    )


def _null_safe_conditions(join_keys: Sequence[str]) -> list[Column]:
    return [
        F.col(f"rows.{key}").eqNullSafe(F.col(f"others.{key}")) for key in join_keys
    ]


def _has_small_sources(rows: DataFrame) -> bool:
    """Check the optimizer's size estimate, derived from file sizes, against the broadcast limit."""
    estimated_bytes = rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return int(str(estimated_bytes)) <= MAX_BROADCAST_BYTES


def _estimate_bytes(value: Column, kind: DataType) -> Column:
    """Estimate a value's size in a row: one 8-byte word plus any variable-length content."""
    if isinstance(kind, (StringType, BinaryType)):
        content_bytes = F.octet_length(value)
    elif isinstance(kind, StructType):
        content_bytes = sum(
            (_estimate_bytes(value[f.name], f.dataType) for f in kind), F.lit(0)
        )
    elif isinstance(kind, ArrayType):
        content_bytes = F.aggregate(
            value,
            F.lit(0).cast("bigint"),
            lambda acc, x: acc + _estimate_bytes(x, kind.elementType),
        )
    elif isinstance(kind, MapType):
        content_bytes = F.octet_length(value.cast("string")) + 16 * F.size(value)
    else:
        return F.lit(8)
    return 8 + F.coalesce(content_bytes.cast("bigint"), F.lit(0))
