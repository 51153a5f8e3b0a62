"""Referential integrity checks that find rows a report's joins would drop or fan out."""

from collections.abc import Mapping
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ladlework.sources.tables import CATALOG_PREFIX, Tables

__all__ = ["named_table_audit"]


class ForeignKey(NamedTuple):
    """A child table column and the parent table key it references."""

    table: str
    column: str
    parent: str
    key: str


REFERENCES = (
    ForeignKey("customer_address", "customer_id", "customer_data", "customer_id"),
    ForeignKey("customer_survey", "customer_id", "customer_data", "customer_id"),
    ForeignKey("customer_survey", "tag_id", "recipe_tags", "tag_id"),
    ForeignKey("orders", "o_custkey", "customer", "c_custkey"),
    ForeignKey("lineitem", "l_orderkey", "orders", "o_orderkey"),
)
AUDITED_TABLES = sorted({name for fk in REFERENCES for name in (fk.table, fk.parent)})

# DuckDB reference query that produces the expected result for the audit tests.
NAMED_TABLE_AUDIT = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
           count(*) - count(child.{column}) AS null_rows,
           count(child.{column}) - count(parent.{key}) AS orphan_rows,
           count(DISTINCT child.{column}) - count(DISTINCT parent.{key}) AS orphan_keys,
           (SELECT count(*) FROM {parent}) - count(DISTINCT parent.{key}) AS unused_parents,
           coalesce(list_max(map_values(histogram(parent.{key}))), 0)::BIGINT AS max_rows_per_parent
    FROM {table} AS child LEFT JOIN {parent} AS parent ON child.{column} = parent.{key}
    """ for table, column, parent, key in REFERENCES)


def audit_references(
    spark: SparkSession, names: Mapping[str, str] | None = None
) -> DataFrame:
    """Return one row of counts per foreign key, reading tables or views from the session catalog.

    `names` overrides default table names with unqualified or qualified catalog names. Raises
    `InputError` listing every missing table or column before any counts are computed.
    """
    return _audit_foreign_keys(Tables(spark, CATALOG_PREFIX, names or {}))


def named_table_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the null, orphaned and duplicate values of every foreign key in the input tables.

    Tables in a directory are first registered as temporary views with the same names.
    """
    if data_dir.startswith(CATALOG_PREFIX):
        return _audit_foreign_keys(Tables(spark, data_dir))
    Tables(spark, data_dir).check(AUDITED_TABLES)
    for name in AUDITED_TABLES:
        spark.read.parquet(f"{data_dir}/{name}.parquet").createOrReplaceTempView(name)
    return audit_references(spark)


def _audit_foreign_keys(tables: Tables) -> DataFrame:
    tables.check(AUDITED_TABLES)
    return reduce(
        DataFrame.union, [_audit_foreign_key(tables, fk) for fk in REFERENCES]
    )


def _audit_foreign_key(tables: Tables, fk: ForeignKey) -> DataFrame:
    """Audit one foreign key with a union and aggregation, avoiding a skewed join on hot keys."""
    children = tables.read(fk.table).select(fk.column, F.lit(1), F.lit(0))
    parents = tables.read(fk.parent).select(fk.key, F.lit(0), F.lit(1))
    key_counts = (
        children.union(parents)
        .toDF("value", "rows", "parents")
        .groupBy("value")
        .agg(F.sum("rows").alias("rows"), F.sum("parents").alias("parents"))
    )
    child_count = F.col("rows")
    is_null = F.col("value").isNull()
    is_orphan = ~is_null & (F.col("parents") == 0)

    def sum_if(value: Column, condition: Column) -> Column:
        return F.zeroifnull(F.sum(F.when(condition, value)))

    return key_counts.agg(
        F.lit(fk.table).alias("table_name"),
        F.lit(fk.column).alias("column_name"),
        F.zeroifnull(F.sum(child_count)).alias("row_count"),
        sum_if(child_count, is_null).alias("null_rows"),
        sum_if(child_count, is_orphan).alias("orphan_rows"),
        F.count_if(is_orphan).alias("orphan_keys"),
        sum_if(F.col("parents"), is_null | (child_count == 0)).alias("unused_parents"),
        F.zeroifnull(F.max(F.when(~is_null & ~is_orphan, child_count))).alias(
            "max_rows_per_parent"
        ),
    )
