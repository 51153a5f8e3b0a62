"""Input table schemas, and readers that load the tables from a directory or catalog."""

import functools
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ladlework.functions.payload import parse_string_array
from ladlework.sources.files import Folder

CATALOG_PREFIX = "catalog:"

# The columns that jobs use. Source files may contain additional columns.
SCHEMAS = {
    "us_cities": (
        "city_name string, state_abbr string, lat double, lon double,"
        " geo_location struct<lon: double, lat: double>"
    ),
    "supplier_info": (
        "supplier_id bigint, supplier_name string, supplier_city string, supplier_state string"
    ),
    "customer_data": "customer_id bigint, first_name string, last_name string, email string",
    "customer_address": "customer_id bigint, customer_city string, customer_state string",
    "customer_survey": "customer_id bigint, tag_id bigint, is_active boolean",
    "recipe_tags": "tag_id bigint, tag_property string",
    "recipe": (
        "recipe_id string, recipe_name string, ingredients array<string>, tag_list array<string>"
    ),
    "website_activity": (
        "event_id bigint, session_id string, user_id bigint, event_timestamp timestamp_ntz,"
        " event_details string, loaded_at timestamp_ntz"
    ),
    "ingredient_swaps": (
        "swap_id bigint, swapped_at timestamp_ntz, ingredient string, substitute string"
    ),
    "customer": "c_custkey bigint, c_mktsegment string",
    "orders": (
        "o_orderkey bigint, o_custkey bigint, o_totalprice double, o_orderdate timestamp_ntz,"
        " o_orderpriority string"
    ),
    "lineitem": (
        "l_orderkey bigint, l_partkey bigint, l_linenumber int, l_quantity double,"
        " l_extendedprice double"
    ),
}

# Maps each declared type to the other source types accepted for it.
_COMPATIBLE_SOURCE_TYPES = {
    "bigint": ("int", "smallint", "tinyint"),
    "int": ("bigint", "smallint", "tinyint"),
    "double": ("float", "decimal"),
    "timestamp_ntz": ("date",),
    "array<string>": ("string",),
}


class InputError(ValueError):
    """Raised when an input table is missing or fails validation."""


def _table_property(name: str) -> property:
    return property(lambda tables: tables.read(name), doc=f"The `{name}` table.")


@dataclass(frozen=True)
class Tables:
    """Reader for the input tables.

    `source` is either a directory in which each table is a Parquet file or directory named
    `<name>.parquet`, or `catalog:` for the session's tables and views, optionally followed by a
    database name. `names` overrides the source of individual tables with full catalog names.
    """

    spark: SparkSession
    source: str
    names: Mapping[str, str] = field(default_factory=dict)

    us_cities = _table_property("us_cities")
    supplier_info = _table_property("supplier_info")
    customer_data = _table_property("customer_data")
    customer_address = _table_property("customer_address")
    customer_survey = _table_property("customer_survey")
    recipe_tags = _table_property("recipe_tags")
    recipe = _table_property("recipe")
    website_activity = _table_property("website_activity")
    ingredient_swaps = _table_property("ingredient_swaps")
    customer = _table_property("customer")
    orders = _table_property("orders")
    lineitem = _table_property("lineitem")

    def read(self, name: str) -> DataFrame:
        """Read a table with its declared schema. Raise `InputError` if it is missing or invalid.

        Arrays may be stored as JSON strings. Anything but one complete JSON array becomes null.
        """
        source_types = self._checked_types(name)
        if catalog_table := self._catalog_name(name):
            return _conform_to_schema(
                self.spark.table(catalog_table), name, source_types
            )
        df = self.spark.read.schema(_to_ddl(source_types)).parquet(self._path(name))
        return _conform_to_schema(df, name, source_types)

    def stream(self, name: str, files_per_batch: int = 1000) -> DataFrame:
        """Like `read`, but return a stream that picks up files as they are added to the table."""
        source_types = self._checked_types(name)
        reader = self.spark.readStream.option("maxFilesPerTrigger", files_per_batch)
        if catalog_table := self._catalog_name(name):
            return _conform_to_schema(reader.table(catalog_table), name, source_types)
        # The file stream source rejects a single file path, but accepts a glob that matches it.
        df = reader.schema(_to_ddl(source_types)).parquet(self._path(f"{{{name}}}"))
        return _conform_to_schema(df, name, source_types)

    def holds(self, name: str) -> bool:
        """Return whether the table exists."""
        if catalog_table := self._catalog_name(name):
            return self.spark.catalog.tableExists(catalog_table)
        return Folder(self.spark, self.source).holds(f"{name}.parquet")

    def check(self, names: Iterable[str]) -> None:
        """Raise `InputError` listing all missing tables or columns and type mismatches, if any."""
        errors = []
        for name in names:
            try:
                self._checked_types(name)
            except InputError as error:
                errors.append(str(error))
        if errors:
            raise InputError("; ".join(errors))

    def _catalog_name(self, name: str) -> str | None:
        if name in self.names or not self.source.startswith(CATALOG_PREFIX):
            return self.names.get(name)
        return f"{self.source.removeprefix(CATALOG_PREFIX)}.{name}".removeprefix(".")

    def _path(self, name: str) -> str:
        return f"{self.source}/{name}.parquet"

    def _checked_types(self, name: str) -> dict[str, str]:
        """Validate the table's schema and return the source type of each declared column."""
        try:
            source_types = self._stored_types(name)
        except AnalysisException as error:
            display_name = self._catalog_name(name) or name
            raise InputError(
                f"{display_name} cannot be read ({error.getCondition()})"
            ) from error
        errors = [
            f"{name}.{column} should be {expected} but is {actual}"
            for column, expected in _get_declared_types(name).items()
            for actual in [source_types.get(column, "missing")]
            if actual.partition("(")[0]
            not in (expected, *_COMPATIBLE_SOURCE_TYPES.get(expected, ()))
        ]
        if errors:
            raise InputError("; ".join(errors))
        return {column: source_types[column] for column in _get_declared_types(name)}

    def _stored_types(self, name: str) -> Mapping[str, str]:
        if catalog_table := self._catalog_name(name):
            return dict(self.spark.table(catalog_table).dtypes)
        stamp = Folder(self.spark, self.source).file_stamp(f"{name}.parquet")
        if stamp:
            return _read_file_column_types(self.spark, self._path(name), stamp)
        try:
            return dict(self.spark.read.parquet(self._path(name)).dtypes)
        except AnalysisException as error:
            if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
                raise
            # Treat a directory with no files yet as an empty table.
            return _get_declared_types(name)


@functools.cache
def _get_declared_types(name: str) -> Mapping[str, str]:
    return {
        f.name: f.dataType.simpleString() for f in StructType.fromDDL(SCHEMAS[name])
    }


@functools.lru_cache(maxsize=256)
def _read_file_column_types(
    spark: SparkSession, path: str, stamp: tuple
) -> Mapping[str, str]:
    """Read a file's column types. This runs a Spark job, so it is cached until the file changes."""
    return dict(spark.read.parquet(path).dtypes)


def _to_ddl(types: Mapping[str, str]) -> str:
    return ", ".join(f"{column} {dtype}" for column, dtype in types.items())


def _conform_to_schema(
    df: DataFrame, name: str, source_types: Mapping[str, str]
) -> DataFrame:
    def cast_column(column: str, dtype: str) -> Column:
        value = F.col(column)
        return (
            parse_string_array(value) if dtype == "array<string>" else value.cast(dtype)
        ).alias(column)

    declared = _get_declared_types(name).items()
    return df.select(
        *[
            c if source_types[c] == dtype else cast_column(c, dtype)
            for c, dtype in declared
        ]
    )
