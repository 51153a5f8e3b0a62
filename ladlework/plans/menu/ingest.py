"""Ingest a recipe export with JSON-encoded list columns into a typed table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ladlework.functions.payload import parse_string_array
from ladlework.sources.files import Folder
from ladlework.sources.scratch import materialize, new_scratch_path
from ladlework.sources.tables import InputError

LIST_COLUMNS = ("ingredients", "tag_list")
EXPORT_SCHEMA = (
    "recipe_id string, recipe_name string, ingredients string, tag_list string"
)
RECIPES = "recipe.parquet"
QUARANTINE = "quarantine"

_LIST_KEY = ["recipe_id", "list_name"]


def load_recipe_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load a Parquet recipe export, quarantining the raw text of lists that fail to parse.

    Writes a `recipe` table to `output_dir` for downstream jobs, with malformed lists set to null.
    The load is idempotent: existing recipes are skipped, so a rerun or restart appends only missing
    rows. Returns all stored lists exploded to one row per element, with a `status` column.
    """
    export = spark.read.schema(EXPORT_SCHEMA).parquet(data_dir)
    if invalid_columns := set(export.dtypes) - set(spark.read.parquet(data_dir).dtypes):
        raise InputError(
            f"The export lacks these as text: {', '.join(sorted(dict(invalid_columns)))}"
        )
    parsed = materialize(
        export.dropna(subset="recipe_id")
        .dropDuplicates(["recipe_id"])
        .withColumns({f"{name}_text": F.col(name) for name in LIST_COLUMNS})
        .withColumns({name: parse_string_array(F.col(name)) for name in LIST_COLUMNS})
    )
    recipes = parsed.select(*export.columns)
    unparsed = _unpivot_lists(
        parsed, lambda name: F.when(F.isnull(name), F.col(f"{name}_text")), "text"
    )
    tables = [
        (QUARANTINE, unparsed.dropna(), _LIST_KEY),
        (RECIPES, recipes, ["recipe_id"]),
    ]

    output = Folder(spark, output_dir or new_scratch_path(spark, "catalog"))
    stored_tables = []
    for name, df, join_keys in tables:
        output.append_table(
            name, df.join(output.read_table(name, df.schema), join_keys, "left_anti")
        )
        stored_tables.append(output.read_table(name, df.schema))
    return _explode_list_elements(*stored_tables)


def _unpivot_lists(df: DataFrame, value_fn, output_col: str) -> DataFrame:
    """Unpivot to one row per recipe and `list_name`, with `value_fn(list_name)` in `output_col`."""
    structs = [
        F.struct(F.lit(name).alias("list_name"), value_fn(name).alias(output_col))
        for name in LIST_COLUMNS
    ]
    return df.select("recipe_id", F.inline(F.array(*structs)))


def _explode_list_elements(quarantine: DataFrame, recipes: DataFrame) -> DataFrame:
    return (
        _unpivot_lists(recipes, F.col, "elements")
        .join(quarantine, _LIST_KEY, "left")
        .select(
            *_LIST_KEY,
            F.posexplode_outer("elements").alias("position", "element"),
            _load_status(),
        )
        .withColumn("position", F.zeroifnull(F.col("position").cast("bigint") + 1))
    )


def _load_status() -> Column:
    return (
        F.when(F.col("text").isNotNull(), "unreadable")
        .when(F.col("elements").isNull(), "missing")
        .when(F.size("elements") == 0, "empty")
        .otherwise("loaded")
        .alias("status")
    )
