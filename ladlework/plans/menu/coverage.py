"""Search coverage: match visitors' search terms against the full recipe catalog."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ladlework.operators.joins import expanding_join, is_broadcastable, lookup_join
from ladlework.plans.activity.events import (
    SEARCH,
    filter_by_event_names,
    normalized_search_term,
)
from ladlework.sources.scratch import materialize
from ladlework.sources.tables import Tables

_RECIPES_PER_TASK = 1000


def compute_term_coverage(activity: DataFrame, recipes: DataFrame) -> DataFrame:
    """Return the search count, matching recipe count and best match for each search term.

    A recipe matches if its name, ingredients and tags together contain every token of the term.
    The best match has the most of those tokens in its name, with ties broken by lowest recipe ID.
    Each term is compared only with recipes that contain its rarest token.
    """
    terms = materialize(
        filter_by_event_names(activity, [SEARCH], "query")
        .groupBy(normalized_search_term())
        .agg(F.count_distinct("event_id").alias("search_count"))
        .dropna()
        .withColumn("asked", _tokenize(F.col("term")))
    )
    tokenized_recipes = materialize(
        recipes.select(
            "recipe_id",
            _tokenize(F.coalesce("recipe_name", F.lit(""))).alias("named"),
            _tokenize(F.concat_ws(" ", "recipe_name", "ingredients", "tag_list")).alias(
                "held"
            ),
        )
    )
    term_tokens = terms.select("term", "asked", F.explode("asked").alias("word"))
    terms_by_rarest_token = materialize(
        lookup_join(
            term_tokens,
            _build_postings(tokenized_recipes).groupBy("word").count(),
            ["word"],
            "left",
        )
        .groupBy("term", "asked")
        .agg(
            F.min(F.struct(F.zeroifnull("count").alias("recipes"), "word")).alias(
                "rarest"
            )
        )
        .filter(F.col("rarest.recipes") > 0)
        .select("term", "asked", "rarest.word")
    )

    def build_candidate_postings(df: DataFrame) -> DataFrame:
        return _prune_postings(_build_postings(df), terms_by_rarest_token)

    matches = (
        expanding_join(
            tokenized_recipes,
            terms_by_rarest_token,
            ["word"],
            _RECIPES_PER_TASK,
            unpack=build_candidate_postings,
        )
        .filter(F.forall("asked", lambda token: F.array_contains("held", token)))
        .select(
            "term",
            "recipe_id",
            F.size(F.array_except("asked", "named")).alias("not_in_name"),
        )
        .groupBy("term")
        .agg(
            F.count("*").alias("recipe_count"),
            F.min(F.struct("not_in_name", "recipe_id"))["recipe_id"].alias(
                "best_recipe_id"
            ),
        )
    )
    return terms.drop("asked").join(matches, "term", "left").fillna({"recipe_count": 0})


def search_catalog_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match every search term against the catalog to find searches with no matching recipes."""
    tables = Tables(spark, data_dir)
    return compute_term_coverage(tables.website_activity, tables.recipe)


def _build_postings(tokenized_recipes: DataFrame) -> DataFrame:
    return tokenized_recipes.withColumn("word", F.explode("held"))


def _prune_postings(postings: DataFrame, terms_by_rarest_token: DataFrame) -> DataFrame:
    """Filter postings to the terms' rarest tokens and drop tokens that those terms do not use.

    Pruning does not justify an extra shuffle, so it is skipped if the token lookup is too large to
    broadcast.
    """
    query_tokens = materialize(
        terms_by_rarest_token.select("word", F.explode("asked").alias("wanted"))
        .groupBy("word")
        .agg(F.collect_set("wanted").alias("wanted"))
    )
    if not is_broadcastable(query_tokens):
        return postings
    return (
        postings.join(F.broadcast(query_tokens), "word")
        .withColumn("held", F.array_intersect("wanted", "held"))
        .select(
            "word",
            "recipe_id",
            "held",
            F.array_intersect("held", "named").alias("named"),
        )
    )


def _tokenize(text: Column) -> Column:
    return F.array_distinct(
        F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{Nd}]+"), 0)
    )
