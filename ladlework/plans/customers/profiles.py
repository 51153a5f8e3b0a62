"""Customer profiles, household resolution and ingredient recalls, with one row per customer."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ladlework.functions.text import normalize_text, remove_quotes
from ladlework.operators.graph import connected_components
from ladlework.operators.joins import skew_safe_join, lookup_join
from ladlework.plans.activity.events import (
    ORDER_KIT,
    has_event_name,
    filter_by_event_names,
    with_payload_fields,
)
from ladlework.plans.delivery.places import get_valid_customer_ids
from ladlework.plans.menu.preferences import count_active_answers
from ladlework.sources.scratch import materialize
from ladlework.sources.tables import Tables


def summarize_user_activity(activity: DataFrame) -> DataFrame:
    """Return session and order counts, last event time and most viewed recipe per signed-in user.

    The log is scanned once. Each row is exploded into up to three facts, then aggregated in stages.
    """

    def build_fact(kind: str, subject: Column, event_id: Column) -> Column:
        return F.struct(
            F.lit(kind).alias("kind"), subject.alias("subject"), event_id.alias("id")
        )

    recipe_id = F.col("recipe_id")
    event_id = F.col("event_id")
    null_col = F.lit(None)
    facts = F.array(
        build_fact("session", F.col("session_id"), null_col),
        F.when(has_event_name(ORDER_KIT), build_fact("order", null_col, event_id)),
        F.when(recipe_id.isNotNull(), build_fact("view", recipe_id, event_id)),
    )
    kind = F.col("kind")
    subject = F.col("subject")
    event_count = F.col("events")
    most_viewed_recipe = F.min(F.when(kind == "view", F.struct(-event_count, subject)))[
        "subject"
    ]
    return (
        with_payload_fields(
            activity.filter(F.col("user_id").isNotNull()), "event_name", "recipe_id"
        )
        .select("user_id", "event_timestamp", F.inline(facts))
        .filter(kind.isNotNull())
        .groupBy("user_id", kind, subject)
        .agg(
            F.count_distinct("id").alias("events"),
            F.max("event_timestamp").alias("latest"),
        )
        .groupBy("user_id")
        .agg(
            F.count(F.when(kind == "session", subject)).alias("session_count"),
            F.max("latest").alias("last_seen_at"),
            F.sum(F.when(kind == "order", event_count)).alias("order_count"),
            most_viewed_recipe.alias("favorite_recipe_id"),
        )
    )


def build_profiles(
    customers: DataFrame, valid_ids: DataFrame, survey: DataFrame, activity: DataFrame
) -> DataFrame:
    """Build every customer's profile, reducing each source to one row per customer before joining."""
    count_cols = ["food_pref_count", "session_count", "order_count"]
    activity_summary = summarize_user_activity(activity).withColumnRenamed(
        "user_id", "customer_id"
    )
    return (
        customers.select("customer_id")
        .join(
            valid_ids.withColumn("has_valid_address", F.lit(True)),
            "customer_id",
            "left",
        )
        .join(count_active_answers(survey), "customer_id", "left")
        .join(activity_summary, "customer_id", "left")
        .fillna({"has_valid_address": False, **dict.fromkeys(count_cols, 0)})
    )


def resolve_households(customers: DataFrame, activity: DataFrame) -> DataFrame:
    """Group accounts into households using connected components over shared emails and sessions.

    Accounts sharing an identifier are linked to their minimum customer ID rather than pairwise,
    so a widely shared email or kiosk session adds only one edge per account.
    """
    by_email = customers.select(F.lit("email"), normalize_text("email"), "customer_id")
    sign_ins = activity.select(
        "session_id", F.col("user_id").alias("customer_id")
    ).dropna()
    by_session = skew_safe_join(
        sign_ins.distinct(), customers.select("customer_id"), ["customer_id"]
    ).select(F.lit("session"), "session_id", "customer_id")
    identifiers = materialize(
        by_email.union(by_session).toDF("kind", "shared", "a").dropna()
    )
    min_ids = (
        identifiers.groupBy("kind", "shared")
        .agg(F.min("a").alias("b"), F.count("*").alias("accounts"))
        .filter(F.col("accounts") > 1)
    )
    nodes = customers.select(
        F.col("customer_id").alias("node"), F.lit(1).alias("weight")
    )
    return connected_components(
        nodes, lookup_join(identifiers, min_ids, ["kind", "shared"])
    ).select(
        F.col("node").alias("customer_id"),
        F.col("group_id").alias("household_id"),
        F.col("group_weight").alias("household_size"),
    )


def find_recall_customers(
    customers: DataFrame, activity: DataFrame, recipes: DataFrame, ingredient: str
) -> DataFrame:
    """Find customers who ordered a kit with `ingredient` (case-insensitive substring match)."""
    has_ingredient = F.exists(
        "ingredients",
        lambda item: F.lower(remove_quotes(item)).contains(ingredient.lower()),
    )
    signed_in_events = activity.filter(F.col("user_id").isNotNull())
    orders = filter_by_event_names(signed_in_events, [ORDER_KIT], "recipe_id")
    orders = materialize(
        orders.select("user_id", "recipe_id", "event_id", "event_timestamp")
    )
    order_summary = (
        lookup_join(
            orders, recipes.filter(has_ingredient).select("recipe_id"), ["recipe_id"]
        )
        .groupBy(F.col("user_id").alias("customer_id"))
        .agg(
            F.count_distinct("event_id").alias("order_count"),
            F.count_distinct("recipe_id").alias("recipe_count"),
            F.max("event_timestamp").alias("last_order_at"),
        )
    )
    return customers.select("customer_id", "email").join(order_summary, "customer_id")


def customer_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine address validity, preferences and site activity into one row per customer."""
    tables = Tables(spark, data_dir)
    valid_ids = get_valid_customer_ids(tables.customer_address, tables.us_cities)
    return build_profiles(
        tables.customer_data, valid_ids, tables.customer_survey, tables.website_activity
    )


def linked_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts that share an email or a session into households to avoid double counting."""
    tables = Tables(spark, data_dir)
    return resolve_households(tables.customer_data, tables.website_activity)


def missing_ingredient_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the customers who ordered a kit that should have contained fresh parsley."""
    tables = Tables(spark, data_dir)
    return find_recall_customers(
        tables.customer_data, tables.website_activity, tables.recipe, "fresh parsley"
    )
