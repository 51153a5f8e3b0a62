"""Lookup queries for customer accounts and addresses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ladlework.functions.text import full_name
from ladlework.operators.joins import skew_safe_join
from ladlework.operators.ranking import ascending_nulls_last
from ladlework.plans.delivery.places import PLACE_COLUMNS, with_place_keys
from ladlework.sources.tables import Tables


def account_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all account records unchanged."""
    return Tables(spark, data_dir).customer_data


def accounts_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accounts sorted by last name, then first name, with nulls last."""
    accounts = Tables(spark, data_dir).customer_data
    return accounts.orderBy(
        *ascending_nulls_last("last_name", "first_name", "customer_id")
    )


def account_full_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's full name, or null if the first or last name is missing."""
    accounts = Tables(spark, data_dir).customer_data
    return accounts.select(
        "customer_id", full_name("first_name", "last_name").alias("full_name")
    )


def account_search_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's last name and email, normalized for case-insensitive search."""
    return Tables(spark, data_dir).customer_data.select(
        "customer_id",
        F.upper("last_name").alias("name_key"),
        F.lower("email").alias("email_key"),
    )


def email_channel_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accounts with a non-blank email, adding a `channel` column for a contact table."""
    accounts_with_email = Tables(spark, data_dir).customer_data.filter(
        F.trim("email") != ""
    )
    return accounts_with_email.select(
        "customer_id", F.lit("email").alias("channel"), "email"
    )


def account_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return addresses that match an account, with the account's email."""
    tables = Tables(spark, data_dir)
    emails = tables.customer_data.select("customer_id", "email")
    return skew_safe_join(tables.customer_address, emails, ["customer_id"])


def address_owners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all addresses with the customer's last name, which is null if no account matches."""
    tables = Tables(spark, data_dir)
    names = tables.customer_data.select("customer_id", "last_name")
    return skew_safe_join(tables.customer_address, names, ["customer_id"], "left")


def distinct_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return addresses with duplicate rows removed."""
    return Tables(spark, data_dir).customer_address.distinct()


def addresses_with_match_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each address with its normalized join keys for the gazetteer lookup."""
    return with_place_keys(Tables(spark, data_dir).customer_address)


def city_padding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw city name left-trimmed, right-trimmed and fully trimmed."""
    return Tables(spark, data_dir).customer_address.select(
        "customer_id",
        F.ltrim("customer_city").alias("without_leading"),
        F.rtrim("customer_city").alias("without_trailing"),
        F.trim("customer_city").alias("trimmed"),
    )


def addresses_per_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count addresses per normalized state abbreviation."""
    addresses = with_place_keys(Tables(spark, data_dir).customer_address)
    return addresses.groupBy("state_abbr").agg(F.count("*").alias("address_count"))


def most_common_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most common (city, state) pair, ignoring addresses that are missing either."""
    return (
        with_place_keys(Tables(spark, data_dir).customer_address)
        .filter((F.col("city_name") != "") & (F.col("state_abbr") != ""))
        .groupBy(*PLACE_COLUMNS)
        .agg(F.count("*").alias("address_count"))
        .orderBy(F.desc("address_count"), *ascending_nulls_last(*PLACE_COLUMNS))
        .limit(1)
    )


def customer_table_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count of each customer table, for comparison between loads."""
    tables = Tables(spark, data_dir)

    def count_rows(table_name: str) -> DataFrame:
        return (
            tables.read(table_name)
            .agg(F.lit(table_name), F.count("*"))
            .toDF("table_name", "row_count")
        )

    return (
        count_rows("customer_data")
        .unionByName(count_rows("customer_address"))
        .unionByName(count_rows("customer_survey"))
    )
