"""Households: customers who share a phone number or an address, directly or through others."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from opsframe.operators.components import smallest_linked
from opsframe.plans.customers import OWN_ADDRESS_FEEDS, SPLIT_FEEDS
from opsframe.sources.tables import read_table


def phone_key(phone: Column) -> Column:
    """The ten digits of a phone number without its country code; null if there are fewer."""
    digits = F.regexp_replace(F.regexp_replace(F.trim(phone), r"^\+1", ""), "[^0-9]", "")
    return F.when(F.length(digits) >= 10, F.array(F.substring(digits, 1, 10)))


def address_key(line1: str = "address_line1", line2: str = "address_line2", zip_code: str = "zip_code") -> Column:
    """An address whatever its case and outer blanks; null without a first line or zip code."""
    first, second, code = (F.lower(F.trim(F.coalesce(F.col(c), F.lit("")))) for c in (line1, line2, zip_code))
    return F.when((first != "") & (code != ""), F.array(first, second, code))


def households(feeds: DataFrame, sent_addresses: DataFrame) -> DataFrame:
    """``customer_id``, ``household_id`` (the smallest customer id of the household) and ``members``.

    Customers are linked to the smallest customer with the same phone number or address, not to each
    other, so a number that a third of all customers gave makes one link for each of them.
    """
    split = feeds.filter(F.col("feed").isin(*SPLIT_FEEDS)).select("customer_id", "feed")
    contacts = (
        feeds.select("customer_id", phone_key(F.col("phone_number")).alias("contact"))
        .union(feeds.filter(F.col("feed").isin(*OWN_ADDRESS_FEEDS)).select("customer_id", address_key()))
        .union(sent_addresses.join(split, ["customer_id", "feed"], "left_semi").select("customer_id", address_key()))
        .filter("contact is not null").distinct()
    )
    first = contacts.groupBy("contact").agg(F.min("customer_id").alias("first"))
    linked = smallest_linked(contacts.join(first, "contact").select("customer_id", "first"))
    everyone = feeds.select("customer_id").distinct().join(linked.withColumnRenamed("id", "customer_id"), "customer_id", "left")
    placed = everyone.select("customer_id", F.coalesce("smallest", "customer_id").alias("household_id"))
    sizes = placed.groupBy("household_id").agg(F.count("customer_id").alias("members"))
    return placed.join(sizes, "household_id").select("customer_id", "household_id", "members")


def customer_households(spark: SparkSession, base_dir: str) -> DataFrame:
    """The household of every customer, so that duplicates are found and each is contacted once."""
    return households(read_table(spark, base_dir, "feed_customers"), read_table(spark, base_dir, "feed_addresses"))
