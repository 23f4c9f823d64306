"""Jobs over the publisher's subscription list."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantline.plans import tags
from plantline.session import prepare
from plantline.sources.tables import read_table


def subscription_elements(spark: SparkSession, root: str) -> DataFrame:
    """One row per listed node element with a non-NULL id."""
    prepare(spark)
    subs = read_table(spark, root, "subscriptions")
    return (
        subs.select("endpoint_url", "use_security", F.explode("opc_nodes").alias("n"))
        .select(
            "endpoint_url",
            "use_security",
            F.col("n.id").alias("node_id"),
            F.col("n.display_name").alias("display_name"),
            F.col("n.publishing_interval").alias("publishing_interval"),
        )
        .where(F.col("node_id").isNotNull())
    )


def subscribed_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Distinct (endpoint, node) pairs with their largest listed name and interval."""
    return subscription_elements(spark, root).groupBy("endpoint_url", "node_id").agg(
        F.max("display_name").alias("subscribed_name"),
        F.max("publishing_interval").alias("publishing_interval"),
        F.count(F.lit(1)).alias("n_listings"),
    )


def subscription_nodes(spark: SparkSession, root: str) -> DataFrame:
    """The subscription list flattened into one row per endpoint and node."""
    subs = read_table(spark, root, "subscriptions")
    security = subs.groupBy("endpoint_url").agg(F.bool_or("use_security").alias("use_security"))
    pairs = subscribed_pairs(spark, root)
    return pairs.join(security, "endpoint_url", "left").select(
        "endpoint_url",
        "node_id",
        F.col("subscribed_name").alias("display_name"),
        "publishing_interval",
        "use_security",
        "n_listings",
    )


def subscription_filter(spark: SparkSession, root: str) -> DataFrame:
    """Readings of subscribed pairs, with the pair's display name and interval."""
    pairs = subscribed_pairs(spark, root).drop("n_listings")
    reads = tags.readings(spark, root)
    return reads.join(pairs, ["endpoint_url", "node_id"]).select(
        "msg_id", "endpoint_url", "node_id", "subscribed_name", "publishing_interval", "source_timestamp", "value"
    )


def unsubscribed_readings(spark: SparkSession, root: str) -> DataFrame:
    """Per (endpoint, node) with readings but no subscription: counts and time span."""
    pairs = subscribed_pairs(spark, root).select("endpoint_url", "node_id")
    reads = tags.readings(spark, root)
    # NULL endpoint or node never matches a pair; null-safe grouping keeps them.
    unmatched = reads.join(
        pairs,
        (reads["endpoint_url"] == pairs["endpoint_url"]) & (reads["node_id"] == pairs["node_id"]),
        "left_anti",
    )
    return unmatched.groupBy("endpoint_url", "node_id").agg(
        F.count(F.lit(1)).alias("n_readings"),
        F.min("source_timestamp").alias("first_seen"),
        F.max("source_timestamp").alias("last_seen"),
    )
