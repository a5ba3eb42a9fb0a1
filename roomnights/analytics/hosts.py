"""Identify operators that use multiple host accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if

from roomnights.operators.components import connected_components
from roomnights.operators.keyed import join_dimension
from roomnights.session import checkpointed


def host_networks(listings: DataFrame) -> DataFrame:
    """Assign each host to a network: a connected component of accounts linked by transferred listings.

    Linking a listing's hosts to its lowest host id yields the same components as linking every pair.
    """
    listing_hosts = (
        listings.filter(col("host_id").isNotNull()).select("id", "host_id").distinct()
    )
    min_host_ids = listing_hosts.groupBy("id").agg(F.min("host_id").alias("first_host"))
    edges = checkpointed(
        join_dimension(listing_hosts, min_host_ids, "id", "inner").select(
            "host_id", "first_host"
        )
    )
    hosts = checkpointed(
        edges.groupBy("host_id")
        .agg(count_if(col("host_id") == col("first_host")).alias("n_listings"))
        .join(
            connected_components(edges).toDF("host_id", "component"), "host_id", "left"
        )
        .select(
            "host_id",
            coalesce("component", "host_id").alias("network_id"),
            "n_listings",
        )
    )
    sizes = hosts.groupBy("network_id").agg(
        count("*").alias("n_hosts"), F.sum("n_listings").alias("n_listings")
    )
    hosts_with_sizes = join_dimension(
        hosts.drop("n_listings"), sizes, "network_id", "inner"
    )
    return hosts_with_sizes.select("host_id", "network_id", "n_hosts", "n_listings")
