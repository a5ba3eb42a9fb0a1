"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from roomnights.operators.keyed import join_dimension
from roomnights.session import checkpointed


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each non-isolated ``node`` with the smallest node ID in its ``component``.

    ``edges`` has two columns of the same type; direction and duplicates are ignored. Each iteration maps
    every node to the node with the lowest hash among itself and its neighbours. The graph shrinks by a
    constant factor each time, so even a long chain takes O(log n) iterations. High-degree nodes are only
    aggregated and joined; their neighbours are never collected into a list.
    """
    remaining_edges = checkpointed(_deduplicate_edges(edges))
    mappings = []
    while not remaining_edges.isEmpty():
        mapping = checkpointed(
            _choose_representatives(remaining_edges, seed=len(mappings))
        )
        mappings.append(mapping)
        remaining_edges = checkpointed(
            _deduplicate_edges(
                _relabel_nodes(
                    _relabel_nodes(remaining_edges, "low", mapping), "high", mapping
                )
            )
        )
    if not mappings:
        return remaining_edges.toDF("node", "component")

    representatives = mappings.pop()
    while mappings:
        representatives = _relabel_nodes(mappings.pop(), "leader", representatives)
    representatives = checkpointed(representatives)
    component_ids = representatives.groupBy("leader").agg(
        F.min("node").alias("component")
    )
    return join_dimension(representatives, component_ids, "leader", "inner").select(
        "node", "component"
    )


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    src, dst = (col(name) for name in edges.columns)
    endpoints = least(src, dst).alias("low"), greatest(src, dst).alias("high")
    return edges.filter(src != dst).select(*endpoints).distinct()


def _choose_representatives(edges: DataFrame, seed: int) -> DataFrame:
    def hash_node(name: str) -> Column:
        return xxhash64(lit(seed), name)

    min_hash_endpoint = when(
        hash_node("low") <= hash_node("high"), col("low")
    ).otherwise(col("high"))
    candidates = edges.select(
        explode(array("low", "high")).alias("node"), min_hash_endpoint.alias("leader")
    )
    return candidates.groupBy("node").agg(
        min_by("leader", hash_node("leader")).alias("leader")
    )


def _relabel_nodes(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its representative, leaving unmapped nodes unchanged."""
    joined_df = df.join(mapping.toDF(column, "_merged_into"), column, "left")
    return joined_df.withColumn(column, coalesce("_merged_into", column)).select(
        *df.columns
    )
