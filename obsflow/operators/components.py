"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020).

Each iteration contracts the graph by merging every node into its leader, the member of its neighbourhood
with the smallest hash. This is expected to remove a constant fraction of the nodes, so even a long chain
needs only O(log n) iterations, over progressively smaller tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from obsflow.workspace import materialize


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Map every ``node`` that has an edge to its ``leader``."""
    leader = least(
        *(
            struct(
                xxhash64(endpoint, lit(seed)).alias("hash"), col(endpoint).alias("id")
            )
            for endpoint in "ab"
        )
    )
    return (
        edges.select(explode(array("a", "b")).alias("node"), leader.alias("leader"))
        .groupBy("node")
        .agg(F.min("leader")["id"].alias("leader"))
    )


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    for endpoint in "ab":
        edges = (
            edges.join(leaders.withColumnRenamed("node", endpoint), endpoint)
            .drop(endpoint)
            .withColumnRenamed("leader", endpoint)
        )
    non_loop_edges = edges.filter(col("a") != col("b"))
    return non_loop_edges.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    ).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the undirected edges ``a, b`` with a representative node of its ``component``."""
    leader_mappings: list[DataFrame] = []
    while not leader_mappings or not edges.isEmpty():
        leader_mappings.append(_choose_leaders(edges, seed=len(leader_mappings)))
        edges = materialize(
            _contract_edges(edges, leader_mappings[-1]), "contracted-edges"
        )

    # Propagate labels back from the smallest graph. A leader missing from the next iteration had no edges left.
    labels = leader_mappings.pop().withColumnRenamed("leader", "component")
    for leaders in reversed(leader_mappings):
        labelled = leaders.join(
            labels.withColumnRenamed("node", "leader"), "leader", "left"
        )
        labels = labelled.select(
            "node", coalesce("component", "leader").alias("component")
        )
    return labels
