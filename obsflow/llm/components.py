"""Connected components for graphs with high-degree nodes, such as a page that millions of others redirect to.

Each iteration merges every node into the node with the smallest hash within two hops and contracts
the graph. A star collapses in one iteration and a chain shrinks by a constant factor, so the number
of iterations is logarithmic and each runs on a smaller table. All joins salt their hot keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    least,
    lit,
    struct,
    xxhash64,
)

from obsflow.llm.tables import Store
from obsflow.operators.skew import salted_join


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    directed_edges = [
        struct(col(src).alias("node"), col(dst).alias("other"))
        for src, dst in ("ab", "ba")
    ]
    return (
        edges.filter(col("a") != col("b"))
        .select(inline(array(*directed_edges)))
        .distinct()
    )


def _elect_leaders(directed_edges: DataFrame, seed: int) -> DataFrame:
    endpoints = [
        struct(xxhash64(c, lit(seed)).alias("hash"), col(c).alias("id"))
        for c in ("node", "other")
    ]
    one_hop_min = directed_edges.groupBy("other").agg(
        F.min(least(*endpoints)).alias("best")
    )
    two_hop_candidates = salted_join(directed_edges, one_hop_min, ["other"], ["node"])
    return two_hop_candidates.groupBy("node").agg(F.min("best")["id"].alias("leader"))


def _contract_graph(directed_edges: DataFrame, leaders: DataFrame) -> DataFrame:
    edges = directed_edges.filter(col("node") < col("other"))
    edges = salted_join(edges, leaders.toDF("node", "a"), ["node"], ["other"])
    return salted_join(edges, leaders.toDF("other", "b"), ["other"], ["node"])


def connected_components(edges: DataFrame, store: Store) -> DataFrame:
    """Label each ``node`` of the undirected edges ``a, b`` with the smallest node id in its ``component``.

    Self-loops and edges with a null endpoint are ignored. The result is valid only while ``store``'s tables exist.
    """
    directed_edges = store(_symmetrize_edges(edges))
    leader_mappings = []
    while not directed_edges.isEmpty():
        leader_mappings.append(
            store(_elect_leaders(directed_edges, seed=len(leader_mappings)))
        )
        directed_edges = store(
            _symmetrize_edges(_contract_graph(directed_edges, leader_mappings[-1]))
        )
    if not leader_mappings:
        return directed_edges.toDF("node", "component")

    # Propagate labels back from the last iteration. A leader missing from the next iteration had no edges left.
    labels = leader_mappings.pop()
    for leaders in reversed(leader_mappings):
        with_roots = salted_join(
            leaders, labels.toDF("leader", "root"), ["leader"], ["node"], "left"
        )
        labels = store(
            with_roots.select("node", coalesce("root", "leader").alias("leader"))
        )
    component_ids = labels.groupBy("leader").agg(F.min("node").alias("component"))
    return store(
        salted_join(labels, component_ids, ["leader"], ["node"]).select(
            "node", "component"
        )
    )
