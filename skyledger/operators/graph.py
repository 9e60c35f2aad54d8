"""Graph algorithms built on iterative joins. Each iteration is written to shared storage, and there is no iteration limit."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.operators.lookups import lookup_join
from skyledger.session import write_scratch_table


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` of the undirected edges (`a`, `b`) with a representative node of its `component`.

    Uses randomized contraction: each iteration maps every node to the node with the lowest hash among itself and
    its neighbours, then drops the resulting self-loops. Reseeding the hash each iteration shrinks the graph by a
    constant fraction regardless of its shape, so a chain of n nodes takes about log n iterations (Boegeholz, Brand
    and Todor, "In-database connected component analysis", 2020). The first iteration compares the IDs themselves,
    which immediately resolves the star graphs that grouping produces around a minimum ID. Isolated nodes are omitted.
    """
    not_self_loop = F.col("a") != F.col("b")
    edges = write_scratch_table(edges.select("a", "b").filter(not_self_loop))
    contractions = []
    while not edges.isEmpty():
        priorities = {
            endpoint: (
                F.xxhash64(F.lit(len(contractions)), endpoint)
                if contractions
                else F.lit(0)
            )
            for endpoint in "ab"
        }
        representative = F.least(
            *[
                F.struct(priority.alias("draw"), F.col(endpoint).alias("id"))
                for endpoint, priority in priorities.items()
            ]
        )
        candidates = edges.select(
            F.explode(F.array("a", "b")).alias("node"), representative.alias("winner")
        )
        contraction = write_scratch_table(
            candidates.groupBy("node").agg(F.min("winner")["id"].alias("component"))
        )
        contractions.append(contraction)
        for endpoint in "ab":
            edges = (
                lookup_join(edges, contraction, {endpoint: "node"})
                .drop(endpoint)
                .withColumnRenamed("component", endpoint)
            )
        undirected = edges.filter(not_self_loop).select(
            F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
        )
        edges = write_scratch_table(undirected.distinct())

    labels = contractions.pop() if contractions else edges.toDF("node", "component")
    for contraction in reversed(contractions):
        resolved = lookup_join(
            contraction, labels, {"component": "node"}, {"_final": "component"}
        )
        labels = resolved.select(
            "node", F.coalesce("_final", "component").alias("component")
        )
    return labels


def shortest_paths(edges: DataFrame, network_keys: Sequence[str]) -> DataFrame:
    """Compute all-pairs shortest paths over the directed edges (`source`, `target`) of each network.

    Returns one row per connected pair of distinct nodes, with its `hops` and the lowest `first_hop` among its
    shortest paths. Runs a breadth-first search from all sources at once, expanding only the current frontier.
    """
    path_keys = [*network_keys, "source", "target"]
    not_self_loop = F.col("source") != F.col("target")
    edges = write_scratch_table(
        edges.select(*path_keys).filter(not_self_loop).distinct()
    )
    frontier = visited = edges.withColumns(
        {"first_hop": F.col("target"), "hops": F.lit(1)}
    )
    while not frontier.isEmpty():
        join_keys = {**{name: name for name in network_keys}, "target": "source"}
        expanded = lookup_join(
            frontier, edges, join_keys, {"_next": "target"}, how="inner"
        ).withColumn("target", F.col("_next"))
        expanded = expanded.filter(not_self_loop).groupBy(*path_keys)
        expanded = expanded.agg(
            F.min("first_hop").alias("first_hop"), (F.min("hops") + 1).alias("hops")
        )
        frontier = write_scratch_table(
            lookup_join(expanded, visited, path_keys, [], how="left_anti")
        )
        visited = visited.unionByName(frontier)
    return visited
