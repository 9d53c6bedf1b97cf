"""Connected components of an undirected graph.

Uses randomised contraction, following Bögeholz, Brand and Todor, "In-database connected
component analysis" (ICDE 2020). Each iteration assigns every node a random rank and replaces it
with a connected node of lower rank. This removes a constant fraction of the nodes, so the graph
keeps shrinking and the iteration count is logarithmic even for a single long path. Once the edge
count is small enough, a single task finishes the computation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    min_by,
    xxhash64,
)

from pawtally.operators.kernels import is_small_graph, nominate_leaders
from pawtally.operators.skew import join_lookup
from pawtally.workspace import keeps_only_its_result, materialize


def assign_component_ids(ids: DataFrame, links: DataFrame) -> DataFrame:
    """Add ``group_id`` (the smallest connected ID) and ``group_size`` to distinct IDs.

    ``ids`` has one column and ``links`` has two of the same type. Links are undirected. Nodes that
    are not in ``ids`` still connect other nodes, but do not count as group members.
    """
    (id_col,) = ids.columns
    labels = connected_components(links).withColumnRenamed("node", id_col)
    labelled_ids = materialize(ids.join(labels, id_col, "left"))

    connected_ids = labelled_ids.filter(col("component").isNotNull())
    groups = connected_ids.groupBy("component").agg(
        F.min(id_col).alias("group_id"), count("*").alias("group_size")
    )
    isolated_ids = labelled_ids.filter(col("component").isNull()).select(
        id_col, col(id_col).alias("group_id"), lit(1).cast("long").alias("group_size")
    )
    return isolated_ids.unionByName(
        join_lookup(connected_ids, groups, ["component"]).drop("component")
    )


@keeps_only_its_result
def connected_components(links: DataFrame) -> DataFrame:
    """Label each non-isolated ``node`` with a representative node of its ``component``."""
    edges = materialize(_simplify_edges(links.toDF("a", "b")))
    leader_mappings = []
    while not is_small_graph(edges.count()):
        leaders = materialize(_choose_leaders(edges, seed=len(leader_mappings)))
        leader_mappings.append(leaders)
        edges = materialize(
            _simplify_edges(
                _replace_with_leaders(
                    _replace_with_leaders(edges, "a", leaders), "b", leaders
                )
            )
        )

    labels = _find_leader_candidates(
        _with_node_ranks(edges, seed=len(leader_mappings)).coalesce(1)
    )
    for leaders in reversed(leader_mappings):
        labels = _replace_with_leaders(leaders, "leader", materialize(labels))
    return labels.select("node", col("leader").alias("component"))


def update_components(labels: DataFrame, links: DataFrame) -> DataFrame:
    """Update `connected_components` labels with new links, contracting only the graph they span."""
    leaders = labels.toDF("node", "leader")
    component_edges = _replace_with_leaders(
        _replace_with_leaders(links.toDF("a", "b"), "a", leaders), "b", leaders
    )
    merged_labels = connected_components(component_edges)
    relabelled = _replace_with_leaders(
        labels, "component", merged_labels.toDF("node", "leader")
    )
    return relabelled.union(merged_labels.join(labels, "node", "left_anti"))


def _simplify_edges(edges: DataFrame) -> DataFrame:
    """Deduplicate undirected edges, dropping self-loops and edges with a null endpoint."""
    return (
        edges.filter(col("a") != col("b"))
        .select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
        .distinct()
    )


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Assign each ``node`` a ``leader``: the lowest-ranked connected node found by any task.

    Each task resolves connectivity across its local edges, which saves iterations. Edges are
    partitioned by their lower-ranked endpoint, and rebalancing spreads the edges of high-degree
    nodes across tasks.
    """
    ranked_edges = _with_node_ranks(edges, seed).withColumn(
        "home", least("a_rank", "b_rank")
    )
    candidates = _find_leader_candidates(ranked_edges.hint("rebalance", "home"))
    return candidates.groupBy("node").agg(min_by("leader", "rank").alias("leader"))


def _with_node_ranks(edges: DataFrame, seed: int) -> DataFrame:
    return edges.withColumns(
        {f"{endpoint}_rank": xxhash64(lit(seed), endpoint) for endpoint in "ab"}
    )


def _find_leader_candidates(ranked_edges: DataFrame) -> DataFrame:
    node_type = ranked_edges.schema["a"].dataType.simpleString()
    return ranked_edges.mapInArrow(
        nominate_leaders, f"node {node_type}, leader {node_type}, rank bigint"
    )


def _replace_with_leaders(df: DataFrame, column: str, leaders: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its leader, leaving unmatched nodes unchanged."""
    leader_lookup = leaders.select(
        col("node").alias(column), col("leader").alias("followed")
    )
    joined_df = df.join(leader_lookup, column, "left")
    return joined_df.withColumn(column, coalesce("followed", column)).select(df.columns)
