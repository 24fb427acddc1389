"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from varve.operators.skew import compute_salt_counts, salted_join
from varve.sources.workspace import materialize


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Return the ``component`` and component ``size`` for each ``node`` of a two-column edge list.

    A component is identified by its smallest node. Each iteration assigns every node a leader from
    its neighbourhood, and the edges between leaders form the next, smaller graph. The iteration
    count is logarithmic in the number of nodes, regardless of graph diameter. Each iteration is
    materialized to shared storage, so losing an executor costs at most one iteration.
    """
    edges = materialize(_symmetrize_edges(edge_list))
    leader_mappings = []
    while not edges.isEmpty():
        leaders = materialize(_choose_leaders(edges, seed=len(leader_mappings)))
        leader_mappings.append(leaders)
        edges = materialize(_contract_edges(edges, leaders))

    labels = leader_mappings.pop() if leader_mappings else edges.toDF("node", "leader")
    for mapping in reversed(leader_mappings):
        joined = salted_join(
            mapping, labels.toDF("leader", "final"), "leader", "node", "left"
        )
        labels = joined.select("node", F.coalesce("final", "leader").alias("leader"))
    labels = materialize(labels)
    components = labels.groupBy("leader").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    return salted_join(labels, components, "leader", "node").select(
        "node", "component", "size"
    )


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    both_directions = (
        "array(struct(a AS node, b AS neighbour), struct(b AS node, a AS neighbour))"
    )
    return edges.toDF("a", "b").select(F.inline(F.expr(both_directions)))


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Choose each node's leader by the lowest seeded hash among the node and its neighbours."""

    def priority(column: str):
        return F.struct(
            F.xxhash64(F.lit(seed), column).alias("lot"), F.col(column).alias("node")
        )

    min_priority = F.min(F.least(priority("node"), priority("neighbour")))
    return edges.groupBy("node").agg(min_priority["node"].alias("leader"))


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    """Return edges between different leaders. Edges are symmetric, so both joins share salts."""
    salts = compute_salt_counts(edges, "node")
    with_src_leader = salted_join(edges, leaders, "node", "neighbour", salts=salts)
    dst_leaders = leaders.toDF("neighbour", "far_leader")
    with_leaders = salted_join(
        with_src_leader, dst_leaders, "neighbour", "node", salts=salts
    )
    contracted = with_leaders.filter("leader != far_leader").select(
        "leader", "far_leader"
    )
    return contracted.distinct().toDF("node", "neighbour")
