"""Connected components by iterative graph contraction.

Each iteration merges every node into its lowest-ranked neighbour, until no edges remain. Iterations alternate
between ranking by node ID, which collapses stars and cliques at once, and by a reseeded hash, which shrinks even
a long path by a constant factor. The number of iterations is therefore logarithmic (Bögeholz, Brand and Todor,
"In-database connected component analysis", ICDE 2020).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablegate.core.joins import LookupTable, lookup, lookup_all
from tablegate.core.scratch import ScratchSpace


def connected_components(edges: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Find the connected components of a graph whose edges are the integer columns ``a`` and ``b``.

    Returns ``node`` and ``component`` (the ID of an arbitrary node in the same component) for each node
    that is connected to another. The result is materialised in ``scratch``.
    """
    edges = scratch.save(_normalise_edges(edges))
    leader_mappings: list[DataFrame] = []
    while not edges.isEmpty():
        leaders = scratch.save(_select_leaders(edges, len(leader_mappings)))
        contracted = lookup_all(
            edges,
            [LookupTable(leaders.toDF(side, f"new_{side}"), side) for side in "ab"],
        )
        edges = scratch.save(
            _normalise_edges(contracted.select("new_a", "new_b").toDF("a", "b"))
        )
        leader_mappings.append(leaders)

    labels = (leader_mappings.pop() if leader_mappings else edges).toDF(
        "node", "component"
    )
    for leaders in reversed(leader_mappings):
        labelled = lookup(leaders, labels.toDF("leader", "component"), "leader")
        component = F.coalesce("component", "leader").alias("component")
        labels = scratch.save(labelled.select("node", component))
    return labels


def _normalise_edges(edges: DataFrame) -> DataFrame:
    endpoints = [
        F.least("a", "b").cast("long").alias("a"),
        F.greatest("a", "b").cast("long").alias("b"),
    ]
    return edges.where(F.col("a") != F.col("b")).select(*endpoints).distinct()


def _select_leaders(edges: DataFrame, iteration: int) -> DataFrame:
    ranks = {
        side: F.xxhash64(F.lit(iteration), side) if iteration % 2 else F.col(side)
        for side in "ab"
    }
    ranked = [
        F.struct(rank.alias("rank"), F.col(side).alias("leader"))
        for side, rank in ranks.items()
    ]
    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"), F.least(*ranked).alias("offer")
    )
    return candidates.groupBy("node").agg(F.min("offer")["leader"].alias("leader"))
