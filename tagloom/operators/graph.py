"""Connected components of an undirected graph given as an edge DataFrame.

The alternating Large-Star / Small-Star method (Kiveris, Lattanzi,
Mirrokni, Rastogi and Vassilvitskii, "Connected Components in MapReduce
and Beyond", SoCC 2014) rewires edges towards the smallest label of each
neighbourhood until every component is a star around its smallest node.
Each round is a few aggregations and joins over the edge set, and the
number of rounds grows with the logarithm of the component size, not its
diameter. Every edge set is checkpointed to the shared checkpoint folder,
which cuts the lineage so a lost executor recomputes one round at most.

A hub node with many neighbours is handled by aggregation (its minimum
neighbour is computed map-side) and a join whose other side holds one row
per node; no step emits pairs of neighbours.
"""

from __future__ import annotations

import logging
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagloom.session import ensure_checkpoint_dir

log = logging.getLogger(__name__)


def _orient(edges: DataFrame) -> DataFrame:
    """Edges as ``(u, v)`` with ``u > v``, without loops or repeats."""
    return (
        edges.where(F.col("src") != F.col("dst"))
        .select(F.greatest("src", "dst").alias("u"), F.least("src", "dst").alias("v"))
        .distinct()
    )


def _large_star(e: DataFrame) -> DataFrame:
    """Connect every larger neighbour of a node to the node's smallest neighbour (or itself)."""
    pairs = e.select(F.col("u").alias("node"), F.col("v").alias("nb")).unionByName(
        e.select(F.col("v").alias("node"), F.col("u").alias("nb"))
    )
    smallest = pairs.groupBy("node").agg(F.least(F.min("nb"), F.col("node")).alias("m"))
    larger = pairs.where(F.col("nb") > F.col("node"))
    return larger.join(smallest, "node").select(F.col("nb").alias("u"), F.col("m").alias("v")).distinct()


def _small_star(e: DataFrame) -> DataFrame:
    """Connect every node and its smaller neighbours to the smallest of them."""
    smallest = e.groupBy("u").agg(F.min("v").alias("m"))
    joined = e.join(smallest, "u")
    moved = joined.where(F.col("v") != F.col("m")).select(F.col("v").alias("u"), F.col("m").alias("v"))
    centre = smallest.select("u", F.col("m").alias("v"))
    return moved.unionByName(centre).distinct()


def _same_edges(a: DataFrame, b: DataFrame) -> bool:
    if a.count() != b.count():
        return False
    return a.join(b, ["u", "v"], "left_anti").isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of ``edges(src, dst)`` with the smallest node of its component.

    Returns ``(node, component)`` for every node that appears in an edge.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    nodes = edges.select(F.col("src").alias("node")).unionByName(edges.select(F.col("dst").alias("node"))).distinct()
    current = _orient(edges).checkpoint(eager=True)
    for round_no in count(1):
        after_large = _large_star(current).checkpoint(eager=True)
        after_small = _small_star(after_large).checkpoint(eager=True)
        if _same_edges(after_small, current):
            log.info("components converged after %d rounds", round_no)
            break
        current = after_small
    labels = current.groupBy("u").agg(F.min("v").alias("component"))
    return nodes.join(labels, nodes["node"] == labels["u"], "left").select(
        "node", F.coalesce(F.col("component"), F.col("node")).alias("component")
    )


def with_component_sizes(labelled: DataFrame) -> DataFrame:
    """Add ``size``: the number of nodes sharing each node's component."""
    sizes = labelled.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return labelled.join(sizes, "component").select("node", "component", "size")
